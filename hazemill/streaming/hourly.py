"""Streaming hourly PM2.5 means, enriched with AQI or weather data."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from hazemill.columns import HOURLY_KEY, WEATHER_KEY, WEATHER_MEASURES
from hazemill.operators import hourly
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.weather import clean_weather, join_weather
from hazemill.sources import schemas
from hazemill.sources.scratch import staged
from hazemill.sources.versioned import Delivery, VersionedTable
from hazemill.streaming.job import MergingJob

MEANS_SCHEMA = f"{schemas.HOURLY_KEY}, pm25 double, {schemas.TOTALS}"
WEATHER_SCHEMA = f"{schemas.WEATHER_MEASURES}, season string"


def _merge_hourly_means(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return hourly.with_mean(hourly.add_totals(existing_df, incoming_df, HOURLY_KEY))


class HourlyAqiStream(MergingJob):
    """Maintain hourly PM2.5, AQI and risk level, updating past hours when late data arrives."""

    name = "hourly-aqi"

    @cached_property
    def hours(self) -> VersionedTable:
        """Table of hourly AQI and risk levels, with running totals for incremental updates."""
        return self._timed_table(
            "hours", f"{MEANS_SCHEMA}, aqi int, risk_level int", HOURLY_KEY
        )

    def source(self) -> DataFrame:
        return clean_readings(self._stream("readings_raw"))

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        def merge_with_risk(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return hourly.with_risk(_merge_hourly_means(existing_df, incoming_df))

        with staged(hourly.aggregate_totals(batch_df, HOURLY_KEY)) as totals_df:
            self.hours.merge(totals_df, merge_with_risk, delivery)

    def result(self) -> DataFrame:
        return self.hours.read().drop("pm25_sum")


class WeatherMergeStream(MergingJob):
    """Join hourly PM2.5 with hourly weather, regardless of which arrives first.

    Both streams run in one query, so the merged table has a single writer.
    """

    name = "weather-merge"

    @cached_property
    def weather(self) -> VersionedTable:
        """Table of cleaned weather, retained to join with readings that arrive later."""
        schema = f"date date, hour int, {WEATHER_SCHEMA}"
        return self._table("weather", schema, year("date"), WEATHER_KEY, "date")

    @cached_property
    def merged(self) -> VersionedTable:
        """Table of hourly means whose weather columns are null until matching weather arrives."""
        return self._timed_table(
            "merged", f"{MEANS_SCHEMA}, {WEATHER_SCHEMA}", HOURLY_KEY
        )

    def source(self) -> DataFrame:
        readings_df = clean_readings(self._stream("readings_raw"))
        weather_df = clean_weather(self._stream("weather_raw"))
        return readings_df.unionByName(weather_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        if self.merged.has_applied(delivery):
            return
        aggregated_df = batch_df.groupBy(*HOURLY_KEY, *WEATHER_MEASURES, "season").agg(
            F.sum("pm25").alias("pm25_sum"), count("pm25").alias("n_readings")
        )
        with staged(aggregated_df) as incoming_df:
            totals_df = incoming_df.filter("n_readings > 0")
            weather_df = incoming_df.filter("n_readings = 0")
            self.weather.upsert(weather_df.dropDuplicates(list(WEATHER_KEY)), delivery)
            matched_df = self.merged.matching(totals_df, HOURLY_KEY)
            affected_df = matched_df.union(
                self.merged.matching(weather_df, WEATHER_KEY)
            ).distinct()
            means_df = _merge_hourly_means(affected_df, totals_df)
            self.merged.upsert(join_weather(means_df, self.weather.read()), delivery)

    def result(self) -> DataFrame:
        return self.merged.read().drop("pm25_sum", "n_readings")
