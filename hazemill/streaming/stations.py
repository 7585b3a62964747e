"""Streaming jobs for current station status and daily health alerts."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    first,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hazemill.columns import STATION_HOUR_KEY
from hazemill.functions import air_quality, timestamps
from hazemill.operators import hourly
from hazemill.operators.cleaning import clean_readings
from hazemill.sources import schemas
from hazemill.sources.scratch import WorkingTables, staged
from hazemill.sources.versioned import Delivery, VersionedTable
from hazemill.streaming.job import MergingJob

STATUS_WINDOW_HOURS = 24
STATUS_BUCKETS = 16
STATUS_SCHEMA = (
    "location_id bigint, date date, hour int, pm25 double, aqi int, risk_level int, "
    "n_hours_24h int, mean_pm25_24h double, "
    f"recent array<struct<date date, hour int, {schemas.TOTALS}>>"
)
STATION_HOURS_SCHEMA = f"location_id bigint, date date, hour int, {schemas.TOTALS}"
ALERTS_SCHEMA = "location_id bigint, date date, first_hour int, n_hours int, risk_level int, advice string"
ALERT_KEY = ["location_id", "date"]


def filter_recent_readings(readings: DataFrame, work: WorkingTables) -> DataFrame:
    """Keep each station's latest 24-hour window, since older readings cannot affect its status."""
    epoch_hour = timestamps.to_epoch_hour(col("date"), col("hour"))
    staged_df = work.store(readings)
    latest_hour_df = work.store(
        staged_df.groupBy("location_id").agg(F.max(epoch_hour).alias("newest"))
    )
    recent_df = staged_df.join(latest_hour_df, "location_id").filter(
        col("newest") - epoch_hour < STATUS_WINDOW_HOURS
    )
    return recent_df.drop("newest")


def updated_board(board: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge new station-hour totals into the station status rows.

    A station's latest hour never decreases, so hours outside its 24-hour window can be evicted.
    Each row stores only the totals within that window, in `recent`.
    """
    existing_totals_df = board.select("location_id", inline("recent"))
    latest_first_window = Window.partitionBy("location_id").orderBy(desc("clock"))
    recent_df = (
        hourly.with_mean(
            hourly.add_totals(existing_totals_df, totals, STATION_HOUR_KEY)
        )
        .withColumn("clock", timestamps.to_epoch_hour(col("date"), col("hour")))
        .withColumn("place", row_number().over(latest_first_window))
        .filter(col("place") <= STATUS_WINDOW_HOURS)
        .withColumn("age", first("clock").over(latest_first_window) - col("clock"))
        .filter(col("age") < STATUS_WINDOW_HOURS)
    )
    return hourly.with_risk(
        recent_df.groupBy("location_id").agg(
            *(max_by(name, "clock").alias(name) for name in ("date", "hour", "pm25")),
            count("*").alias("n_hours_24h"),
            avg("pm25").alias("mean_pm25_24h"),
            collect_list(struct("date", "hour", "pm25_sum", "n_readings")).alias(
                "recent"
            ),
        )
    )


def build_daily_alerts(totals: DataFrame) -> DataFrame:
    """Return one alert per station and day with at least one unhealthy hour.

    Risk levels follow the published rule, so a mean between two AQI bands raises no false alert.
    That rule is monotonic: the hour with the highest mean also has the highest risk level.
    """
    unhealthy_days_df = (
        hourly.with_mean(totals)
        .filter(col("pm25") >= air_quality.UNHEALTHY_PM25)
        .groupBy(*ALERT_KEY)
        .agg(
            F.min("hour").alias("first_hour"),
            count("*").alias("n_hours"),
            F.max("pm25").alias("pm25"),
        )
    )
    advice = air_quality.risk_advice(col("risk_level")).alias("advice")
    return hourly.with_published_risk(unhealthy_days_df).select(
        *ALERT_KEY, "first_hour", "n_hours", "risk_level", advice
    )


class StationStatusStream(MergingJob):
    """Maintain one row per station with its latest hour, AQI, risk level and 24-hour mean."""

    name = "station-status"

    @cached_property
    def board(self) -> VersionedTable:
        """Station status table. Its size grows with the number of stations, not over time."""
        bucket = pmod(xxhash64("location_id"), lit(STATUS_BUCKETS))
        return self._table("board", STATUS_SCHEMA, bucket, ["location_id"])

    def source(self) -> DataFrame:
        return clean_readings(self._stream("readings_raw")).select(
            *STATION_HOUR_KEY, "pm25"
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        with WorkingTables() as work:
            totals_df = work.store(
                hourly.aggregate_totals(
                    filter_recent_readings(batch_df, work), STATION_HOUR_KEY
                )
            )
            self.board.merge(totals_df, updated_board, delivery)

    def result(self) -> DataFrame:
        return self.board.read().drop("recent")


class RiskAlertStream(MergingJob):
    """Raise an alert per station and unhealthy day; update or retract it as readings arrive."""

    name = "risk-alerts"

    @cached_property
    def hours(self) -> VersionedTable:
        """Table of all station-hour totals, since late data can change any hour's risk level."""
        return self._timed_table(
            "station-hours", STATION_HOURS_SCHEMA, STATION_HOUR_KEY
        )

    @cached_property
    def alerts(self) -> VersionedTable:
        """Table of active alerts."""
        return self._timed_table("alerts", ALERTS_SCHEMA, ALERT_KEY)

    def source(self) -> DataFrame:
        return clean_readings(self._stream("readings_raw")).select(
            *STATION_HOUR_KEY, "pm25"
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        with staged(hourly.aggregate_totals(batch_df, STATION_HOUR_KEY)) as totals_df:
            self.hours.merge(
                totals_df, partial(hourly.add_totals, key=STATION_HOUR_KEY), delivery
            )
            self.alerts.merge(
                totals_df.select(*ALERT_KEY).distinct(), self._reassessed, delivery
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _reassessed(self, existing_alerts_df: DataFrame, days: DataFrame) -> DataFrame:
        alerts_df = build_daily_alerts(self.hours.matching(days, ALERT_KEY))
        joined_df = alerts_df.join(
            existing_alerts_df.select(*ALERT_KEY), ALERT_KEY, "full"
        )
        return joined_df.withColumn("withdrawn", col("n_hours").isNull())
