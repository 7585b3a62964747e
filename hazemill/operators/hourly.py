"""Hourly aggregation of clean readings, and AQI and risk classification of the results.

Each hour is stored as a sum and a count until its mean is needed. These totals are partially
aggregated before the shuffle, however many sensors a station has, and later batches can be merged
into them incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hazemill.columns import HOURLY_KEY, STATION_HOUR_KEY
from hazemill.functions import air_quality
from hazemill.functions.numeric import all_of, stable_mean


def aggregate_totals(clean: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute `pm25_sum` and `n_readings` per key, dropping readings with a null key column."""
    non_null = clean.filter(all_of(col(name).isNotNull() for name in key))
    return non_null.groupBy(*key).agg(
        F.sum("pm25").alias("pm25_sum"), count("*").alias("n_readings")
    )


def add_totals(earlier: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge the totals of two batches by summing them per key."""
    measures = ("pm25_sum", "n_readings")
    combined = earlier.select(*key, *measures).unionByName(
        later.select(*key, *measures)
    )
    return combined.groupBy(*key).agg(*(F.sum(name).alias(name) for name in measures))


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the mean `pm25`, computed from `pm25_sum` and `n_readings`."""
    return totals.withColumn("pm25", stable_mean(col("pm25_sum"), col("n_readings")))


def compute_hourly_mean(clean: DataFrame) -> DataFrame:
    """Compute mean `pm25` per hour, station, location name and coordinates."""
    return with_mean(aggregate_totals(clean, HOURLY_KEY)).select(
        *HOURLY_KEY, "pm25", "n_readings"
    )


def aggregate_station_hours(clean: DataFrame) -> DataFrame:
    """Compute mean `pm25` per station and hour, regardless of location name and coordinates."""
    means = with_mean(aggregate_totals(clean, STATION_HOUR_KEY))
    return means.select(*STATION_HOUR_KEY, "pm25", "n_readings")


def with_risk(hourly: DataFrame, concentration: str = "pm25") -> DataFrame:
    """Add `aqi`, `risk_level` and `risk_label` for each row's concentration."""
    return (
        hourly.withColumn("aqi", air_quality.aqi(col(concentration)))
        .withColumn("risk_level", air_quality.risk_level(col("aqi")))
        .withColumn("risk_label", air_quality.risk_label(col("risk_level")))
    )


def with_published_risk(hourly: DataFrame) -> DataFrame:
    """Apply `with_risk` to `pm25_cut`: PM2.5 truncated to one decimal, per the published rule.

    `in_gap` flags rows that plain `with_risk` classifies as hazardous only because their
    concentration falls between two AQI bands.
    """
    truncated = hourly.withColumn("pm25_cut", air_quality.cut_to_tenths(col("pm25")))
    return with_risk(truncated, "pm25_cut").withColumn(
        "in_gap", air_quality.between_bands(col("pm25"))
    )
