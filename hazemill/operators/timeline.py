"""Time-based station series: window features by elapsed hours, gaps and pollution episodes.

The input has one row per station and hour. However many readings a station sends, that is at most
8,784 rows a year, and windows are further partitioned into blocks of about half a year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from hazemill.columns import FORECAST_HORIZON, LAGS, ROLLING_MEANS, STATION_HOUR_KEY
from hazemill.functions import air_quality, timestamps
from hazemill.functions.numeric import NANOS_PER_UNIT, null_to_false, to_nanos
from hazemill.settings import Study

BLOCK_HOURS = 4096
LOOKBACK_HOURS = max(*LAGS.values(), *ROLLING_MEANS.values())


def _with_clock_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("clock", timestamps.to_epoch_hour(col("date"), col("hour")))


def _block_id(epoch_hour: Column) -> Column:
    return floor(epoch_hour / BLOCK_HOURS)


def compute_features_by_time(station_hours: DataFrame) -> DataFrame:
    """Compute lags, rolling means and the next-day target by elapsed hours.

    A lag or target that falls on a missing hour is null.
    """
    epoch_hour = col("clock")
    time_window = Window.partitionBy("location_id", "block").orderBy("clock")

    def pm25_at_offset(hours: int) -> Column:
        return F.max("pm25").over(time_window.rangeBetween(hours, hours))

    def rolling_sum(span: int, value: Column) -> Column:
        cumulative_sum, lagged_sum = (
            F.sum(value).over(time_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -span)
        )
        return cumulative_sum - coalesce(lagged_sum, lit(0))

    def rolling_mean(span: int) -> Column:
        n_hours = rolling_sum(span, lit(1))
        return rolling_sum(span, col("nanos")) / (n_hours * NANOS_PER_UNIT)

    overlapping_blocks = sequence(
        _block_id(epoch_hour - FORECAST_HORIZON), _block_id(epoch_hour + LOOKBACK_HOURS)
    )
    return (
        _with_clock_hour(station_hours)
        .withColumns(
            {"nanos": to_nanos(col("pm25")), "block": explode(overlapping_blocks)}
        )
        .withColumns(
            {
                **{name: pm25_at_offset(-hours) for name, hours in LAGS.items()},
                **{name: rolling_mean(span) for name, span in ROLLING_MEANS.items()},
                "next_day_pm25": pm25_at_offset(FORECAST_HORIZON),
            }
        )
        .filter(col("block") == _block_id(epoch_hour))
        .select(
            *STATION_HOUR_KEY,
            "pm25",
            *LAGS,
            *ROLLING_MEANS,
            air_quality.aqi(col("next_day_pm25")).alias("next_day_aqi"),
        )
    )


def build_dense_series(station_hours: DataFrame, study: Study) -> DataFrame:
    """Return every hour from each station's first to its last reading in the study period.

    Missing hours have a null `pm25`. Each observed hour is exploded to fill the gap that follows
    it, which avoids joining a calendar table. The study period bounds the window partition size.
    """
    next_epoch_hour = lead("clock").over(
        Window.partitionBy("location_id").orderBy("clock")
    )
    hours_since_reading = col("hours_since_reading")
    epoch_hour = col("clock") + hours_since_reading
    return (
        _with_clock_hour(
            station_hours.filter(col("date").between(study.first_date, study.last_date))
        )
        .withColumn("gap", coalesce(next_epoch_hour - col("clock") - 1, lit(0)))
        .withColumn("hours_since_reading", explode(sequence(lit(0), "gap")))
        .select(
            "location_id",
            timestamps.epoch_hour_to_date(epoch_hour).alias("date"),
            timestamps.epoch_hour_to_hour_of_day(epoch_hour).alias("hour"),
            when(hours_since_reading == 0, col("pm25")).alias("pm25"),
            when(hours_since_reading == 0, col("n_readings"))
            .otherwise(0)
            .alias("n_readings"),
            hours_since_reading,
        )
    )


def compute_station_coverage(series: DataFrame) -> DataFrame:
    """Summarize each station's gaps and count the row-based targets they misalign.

    `series` is the output of `build_series_from_readings`.
    """
    epoch_hour = col("clock")
    gap = greatest(epoch_hour - col("previous_clock") - 1, lit(0)).cast("long")
    is_shifted = col("target_clock") != epoch_hour + FORECAST_HORIZON
    return (
        _with_clock_hour(series)
        .groupBy("location_id")
        .agg(
            timestamps.epoch_hour_to_timestamp(F.min(epoch_hour)).alias("first_hour"),
            timestamps.epoch_hour_to_timestamp(F.max(epoch_hour)).alias("last_hour"),
            count_if(~epoch_hour.eqNullSafe(col("previous_clock"))).alias("n_hours"),
            F.sum(gap).alias("n_missing"),
            count_if(gap > 0).alias("n_gaps"),
            F.max(gap).alias("longest_gap"),
            count("target_clock").alias("n_targets"),
            count_if(is_shifted).alias("n_targets_shifted"),
        )
    )


def find_unhealthy_episodes(station_hours: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive hours rated unhealthy for sensitive groups or worse.

    Runs are detected within each block (gaps and islands). Only runs that touch a block boundary,
    at most two per block, then share a window partition per station to be merged.
    """
    row_number = F.row_number().over(
        Window.partitionBy("location_id", "block").orderBy("clock")
    )
    runs = (
        _with_clock_hour(
            station_hours.filter(col("pm25") >= air_quality.UNHEALTHY_PM25)
        )
        .withColumn("block", _block_id(col("clock")))
        .withColumn("run", col("clock") - row_number)
        .groupBy("location_id", "block", "run")
        .agg(
            F.min("clock").alias("first"),
            F.max("clock").alias("last"),
            F.sum("pm25").alias("total"),
            F.max("pm25").alias("peak"),
        )
    )
    run_start, run_end = col("first"), col("last")
    interior_run_key = when(
        _block_id(run_start - 1) == _block_id(run_end + 1), run_start
    )
    merge_window = Window.partitionBy("location_id", "alone").orderBy("first")
    is_continuation = null_to_false(lag(run_end).over(merge_window) == run_start - 1)
    n_hours = F.sum(run_end - run_start + 1)
    return (
        runs.withColumn("alone", interior_run_key)
        .withColumn("opening", when(~is_continuation, run_start))
        .withColumn("episode", F.max("opening").over(merge_window))
        .groupBy("location_id", "alone", "episode")
        .agg(
            timestamps.epoch_hour_to_timestamp(F.min(run_start)).alias("first_hour"),
            timestamps.epoch_hour_to_timestamp(F.max(run_end)).alias("last_hour"),
            n_hours.alias("n_hours"),
            (F.sum("total") / n_hours).alias("mean_pm25"),
            F.max("peak").alias("peak_pm25"),
        )
        .drop("alone", "episode")
    )
