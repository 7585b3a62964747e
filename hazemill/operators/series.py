"""Lags, rolling means and the next-day target along each station's hourly rows.

Distances are counted in rows, so a missing hour makes a lag reach further back.
`hazemill.operators.timeline` has the variant that counts elapsed hours.

No window partition grows with the data. Readings are averaged before any shuffle, which flattens a
station of many sensors. The hourly rows are then counted per station and period, and a station is
cut between periods into slices of bounded length, each padded with the neighbouring periods that
its windows reach. An ordinary station is one slice. The cuts change no bit of any value. They are
broadcast, at about three rows for each slice of a long station and none for an ordinary one.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from hazemill.columns import FORECAST_HORIZON, LAGS, ROLLING_MEANS, STATION_HOUR_KEY
from hazemill.functions.numeric import NANOS_PER_UNIT, to_nanos
from hazemill.functions.timestamps import to_epoch_hour
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.hourly import compute_hourly_mean, with_risk

SERIES_ORDER = ("date", "hour", "location", "latitude", "longitude")
LOOKBACK_ROWS = max(*LAGS.values(), *ROLLING_MEANS.values())
SLICE_ROWS = 100_000
PERIOD_HOURS = 6

# Rows grow many times wider after their shuffle, so its bytes understate what a task has to hold.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000


def sort_partitions_by_station(hourly: DataFrame) -> DataFrame:
    """Each task's rows in station order, where repeated names and places compress to little."""
    return hourly.sortWithinPartitions(*STATION_HOUR_KEY)


def build_series_from_readings(
    readings: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Clean and average raw readings, and go on as `series_of_hours`."""
    return build_series_from_hourly(
        compute_hourly_mean(clean_readings(readings)), slice_rows
    )


def build_series_from_hourly(
    hourly: DataFrame,
    slice_rows: int = SLICE_ROWS,
    rate: Callable[[DataFrame], DataFrame] = with_risk,
    stored: bool = False,
) -> DataFrame:
    """`rate` hourly means, and give every row its history and target.

    `previous_clock` is the `clock_hour` of the row before, and `target_clock` that of the row
    which `next_day_aqi` was taken from. Means that were `stored` in the order of `by_station` are
    not sorted again before their shuffle, and their count decides the number of tasks.
    """
    period = floor(to_epoch_hour(col("date"), col("hour")) / PERIOD_HOURS)
    timed = hourly.withColumn("period", period)
    own, first, last = map(zeroifnull, ("own_slice", "first_slice", "last_slice"))
    in_stretch = expr(
        "location_id = station AND period BETWEEN first_period AND last_period"
    )
    padded = (
        timed.join(
            broadcast(_compute_slice_ranges(timed, slice_rows)), in_stretch, "left"
        )
        .withColumn("slice", explode(sequence(first, last)))
        .select(*hourly.columns, "slice", (col("slice") == own).alias("is_own"))
    )
    key = ("location_id", "slice")
    placed = (
        padded.repartition(_choose_num_tasks(hourly), *key)
        if stored
        else sort_partitions_by_station(padded)
    )
    return (
        _with_window_features(rate(placed), *key)
        .filter("is_own")
        .drop("slice", "is_own")
    )


def _choose_num_tasks(stored: DataFrame) -> int:
    n_rows = stored.count()
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def _compute_slice_ranges(timed: DataFrame, slice_rows: int) -> DataFrame:
    """Per `station` too long for one slice, the unbroken runs of periods with the same slices."""
    lengths = timed.groupBy("location_id").agg(count("pm25").alias("n_rows"))
    long = lengths.filter(col("n_rows") + LOOKBACK_ROWS > slice_rows).select(
        "location_id"
    )
    return (
        _assign_periods_to_slices(
            timed.join(broadcast(long), "location_id"), slice_rows
        )
        .groupBy(
            col("location_id").alias("station"),
            "own_slice",
            "first_slice",
            "last_slice",
        )
        .agg(
            F.min("period").alias("first_period"), F.max("period").alias("last_period")
        )
    )


def _assign_periods_to_slices(timed: DataFrame, slice_rows: int) -> DataFrame:
    """The periods that concern more than slice 0, with their own slice and those they pad.

    A period counts for at most one slice, so even a crowded one pads only a few. Counting `pm25`
    keeps the shuffle below identical to that of the rows themselves, which are thus read once.
    """
    in_order = Window.partitionBy("location_id").orderBy("period")
    end = F.sum("n_rows").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = col("end") - col("n_rows")

    def slice_at(position: Column) -> Column:
        return floor(position / slice_rows).cast("int")

    by_periods = lag("own_slice", FORECAST_HORIZON, 0).over(in_order)
    return (
        timed.groupBy("location_id", "period")
        .agg(least(count("pm25"), lit(slice_rows)).alias("n_rows"))
        .withColumn("end", end)
        .withColumn("own_slice", slice_at(start))
        .withColumn(
            "first_slice", greatest(by_periods, slice_at(start - FORECAST_HORIZON) - 1)
        )
        .withColumn("last_slice", slice_at(col("end") - 1 + LOOKBACK_ROWS))
        .filter("last_slice > 0")
        .drop("n_rows", "end")
    )


def _with_window_features(hourly: DataFrame, *partition: str) -> DataFrame:
    """Add lags, rolling means and the target within each window partition.

    A rolling mean is the difference of two running totals. That costs the same for any span,
    where a sliding frame adds up all its rows anew for every row.
    """
    series = Window.partitionBy(*partition).orderBy(*SERIES_ORDER)
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clock = to_epoch_hour(col("date"), col("hour"))

    def rolling_mean(span: int) -> Column:
        total = col("nanos_so_far") - lag("nanos_so_far", span, 0).over(series)
        return total / (least("rows_so_far", lit(span)) * NANOS_PER_UNIT)

    neighbours = {
        **{name: lag("pm25", rows).over(series) for name, rows in LAGS.items()},
        "next_day_aqi": lead("aqi", FORECAST_HORIZON).over(series),
        "previous_clock": lag(clock).over(series),
        "target_clock": lead(clock, FORECAST_HORIZON).over(series),
    }
    running = {
        "nanos_so_far": F.sum(to_nanos(col("pm25"))).over(so_far),
        "rows_so_far": row_number().over(series),
    }
    means = {name: rolling_mean(span) for name, span in ROLLING_MEANS.items()}
    return hourly.withColumns(neighbours | running).withColumns(means).drop(*running)
