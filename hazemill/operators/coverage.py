"""Station coverage of a study period, and detection of gaps that still need to be backfilled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    inline,
    lead,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    zeroifnull,
)

from hazemill.columns import WEATHER_KEY
from hazemill.functions import timestamps
from hazemill.functions.numeric import all_of
from hazemill.operators.cleaning import reading_validation_rules
from hazemill.operators.measurements import DEFAULT_PAGE_LIMIT
from hazemill.settings import Study

HOURS_PER_MASK = 64


def compute_study_coverage(
    stations: DataFrame, readings: DataFrame, spine: DataFrame, study: Study
) -> DataFrame:
    """Count readings and covered `spine` hours per station, including stations with no readings.

    An hour is covered if a clean reading matches its local date and hour. Readings are
    pre-aggregated by hour before any shuffle, so stations with many sensors do not cause skew.
    """
    datetime_str = col("datetime")
    date_col = col("date")
    is_covered = (col("n_clean") > 0) & col("weather_status").isNotNull()
    count_exprs = {
        "n_readings": F.sum("n_readings"),
        "n_clean": F.sum("n_clean"),
        "n_hours": count_if(is_covered),
        "n_hours_with_weather": count_if(is_covered & (col("weather_status") == "ok")),
    }
    station_coverage = (
        readings.groupBy(
            "location_id",
            timestamps.local_date(datetime_str).alias("date"),
            timestamps.written_hour(datetime_str).alias("hour"),
        )
        .agg(
            count("*").alias("n_readings"),
            count_if(all_of(reading_validation_rules().values())).alias("n_clean"),
        )
        .join(spine, list(WEATHER_KEY), "left")
        .groupBy("location_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(when(is_covered, date_col)).alias("first_date"),
            F.max(when(is_covered, date_col)).alias("last_date"),
        )
    )
    return stations.join(station_coverage, "location_id", "left").select(
        "location_id",
        "name",
        "distance_km",
        *(zeroifnull(name).alias(name) for name in count_exprs),
        (100 * zeroifnull("n_hours") / study.n_hours).alias("pct_covered"),
        "first_date",
        "last_date",
    )


def find_missing_ranges(
    sensors: DataFrame, landed: DataFrame, study: Study
) -> DataFrame:
    """Return each sensor's contiguous ranges of UTC hours in the study period with no landed data.

    `sensors` has one row per `sensor_id`, with its `location_id`. Any row of `landed` with a valid
    `datetime` covers that hour for its sensor. `utc_from` and `utc_to` are the first and last
    second of a range, and `n_pages` is the number of requests needed to fetch it. The size of each
    window partition is bounded by the study period.
    """
    period_start = timestamps.to_epoch_hour(lit(study.first_date), lit(0)).cast("long")
    sentinel_runs = sensors.select("sensor_id", period_start - 1, period_start - 1)
    runs = _find_landed_runs(sensors, landed, study).union(sentinel_runs)
    next_run_start = lead("first").over(
        Window.partitionBy("sensor_id").orderBy("first")
    )
    n_hours = col("end") - col("start")
    return (
        runs.select(
            "sensor_id",
            (col("last") + 1).alias("start"),
            coalesce(next_run_start, period_start + study.n_hours).alias("end"),
        )
        .filter(n_hours > 0)
        .join(sensors, "sensor_id")
        .select(
            "sensor_id",
            "location_id",
            timestamps.epoch_hour_to_timestamp(col("start")).alias("utc_from"),
            (
                timestamps.epoch_hour_to_timestamp(col("end"))
                - F.expr("INTERVAL 1 SECOND")
            ).alias("utc_to"),
            n_hours.alias("n_hours"),
            ceil(n_hours / DEFAULT_PAGE_LIMIT).alias("n_pages"),
        )
    )


def _find_landed_runs(sensors: DataFrame, landed: DataFrame, study: Study) -> DataFrame:
    """Return the `sensor_id`, `first` and `last` hour of each run of consecutive landed hours.

    Runs may be adjacent. Hours are shuffled as bitmasks, so duplicates and up to 64 neighbouring
    hours collapse into one row.
    """
    datetime_str = col("datetime")
    mask = col("mask")
    bit_index = pmod("hour", lit(HOURS_PER_MASK)).cast("int")
    masks = (
        landed.filter(
            timestamps.is_utc_date_between(
                datetime_str, study.first_date, study.last_date
            )
        )
        .filter(
            timestamps.is_local_date_between(
                datetime_str, study.first_date, study.last_date, margin_days=1
            )
        )
        .select("sensor_id", timestamps.utc_epoch_hour(datetime_str).alias("hour"))
        .groupBy("sensor_id", (col("hour") - bit_index).alias("origin"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "mask"
            )
        )
        .join(sensors, "sensor_id", "left_semi")
    )

    def find_boundary_hours(shifted_mask: Column) -> Column:
        boundary_mask = mask.bitwiseAND(bitwise_not(shifted_mask))
        bit_indices = F.filter(
            lit(list(range(HOURS_PER_MASK))), lambda i: getbit(boundary_mask, i) == 1
        )
        return transform(bit_indices, lambda i: col("origin") + i)

    run_starts = find_boundary_hours(shiftleft(mask, 1))
    run_ends = find_boundary_hours(shiftrightunsigned(mask, 1))
    return masks.select(
        "sensor_id", inline(arrays_zip(run_starts, run_ends)).alias("first", "last")
    )
