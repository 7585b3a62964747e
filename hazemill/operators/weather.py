"""Clean the regional weather data and join it to hourly readings.

The weather table has at most one row per hour, so its size depends on the time range rather than
the number of stations. Joins use no hint: Spark broadcasts the table if it is small enough and
falls back to a shuffle join otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    month,
    percentile,
    percentile_approx,
    struct,
    when,
)

from hazemill.columns import WEATHER_KEY, WEATHER_MEASURES
from hazemill.errors import require_columns
from hazemill.functions import calendar, timestamps
from hazemill.functions.numeric import null_to_false, is_finite
from hazemill.settings import Study

# Valid ranges (inclusive), in degrees Celsius and percent.
TEMPERATURE_RANGE = (-10, 50)
HUMIDITY_RANGE = (0, 100)

# The relative rank error of an approximate median is at most 1 / accuracy.
MEDIAN_SKETCH_ACCURACY = 10_000


def _has_valid_measures() -> Column:
    return (
        col("temperature").between(*TEMPERATURE_RANGE)
        & col("humidity").between(*HUMIDITY_RANGE)
        & is_finite(col("wind_speed"))
        & (col("wind_speed") >= 0)
    )


def _has_valid_date_and_hour() -> Column:
    has_valid_date = timestamps.is_valid_date(col("date").cast("string"))
    return has_valid_date & col("hour").between(0, 23)


def with_time_columns(weather: DataFrame) -> DataFrame:
    """Derive missing columns: `date` and `hour` from `datetime`, and `season` from the month."""
    if not set(WEATHER_KEY) <= set(weather.columns):
        require_columns(weather, ["datetime"], "a weather feed without date and hour")
        valid_datetime = when(
            timestamps.is_valid_timestamp(col("datetime")), col("datetime")
        )
        weather = weather.withColumns(
            {
                "date": timestamps.local_date(valid_datetime),
                "hour": timestamps.written_hour(valid_datetime),
            }
        )
    if "season" not in weather.columns:
        season_code = calendar.season_of_month(month(col("date").try_cast("date")))
        weather = weather.withColumn("season", calendar.season_name(season_code))
    return weather


def _filter_valid_hours(weather: DataFrame) -> DataFrame:
    valid_hours = with_time_columns(weather).filter(_has_valid_date_and_hour())
    return valid_hours.withColumn("date", col("date").try_cast("date"))


def is_clean_weather() -> Column:
    """Return the predicate that `clean_weather` applies to the output of `with_time_columns`."""
    return _has_valid_date_and_hour() & _has_valid_measures()


def clean_weather(weather: DataFrame) -> DataFrame:
    """Return the valid weather hours whose three measures are all non-null and in range."""
    valid_weather = _filter_valid_hours(weather).filter(_has_valid_measures())
    return valid_weather.select(*WEATHER_KEY, *WEATHER_MEASURES, "season")


def clean_weather_from_datetime(weather: DataFrame) -> DataFrame:
    """Clean a feed using only its `datetime` and measures, and encode the season."""
    clean = clean_weather(weather.select("datetime", *WEATHER_MEASURES))
    return with_season_code(clean).drop("season")


def with_season_code(df: DataFrame) -> DataFrame:
    """Add `season_encoded`, the numeric code of the `season` name."""
    return df.withColumn("season_encoded", calendar.season_of_name(col("season")))


def join_weather(hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """Left join weather to hourly rows on date and hour."""
    return hourly.join(clean, list(WEATHER_KEY), "left")


def count_rows_per_hour(hourly: DataFrame) -> DataFrame:
    """Count hourly rows per date and hour.

    Counting `pm25` instead of `*` keeps the upstream shuffle identical to the one in the plan for
    `hourly`, so a query that uses both reuses the exchange and scans its input once.
    """
    return hourly.groupBy(*WEATHER_KEY).agg(count("pm25").alias("n_rows"))


def compute_weighted_medians(hour_counts: DataFrame, clean: DataFrame) -> DataFrame:
    """Return a single row with the median of each measure, weighting each hour by `n_rows`.

    This holds one value per hour in memory, regardless of the number of stations.
    """
    return join_weather(hour_counts, clean).agg(
        *(percentile(name, 0.5, col("n_rows")).alias(name) for name in WEATHER_MEASURES)
    )


def exact_medians(hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """Return a single row with each measure's median over the hourly rows that have weather."""
    return compute_weighted_medians(count_rows_per_hour(hourly), clean)


def estimated_medians(hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """Approximate `exact_medians` with mergeable sketches, avoiding the shuffle by hour."""

    def approx_median(name: str) -> Column:
        value = when(col("pm25").isNotNull(), col(name))
        return percentile_approx(value, 0.5, MEDIAN_SKETCH_ACCURACY).alias(name)

    return join_weather(hourly, clean).agg(*map(approx_median, WEATHER_MEASURES))


def fill_weather(hourly: DataFrame, clean: DataFrame, medians: DataFrame) -> DataFrame:
    """Join weather, impute gaps from the single-row `medians` and flag them `weather_missing`."""
    fill_values = medians.select(struct(*WEATHER_MEASURES)).scalar()
    return (
        join_weather(hourly, clean)
        .withColumns(
            {"weather_missing": col("temperature").isNull(), "fill": fill_values}
        )
        .withColumns(
            {name: coalesce(name, f"fill.{name}") for name in WEATHER_MEASURES}
        )
        .drop("fill")
    )


def merge_weather(
    hourly: DataFrame,
    clean: DataFrame,
    compute_medians: Callable[[DataFrame, DataFrame], DataFrame] = exact_medians,
) -> DataFrame:
    """Join weather to hourly rows, imputing gaps with the medians over those same rows."""
    return fill_weather(hourly, clean, compute_medians(hourly, clean))


def summarize_missing_weather(hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """Count total rows, rows without weather and hours without weather for each date."""
    is_missing = col("temperature").isNull()
    return (
        join_weather(count_rows_per_hour(hourly), clean)
        .groupBy("date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(is_missing, col("n_rows")).otherwise(0)).alias("n_missing"),
            count_if(is_missing).alias("n_hours_missing"),
        )
    )


def hour_spine(weather: DataFrame, study: Study) -> DataFrame:
    """Return every hour of the study period with a weather status: `ok`, `rejected` or `missing`."""
    epoch_hour = timestamps.to_epoch_hour(lit(study.first_date), col("id").cast("int"))
    spine = weather.sparkSession.range(study.n_hours).select(
        timestamps.epoch_hour_to_date(epoch_hour).alias("date"),
        timestamps.epoch_hour_to_hour_of_day(epoch_hour).alias("hour"),
    )
    statuses = _filter_valid_hours(weather).select(
        *WEATHER_KEY,
        when(null_to_false(_has_valid_measures()), "ok")
        .otherwise("rejected")
        .alias("status"),
    )
    return spine.join(statuses, list(WEATHER_KEY), "left").select(
        *WEATHER_KEY,
        month("date").alias("month"),
        calendar.season_name(calendar.season_of_month(month("date"))).alias("season"),
        coalesce("status", lit("missing")).alias("weather_status"),
    )
