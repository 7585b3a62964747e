"""Feature engineering: build the processed table and training set from raw readings and weather."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, weekday

from hazemill.columns import (
    FEATURES,
    KEY_AND_FEATURES,
    PROCESSED_COLUMNS,
    READING_COLUMNS,
    TARGETS,
)
from hazemill.errors import require_columns
from hazemill.functions import calendar
from hazemill.functions.numeric import all_of, is_finite
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.hourly import (
    compute_hourly_mean,
    with_published_risk,
    with_risk,
)
from hazemill.operators.series import (
    build_series_from_hourly,
    build_series_from_readings,
)
from hazemill.operators.weather import (
    clean_weather,
    exact_medians,
    fill_weather,
    with_season_code,
)
from hazemill.settings import Corrections


def with_calendar_features(hourly: DataFrame) -> DataFrame:
    """Add the features derived from date and hour."""
    return hourly.withColumns(
        {
            "day_of_week": weekday("date"),
            "month": month("date"),
            "is_weekend": calendar.weekend_flag(weekday("date")),
            "is_rush_hour": calendar.rush_hour_flag(col("hour")),
        }
    )


def with_weather_features(merged: DataFrame) -> DataFrame:
    """Add the features derived from the joined weather columns."""
    temp_humidity = col("temperature") * col("humidity") / 100
    return with_season_code(merged).withColumn("temp_humidity", temp_humidity)


def compute_corrected_means(
    readings: DataFrame, corrections: Corrections = Corrections()
) -> DataFrame:
    """Clean raw readings and compute hourly means, deduplicating first if `drop_repeats` is set."""
    if corrections.drop_repeats:
        readings = readings.select(*READING_COLUMNS).distinct()
    return compute_hourly_mean(clean_readings(readings)).drop("n_readings")


def build_hourly_features(
    readings: DataFrame, weather: DataFrame, corrections: Corrections = Corrections()
) -> DataFrame:
    """Return every hourly row with all features and targets, including incomplete rows."""
    return build_features_from_means(
        compute_corrected_means(readings, corrections), weather, corrections
    )


def build_features_from_means(
    means: DataFrame, weather: DataFrame, corrections: Corrections, stored: bool = False
) -> DataFrame:
    """Like `build_hourly_features`, but starting from the output of `compute_corrected_means`.

    See `build_series_from_hourly` for `stored`.
    """
    risk_fn = with_published_risk if corrections.published_index else with_risk
    cleaned_weather = clean_weather(weather)
    series = build_series_from_hourly(means, rate=risk_fn, stored=stored)
    merged = fill_weather(
        series, cleaned_weather, exact_medians(means, cleaned_weather)
    )
    features = with_weather_features(with_calendar_features(merged))
    if corrections.season_from_month:
        features = features.withColumn(
            "season_encoded", calendar.season_of_month(col("month"))
        )
    return features


def has_history_and_target() -> Column:
    """Check whether a row has both its 24-hour lag and its next-day target."""
    return col("lag_pm25_24h").isNotNull() & col("next_day_aqi").isNotNull()


def is_complete(columns: Iterable[str] = FEATURES) -> Column:
    """Check whether all the given columns hold finite numbers. The result is never null."""
    return all_of(is_finite(col(name)) for name in columns)


def preprocess(
    readings: DataFrame, weather: DataFrame, corrections: Corrections = Corrections()
) -> DataFrame:
    """Build the processed table, dropping each station's first 24 and last 24 hourly rows."""
    features = build_hourly_features(readings, weather, corrections)
    return features.filter(has_history_and_target()).select(*PROCESSED_COLUMNS)


def preprocess_without_weather(readings: DataFrame) -> DataFrame:
    """Return the same rows as `preprocess`, for reports that need no weather columns."""
    features = with_calendar_features(build_series_from_readings(readings)).filter(
        has_history_and_target()
    )
    available_columns = set(features.columns)
    return features.select(
        *(name for name in PROCESSED_COLUMNS if name in available_columns)
    )


def build_training_set(processed: DataFrame) -> DataFrame:
    """Return the processed rows that have all features and both targets."""
    require_columns(processed, KEY_AND_FEATURES + TARGETS, "the processed table")
    return processed.filter(is_complete(FEATURES + TARGETS)).select(
        *KEY_AND_FEATURES, *TARGETS
    )
