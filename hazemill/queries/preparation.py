"""Preprocessing steps and data quality checks, from raw inputs to the processed table."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.columns import (
    CALENDAR_FEATURES,
    HOURLY_KEY,
    LAGS,
    ROLLING_MEANS,
    WEATHER_MEASURES,
)
from hazemill.operators import features, hourly, quality, series, weather
from hazemill.plans import intake
from hazemill.queries import _inputs
from hazemill.settings import Study


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with an in-range value, a valid timestamp and a known location."""
    return _inputs.load_clean_readings(spark, data_dir)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and count each sensor's readings by validation outcome."""
    return (
        _inputs.create_workspace(spark, data_dir)
        .run(intake.VALIDATE_READINGS)
        .read("sensors")
    )


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 across sensors for each station and local hour."""
    return _inputs.hourly_means(spark, data_dir)


def aqi_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly PM2.5 with its air quality index (AQI) and health-risk class."""
    return hourly.with_risk(hourly_mean(spark, data_dir)).drop("n_readings")


def aqi_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI by the published truncation rule; flag hours the default rule rates hazardous."""
    return hourly.with_published_risk(hourly_mean(spark, data_dir)).drop(
        "n_readings", "risk_label"
    )


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly weather records whose measures are all non-null and in range."""
    return _inputs.load_clean_weather(spark, data_dir)


def weather_from_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the weather data, deriving date, hour and season from the timestamp."""
    return weather.clean_weather_from_datetime(
        _inputs.load_raw_weather(spark, data_dir)
    )


def hour_spine(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Build an hourly spine for the study period, flagging hours without valid weather data."""
    return weather.hour_spine(_inputs.load_raw_weather(spark, data_dir), study)


def merge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly PM2.5 to weather, imputing missing weather values with exact medians."""
    merged_df = weather.merge_weather(
        hourly_mean(spark, data_dir), clean_weather(spark, data_dir)
    )
    return merged_df.select(
        *HOURLY_KEY, "pm25", *WEATHER_MEASURES, "season", "weather_missing"
    )


def approx_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly PM2.5 to weather, imputing missing weather values with approximate medians."""
    merged_df = weather.merge_weather(
        hourly_mean(spark, data_dir),
        clean_weather(spark, data_dir),
        weather.estimated_medians,
    )
    return merged_df.select(*HOURLY_KEY, "pm25", *WEATHER_MEASURES, "weather_missing")


def missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly rows per day that have no matching valid weather record."""
    return weather.summarize_missing_weather(
        hourly_mean(spark, data_dir), clean_weather(spark, data_dir)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday, month, weekend, rush-hour, season and temp-humidity features."""
    df = features.with_weather_features(
        features.with_calendar_features(merge_weather(spark, data_dir))
    )
    return df.select(*HOURLY_KEY, *CALENDAR_FEATURES, "temp_humidity")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station lag features and the AQI target 24 rows ahead for each hourly row."""
    series_df = series.build_series_from_readings(
        _inputs.load_raw_readings(spark, data_dir)
    )
    return series_df.select(*HOURLY_KEY, "pm25", *LAGS, "next_day_aqi")


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling mean PM2.5 over its last 24 and 168 hourly rows."""
    series_df = series.build_series_from_readings(
        _inputs.load_raw_readings(spark, data_dir)
    )
    return series_df.select(*HOURLY_KEY, *ROLLING_MEANS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage, from raw input to the training set."""
    return quality.compute_stage_counts(
        _inputs.load_raw_readings(spark, data_dir),
        _inputs.load_raw_weather(spark, data_dir),
    )


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values of each engineered feature before incomplete rows are dropped."""
    features_df = features.build_hourly_features(
        _inputs.load_raw_readings(spark, data_dir),
        _inputs.load_raw_weather(spark, data_dir),
    )
    return quality.compute_feature_completeness(features_df)


def processed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the processed table's numeric columns."""
    return quality.profile_numeric_columns(_inputs.load_processed(spark, data_dir))
