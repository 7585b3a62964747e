"""Exploratory queries on temporal and spatial air-quality patterns."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import patterns
from hazemill.queries import _inputs


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each health-risk level."""
    return patterns.compute_risk_distribution(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by hour of day, flagging rush hours."""
    return patterns.compute_hourly_pattern(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by calendar month and season, and compare it with the guideline."""
    return patterns.compute_monthly_pattern(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by day of week, flagging weekends."""
    return patterns.compute_weekly_pattern(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def location_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare locations by mean, median and maximum PM2.5, least polluted first."""
    return patterns.compare_locations(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def approx_location_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 quartiles and upper-tail quantiles for each location."""
    return patterns.estimate_location_quantiles(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among PM2.5, AQI, and the weather, calendar and historical features."""
    return patterns.compute_correlation_matrix(_inputs.load_processed(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean PM2.5 and its 30-day trend for each location."""
    return patterns.compute_daily_trend(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def rush_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 box-plot statistics for rush hours and off-peak hours."""
    return patterns.compute_rush_hour_boxplot(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which mean PM2.5 exceeds the guideline, per location and year."""
    return patterns.count_exceedance_days(
        _inputs.load_processed_without_weather(spark, data_dir)
    )
