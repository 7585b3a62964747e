"""Station time-series queries: coverage gaps, pollution episodes and gap-aware features."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import agreement, network, series, timeline
from hazemill.queries import _inputs
from hazemill.settings import Study


def features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and the next-day target by elapsed hours, not row offsets."""
    return timeline.compute_features_by_time(
        _inputs.load_station_hours(spark, data_dir)
    )


def dense_hourly_series(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build a dense hourly series for each station, with explicit rows for missing hours."""
    return timeline.build_dense_series(
        _inputs.load_station_hours(spark, data_dir), study
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's missing hours and the next-day targets misaligned by those gaps."""
    series_df = series.build_series_from_readings(
        _inputs.load_raw_readings(spark, data_dir)
    )
    return timeline.compute_station_coverage(series_df)


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive unhealthy hours, with their duration and peak."""
    return timeline.find_unhealthy_episodes(_inputs.load_station_hours(spark, data_dir))


def approx_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of stations, sensors and sensor-hours in valid readings."""
    return network.estimate_network_activity(
        _inputs.load_clean_readings(spark, data_dir)
    )


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly agreement between each sensor and the other sensors at its station."""
    return agreement.compute_sensor_agreement(
        _inputs.load_clean_readings(spark, data_dir)
    )
