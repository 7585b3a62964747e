"""Queries that build the layers of the risk map."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import heat, locations, zones
from hazemill.queries import _inputs, ingest
from hazemill.settings import Study


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's overall, time-of-day and monthly means, peak AQI and typical risk."""
    return locations.location_report(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest processed row with complete features for each location."""
    return locations.latest_per_location(_inputs.load_processed(spark, data_dir))


def nearest_risk(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return study stations without valid readings, each with its nearest location's risk."""
    stations_df = ingest.geo_radius(spark, data_dir, study)
    return locations.nearest_risk(
        stations_df, _inputs.load_processed_without_weather(spark, data_dir)
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by mean AQI and add marker sizes, colours and risk labels."""
    return locations.map_markers(location_report(spark, data_dir))


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map legend, with the location count for each risk level."""
    return locations.map_legend(location_report(spark, data_dir))


def monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 for all twelve calendar months at each location."""
    return locations.monthly_grid(
        _inputs.load_processed_without_weather(spark, data_dir)
    )


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points for the pollution heatmap."""
    return heat.heat_points(_inputs.load_processed_without_weather(spark, data_dir))


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the heatmap points into 0.01-degree grid cells."""
    return heat.heat_grid(_inputs.load_processed_without_weather(spark, data_dir))


def heat_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build web map tiles of the smoothed heatmap for every zoom level."""
    return heat.heat_tiles(_inputs.load_processed_without_weather(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unhealthy locations with overlapping marker circles into connected zones."""
    return zones.find_hotspot_zones(
        locations.marker_styles(location_report(spark, data_dir))
    )
