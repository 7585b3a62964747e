"""Ingestion queries that flatten and validate raw API pages and CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import cleaning, measurements, stations
from hazemill.plans import intake
from hazemill.queries import _inputs
from hazemill.settings import Study
from hazemill.sources import pages
from hazemill.sources.tables import read_table


def _load_location_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_location_pages(read_table(spark, data_dir, "location_pages"))


def _load_measurement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_measurement_pages(
        read_table(spark, data_dir, "measurement_pages")
    )


def list_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor with its station, provider and parameter, flagging PM2.5 sensors."""
    return stations.current_sensors(_load_location_pages(spark, data_dir))


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each station, with its coordinates and sensor IDs."""
    return stations.current_stations(_load_location_pages(spark, data_dir))


def geo_radius(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return the stations within the study radius, with their distance from the centre."""
    return stations.nearby_stations(flatten_locations(spark, data_dir), study).drop(
        "sensor_ids"
    )


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid measurement pages into one row per hourly value."""
    return measurements.flatten_measurements(_load_measurement_pages(spark, data_dir))


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping pages, keeping the latest value per sensor and timestamp."""
    return measurements.newest_deliveries(flatten_measurements(spark, data_dir))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages of each fetch were received."""
    return measurements.page_completeness(_load_measurement_pages(spark, data_dir))


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and return them with their rejection reasons."""
    output = _inputs.create_workspace(spark, data_dir).run(intake.QUARANTINE_PAGES)
    return output.read("quarantine").drop("body")


def time_range_scan(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the raw readings whose UTC timestamp falls within the study period."""
    return cleaning.filter_to_period(_inputs.load_raw_readings(spark, data_dir), study)


def scan_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed records, flagging and quarantining invalid ones."""
    output = _inputs.create_workspace(spark, data_dir).run(intake.IMPORT_CSV)
    return output.read("records").drop("line")


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw readings as CSV and return a DataFrame over the written files."""
    return (
        _inputs.get_shared_workspace(spark, data_dir)
        .run(intake.EXPORT_CSV)
        .read("readings")
    )
