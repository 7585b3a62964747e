"""Input loaders and workspace helpers shared by the query modules."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import cleaning, features, hourly, weather
from hazemill.plans.preprocess import PREPROCESS
from hazemill.plans.train import TRAIN
from hazemill.plans.workspace import Workspace
from hazemill.settings import Settings, Study
from hazemill.sources import files, scratch
from hazemill.sources.tables import read_table


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings table."""
    return read_table(spark, data_dir, "readings_raw")


def load_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weather table."""
    return read_table(spark, data_dir, "weather_raw")


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings that pass validation."""
    return cleaning.clean_readings(load_raw_readings(spark, data_dir))


def load_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly weather records that pass validation."""
    return weather.clean_weather(load_raw_weather(spark, data_dir))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 grouped by hour, station ID, name and coordinates."""
    return hourly.compute_hourly_mean(load_clean_readings(spark, data_dir))


def load_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 per station and hour."""
    return hourly.aggregate_station_hours(load_clean_readings(spark, data_dir))


def load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table from the raw tables."""
    return features.preprocess(
        load_raw_readings(spark, data_dir), load_raw_weather(spark, data_dir)
    )


def load_processed_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table, skipping the weather join and median imputation."""
    return features.preprocess_without_weather(load_raw_readings(spark, data_dir))


def create_workspace(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> Workspace:
    """Create an empty workspace in a new scratch directory."""
    scratch_dir = scratch.create_scratch_folder(spark, "workspace")
    return Workspace(spark, Settings(data_dir, scratch_dir.path, study))


def get_shared_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the application's workspace for `data_dir`, so queries can reuse stage outputs."""
    dir_name = f"project-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return Workspace(
        spark,
        Settings(data_dir, files.join(scratch.get_application_folder(spark), dir_name)),
    )


def get_preprocessed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the shared workspace, rebuilding the processed table if it is missing or stale."""
    workspace = get_shared_workspace(spark, data_dir)
    workspace.resume(PREPROCESS)
    return workspace


def get_trained_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the shared workspace, retraining the models if they are missing or stale."""
    workspace = get_preprocessed_workspace(spark, data_dir)
    workspace.resume(TRAIN)
    return workspace
