"""Upsert readings into an archive that holds the latest value per sensor and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from hazemill.functions.numeric import nan_to_null
from hazemill.functions.timestamps import is_valid_timestamp
from hazemill.operators.measurements import collected_readings
from hazemill.operators.stations import study_sensors
from hazemill.plans.workspace import Workspace
from hazemill.session import run_concurrently
from hazemill.sources.pages import parse_location_pages, parse_measurement_pages
from hazemill.sources.scratch import materialize
from hazemill.sources.versioned import Delivery, VersionedTable, time_partition

READING_KEY = ("sensor_id", "datetime")
ARCHIVE_SCHEMA = (
    "sensor_id bigint, datetime string, location_id bigint, pm25 double, "
    "updated_at timestamp_ntz, action string"
)
INITIAL_LOAD = Delivery("initial load")


def _to_versioned_records(
    readings: DataFrame, version_column: str, action: str
) -> DataFrame:
    return readings.filter(is_valid_timestamp(col("datetime"))).select(
        *READING_KEY,
        "location_id",
        nan_to_null(col("pm25")).alias("pm25"),
        col(version_column).alias("updated_at"),
        lit(action).alias("action"),
    )


def _merge_latest_versions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Keep the latest record per key. Using `max` makes merges idempotent and order-independent."""
    action = col("action")
    is_collected = (action != "kept").alias("is_collected")
    latest = F.max(struct("updated_at", is_collected, "pm25", "location_id"))
    was_archived = bool_or(action != "inserted")
    merge_action = when(~was_archived, "inserted").when(
        latest["is_collected"], "updated"
    )
    return (
        stored.unionByName(arriving)
        .groupBy(*READING_KEY)
        .agg(
            *(
                latest[name].alias(name)
                for name in ("location_id", "pm25", "updated_at")
            ),
            merge_action.otherwise("kept").alias("action"),
        )
    )


class CurrentReadingsTable:
    """A table that keeps the latest version of each reading, even if its value is null.

    `action` is `kept` for an unchanged archived reading, `updated` if a collected reading replaced
    it, or `inserted` if collection added the key. A table must always be opened with the same
    partition `grain`.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month") -> None:
        partition = time_partition(col("datetime"), grain)
        self._table = VersionedTable(
            spark, folder, ARCHIVE_SCHEMA, partition, READING_KEY, "datetime"
        )

    def load(self, archived_readings: DataFrame) -> None:
        """Load archived readings, versioned by `landed_at`. The load is applied only once."""
        self._table.absorb(
            _to_versioned_records(archived_readings, "landed_at", "kept"),
            _merge_latest_versions,
            INITIAL_LOAD,
        )

    def merge(self, new_readings: DataFrame) -> None:
        """Upsert collected readings, versioned by their page's `fetched_at`."""
        self._table.absorb(
            _to_versioned_records(new_readings, "fetched_at", "inserted"),
            _merge_latest_versions,
        )

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._table.read()


def upsert_readings(workspace: Workspace) -> DataFrame:
    """Upsert readings from the landed pages into the archive and return the updated archive."""
    study = workspace.settings.study
    table = CurrentReadingsTable(workspace.spark, workspace.folder("current-readings"))

    def extract_readings() -> DataFrame:
        sensors = study_sensors(
            parse_location_pages(workspace.input("location_pages")), study
        )
        pages = parse_measurement_pages(workspace.input("measurement_pages"))
        return materialize(collected_readings(pages, materialize(sensors), study))

    new_readings, _ = run_concurrently(
        workspace.spark,
        [extract_readings, lambda: table.load(workspace.input("readings_raw"))],
    )
    table.merge(new_readings)
    return table.read()
