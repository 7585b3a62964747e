"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory configured by `spark.checkpoint.dir`, in a
subdirectory scoped to the lifetime of the Spark application.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazemill.sources.files import FileSystemClient, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Set the checkpoint directory if needed and return the shared path.

    Falling back to a temporary directory is only allowed in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hazemill-"))
    return configured_dir or sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it on first use."""
    checkpoint_dir = ensure_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            folder = FileSystemClient(spark, checkpoint_dir).new_folder(
                checkpoint_dir, "hazemill"
            )
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Allocate a unique subdirectory of the application's scratch directory."""
    parent_dir = get_application_folder(spark)
    return FileSystemClient(spark, parent_dir).new_folder(parent_dir, label)


def _write_and_reload(frame: DataFrame, folder: OwnFolder) -> DataFrame:
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    The optimizer knows the result's size on disk, so joins broadcast it only if it is small.
    Otherwise they use a shuffle, where adaptive query execution can split skewed partitions.
    """
    return _write_and_reload(frame, create_scratch_folder(frame.sparkSession, "table"))


class WorkingTables:
    """Context manager that tracks intermediate tables and deletes any remaining ones on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnFolder] = {}
        self._cleanup = ExitStack()

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame until the context exits. The final result must not read it."""
        folder = create_scratch_folder(frame.sparkSession, "table")
        self._cleanup.callback(folder.remove)
        materialized_df = _write_and_reload(frame, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete materialized tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running jobs do not leak storage."""
    with WorkingTables() as working_tables:
        yield working_tables.store(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
