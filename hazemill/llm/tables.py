"""Helpers for disk-efficient intermediate tables and size-checked broadcast joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

from hazemill.sources.scratch import WorkingTables

MAX_BROADCAST_BYTES = 64 << 20

# A step's shuffle files can be cleaned up once its output is written to shared storage.
STEP_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[WorkingTables]:
    """Manage one operator's intermediate tables, restoring the session config on exit."""
    original_conf = {key: spark.conf.get(key) for key in STEP_SPARK_CONF}
    try:
        for key, value in STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        with WorkingTables() as work:
            yield work
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of scalar columns if its estimated size is at most 64 MB.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    byte_lengths = [
        octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(map(zeroifnull, byte_lengths), lit(16 * len(table.columns)))
    estimated_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table
