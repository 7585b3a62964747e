"""Skew-tolerant deduplication and ranking that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from hazemill.sources.scratch import materialize


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending `order`, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in key]
    last_row = max_by(struct(*value_cols), struct(*order))
    return (
        df.groupBy(*key)
        .agg(last_row.alias("last"))
        .select(*key, "last.*")
        .select(*df.columns)
    )


def with_rank(
    df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` per `within` group. `order` must not have ties.

    Rows are range-partitioned and numbered within each partition. Only the partition row counts
    are accumulated per group, to give each partition its offset. The partitioned data is
    materialized first, because Spark samples the range boundaries and might choose different ones
    when it recomputes a lost task.
    """
    group_cols = [*within, "everything"]
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumns(
            {"range": spark_partition_id(), "everything": lit(0)}
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("range")
    offsets = (
        partitioned.groupBy(*group_cols, "range")
        .count()
        .select(
            *within,
            "range",
            (F.sum("count").over(cumulative_window) - col("count")).alias("start")
        )
    )
    local_rank = row_number().over(Window.partitionBy(*within, "range").orderBy(*order))
    return partitioned.join(offsets, [*within, "range"]).select(
        *df.columns, (col("start") + local_rank).alias("rank")
    )
