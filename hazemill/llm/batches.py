"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.llm.arrays import to_list_array, run_offsets, to_byte_buffer

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 14

Columns = Sequence[np.ndarray | pa.Array | list]


def chunks(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` in `column`. An oversized row gets its own slice."""
    offsets = to_byte_buffer(batch[column])[1]
    start = 0
    while start < len(batch):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        size = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
        yield batch.slice(start, size)
        start += size


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to all rows in chunks holding about `max_bytes` of `column`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(work, chunks(batch, column, max_bytes))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to chunks of complete groups, sorted by the integer `key` and then by `order`.

    Small groups are batched into one call. The caller must ensure that group sizes are bounded.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in chunks(batch, column, max_bytes):
                combined = pa.concat_batches([*pending_group, chunk])
                keys = combined[key].to_numpy()
                last_group_start = np.searchsorted(keys, keys[-1])
                if last_group_start:
                    yield from work(combined.slice(0, last_group_start))
                pending_group = [combined.slice(last_group_start)]
        for last_group in pending_group:
            yield from work(last_group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_partition, schema
    )


def iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive rows with the same `key`."""
    for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
        yield batch.slice(start, end - start)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list array."""
    return to_list_array(values, np.array([0, len(values)]))
