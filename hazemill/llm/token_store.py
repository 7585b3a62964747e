"""A tokenised corpus stored as wavelet matrices, which can be queried without decoding them.

`shards/` holds one Zstandard-compressed Parquet file per shard, with a single row containing the
shard's bit planes, alphabet, document ids and document lengths. Documents are sorted in ascending
order across shards, which are range-partitioned by id. `ranges/` holds each range's starting token
position and is written last. Spark writes both, so a failed task leaves no partial file.

A null or empty text is encoded as just the end id. Rows are not deduplicated. See `documents` for
the sort order and other edge cases.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hazemill.llm.arrays import to_binary_array, lengths_to_offsets
from hazemill.llm.batches import Columns, to_single_row_list, chunks, map_batches
from hazemill.llm.documents import DOCUMENT_KEY, with_document_key
from hazemill.llm.tables import broadcast_if_small
from hazemill.llm.wavelet import BitPlane, WaveletMatrix
from hazemill.llm.word_encoder import WordEncoder
from hazemill.sources.files import join

SHARD_TEXT_BYTES = 4 << 20
SHARD_SCHEMA = (
    "range_no int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "alphabet array<int>, planes array<binary>"
)
RANGE_SCHEMA = "range_no int, range_start long"


@dataclass(frozen=True)
class Shard:
    """The tokens, document ids and document offsets of one shard file."""

    tokens: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store in `folder`. Positions are zero-based and corpus-wide."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_shard(shard: Shard, shard_start: int) -> Iterator[Columns]:
            ids = to_binary_array(shard.tokens.values().astype("<u4"), shard.offsets)
            yield [
                shard.doc_ids,
                shard_start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            ]

        return self._per_shard(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token` at each `position`, skipping positions outside the corpus."""
        requested = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: Shard, shard_start: int) -> Iterator[Columns]:
            in_shard = requested[
                slice(
                    *np.searchsorted(
                        requested, [shard_start, shard_start + shard.offsets[-1]]
                    )
                )
            ]
            yield [in_shard, shard.tokens.access(in_shard - shard_start)]

        return self._per_shard(look_up_tokens, "position long, token int")

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Return the corpus-wide `count` of each requested `token`."""
        requested = sorted(set(tokens))

        def count_tokens(shard: Shard, shard_start: int) -> Iterator[Columns]:
            yield [
                requested,
                [shard.tokens.rank(token, shard.offsets[-1]) for token in requested],
            ]

        shard_counts = self._per_shard(count_tokens, "token int, count long")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of the token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[Columns]:
            ranks = np.arange(shard.tokens.rank(token, shard.offsets[-1]))
            positions = shard.tokens.select(token, ranks)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            yield [
                shard_start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        return self._per_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _per_shard(
        self, work: Callable[[Shard, int], Iterable[Columns]], schema: str
    ) -> DataFrame:
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(
            join(self.folder, "shards")
        )
        ranges = self.spark.read.schema(RANGE_SCHEMA).parquet(
            join(self.folder, "ranges")
        )
        joined = shards.join(broadcast_if_small(ranges), "range_no")
        return map_batches(joined, partial(_map_shards, work=work), schema)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenStore:
    """Encode all texts without special tokens, append `end_id` to each, and write a new store."""
    spark = docs.sparkSession
    sorted_docs = (
        with_document_key(docs)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select("doc_id", "text", spark_partition_id().alias("range_no"))
    )
    build_shards = partial(
        _build_shards,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
        shard_text_bytes=shard_text_bytes,
    )
    writer = map_batches(sorted_docs, build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(join(folder, "shards"), compression="zstd")

    shards = spark.read.schema(SHARD_SCHEMA).parquet(join(folder, "shards"))
    range_sizes = shards.groupBy("range_no").agg(F.sum("n_tokens").alias("size"))
    range_start = F.sum("size").over(Window.orderBy("range_no")) - col("size")
    range_sizes.select("range_no", range_start.alias("range_start")).write.parquet(
        join(folder, "ranges")
    )
    return TokenStore(spark, folder)


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    shard_text_bytes: int,
) -> Iterator[Columns]:
    encoder, shard_offset = WordEncoder(definition), 0
    for batch in batches:
        shards = list(chunks(batch, max_bytes=shard_text_bytes))
        for rows, (ids, offsets) in zip(
            shards, encoder.encode([s["text"] for s in shards])
        ):
            tokens = np.insert(ids, offsets[1:], end_id)
            matrix = WaveletMatrix.of(tokens)
            yield [
                rows["range_no"][:1],
                [shard_offset],
                [len(tokens)],
                to_single_row_list(rows["doc_id"]),
                to_single_row_list(np.diff(offsets) + 1),
                to_single_row_list(matrix.alphabet),
                [[plane.packed for plane in matrix.planes]],
            ]
            shard_offset += len(tokens)


def _map_shards(
    batches: Iterator[pa.RecordBatch], work: Callable[[Shard, int], Iterable[Columns]]
) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            planes = [
                BitPlane(packed, row["n_tokens"].as_py())
                for packed in row["planes"].as_py()
            ]
            shard = Shard(
                WaveletMatrix(row["alphabet"].values.to_numpy(), planes),
                row["doc_ids"].values,
                lengths_to_offsets(row["lengths"].values.to_numpy()),
            )
            yield from work(shard, row["range_start"].as_py() + row["offset"].as_py())
