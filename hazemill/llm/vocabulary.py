"""Word counts for a corpus, and dictionary encoding of texts using the most frequent words.

A corpus's vocabulary is unbounded, so it cannot be held in one task's memory. A bounded list of
frequent words covers most occurrences and is looked up locally; only rare words require a join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from hazemill.llm.batches import Columns, chunks, map_chunks

COUNT_CHUNK_BYTES = 16 << 20
BINS_PER_DOUBLING = 64

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class EncodedTexts:
    """Rows with dictionary-encoded words. Codes index the frequent words followed by `rare`."""

    rows: pa.RecordBatch
    codes: np.ndarray
    offsets: np.ndarray
    rare: pa.Array


def count_words(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return the `count` of each distinct `word`, pre-aggregating in tasks before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = [split(chunk["text"]).values for chunk in chunks(batch)]
        return pc.value_counts(pa.chunked_array(words)).flatten()

    partial_counts = map_chunks(
        texts.select("text"),
        count_batch,
        "word string, n long",
        "text",
        COUNT_CHUNK_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def split_by_frequency(counts: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Split materialised counts into at most `limit` top words, most frequent first, and the rest.

    The threshold comes from a histogram of log counts, which avoids sorting the full vocabulary.
    """
    count_bin = floor(log2("count") * BINS_PER_DOUBLING)
    min_bin, running_total = math.inf, 0
    for bin_index, n_words in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) <= limit:
            min_bin = bin_index
    frequent = counts.filter(count_bin >= min_bin).toArrow()
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return frequent.sort_by(sort_keys), counts.filter(count_bin < min_bin)


def encode_texts(
    batches: Iterator[pa.RecordBatch], split: Splitter, frequent: pa.Array
) -> Iterator[EncodedTexts]:
    """Dictionary-encode the words of a task's texts, yielding one result per chunk."""
    for sub_batch in (
        part for batch in batches for part in chunks(batch, "text", COUNT_CHUNK_BYTES)
    ):
        split_chunks = [(chunk, split(chunk["text"])) for chunk in chunks(sub_batch)]
        indices = pc.index_in(
            pa.chunked_array([words.values for _, words in split_chunks]), frequent
        )
        for chunk, words in split_chunks:
            chunk_indices = indices[: len(words.values)]
            indices = indices[len(words.values) :]
            codes = chunk_indices.fill_null(-1).to_numpy().copy()
            rare = words.values.filter(codes < 0).dictionary_encode()
            codes[codes < 0] = len(frequent) + rare.indices.to_numpy()
            yield EncodedTexts(chunk, codes, words.offsets.to_numpy(), rare.dictionary)
