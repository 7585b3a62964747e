"""Exact substring deduplication: remove long substrings that also start earlier in the corpus.

A global suffix sort would need one shuffle per merge pass, so suffixes are first partitioned by
content into independent buckets. A window's anchor (its minimizer) is the minimum hash of its
fixed-length substrings, so identical windows have the same anchor. Consecutive windows with the
same anchor form a fragment. A fragment with a unique anchor has no duplicates. Identical fragments,
identified by 128 bits of hashes, are deduplicated to their first occurrence, so heavily duplicated
text cannot overload a task.

Distinct fragments that share an anchor are distributed across the shards of one bucket, and a
Burrows-Wheeler transform is computed per shard. A bucket's transforms are merged by interleave
refinement; in each interval of suffixes whose common prefix covers a full window, all but the
earliest are duplicates. Fragments whose anchor is too frequent for one bucket are split again with
longer anchors.

Texts are compared as UTF-8 bytes. Matches may overlap but never cross document boundaries, and are
computed on the original input, not the deduplicated output. See `documents` for ordering and the
remaining edge cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    substr,
    xxhash64,
)

from hazemill.llm.arrays import (
    MIX_MULTIPLIERS,
    RollingHash,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    to_byte_buffer,
)
from hazemill.llm.batches import (
    Columns,
    to_single_row_list,
    iter_groups,
    map_batches,
    map_chunks,
    map_groups,
)
from hazemill.llm.bloom import bloom_filter_join, split_by_bloom_filter
from hazemill.llm.bwt import Shards, burrows_wheeler_transform
from hazemill.llm.documents import DOCUMENT_KEY, with_document_key
from hazemill.llm.tables import working_tables
from hazemill.sources.scratch import WorkingTables, materialize

ANCHOR_FRACTIONS = (0.4, 0.8, 1.0)
STRIP_BITS = 16
PASSAGE_KEY = [*DOCUMENT_KEY, "origin"]
SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "size"]
SPAN_SCHEMA = "doc long, version long, start int, size int"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Duplicates of at least `window_bytes` are removed. The other settings do not affect the result."""

    window_bytes: int = 100
    bucket_bytes: int = 1 << 15
    shards_per_bucket: int = 2
    fragments_per_anchor: int = 8192


def deduplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `kept` bytes and the maximal `removed` spans for each row.

    A span has a `start` and an exclusive `end`. It may split a multi-byte character, so `kept` is binary.
    """
    texts = with_document_key(docs).withColumn("text", col("text").cast("binary"))
    with working_tables(docs.sparkSession) as work:
        passages, span_dfs = (
            texts.select(*DOCUMENT_KEY, lit(0).alias("origin"), "text"),
            [],
        )
        for fraction in ANCHOR_FRACTIONS:
            anchor_bytes = ceil(fraction * settings.window_bytes)
            duplicate_spans, candidates = _deduplicate_fragments(
                passages, anchor_bytes, settings.window_bytes, work
            )
            is_skewed = (col("n_rivals") > settings.fragments_per_anchor) & lit(
                fraction < 1
            )
            span_dfs += [
                duplicate_spans,
                _find_repeated_windows(candidates.filter(~is_skewed), settings),
            ]
            passages = candidates.filter(is_skewed).selectExpr(
                *DOCUMENT_KEY, "start AS origin", "text"
            )
            if passages.isEmpty():
                break
        spans_by_doc = materialize(
            reduce(DataFrame.unionByName, span_dfs)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                collect_set(expr("shiftleft(bigint(start), 32) + size")).alias("spans")
            )
        )
    return map_chunks(
        texts.join(spans_by_doc, DOCUMENT_KEY, "left").select(
            "doc_id", "text", "spans"
        ),
        _remove_spans,
        "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>",
    )


def _deduplicate_fragments(
    passages: DataFrame, anchor_bytes: int, window_bytes: int, work: WorkingTables
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate fragments, and the distinct fragments that share an anchor."""
    split_passages = partial(
        _split_passages, anchor_bytes=anchor_bytes, window_bytes=window_bytes
    )
    fragments = work.store(
        map_batches(
            passages,
            split_passages,
            f"{SPAN_SCHEMA}, origin int, anchor long, digest long",
        )
    )
    shared_anchors = work.store(
        fragments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    matched_fragments = work.store(
        bloom_filter_join(fragments, shared_anchors, ["anchor"], "left_semi")
    )
    work.release(fragments, shared_anchors)

    location = struct(*SPAN_COLUMNS, "origin")
    first_occurrences = work.store(
        matched_fragments.groupBy("anchor", "digest").agg(
            F.min(location).alias("first")
        )
    )
    duplicates = matched_fragments.join(first_occurrences, ["anchor", "digest"]).filter(
        location != col("first")
    )
    duplicate_spans = work.store(duplicates.select(*SPAN_COLUMNS))
    candidate_anchors = (
        first_occurrences.groupBy("anchor")
        .agg(count("*").alias("n_rivals"))
        .filter("n_rivals > 1")
    )
    candidate_spans = work.store(
        first_occurrences.join(work.store(candidate_anchors), "anchor")
        .select("anchor", "n_rivals", "first.*")
        .groupBy(*PASSAGE_KEY)
        .agg(collect_list(struct("start", "size", "anchor", "n_rivals")).alias("parts"))
    )
    work.release(matched_fragments, first_occurrences)

    fragment_text = substr("text", col("start") - col("origin") + 1, "size").alias(
        "text"
    )
    candidates = (
        split_by_bloom_filter(passages, candidate_spans, PASSAGE_KEY)[0]
        .dropDuplicates(PASSAGE_KEY)
        .join(candidate_spans, PASSAGE_KEY)
        .select(*PASSAGE_KEY, "text", inline("parts"))
        .select(*SPAN_COLUMNS, "anchor", "n_rivals", fragment_text)
    )
    return duplicate_spans, work.store(candidates)


def _find_repeated_windows(
    fragments: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the spans covered by windows that also start earlier in the materialized `fragments`."""
    total_bytes = fragments.agg(F.sum("size")).first()[0]
    if total_bytes is None:
        return fragments.select(*SPAN_COLUMNS).limit(0)
    bucket = pmod(xxhash64("anchor"), lit(ceil(total_bytes / settings.bucket_bytes)))
    shards_per_bucket = settings.shards_per_bucket
    shard = bucket * shards_per_bucket + pmod(
        xxhash64(*SPAN_COLUMNS), lit(shards_per_bucket)
    )
    transforms = map_groups(
        fragments.select(
            bucket.alias("bucket"), shard.alias("shard"), *SPAN_COLUMNS, "text"
        ),
        "shard",
        _transform_shards,
        f"bucket long, symbols binary, places array<struct<{SPAN_SCHEMA}>>",
    )
    merge_buckets = partial(_merge_buckets, window_bytes=settings.window_bytes)
    return map_groups(
        transforms, "bucket", merge_buckets, SPAN_SCHEMA, column="symbols"
    )


def _split_passages(
    batches: Iterator[pa.RecordBatch], anchor_bytes: int, window_bytes: int
) -> Iterator[Columns]:
    """Split passages into fragments, one bounded byte strip at a time.

    Each window belongs to exactly one fragment.
    """
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        origins = batch["origin"].to_numpy()
        strip_start = 0
        while strip_start + window_bytes <= len(data):
            # End the strip on a passage boundary if possible, so duplicates are split identically.
            max_end = strip_start + (1 << STRIP_BITS) + window_bytes - 1
            aligned_end = offsets[np.searchsorted(offsets, max_end, "right") - 1]
            strip = data[
                strip_start : aligned_end if aligned_end > strip_start else max_end
            ]
            if len(strip) >= window_bytes:
                boundaries = offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [strip_start + 1, strip_start + len(strip)]
                        )
                    )
                ]
                starts, ends, *hashes = _compute_fragments(
                    strip, boundaries - strip_start, anchor_bytes, window_bytes
                )
                row_idx = np.searchsorted(offsets, strip_start + starts, "right") - 1
                yield [
                    *batch.select(DOCUMENT_KEY).take(row_idx).columns,
                    (strip_start + starts - offsets[row_idx] + origins[row_idx]).astype(
                        np.int32
                    ),
                    (ends - starts).astype(np.int32),
                    origins[row_idx],
                    *(values.view(np.int64) for values in hashes),
                ]
            strip_start = (
                aligned_end if aligned_end > strip_start else max_end - window_bytes + 1
            )


def _compute_fragments(
    data: np.ndarray, boundaries: np.ndarray, anchor_bytes: int, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's start, end, anchor and digest, skipping windows that cross a boundary."""
    hashes = RollingHash(data).of(slice(None, -anchor_bytes), slice(anchor_bytes, None))
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    hashes_per_window = window_bytes - anchor_bytes + 1
    while step := min(n_covered, hashes_per_window - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    anchor_positions = minimizers.astype(np.int32)
    crossing_windows = (boundaries[:, None] - np.arange(1, window_bytes)).ravel()
    anchor_positions[
        crossing_windows[
            (crossing_windows >= 0) & (crossing_windows < len(anchor_positions))
        ]
    ] = -1
    runs = run_offsets(anchor_positions)
    is_valid = anchor_positions[runs[:-1]] >= 0
    starts = runs[:-1][is_valid]
    ends = runs[1:][is_valid] + window_bytes - 1
    return (
        starts,
        ends,
        hashes[anchor_positions[starts]],
        RollingHash(data, MIX_MULTIPLIERS[1]).of(starts, ends),
    )


def _transform_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
    for shard in iter_groups(batch, "shard"):
        symbols, string_order = burrows_wheeler_transform(
            *to_byte_buffer(shard["text"])
        )
        locations = shard.select(SPAN_COLUMNS).take(string_order).to_struct_array()
        yield [shard["bucket"][:1], [symbols.tobytes()], to_single_row_list(locations)]


def _merge_buckets(batch: pa.RecordBatch, window_bytes: int) -> Iterator[Columns]:
    for bucket in iter_groups(batch, "bucket"):
        shards = Shards.of(
            [np.frombuffer(x, np.uint8) for x in bucket["symbols"].to_pylist()]
        )
        interleave, lcp = shards.merge(window_bytes)

        # Positions index the bucket's fragments concatenated in corpus order, so lower means earlier.
        doc, version, start, size = (
            x.to_numpy() for x in bucket["places"].flatten().flatten()
        )
        order = np.lexsort((start, version, doc))
        offsets = lengths_to_offsets(size[order] + 1)
        fragment_offsets = offsets[np.argsort(order)]
        positions = shards.positions(fragment_offsets, fragment_offsets + size)[
            interleave
        ]

        is_interval_start = lcp < window_bytes
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(is_interval_start)
        )
        duplicate_positions = np.sort(
            positions[positions != first_positions[np.cumsum(is_interval_start) - 1]]
        )
        runs = run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
        run_starts = duplicate_positions[runs[:-1]]
        fragment_idx = order[np.searchsorted(offsets, run_starts, "right") - 1]
        span_sizes = np.diff(runs) + window_bytes - 1
        yield [
            doc[fragment_idx],
            version[fragment_idx],
            start[fragment_idx] + run_starts - fragment_offsets[fragment_idx],
            span_sizes,
        ]


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = to_byte_buffer(chunk["text"])
    row_idx = lengths_to_row_indices(
        chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    packed_spans = np.sort(
        chunk["spans"].flatten().to_numpy() + (offsets[row_idx] << 32)
    )
    starts = packed_spans >> 32
    ends = np.maximum.accumulate(starts + (packed_spans & 0xFFFFFFFF))
    is_new_span = np.ones(len(row_idx) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_new_span[:-1]]
    ends = ends[is_new_span[1:]]
    row_idx = row_idx[is_new_span[:-1]]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1))
    removed_spans = pa.record_batch(
        {"start": starts - offsets[row_idx], "end": ends - offsets[row_idx]}
    )
    return [
        chunk["doc_id"],
        np.diff(offsets),
        to_binary_array(
            kept_bytes,
            offsets
            - lengths_to_offsets(row_sums(ends - starts, span_offsets, np.int64)),
        ),
        to_list_array(removed_spans.to_struct_array(), span_offsets),
    ]
