"""Corpus-wide line deduplication: remove exact and near duplicates of earlier lines.

Exact duplicates are removed first. The distinct lines then go through a partition-based edit
distance join (Pass-Join; Li, Deng, Wang and Feng, 2011): if a line is split into `max_edits` + 1
segments, any near duplicate contains at least one of them unchanged, at an offset bounded by the
length difference. Segments are indexed by line length and segment number, and each line probes
only those offsets. Candidates are verified within each task, stopping once a line has a match.

Lines are split on line feeds and ordered by document, then by line number. A line is removed even
if the earlier line it matches is also removed. Whitespace-only lines are always kept. See
`documents` for other edge cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from hazemill.errors import SettingsError
from hazemill.llm.arrays import to_code_points, concat_ranges, run_offsets
from hazemill.llm.batches import Columns, map_groups
from hazemill.llm.bloom import bloom_filter_join
from hazemill.llm.documents import DOCUMENT_KEY, with_document_key, pack_original_row
from hazemill.llm.edit_distance import MAX_EDITS, within_edit_distance
from hazemill.llm.tables import working_tables
from hazemill.sources.scratch import WorkingTables, materialize

NON_WHITESPACE_PATTERN = r"\S"
REFINEMENT_ROUNDS = 2
PAIRS_PER_BATCH = 1 << 17
VERIFY_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LineDedupSettings:
    """Matching and bucketing settings for line deduplication.

    Lines of at least `min_chars` characters match within an edit distance of `max_edits`; shorter
    lines must match exactly. Buckets larger than `bucket_lines` are split, which does not affect
    the result.
    """

    max_edits: int = 2
    min_chars: int = 24
    bucket_lines: int = 2048


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for every row.

    An empty text counts as one empty line.
    """
    return _with_remaining_lines(docs, settings).select(
        "doc_id",
        col("n_lines").cast("long"),
        (col("n_lines") - size("remaining")).cast("long").alias("n_removed"),
        array_join("remaining", "\n").alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from `text`, dropping rows that lose all their non-blank lines."""
    rows = _with_remaining_lines(docs, settings)
    is_unchanged = col("n_lines") == size("remaining")
    text = when(is_unchanged, col("row.text")).otherwise(array_join("remaining", "\n"))
    return (
        rows.filter(col("has_original") | ~col("text").rlike(NON_WHITESPACE_PATTERN))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_remaining_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    rows = with_document_key(docs, pack_original_row()).join(
        _find_first_occurrences(docs, settings), DOCUMENT_KEY, "left"
    )
    lines = col("lines")
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(NON_WHITESPACE_PATTERN), i))
    )
    retained_indices = sort_array(concat(coalesce("originals", array()), blank_indices))
    return rows.withColumn("lines", split("text", "\n")).withColumns(
        {
            "n_lines": size(lines),
            "has_original": col("originals").isNotNull(),
            "remaining": transform(retained_indices, lambda i: lines[i]),
        }
    )


def _find_first_occurrences(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return, per document, the indices of non-blank lines that match no earlier line."""
    with working_tables(docs.sparkSession) as work:
        distinct_lines = work.store(
            with_document_key(docs)
            .select(
                *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
            )
            .filter(col("line").rlike(NON_WHITESPACE_PATTERN))
            .groupBy("line")
            .agg(F.min(struct(*DOCUMENT_KEY, "line_no")).alias("place"))
            .withColumn("line_id", monotonically_increasing_id())
        )
        duplicate_ids = map_groups(
            _split_into_tiles(
                _build_buckets(distinct_lines, settings, work), settings.bucket_lines
            ),
            "tile",
            partial(_find_duplicate_lines, max_edits=settings.max_edits),
            "line_id long",
            order=["place"],
            column="line",
            max_bytes=VERIFY_CHUNK_BYTES,
        )
        first_occurrences = distinct_lines.join(
            duplicate_ids, "line_id", "left_anti"
        ).select("place.*")
        return materialize(
            first_occurrences.groupBy(*DOCUMENT_KEY).agg(
                collect_list("line_no").alias("originals")
            )
        )


def _build_buckets(
    lines: DataFrame, settings: LineDedupSettings, work: WorkingTables
) -> DataFrame:
    """Bucket lines by shared segment `key`, with the bucket size in `members`.

    Oversized buckets, such as those from templated text, are refined. Edits must lie outside the
    shared segment, so that segment is removed and the remainder is segmented again.
    """
    if not 0 <= settings.max_edits <= MAX_EDITS:
        raise SettingsError(f"max_edits must be from 0 to {MAX_EDITS}")
    entries = lines.filter(length("line") >= settings.min_chars).withColumns(
        {"entry": col("line_id"), "parent": lit(0), "rest": col("line")}
    )
    is_oversized = col("members") > settings.bucket_lines
    final_buckets = []
    while True:
        signatures = _segment_signatures(entries, settings.max_edits)
        bucket_sizes = signatures.groupBy("key").agg(
            count("*").alias("members"), F.max("indexed").alias("has_segment")
        )
        shared_keys = work.store(
            bucket_sizes.filter("members > 1 AND has_segment").drop("has_segment")
        )
        members = work.store(bloom_filter_join(signatures, shared_keys, ["key"]))
        if (
            len(final_buckets) == REFINEMENT_ROUNDS
            or shared_keys.filter(is_oversized).isEmpty()
        ):
            return reduce(
                DataFrame.unionByName,
                final_buckets,
                bloom_filter_join(entries, members, ["entry"]),
            )
        final_buckets.append(
            bloom_filter_join(entries, members.filter(~is_oversized), ["entry"])
        )
        entries = work.store(
            bloom_filter_join(entries, members.filter(is_oversized), ["entry"]).select(
                *lines.columns,
                monotonically_increasing_id().alias("entry"),
                col("key").alias("parent"),
                overlay("rest", lit(""), col("start") + 1, "size").alias("rest"),
            )
        )


def _segment_signatures(entries: DataFrame, max_edits: int) -> DataFrame:
    """Generate each entry's index keys (`indexed`) and probe keys for equal or shorter lengths.

    Some segment i has at most i edits before it and max_edits - i after it, which bounds its shift.
    """
    probe_specs = [
        struct(lit(length_diff), lit(segment), lit(shift))
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    target_length = col("n_chars") - col("shorter")
    begin, end = (
        ((col("segment") + k) * target_length / (max_edits + 1)).cast("int")
        for k in (0, 1)
    )
    substring = substr("rest", col("start") + 1, "size")
    return (
        entries.withColumn("n_chars", length("rest").cast("long"))
        .select("*", inline(array(*probe_specs)).alias("shorter", "segment", "shift"))
        .withColumns({"start": begin + col("shift"), "size": end - begin})
        .filter((target_length >= 0) & expr("start >= 0 AND start + size <= n_chars"))
        .select(
            xxhash64("parent", target_length, "segment", substring).alias("key"),
            "entry",
            "start",
            "size",
            expr("shorter = 0 AND shift = 0").alias("indexed"),
        )
    )


def _split_into_tiles(buckets: DataFrame, max_bucket_size: int) -> DataFrame:
    """Hash-partition any remaining oversized buckets into blocks, with one `tile` per block pair."""
    n_blocks = ceil(col("members") / max_bucket_size)
    block_id = pmod(xxhash64("line_id"), n_blocks)
    tile_id = xxhash64("key", least(block_id, "other"), greatest(block_id, "other"))
    return (
        buckets.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((col("other") != block_id) | (n_blocks == 1))
        .select(tile_id.alias("tile"), "place", "line_id", "line", "indexed")
    )


def _find_duplicate_lines(tiles: pa.RecordBatch, max_edits: int) -> Iterator[Columns]:
    """Yield the IDs of lines within `max_edits` of an earlier line in the same tile."""
    code_points, offsets = to_code_points(tiles["line"])
    line_ids = tiles["line_id"].to_numpy()
    is_indexed = tiles["indexed"].to_numpy(zero_copy_only=False)
    # Prefilter on character count parity: each edit flips at most two parity bits.
    parities = np.bitwise_xor.reduceat(np.uint32(1) << (code_points & 31), offsets[:-1])
    n_earlier = concat_ranges(0, np.diff(run_offsets(tiles["tile"].to_numpy())))
    is_duplicate = np.zeros(len(line_ids), bool)
    pending = np.arange(len(line_ids))
    n_checked = 0
    while len(
        pending := pending[~is_duplicate[pending] & (n_earlier[pending] > n_checked)]
    ):
        step = max(1, min(16 * n_checked, PAIRS_PER_BATCH // len(pending)))
        pair_counts = np.minimum(n_earlier[pending] - n_checked, step)
        later = np.repeat(pending, pair_counts)
        earlier = concat_ranges(pending - n_earlier[pending] + n_checked, pair_counts)
        is_candidate = (is_indexed[later] | is_indexed[earlier]) & (
            line_ids[later] != line_ids[earlier]
        )
        is_candidate &= (
            np.bitwise_count(parities[later] ^ parities[earlier]) <= 2 * max_edits
        )
        later = later[is_candidate]
        earlier = earlier[is_candidate]
        is_duplicate[
            later[within_edit_distance(code_points, offsets, later, earlier, max_edits)]
        ] = True
        n_checked += step
    yield [line_ids[is_duplicate]]
