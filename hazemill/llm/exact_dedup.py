"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the digests that occur more than once. The second probes
it: rows that miss are unique and skip the shuffle, and the rest are grouped by their full digest.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null equals
empty. The row with the smallest id is kept, with null ids ordered last; among identical rows,
exactly one is kept. See `documents` for other edge cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
)

from hazemill.llm.bloom import MAX_WORDS, build_duplicate_key_filter
from hazemill.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    pack_original_row,
    text_or_empty,
    explode_with_kept_flag,
)
from hazemill.sources.scratch import materialize

# Matches any whitespace run except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def find_duplicate_groups(
    docs_df: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row."""
    digests_df = materialize(
        with_document_key(docs_df, _text_digest()).select("doc_id", "text_sha256")
    )
    candidates_df, unique_df = _split_duplicate_candidates(digests_df, max_filter_words)
    groups_df = materialize(
        candidates_df.groupBy("text_sha256").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    members_df = candidates_df.groupBy("text_sha256", "doc_id").agg(
        count("*").alias("copies")
    )
    grouped_df = explode_with_kept_flag(
        members_df.join(groups_df, "text_sha256"), expr("doc_id <=> keep_id")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return singletons_df.select(output_cols).union(grouped_df.select(output_cols))


def drop_exact_duplicates(
    docs_df: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate rows by normalized text, preserving all input columns."""
    candidates_df, unique_df = _split_duplicate_candidates(
        with_document_key(docs_df, _text_digest(), pack_original_row()),
        max_filter_words,
    )
    first_row = min_by("row", struct(*DOCUMENT_KEY)).alias("row")
    return unique_df.select("row.*").union(
        candidates_df.groupBy("text_sha256").agg(first_row).select("row.*")
    )


def _text_digest() -> Column:
    return sha2(
        regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " "), 256
    ).alias("text_sha256")


def _split_duplicate_candidates(
    df: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate duplicates and rows whose digest is definitely unique."""
    duplicate_filter = build_duplicate_key_filter(df, ["text_sha256"], max_filter_words)
    flagged_df = duplicate_filter.flag(df, ["text_sha256"], "suspect")
    return flagged_df.filter("suspect"), flagged_df.filter("NOT suspect")
