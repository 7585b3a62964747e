"""The document schema and conventions shared by all operators.

A document table has an integer `doc_id` and a string `text`. Unless an operator states otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Documents are ordered by `doc_id`, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
- Rows with the same id and text are one document, and each row receives that document's result.
- Other columns are ignored regardless of their names; filters pass them through unchanged.
- Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hazemill.errors import require_columns
from hazemill.llm.bloom import split_by_bloom_filter

# Composite key that identifies and orders documents. Both columns are non-null.
DOCUMENT_KEY = ["doc", "version"]
NULL_ID_RANK = (1 << 63) - 1


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def with_document_key(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, the `DOCUMENT_KEY` columns, non-null `text` and `extra_cols`."""
    require_columns(docs_df, ["doc_id", "text"], "the documents")
    doc_id = col("doc_id").cast("long")
    return docs_df.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(NULL_ID_RANK)).alias("doc"),
        xxhash64(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def pack_original_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs_df` with the materialized `excluded_df` on the document key.

    A Bloom filter lets most rows skip the shuffle.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        with_document_key(docs_df, pack_original_row()), excluded_df, DOCUMENT_KEY
    )
    false_positives_df = candidates_df.join(
        excluded_df.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )
    return unmatched_df.select("row.*").union(false_positives_df.select("row.*"))


def explode_with_kept_flag(docs_df: DataFrame, is_representative: Column) -> DataFrame:
    """Repeat each row `copies` times, setting `kept` on one copy of each group's representative."""
    exploded_df = docs_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.withColumn("kept", is_representative & (col("copy") == 1))


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the decimal `doc_id`'s CRC-32 mod `folds` is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def text_hash_fraction(salt: str) -> Column:
    """Hash `text` with `salt` to a value in [0, 1), deterministic across runs and partitionings."""
    return shiftrightunsigned(xxhash64(lit(salt), "text"), 11) / float(1 << 53)
