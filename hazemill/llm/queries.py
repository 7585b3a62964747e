"""Named queries that run the corpus operators on a directory of `documents` and `benchmark` tables.

Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from hazemill.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    near_dedup,
    piece_codec,
    substring_dedup,
    token_store,
)
from hazemill.llm.documents import in_fold
from hazemill.llm.piece_model import load_piece_model
from hazemill.sources.scratch import create_scratch_folder
from hazemill.sources.tables import resolve_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(
        resolve_table_path(spark, data_dir, name, formats=("parquet",))
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return exact_dedup.find_duplicate_groups(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return line_dedup.deduplicate_lines(read_corpus_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, folds=4)
    identifier = language_id.fit_identifier(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, identifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of the documents from training."""
    return lm_scoring.score_documents(
        read_corpus_table(spark, data_dir), in_fold(2, folds=7)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum.

    Files are written to `store_dir`, which must be a new directory. The default is a scratch
    directory that is deleted when the Spark application ends.
    """
    store = token_store.write_token_store(
        read_corpus_table(spark, data_dir),
        store_dir or create_scratch_folder(spark, "tokens").path,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return piece_codec.encode(read_corpus_table(spark, data_dir), model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicate_clusters(read_corpus_table(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, with a hash of the remaining bytes."""
    return substring_dedup.deduplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
