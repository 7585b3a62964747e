"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the columns of `documents`. See the operators' docstrings for edge cases; in
short, the first stage drops texts with no letters and the third drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hazemill.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    piece_codec,
)
from hazemill.llm.piece_model import load_piece_model
from hazemill.llm.queries import PIECE_MODEL, read_corpus_table, tokenizer_path
from hazemill.sources.scratch import WorkingTables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages."""
    return language_id.drop_rejected(docs, language_id.fit_identifier(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents left empty."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to its text."""
    return piece_codec.encode(docs, load_piece_model(tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    with WorkingTables() as working_tables:
        previous_dfs = []
        for _, stage in filters:
            docs = working_tables.store(stage(spark, docs, sf_dir))
            working_tables.release(*previous_dfs)
            previous_dfs = [docs]
        return materialize(last_stage(spark, docs, sf_dir))
