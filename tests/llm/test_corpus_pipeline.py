"""End-to-end tests of the corpus pipeline, with one dirty-data case per stage."""

from collections import Counter

from pyspark.sql.functions import col, length, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hazemill.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import documents, make_random_text
from tests.support import make_df, to_records


def write_input_tables(spark, input_dir, doc_rows, benchmark_rows) -> str:
    docs_df = documents(spark, doc_rows).withColumns(
        {
            "lang": when(col("doc_id") < 100, "xx"),
            "n_chars": length("text").cast("long"),
        }
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = make_df(spark, "item_id long, text string", benchmark_rows)
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_removes_dirty_data_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = make_random_text(500, 20)
    clean_rows = [
        *((n, make_random_text(n, 120)) for n in range(40)),
        (None, make_random_text(50, 99)),
        (51, make_random_text(51, 9000)),
    ]
    dirty_rows = [
        (100, "съешь ещё этих мягких булок " * 20),
        (101, None),
        (102, ""),
        (103, f"{make_random_text(103, 50)}\n{make_random_text(1, 120)}!"),
        (104, make_random_text(2, 120)),
        (105, f"{make_random_text(3, 120)} kalo mika"),
        clean_rows[4],
        (106, f"{make_random_text(106, 50)} {benchmark_text}"),
    ]
    input_dir = write_input_tables(
        spark, tmp_path, clean_rows + dirty_rows, [(1, benchmark_text)]
    )
    result = to_records(corpus_pipeline.run(spark, input_dir))
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    decoded_docs = Counter(
        (row["doc_id"], tokenizer.decode(row["ids"])) for row in result
    )
    assert decoded_docs == Counter([*clean_rows, (103, make_random_text(103, 50))])


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
