"""Tests for benchmark decontamination, using a naive n-gram join as the reference."""

from collections import Counter

import duckdb
import pytest

from hazemill.llm import tables
from hazemill.llm.decontamination import (
    CONTAMINATION_SQL,
    compute_contamination,
    drop_contaminated,
)
from hazemill.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_retained_docs,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{n}" for n in range(10))
PASSAGE = make_random_text(1, 45)


@pytest.mark.parametrize("limit", [tables.MAX_BROADCAST_BYTES, 0])
def test_overlap_matches_reference_sql_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", limit)
    items = [(2, PASSAGE), (10, PASSAGE), (3, "Short, ITEM"), (3, "solo"), (4, "É x")]
    items += [(5, "na " * 12), (6, None), (7, "?!")]
    items += [(8, QUESTION), (8, QUESTION), (None, "nameless item")]
    words = PASSAGE.split()
    texts = [
        f"{make_random_text(2, 27)} {PASSAGE} {make_random_text(3, 5)} {PASSAGE}",
        "--".join(words[3:13]),
        " ".join(words[3:12]),
        "a SHORT_item, and Solo",
        "é X",
        "É X",
        "na " * 70,
        "na " * 9,
        f"a nameless item {QUESTION.upper()}",
    ]
    input_tables = {
        "documents": documents(
            spark,
            [
                *enumerate(texts),
                *make_edge_case_rows()[:-1],
                (50, make_random_text(5, 2000)),
            ],
        ),
        "benchmark": make_df(spark, ITEMS_SCHEMA, items),
    }
    with duckdb.connect() as conn:
        for table_name, df in input_tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
            conn.register(table_name, df.toArrow())
        expected = Counter(conn.sql(CONTAMINATION_SQL).fetchall())
    assert sum(row[-1] for row in expected) == 6
    assert (
        to_multiset(benchmark_overlap(spark, str(tmp_path)).drop("n_near_items"))
        == expected
    )


def test_proximity_matches_allow_a_few_inserted_or_swapped_words(spark):
    texts = [
        f"{make_random_text(1, 30_000)} {QUESTION}",
        QUESTION.replace("q5", "two more q5"),
        QUESTION.replace("q5 q6", "q6 q5"),
        QUESTION.replace("q5", "all of three q5"),
        QUESTION.replace("q5", "other"),
    ]
    result_df = compute_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]),
    )
    assert set(to_multiset(result_df.drop("n_words"))) == {
        (0, 10, ("1",), ()),
        (1, 0, (), ("1",)),
        (2, 0, (), ("1",)),
        (3, 0, (), ()),
        (4, 0, (), ()),
    }


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None), (3, "twice"), (3, "twice")]
    docs_df = documents(
        spark, [(1, QUESTION), (1, QUESTION), (None, QUESTION), *clean_rows]
    )
    decontaminated_df = drop_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert collect_retained_docs(decontaminated_df) == Counter(clean_rows)


def test_empty_benchmark_or_corpus(spark):
    assert set(
        to_multiset(
            compute_contamination(
                documents(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
            )
        )
    ) == {(1, 2, 0, (), ())}
    assert compute_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
