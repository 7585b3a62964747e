"""Tests for exact deduplication and its Bloom filters."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from hazemill.llm import bloom
from hazemill.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    collect_retained_docs,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "\na b",
    "A b",
    "a b",
    "ab",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(WHITESPACE_VARIANTS),
    *((100 + n, make_random_text(n, 5)) for n in range(300)),
    *(
        (1000 * size + n, f"one of {size}")
        for size in (2, 15, 16, 32, 200)
        for n in range(size)
    ),
]


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, 1])
def test_duplicate_groups_match_reference_sql_even_with_saturated_filter(
    spark, filter_words
):
    docs_df = documents(spark, ROWS)
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        expected = Counter(conn.sql(DUPLICATE_GROUPS_SQL).fetchall())
    assert to_multiset(find_duplicate_groups(docs_df, filter_words)) == expected


def test_keeps_one_full_row_per_group_without_python_udfs(spark):
    rows = [
        (3, "a b"),
        (2, "a\n b"),
        (None, "a b"),
        (5, None),
        (6, ""),
        (7, "c"),
        (7, "c"),
    ]
    deduplicated_df = drop_exact_duplicates(documents(spark, [*rows, (8, "d")]))
    assert collect_retained_docs(deduplicated_df) == Counter(
        [(2, "a\n b"), (5, None), (7, "c"), (8, "d")]
    )
    assert not any(
        keyword in get_physical_plan(deduplicated_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(20_000).union(spark.range(0, 20_000, 50))
    flagged_df = bloom.build_duplicate_key_filter(keys_df, ["id"]).flag(
        keys_df, ["id"], "suspect"
    )
    flag_rates_df = flagged_df.groupBy(col("id") % 50 == 0).agg(
        avg(col("suspect").cast("int"))
    )
    flag_rates = dict(flag_rates_df.collect())
    assert flag_rates[True] == 1 and flag_rates[False] < 0.01
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)


@pytest.mark.parametrize("max_words", [bloom.MAX_WORDS, 1])
def test_bloom_filter_join_keeps_all_matches_with_and_without_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    joined_df = bloom.bloom_filter_join(
        spark.range(5000), spark.range(0, 9000, 9), ["id"]
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(0, 5000, 9))


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
