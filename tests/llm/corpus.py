"""Helpers for building and checking small test corpora. All text is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazemill.llm.documents import DOCUMENT_KEY, with_document_key
from tests.support import make_df, to_records

Row = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "or", "ni", "bel", "da", "ux")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "version",
    "row",
    "kept",
    "count",
    "line",
    "word",
    "ids",
    "present",
    "a.b",
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text that differs between seeds."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty text, duplicates, extreme IDs, Unicode and long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c\n"),
        (None, make_random_text(9004, 40)),
        (None, make_random_text(9005, 40)),
        (None, None),
        (9006, make_random_text(9005, 40)),
        (9007, make_random_text(9007, 40)),
        (9007, make_random_text(9007, 40)),
        (9008, make_random_text(9008, 40)),
        (9008, make_random_text(9009, 40)),
        (-5, "x"),
        (1 << 62, "İSTANBUL Straße ΣΟΦΟΣ 漢字かな 😀 a b   c\x00d"),
        (9010, make_random_text(9010, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a three-partition DataFrame of documents, with extra columns to test name collisions."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3, "text")
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_distinct_docs(docs_df: DataFrame) -> list[Row]:
    """Return distinct documents sorted by document key, with null text as an empty string."""
    rows = sorted(
        to_records(with_document_key(docs_df)),
        key=lambda row: [row[name] for name in DOCUMENT_KEY],
    )
    return list(dict.fromkeys((row["doc_id"], row["text"]) for row in rows))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in to_records(df)
    )


def collect_retained_docs(df: DataFrame) -> Counter:
    """Count the retained (doc_id, text) pairs and assert that all other columns are preserved."""
    row_counts = to_multiset(df)
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert all(row[2:] == CONFLICTING_COLUMN_NAMES for row in row_counts)
    return Counter({row[:2]: count for row, count in row_counts.items()})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
