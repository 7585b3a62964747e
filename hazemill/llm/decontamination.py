"""Detect benchmark contamination with a positional inverted index built on the DataFrame API.

The corpus is stored as postings: one row per word, with its document and position. Each benchmark
item is searched as sliding windows of consecutive words. The postings of a window's rarest word,
minus that word's offset, give the candidate start positions. Candidates are first intersected with
the posting list of the second rarest word, which prunes most of them, and only then with the
posting lists of the common words.

A word is a run of digits, letters a-z in either case, and non-ASCII characters. A null text has no
words. An item shorter than a window forms a single window, and an item without words matches
nothing. Items that share an id count as one; an item with a null id contributes matched words but
is not listed. See `documents` for other edge cases.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from hazemill.errors import SettingsError, require_columns
from hazemill.llm.bloom import split_by_bloom_filter
from hazemill.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    text_or_empty,
    exclude_documents,
)
from hazemill.llm.tables import broadcast_if_small, working_tables
from hazemill.sources.scratch import materialize

WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
WINDOW_WORDS = 10
SLOP = 2

# Posting lists are joined on position buckets of this size to avoid skew from long documents.
CELL_WORDS = 32

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE kind = 'item' AND len(words) > 0
), phrases AS (
    SELECT kind, id, row_no, size, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM worded, sizes
    WHERE kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS position
    FROM phrases d JOIN phrases i ON d.phrase = i.phrase
    WHERE d.kind = 'document' AND i.kind = 'item'
), summed AS (
    SELECT row_no, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       summed.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN summed USING (row_no)
WHERE kind = 'document'
"""


def build_postings(docs_df: DataFrame) -> DataFrame:
    """Build the inverted index, with columns `doc`, `version`, `position` and `term`.

    Once materialized, the index can be reused for any benchmark.
    """
    return with_document_key(docs_df).select(
        *DOCUMENT_KEY, posexplode(_words(col("text"))).alias("position", "term")
    )


def find_matches(
    postings_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Find occurrences of benchmark windows in the materialized postings.

    Returns the `DOCUMENT_KEY` columns, `item_id`, `start`, `size` and `exact`.

    In a proximity match, every word is within `slop` positions of its expected position relative
    to the window's rarest word, which allows for inserted or swapped words. In an `exact` match,
    every word is at its expected position.
    """
    if window_words < 1 or slop < 0:
        raise SettingsError(
            "A window needs at least one word, and slop cannot be negative"
        )
    with working_tables(postings_df.sparkSession) as scratch:
        windows_df = scratch.store(_build_benchmark_windows(benchmark_df, window_words))
        terms_df = scratch.store(
            windows_df.select("phrase", "words")
            .distinct()
            .select("phrase", size("words").alias("size"), posexplode("words"))
            .toDF("phrase", "size", "offset", "term")
        )
        term_counts_df = scratch.store(
            _filter_postings(postings_df, terms_df).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked_df = scratch.store(
            terms_df.join(term_counts_df, "term", "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .drop("count")
        )
        candidates_df = postings_df.join(
            broadcast_if_small(ranked_df.filter("rarity = 1")), "term"
        ).select(
            *DOCUMENT_KEY, "phrase", (col("position") - col("offset")).alias("start")
        )
        second_rarest_df = ranked_df.filter(col("rarity") == least("size", lit(2)))
        candidates_df = scratch.store(
            _intersect_postings(
                candidates_df,
                second_rarest_df,
                _filter_postings(postings_df, second_rarest_df),
                slop,
            )
        )
        pruned_postings_df, _ = split_by_bloom_filter(
            postings_df, candidates_df, DOCUMENT_KEY
        )
        matches_df = scratch.store(
            _intersect_postings(
                candidates_df,
                ranked_df,
                _filter_postings(pruned_postings_df, ranked_df),
                slop,
            )
        )
        items_df = windows_df.select("phrase", "item_id").distinct()
        return materialize(
            matches_df.join(items_df, "phrase").select(
                *DOCUMENT_KEY, "item_id", "start", "size", "exact"
            )
        )


def compute_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items` and `near_items` for every input row.

    `n_hit` counts the words covered by exact matches, and `items` lists those matches' item ids as
    sorted strings. `near_items` lists the items that have only proximity matches.
    """
    item_id = col("item_id").cast("string")
    matched_positions = sequence("start", col("start") + col("size") - 1)
    doc_matches_df = (
        _find_document_matches(docs_df, benchmark_df, window_words, slop)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            flatten(collect_set(when(col("exact"), matched_positions))).alias("hits"),
            sort_array(collect_set(when(col("exact"), item_id))).alias("items"),
            sort_array(collect_set(item_id)).alias("all_items"),
        )
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    empty_array = array().cast("array<string>")
    return (
        with_document_key(docs_df)
        .select("doc_id", *DOCUMENT_KEY, n_words)
        .join(doc_matches_df, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull(array_size(array_distinct("hits"))).cast("long").alias("n_hit"),
            coalesce("items", empty_array).alias("items"),
            coalesce(array_except("all_items", "items"), empty_array).alias(
                "near_items"
            ),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all input columns."""
    matches_df = _find_document_matches(docs_df, benchmark_df, window_words, slop)
    return exclude_documents(
        docs_df, materialize(matches_df.select(*DOCUMENT_KEY).distinct())
    )


def _find_document_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, slop: int
) -> DataFrame:
    with working_tables(docs_df.sparkSession) as scratch:
        return find_matches(
            scratch.store(build_postings(docs_df)), benchmark_df, window_words, slop
        )


def _words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Explode each item into sliding windows of `words`, keyed by their MD5 digest `phrase`."""
    require_columns(benchmark_df, ["item_id", "text"], "the benchmark")
    items_df = benchmark_df.select("item_id", _words(text_or_empty()).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items_df.filter(size("words") > 0)
        .select("item_id", explode(windows).alias("words"))
        .withColumn("phrase", unhex(md5(array_join("words", " "))))
    )


def _filter_postings(postings_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    return postings_df.join(
        broadcast_if_small(terms_df.select("term").distinct()), "term"
    )


def _intersect_postings(
    candidates_df: DataFrame, terms_df: DataFrame, postings_df: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates where each phrase term in `terms_df` occurs within `slop` of its offset."""
    required_terms_df = terms_df.withColumn(
        "needed", count("*").over(Window.partitionBy("phrase"))
    )
    expected_position = col("start") + col("offset")
    buckets = sequence(
        *(floor((expected_position + shift) / CELL_WORDS) for shift in (-slop, slop))
    )
    probes_df = (
        candidates_df.select(*DOCUMENT_KEY, "phrase", "start")
        .distinct()
        .join(broadcast_if_small(required_terms_df), "phrase")
        .withColumn("cell", explode(buckets))
    )
    bucketed_postings_df = postings_df.withColumn(
        "cell", floor(col("position") / CELL_WORDS)
    )
    distance = F.abs(col("position") - expected_position)
    group_cols = [*DOCUMENT_KEY, "phrase", "start", "size", "needed"]
    return (
        probes_df.join(bucketed_postings_df, [*DOCUMENT_KEY, "cell", "term"])
        .filter(distance <= slop)
        .groupBy(*group_cols, "offset")
        .agg(F.min(distance).alias("distance"))
        .groupBy(*group_cols)
        .agg(count("*").alias("found"), (F.max("distance") == 0).alias("exact"))
        .filter("found = needed")
        .drop("found", "needed")
    )
