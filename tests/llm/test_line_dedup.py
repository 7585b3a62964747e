"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm.arrays import to_code_points
from hazemill.llm.edit_distance import within_edit_distance
from hazemill.llm.line_dedup import (
    LineDedupSettings,
    deduplicate_lines,
    drop_duplicate_lines,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    sort_distinct_docs,
    make_edge_case_rows,
    make_random_text,
    collect_retained_docs,
)


def levenshtein(a: str, b: str, limit: int) -> int:
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        if min(row) > limit:
            break
    return min(row[-1], limit + 1)


def add_typos(text: str, n_edits: int, rng: Random) -> str:
    """Apply up to `n_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=2)])
        replacement = rng.choice(["", "a", "b", "é", "😀"])
        text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 7, 15])
def test_banded_edit_distance_matches_full_matrix(limit):
    rng, texts = Random(limit), []
    for _ in range(300):
        text = "".join(rng.choices("ab", k=rng.choice([0, 1, 5, 31, 32, 33, 70])))
        texts += [text, add_typos(text, rng.randint(0, 2 * limit + 2), rng)]
    left = np.arange(0, len(texts), 2)
    expected = [levenshtein(texts[i], texts[i + 1], limit) <= limit for i in left]
    assert (
        within_edit_distance(
            *to_code_points(pa.array(texts)), left, left + 1, limit
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "settings", [LineDedupSettings(), LineDedupSettings(3, min_chars=4, bucket_lines=6)]
)
def test_removes_exactly_the_lines_matching_an_earlier_line(spark, settings):
    rng = Random(1)
    base_lines = [make_random_text(seed, 1 + seed % 8) for seed in range(16)]
    lines = [
        add_typos(rng.choice(base_lines), rng.randint(0, 4), rng) for _ in range(150)
    ]
    lines += [
        f"posted by a made-up reader, number {rng.randrange(10**4)}" for _ in range(30)
    ]
    rng.shuffle(lines)
    docs = documents(
        spark, [(n, "\n".join(lines[n::20])) for n in range(20)] + make_edge_case_rows()
    )

    def is_duplicate(a: str, b: str) -> bool:
        long_enough = min(len(a), len(b)) >= settings.min_chars
        return (
            a == b
            or long_enough
            and levenshtein(a, b, settings.max_edits) <= settings.max_edits
        )

    seen_lines, expected_by_doc = [], {}
    for doc_id, text in sort_distinct_docs(docs):
        doc_lines, retained = text.split("\n"), []
        for line in doc_lines:
            is_blank = not line.strip(" \t\r\x0b\x0c")
            retained += (
                [line]
                if is_blank
                or not any(is_duplicate(line, other) for other in seen_lines)
                else []
            )
            seen_lines += [] if is_blank else [line]
        expected_by_doc[doc_id, text] = (
            doc_id,
            len(doc_lines),
            len(doc_lines) - len(retained),
            "\n".join(retained),
        )
    expected = Counter(
        expected_by_doc[row.doc_id, row.text or ""] for row in docs.collect()
    )
    assert to_multiset(deduplicate_lines(docs, settings)) == expected


def test_drops_only_documents_emptied_by_deduplication(spark):
    footer = "this footer is long enough to match loosely"
    rows = [
        (1, f"one\n{footer}"),
        (2, f"two\n\n{footer}s"),
        (3, "one\n"),
        (4, None),
        (5, " "),
    ]
    retained = collect_retained_docs(drop_duplicate_lines(documents(spark, rows)))
    assert retained == Counter(
        [(1, f"one\n{footer}"), (2, "two\n"), (4, None), (5, " ")]
    )


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
