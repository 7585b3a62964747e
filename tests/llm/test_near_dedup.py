"""Tests for near-duplicate clustering against exact all-pairs similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm.bag_minhash import Bags, compute_signatures
from hazemill.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_retained_docs,
)


def shingles(text: str | None, size: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    overlap = (min(a, b, key=len) & max(b, a, key=len)).total()
    return overlap and overlap / (a.total() + b.total() - overlap)


def perturb_words(text: str, n_changes: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "pair",
    [
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b " * 5, "a " * 333 + "b " * 70 + "c"),
        (
            make_random_text(1, 300),
            make_random_text(1, 200) + " " + make_random_text(2, 100),
        ),
    ],
    ids=["one element", "heavy weights", "many elements"],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(pair):
    left, right = compute_signatures(Bags.of_texts(pa.array(pair), 1), 8192)
    exact_similarity = jaccard_similarity(*(shingles(text, 1) for text in pair))
    assert np.mean(left == right) == pytest.approx(exact_similarity, abs=0.02)
    assert (
        compute_signatures(Bags.of_texts(pa.array(pair[:1]), 1), 8192) == left
    ).all()


@pytest.mark.parametrize("block_docs", [1024, 10])
def test_clusters_match_connected_components_of_similar_pairs(spark, block_docs):
    rng, chain = Random(0), [make_random_text(1, 150)]
    for _ in range(12):
        chain.append(perturb_words(chain[-1], 2, rng))
    variants = [
        perturb_words(make_random_text(2, 150), rng.randint(0, 5), rng)
        for _ in range(90)
    ]
    repetitive_texts = [
        f"{make_random_text(3, 8)} " * n_repeats for n_repeats in (10, 11, 30)
    ]
    boundary_cases = [
        make_random_text(4, 14),
        make_random_text(4, 12),
        make_random_text(5, 14),
        make_random_text(5, 11),
        "So few",
        "so  FEW",
    ]
    rows = [
        *enumerate(chain + variants + repetitive_texts + boundary_cases),
        *make_edge_case_rows(),
    ]

    bags = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    expected = Counter()
    for n, members in enumerate(clusters):
        representative = min(
            members,
            key=lambda member: (rows[member][0] is None, rows[member][0], member),
        )
        expected[
            rows[n][0], rows[representative][0], len(members), n == representative
        ] += 1
    settings = NearDedupSettings(block_docs=block_docs)
    assert (
        to_multiset(find_near_duplicate_clusters(documents(spark, rows), settings))
        == expected
    )


def test_retains_one_complete_row_per_cluster(spark):
    text = make_random_text(1, 100)
    expected = [
        (1, text + " more"),
        (1, "other"),
        (3, "twice"),
        (None, "nameless"),
        (4, None),
    ]
    docs = documents(spark, [*expected, (2, text), (None, text), (3, "twice"), (5, "")])
    assert collect_retained_docs(drop_near_duplicates(docs)) == Counter(expected)


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()
