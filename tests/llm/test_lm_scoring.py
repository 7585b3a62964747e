"""Tests for the GRU language model and document-level scoring."""

from dataclasses import replace
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hazemill.llm import gru
from hazemill.llm.arrays import lengths_to_offsets
from hazemill.llm.documents import in_fold
from hazemill.llm.gru import END, Gru
from hazemill.llm.lm_scoring import UNIGRAM_SCORES_SQL, ModelSettings, score_documents
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import assert_same_rows, to_records


@pytest.fixture
def model():
    counts = np.array([90, 9, 7, 5, 3, 2, 1, 1])
    untrained = Gru.untrained(counts, n_classes=3, embedding_size=3, hidden_size=4)
    return replace(
        untrained, flat=np.random.default_rng(1).normal(0, 0.7, len(untrained.flat))
    )


def test_backpropagation_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    window = *rng.integers(8, size=(2, 6, 3)), rng.normal(size=(4, 3))

    def loss(params: np.ndarray) -> float:
        return replace(model, flat=params).gradient(*window)[0]

    deltas = 1e-6 * np.eye(len(model.flat))
    numerical_gradient = [
        (loss(model.flat + delta) - loss(model.flat - delta)) / 2e-6 for delta in deltas
    ]
    assert model.gradient(*window)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_softmax_sums_to_one(model):
    state = np.full((4, 1), 0.3)
    inputs = np.array([[2]])
    losses = [
        model.gradient(inputs, np.array([[symbol]]), state)[0] for symbol in range(8)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_windowed_scoring_matches_single_pass_per_document(model, monkeypatch):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 7)
    monkeypatch.setattr(gru, "SCORING_LANES", 3)
    rng = np.random.default_rng(0)
    docs = [
        np.append(rng.integers(1, 8, size), END) for size in (0, 50, 3, 17, 17, 1, 120)
    ]
    expected = [
        -model.gradient(np.roll(d, 1)[:, None], d[:, None], np.zeros((4, 1)))[0]
        for d in docs
    ]
    offsets = lengths_to_offsets([len(doc) for doc in docs])
    assert model.log_likelihoods(np.concatenate(docs), offsets) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("frequent_words", [1 << 19, 8])
def test_counts_and_base_scores_match_reference_sql(spark, frequent_words):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((n, make_random_text(n, 30).title()) for n in range(40)),
        ],
    )
    scored_df = score_documents(
        docs, in_fold(2, 7), ModelSettings(frequent_words=frequent_words)
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs.withColumn("held_out", in_fold(2, 7)).toArrow())
        assert_same_rows(
            scored_df.drop("score"), conn.sql(UNIGRAM_SCORES_SQL).to_arrow_table()
        )
    assert all(-np.inf < row["score"] < 0 for row in to_records(scored_df))


def test_multi_round_training_learns_word_order_regardless_of_partitioning(spark):
    def make_cyclic_words(start: int) -> list[str]:
        return [f"w{(start + step) % 20}" for step in range(100)]

    rows = [(n, " ".join(make_cyclic_words(n))) for n in range(1, 600)]
    docs = documents(
        spark, [(0, " ".join(Random(0).sample(make_cyclic_words(1), 100))), *rows]
    )
    held_out = col("doc_id") < 2
    settings = ModelSettings(shard_tokens=12_000)
    scored_df, coalesced_scored_df = (
        score_documents(df, held_out, settings) for df in (docs, docs.coalesce(1))
    )
    shuffled, ordered = to_records(scored_df.filter("held_out").orderBy("doc_id"))
    assert shuffled["base_score"] == pytest.approx(ordered["base_score"])
    assert shuffled["score"] < ordered["base_score"] < 5 * ordered["score"]
    assert_same_rows(scored_df, coalesced_scored_df)


def test_empty_training_set(spark):
    (row,) = to_records(score_documents(documents(spark, [(1, "a b")]), lit(True)))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
