"""Tests for language identification: the estimator, held-out accuracy and rejection."""

from itertools import product
from random import Random

import numpy as np
import pytest

from hazemill.llm.documents import in_fold
from hazemill.llm.kneser_ney import KneserNey, compute_lookup_keys
from hazemill.llm.language_id import (
    LanguageIdSettings,
    drop_rejected,
    fit_identifier,
    identify_languages,
)
from hazemill.llm.queries import read_corpus_table, predicted_languages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_retained_docs,
)
from tests.support import get_data_dir, make_df, to_records

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    return read_corpus_table(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def identifier(docs):
    return fit_identifier(
        docs.filter(~in_fold(2, 4)), LanguageIdSettings(docs_per_language=200)
    )


def test_probabilities_sum_to_one_for_every_context():
    sequence = (
        np.random.default_rng(0).choice(4, 60, p=[0.6, 0.2, 0.1, 0.1]).astype(np.uint32)
    )
    windows = np.lib.stride_tricks.sliding_window_view(sequence, 3)
    model = KneserNey.estimate(
        *np.unique(windows, axis=0, return_counts=True), alphabet_size=5
    )
    all_trigrams = np.array(list(product(range(5), repeat=3)), np.uint32)
    assert model.probabilities(compute_lookup_keys(all_trigrams)).reshape(25, 5).sum(
        1
    ) == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    bigrams = np.array([[1, 7], [1, 8], [2, 8], [3, 8]], np.uint32)
    model = KneserNey.estimate(bigrams, np.array([100, 1, 1, 1]), alphabet_size=10)
    p_single_context, p_multi_context = model.probabilities(
        compute_lookup_keys(np.array([[9, 7], [9, 8]], np.uint32))
    )
    assert (p_single_context, p_multi_context) == pytest.approx(
        (0.1 / 4 + 0.045, 2.1 / 4 + 0.045)
    )


def test_held_out_documents_are_classified_correctly_and_accepted(docs, identifier):
    held_out_df = docs.filter(in_fold(2, 4))
    rows = to_records(
        identify_languages(held_out_df, identifier).join(held_out_df, "doc_id")
    )
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) >= 0.98
    assert np.mean([row["rejected"] for row in rows]) <= 0.01
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_unknown_languages_and_noise_are_rejected(spark, docs, identifier):
    # Synthetic texts that match none of the corpus languages.
    noise = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz  ", k=600))
    unknown_texts = [
        make_random_text(1, 200),
        noise,
        "съешь ещё этих мягких булок " * 9,
        "12 + 30 = 42",
        "",
        None,
    ]
    known_doc = (99, docs.filter("n_chars > 500").first().text)
    accepted_df = drop_rejected(
        documents(spark, [*enumerate(unknown_texts), known_doc]), identifier
    )
    assert list(collect_retained_docs(accepted_df)) == [known_doc]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = to_records(
        identify_languages(
            documents(spark, [*make_edge_case_rows(), (7, "́ 7")]), identifier
        )
    )
    undetermined = [row for row in rows if row["lang_pred"] == "und"]
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert sorted(row["doc_id"] or 0 for row in undetermined) == [
        0,
        7,
        9001,
        9002,
        9003,
    ]
    assert all(row["score"] == 0 and row["rejected"] for row in undetermined)


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_identifier = fit_identifier(
        make_df(spark, LABELLED_SCHEMA, [(1, "alike", "bb"), (2, "alike", "aa")])
    )
    (row,) = to_records(
        identify_languages(documents(spark, [(1, "alike")]), tied_identifier)
    )
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("aa", 0.5, True)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        row.doc_id
        for row in spark.range(40).toDF("doc_id").filter(in_fold(2, 4)).collect()
    }
    rows = [
        (
            (n, "zzz " * 9, "zz")
            if n in held_out_ids
            else (n, make_random_text(n, 30), "xx")
        )
        for n in range(40)
    ]
    make_df(spark, LABELLED_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = to_records(predicted_languages(spark, str(tmp_path)))
    assert {row["lang_pred"] for row in result} == {"xx"}
    assert {row["doc_id"] for row in result if row["held_out"]} == held_out_ids


@pytest.mark.parametrize(
    "labelled", [[], [(1, "words", None), (2, None, "xx"), (3, "42", "xx")]]
)
def test_text_with_letters_is_accepted_without_usable_training_data(spark, labelled):
    identifier = fit_identifier(make_df(spark, LABELLED_SCHEMA, labelled))
    (row,) = to_records(
        identify_languages(documents(spark, [(1, "words")]), identifier)
    )
    assert (row["lang_pred"], row["rejected"]) == ("und", False)
    assert identify_languages(documents(spark, []), identifier).isEmpty()
