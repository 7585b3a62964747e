"""Language identification using character-level Kneser-Ney models, with calibrated rejection.

Each text is normalized to lowercase letters and single spaces, then assigned the language whose
model gives the lowest cross-entropy (bits per character) over the whole text. Ties are broken
alphabetically. A text is rejected if that cross-entropy exceeds the language's calibrated
threshold, or if another language scores about as well.

Null texts and texts without letters are labelled `und` with score 0 and rejected. Rows with a null
label are ignored in training. If no models were trained, every text is `und`, and texts with
letters are accepted because there is no threshold to apply. See `documents` for other edge cases.
"""

import unicodedata
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    desc,
    expr,
    greatest,
    lit,
    map_from_arrays,
    median,
    percentile,
)

from hazemill.errors import SettingsError, require_columns
from hazemill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    to_byte_buffer,
)
from hazemill.llm.batches import Columns, chunks, map_chunks
from hazemill.llm.documents import pack_original_row, text_hash_fraction, text_or_empty
from hazemill.llm.kneser_ney import KneserNey, compute_lookup_keys

UNDETERMINED = "und"
SPACE = ord(" ")
MAX_LANGUAGES = 1000
CALIBRATION_FRACTION = 0.2
SPREAD_TOLERANCE = 4
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdSettings:
    """Training and rejection settings for language identification.

    `docs_per_language` limits the labelled sample size, and `max_grams` the total n-grams across
    all models. `false_rejections` is the maximum fraction of a language's calibration texts that
    may exceed its threshold. Texts scoring below `min_score` are rejected as ambiguous.
    """

    order: int = 4
    docs_per_language: int = 5000
    max_grams: int = 1_000_000
    false_rejections: float = 0.002
    min_score: float = 2 / 3


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with a threshold (in bits) and spread for each calibrated language.

    A text of n characters may exceed the threshold by `SPREAD_TOLERANCE` * spread / sqrt(n).
    """

    order: int
    models: dict[str, KneserNey]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)
    min_score: float = 0.0

    def verdict(self) -> Column:
        """Return a struct of `lang_pred`, `score`, `cross_entropy` and `rejected` for `text`.

        `score` is the predicted language's posterior under a uniform prior. Characters are highly
        correlated, so a text of n characters has an effective sample size of sqrt(n).
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            text_chunks = chunks(pa.record_batch({"text": texts}))
            return pa.concat_arrays(
                [self._judge(chunk["text"]) for chunk in text_chunks]
            )

        return arrow_udf(predict_batch, PREDICTION_SCHEMA)(text_or_empty())

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of bits per character, and normalized text lengths."""
        ngrams, ngram_indices, offsets = _extract_ngrams(texts, self.order)
        keys = compute_lookup_keys(ngrams)
        lengths = np.diff(offsets)
        bits = np.empty((len(texts), len(self.models)))
        for lang_index, model in enumerate(self.models.values()):
            bits[:, lang_index] = row_sums(
                -np.log2(model.probabilities(keys))[ngram_indices], offsets
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        entropies, lengths = self.cross_entropies(texts)
        is_scorable = (lengths > 0) & bool(self.models)
        if not self.models:
            entropies = np.zeros((len(texts), 1))
        languages = np.array([*self.models, UNDETERMINED], object)
        best_index = np.where(is_scorable, entropies.argmin(axis=1), len(self.models))
        min_entropy = entropies.min(axis=1)
        effective_n = np.sqrt(np.maximum(lengths, 1))
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * effective_n[:, None]
        ).sum(axis=1)
        threshold, spread = np.array(
            [self.limits.get(lang, (np.inf, 0)) for lang in languages]
        )[best_index].T
        exceeds_threshold = (
            min_entropy > threshold + SPREAD_TOLERANCE * spread / effective_n
        )
        predictions = {
            "lang_pred": pa.array(languages[best_index], pa.string()),
            "score": is_scorable * posterior,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "rejected": (lengths == 0)
            | exceeds_threshold
            | (posterior < self.min_score),
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_identifier(
    labelled_docs: DataFrame, settings: LanguageIdSettings = LanguageIdSettings()
) -> LanguageIdentifier:
    """Train a language identifier on the `text` and `lang` of a sample of the labelled rows.

    Thresholds are calibrated on a held-out fifth of the sample, using models trained on the rest.
    The final models use the whole sample. A language with no correctly classified calibration text
    gets no rejection threshold.
    """
    sample = _balanced_sample(labelled_docs, settings.docs_per_language).withColumn(
        "calibrates", text_hash_fraction("calibration") < CALIBRATION_FRACTION
    )
    partial_counts = map_chunks(
        sample,
        partial(_count_ngrams, order=settings.order),
        "lang string, gram binary, n_all long, n_fitting long",
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_fitting").alias("n_fitting"))
        .orderBy(desc("n_all"), "lang", "gram")
        .limit(settings.max_grams)
        .toArrow()
    )
    uncalibrated = LanguageIdentifier(
        settings.order, _build_models(counts, "n_fitting", settings.order)
    )
    thresholds = _calibrate_thresholds(
        uncalibrated, sample.where("calibrates"), settings.false_rejections
    )
    models = _build_models(counts, "n_all", settings.order)
    return LanguageIdentifier(settings.order, models, thresholds, settings.min_score)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id` and the fields of `LanguageIdentifier.verdict` for every row."""
    predictions = docs.select("doc_id", identifier.verdict().alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out rejected rows, preserving all input columns."""
    predictions = docs.select(
        pack_original_row(), identifier.verdict().alias("verdict")
    )
    return predictions.where(~col("verdict.rejected")).select("row.*")


def _balanced_sample(labelled_docs: DataFrame, docs_per_language: int) -> DataFrame:
    require_columns(labelled_docs, ["text", "lang"], "the labelled documents")
    rows = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lang_counts = (
        rows.groupBy("lang").agg(approx_count_distinct("text")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise SettingsError(f"The labels name more than {MAX_LANGUAGES} languages")
    sampling_rates = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([docs_per_language / max(count, 1) for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    return rows.where(
        text_hash_fraction("language sample") < sampling_rates[col("lang")]
    ).distinct()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase, space-terminated words; return code points and text lengths."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(texts, empty, space)
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    symbols = char_map[code_points]
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    return symbols[keep_mask], row_sums(keep_mask, offsets, np.int64)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text offsets."""
    symbols, lengths = _normalize_texts(texts)
    starts = np.arange(len(symbols)) + lengths_to_row_indices(lengths) * (order - 1)
    padded = np.full(len(symbols) + (len(texts) + 1) * order, SPACE, np.uint32)
    padded[order - 1 :][starts] = symbols
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes += column
        hashes *= np.uint64(GOLDEN_RATIO_64)
    ngram_indices, unique_hashes = pd.factorize(hashes[starts], size_hint=1 << 15)
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[ngram_indices] = starts
    return windows[unique_starts], ngram_indices, lengths_to_offsets(lengths)


def _count_ngrams(chunk: pa.RecordBatch, order: int) -> Columns:
    ngrams, ngram_indices, offsets = _extract_ngrams(chunk["text"], order)
    languages = chunk["lang"].dictionary_encode()
    doc_indices = lengths_to_row_indices(np.diff(offsets))
    n_languages = len(languages.dictionary)
    pair_indices, pairs = pd.factorize(
        ngram_indices * n_languages + languages.indices.to_numpy()[doc_indices]
    )
    is_training = ~chunk["calibrates"].to_numpy(zero_copy_only=False)[doc_indices]
    return [
        languages.dictionary.take(pairs % n_languages),
        to_binary_array(
            ngrams[pairs // n_languages].ravel(), np.arange(len(pairs) + 1) * order
        ),
        np.bincount(pair_indices),
        np.bincount(pair_indices[is_training], minlength=len(pairs)),
    ]


def _build_models(counts: pa.Table, count_col: str, order: int) -> dict[str, KneserNey]:
    observed = counts.filter(pc.greater(counts[count_col], 0))
    if not len(observed):
        return {}
    ngrams = (
        to_byte_buffer(observed["gram"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(-1, order)
    )
    alphabet_size = len(np.unique(ngrams[:, -1])) + 1
    models = {}
    for lang in sorted(observed["lang"].unique().to_pylist()):
        lang_mask = pc.equal(observed["lang"], lang).to_numpy()
        models[lang] = KneserNey.estimate(
            ngrams[lang_mask], observed[count_col].to_numpy()[lang_mask], alphabet_size
        )
    return models


def _calibrate_thresholds(
    identifier: LanguageIdentifier,
    calibration_docs: DataFrame,
    false_rejection_rate: float,
) -> dict[str, tuple[float, float]]:
    """Compute each language's threshold and spread from correctly classified held-out texts.

    The runner-up's cross-entropy approximates how a text would score if its language were unknown.
    The threshold is the midpoint of the best and runner-up median cross-entropies, raised if
    necessary to stay within `false_rejection_rate`.
    """
    if not identifier.models:
        return {}
    uniform_entropy = np.log2(next(iter(identifier.models.values())).alphabet_size)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        entropies, lengths = identifier.cross_entropies(chunk["text"])
        predicted_langs = pa.array(list(identifier.models)).take(
            entropies.argmin(axis=1)
        )
        runner_up_entropies = np.sort(entropies, axis=1)[:, 1:].min(
            axis=1, initial=uniform_entropy
        )
        return [
            chunk["lang"],
            predicted_langs,
            entropies.min(axis=1),
            runner_up_entropies,
            lengths,
        ]

    schema = "lang string, best string, own double, rival double, n long"
    summary = (
        map_chunks(calibration_docs, score_chunk, schema)
        .where("lang = best AND n > 0")
        .groupBy("lang")
        .agg(
            greatest(
                (median("own") + median("rival")) / 2,
                percentile("own", 1 - false_rejection_rate),
            ),
            expr(
                "sqrt(abs(sum(n * own * own) - pow(sum(n * own), 2) / sum(n)) / count(*))"
            ),
        )
    )
    return {lang: (threshold, spread) for lang, threshold, spread in summary.collect()}
