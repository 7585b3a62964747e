"""An interpolated Kneser-Ney n-gram model stored in sorted hash arrays (Chen and Goodman, 1999).

N-grams are the rows of a symbol matrix, with the earliest symbol first.
"""

from dataclasses import dataclass

import numpy as np

from hazemill.llm.arrays import GOLDEN_RATIO_64, mix64

DISCOUNT_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class HashArray:
    """Parallel arrays of sorted 64-bit keys and their values, looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or `default` if the key is missing."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities (`shares`) and backoff weights (`leftovers`) per order."""

    shares: list[HashArray]
    leftovers: list[HashArray]
    alphabet_size: int

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int
    ) -> "KneserNey":
        """Estimate all orders from the counts of distinct highest-order n-grams (at least one).

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        prob_tables, backoff_tables = [], []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), *DISCOUNT_RANGE
            )
            context_keys, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            backoff_weights = discount * np.bincount(context_ids) / context_totals
            backoff_tables.append(
                HashArray(context_keys, backoff_weights.astype(np.float32))
            )
            ngram_keys = _hash_ngrams(ngrams)
            discounted_probs = (counts - discount) / context_totals[context_ids]
            sort_order = np.argsort(ngram_keys)
            prob_tables.append(
                HashArray(
                    ngram_keys[sort_order],
                    discounted_probs[sort_order].astype(np.float32),
                )
            )
            suffixes = np.unique_all(_hash_ngrams(ngrams[:, 1:]))
            ngrams = ngrams[suffixes.indices, 1:]
            counts = suffixes.counts
        return cls(prob_tables[::-1], backoff_tables[::-1], alphabet_size)

    def probabilities(self, keys: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return P(last symbol | context) per n-gram, given `keys` from `compute_lookup_keys`."""
        probability = np.float64(1 / self.alphabet_size)
        for prob_table, backoff_table, (ngram_keys, context_keys) in zip(
            self.shares, self.leftovers, keys
        ):
            probability = (
                prob_table.get(ngram_keys, 0.0)
                + backoff_table.get(context_keys, 1.0) * probability
            )
        return probability


def compute_lookup_keys(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes of the n-grams' suffixes and of their contexts, lowest order first."""
    orders = range(1, ngrams.shape[1] + 1)
    return [
        (_hash_ngrams(ngrams[:, -order:]), _hash_ngrams(ngrams[:, -order:-1]))
        for order in orders
    ]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN_RATIO_64, np.uint64)
    for symbols in ngrams.T:
        hashes = mix64(hashes + symbols)
    return hashes
