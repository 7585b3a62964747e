"""Bags of word shingles, BagMinHash signatures (Ertl, 2018) and exact intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazemill.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    to_byte_buffer,
)

SHINGLE_BITS = 48
TICKS_PER_UNIT = float(1 << 40)
POINTS_PER_BATCH = 1 << 15
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets stored as sorted rows of hashes. An element's count is its weight."""

    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Build shingle bags for up to 65,536 texts. A text with too few words is one shingle."""
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        )
        data, byte_offsets = to_byte_buffer(words.values)
        word_hashes = mix64(RollingHash(data).of(byte_offsets[:-1], byte_offsets[1:]))
        word_offsets = words.offsets.to_numpy().astype(np.int64)
        sizes = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
        starts = concat_ranges(word_offsets[:-1], sizes)
        bag_ids = lengths_to_row_indices(sizes)
        ends = np.minimum(starts + shingle_words, word_offsets[1:][bag_ids])
        shingles = mix64(RollingHash(word_hashes).of(starts, ends)) >> (
            64 - SHINGLE_BITS
        )
        sorted_keys = np.sort(bag_ids.astype(np.uint64) << SHINGLE_BITS | shingles)
        return cls(
            sorted_keys & np.uint64((1 << SHINGLE_BITS) - 1), lengths_to_offsets(sizes)
        )

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and weight of each distinct element in each bag."""
        bag_ids = lengths_to_row_indices(np.diff(self.offsets))
        runs = run_offsets(bag_ids.astype(np.uint64) << SHINGLE_BITS | self.elements)
        return bag_ids[runs[:-1]], self.elements[runs[:-1]], np.diff(runs)

    def as_sets(self) -> np.ndarray:
        """Salt elements by occurrence index, so set intersection equals multiset intersection."""
        occurrence_idx = concat_ranges(0, self.weighted()[2]).astype(np.uint64)
        return self.elements + occurrence_idx * np.uint64(GOLDEN_RATIO_64)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per bag. Equal bags have equal fingerprints."""
        hashes = mix64(self.elements + np.uint64(GOLDEN_RATIO_64))
        return np.stack(
            [np.add.reduceat(x, self.offsets[:-1]) for x in (hashes, mix64(hashes))],
            axis=1,
        )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one BagMinHash signature row per bag.

    Two signatures match in a slot with probability equal to the bags' weighted Jaccard similarity.

    Each element has a unit-rate Poisson process per weight level 1, 2, 3, ..., seeded only by the
    element, and each point is assigned to a random slot. A slot stores the earliest arrival time
    over the levels up to the element's weight. The levels are the leaves of a binary tree in which
    each node represents the union of its descendants' processes. Only the subtrees {1}, {2},
    {3, 4}, {5, ..., 8}, ... that overlap those levels are sampled, and random bits select each
    point's leaf, so the cost is logarithmic in the weight. A process stops once it can no longer
    lower any slot's minimum.
    """
    bag_ids, elements, weights = bags.weighted()
    n_subtrees = np.frexp(weights - 1)[1] + 1
    element_idx = lengths_to_row_indices(n_subtrees)
    subtree = concat_ranges(0, n_subtrees)
    levels_before = (1 << subtree) >> 1
    rate = np.maximum(levels_before, 1)
    level_limit = weights[element_idx] - levels_before
    bag_ids = bag_ids[element_idx]
    state = mix64(elements[element_idx] | subtree.astype(np.uint64) << SHINGLE_BITS)
    last_times = np.zeros(len(state), np.int64)

    signatures = np.full((len(bags.offsets) - 1, num_slots), np.iinfo(np.int64).max)
    while len(state):
        n_points = int(np.clip(POINTS_PER_BATCH // len(state), 1, num_slots))
        states = state + np.arange(1, n_points + 1, dtype=np.uint64)[
            :, None
        ] * np.uint64(GOLDEN_RATIO_64)
        draws = mix64(states)
        uniform = ((draws >> 12).view(np.int64) + 0.5) / (1 << 52)
        times = (np.log(uniform) * (-TICKS_PER_UNIT / rate)).astype(np.int64)
        times[0] += last_times
        if n_points > 1:
            times = np.cumsum(times, axis=0)
        random_bits = (mix64(draws) >> 1).view(np.int64)
        slots = bag_ids * num_slots + ((random_bits >> 32) * num_slots >> 31)
        accepted = random_bits & (rate - 1) < level_limit
        np.minimum.at(signatures.ravel(), slots[accepted], times[accepted])
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        state = states[-1][active]
        last_times = times[-1][active]
        bag_ids = bag_ids[active]
        rate = rate[active]
        level_limit = level_limit[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two of a few sets share; the diagonal means nothing.

    It is the product of the incidence matrix with itself, over the elements of several sets.
    """
    order = np.argsort(elements)
    counts = np.diff(run_offsets(elements[order]))
    rows = lengths_to_row_indices(sizes)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    block_width = MAX_MATRIX_CELLS // len(sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(counts), block_width):
        columns = lengths_to_row_indices(counts[start : start + block_width])
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[rows[offsets[start] :][: len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
