"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and computes longest common prefix (LCP) lengths as in
Egidi and Manzini (2017). Strings are UTF-8, which never uses byte 255, so each byte is encoded as
its value plus one and 0 is reserved for the string terminator.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazemill.llm.arrays import lengths_to_offsets, concat_ranges

TERMINATOR = 0


def burrows_wheeler_transform(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of the strings and the string index of each leading terminator row."""
    symbols = np.insert(data + np.uint8(1), offsets[1:], TERMINATOR)
    suffix_array = build_suffix_array(symbols)
    n_strings = len(offsets) - 1
    terminator_positions = offsets[1:] + np.arange(n_strings)
    return symbols[suffix_array - 1], np.searchsorted(
        terminator_positions, suffix_array[:n_strings]
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling.

    Each pass sorts by as many ranks from the previous pass as fit in a 64-bit key.
    """
    ranks, depth = symbols.astype(np.int64) + 1, 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros_like(ranks)
        for step in range(63 // rank_bits):
            shifted_ranks = ranks[step * depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        depth = depth * (63 // rank_bits)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(symbols):
            return order


@dataclass(frozen=True)
class Shards:
    """Concatenated BWT shards, where each row represents a suffix in one shard.

    `extended` is the LF mapping: it maps a row to the row of the suffix one symbol longer in the
    same shard.
    """

    symbols: np.ndarray
    extended: np.ndarray
    terminator_rows: np.ndarray

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray]) -> "Shards":
        """Concatenate the transforms and compute the LF mapping needed to merge them."""
        offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
        lf_mapping = np.empty(offsets[-1], np.intp)
        for start, symbols in zip(offsets, transforms):
            lf_mapping[start + np.argsort(symbols, kind="stable")] = start + np.arange(
                len(symbols)
            )
        n_strings = np.array([np.sum(symbols == TERMINATOR) for symbols in transforms])
        return cls(
            np.concatenate(transforms),
            lf_mapping,
            concat_ranges(offsets[:-1], n_strings),
        )

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first `depth` symbols, and the LCPs of adjacent rows.

        The interleave starts as the concatenation of the shards. Each pass stable-sorts the rows
        by the symbol preceding their suffix, extending the sorted prefix by one symbol without
        comparing suffixes or reordering rows within a shard. Adjacent rows with an LCP of k are
        split into separate blocks in pass k + 1.
        """
        n_rows = len(self.symbols)
        n_strings = len(self.terminator_rows)
        fixed_boundaries = np.zeros(n_rows + 1, bool)
        fixed_boundaries[lengths_to_offsets(np.bincount(self.symbols))] = (
            fixed_boundaries[:n_strings]
        ) = True
        interleave = np.arange(n_rows)
        block_ids = np.zeros(n_rows, np.int32)
        is_boundary = np.ones(n_rows, bool)
        lcp = np.zeros(n_rows, np.min_scalar_type(depth))
        for _ in range(depth):
            order = self.symbols.take(interleave, mode="wrap").argsort(kind="stable")
            interleave = self.extended.take(
                interleave.take(order, mode="wrap"), mode="wrap"
            )
            interleave[:n_strings] = self.terminator_rows
            source_blocks = block_ids.take(order, mode="wrap")
            np.not_equal(source_blocks[1:], source_blocks[:-1], out=is_boundary[1:])
            is_boundary |= fixed_boundaries[:-1]
            lcp += ~is_boundary
            if np.cumsum(is_boundary, out=block_ids)[-1] == n_rows:
                break
        return interleave, lcp

    def positions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each row's suffix position, given the bounds of each terminator row's string."""
        positions = np.empty(len(self.symbols), np.int64)
        rows = self.terminator_rows
        while len(rows):
            positions[rows], active = ends, ends > starts
            rows = self.extended[rows[active]]
            starts = starts[active]
            ends = ends[active] - 1
        return positions
