"""A wavelet matrix over a sequence of integers (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every symbol. Each subsequent plane holds the next bit,
after the symbols have been stably partitioned by the previous bit. Symbols are numbered by
descending frequency, so the high-order planes are sparse and compress well.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hazemill.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector packed into little-endian 64-bit words, with a lazily built rank index."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length
        self._words = np.frombuffer(packed, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack the bits, padding them so that the position one past the end is addressable."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust((len(bits) // 64 + 1) * 8, b"\0"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words).astype(np.int64))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        byte_view = self._words.view(np.uint8)
        return np.unpackbits(byte_view, count=self.length, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based ranks."""
        ones_before = self._ones_before
        prefix_counts = (
            ones_before if bit else 64 * np.arange(len(ones_before)) - ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        positions = 64 * word_indices
        remaining = ranks - prefix_counts[word_indices]
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count(words & np.uint64((1 << width) - 1))
            in_high_half = remaining >= low_count
            words = np.where(in_high_half, words >> width, words)
            positions = positions + width * in_high_half
            remaining = remaining - low_count * in_high_half
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to positions in the next, given each symbol's bit."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


@dataclass(frozen=True)
class WaveletMatrix:
    """The bit planes of a non-empty sequence, and the alphabet that maps symbols to values."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from non-negative integers."""
        counts = np.bincount(values)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        value_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        value_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = value_to_symbol[values], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(np.int32), planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partitioning, last plane first."""
        symbols = np.zeros(
            self.planes[0].length, np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = restored
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def rank(self, value: int, end: int) -> int:
        """Count the occurrences of `value` before position `end`."""
        if value not in self.alphabet:
            return 0
        start, stop = self._interval(self._path(value), end)
        return int(stop - start)

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `value` with the given zero-based ranks."""
        path = self._path(value)
        positions = self._interval(path, 0)[0] + ranks
        for plane, bit in zip(reversed(self.planes), reversed(path)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, value: int) -> list[int]:
        symbol = int(np.argmax(self.alphabet == value))
        return [symbol >> shift & 1 for shift in reversed(range(len(self.planes)))]

    def _interval(self, path: list[int], end: int) -> np.ndarray:
        bounds = np.array([0, end])
        for plane, bit in zip(self.planes, path):
            bounds = plane.descend(bounds, bit)
        return bounds
