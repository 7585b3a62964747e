"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run or any other single visible character. A field is a run of tokens
that could form one key: it has no whitespace and no punctuation other than `KEY_PUNCTUATION`.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazemill.llm.arrays import (
    RollingHash,
    lengths_to_row_indices,
    row_sums,
    to_byte_buffer,
)

FEATURE_BITS = 18
KEY_PUNCTUATION = "+/_.-"
LENGTH_BINS = (2, 3, 5, 8, 12, 16, 20, 24, 32, 48)
TRANSITION_BINS = (1, 2, 3, 5, 8, 12)
FILE_FRACTION_BINS = (0.01, 0.05, 0.2, 0.4)
FILE_TOKEN_BINS = (20, 200, 2000)

# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = 2654435761

# Character sets in the token shape bitmask, one bit each. The next bit flags non-ASCII bytes.
SHAPE_CHARSETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
BLANK, MARK, DIGIT, LOWER, UPPER = range(5)


def _build_byte_table(
    charset_values: dict[str, int], non_ascii_value: int
) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for charset, value in charset_values.items():
        table[list(charset.encode())] = value
    table[128:] = non_ascii_value
    return table


SHAPE_BITS = _build_byte_table(
    {x: 1 << bit for bit, x in enumerate(SHAPE_CHARSETS)}, 1 << len(SHAPE_CHARSETS)
)
CHAR_CLASSES = _build_byte_table(
    {
        string.punctuation: MARK,
        string.digits: DIGIT,
        string.ascii_lowercase: LOWER,
        string.ascii_uppercase: UPPER,
    },
    LOWER,
)
IS_KEY_CHAR = _build_byte_table(
    {string.ascii_letters + string.digits + KEY_PUNCTUATION: 1}, 1
).astype(bool)


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges in concatenated texts, with each token's text index and line-start flag."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_no: np.ndarray
    opens_line: np.ndarray
    switches: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize the texts. `switches` counts transitions between digits, lowercase and uppercase."""
        data, offsets = to_byte_buffer(texts)
        char_classes = CHAR_CLASSES.take(data)
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = (char_classes[1:] >= DIGIT) & (
            char_classes[:-1] >= DIGIT
        )
        continues_token[offsets] = False
        starts = np.flatnonzero((char_classes != BLANK) & ~continues_token[:-1])
        ends = np.flatnonzero((char_classes != BLANK) & ~continues_token[1:]) + 1
        transitions = np.flatnonzero(
            continues_token[1:-1] & (char_classes[1:] != char_classes[:-1])
        )
        transition_counts = np.bincount(
            np.searchsorted(ends, transitions, "right"), minlength=len(starts)
        )
        token_offsets = np.searchsorted(starts, offsets)
        is_line_start = np.zeros(len(starts) + 1, bool)
        is_line_start[token_offsets] = True
        is_line_start[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
        text_indices = lengths_to_row_indices(np.diff(token_offsets))
        return cls(
            data,
            offsets,
            starts,
            ends,
            text_indices,
            is_line_start[:-1],
            transition_counts,
        )

    def features(self) -> np.ndarray:
        """Return one row of hashed feature indices per template. Features never cross text boundaries."""
        first_bytes = self.data[self.starts]
        lengths = self.ends - self.starts
        is_punct = CHAR_CLASSES[first_bytes] == MARK
        charset_bits = np.bitwise_or.reduceat(SHAPE_BITS.take(self.data), self.starts)
        coarse_shape = np.where(is_punct, first_bytes | 128, charset_bits).astype(
            np.uint32
        )
        shape = coarse_shape | _bucketize(lengths, LENGTH_BINS) << 8
        shape |= _bucketize(self.switches, TRANSITION_BINS) << 12
        word_hash = (
            RollingHash(self.data | 0x20).of(self.starts, self.ends) >> 32
        ).astype(np.uint32)
        word_hash += first_bytes | 0x20
        adjacent_to_prev = (self.starts == self._before(self.ends)) & ~self.opens_line
        spacing = (adjacent_to_prev + 2 * self._after(adjacent_to_prev)).astype(
            np.uint32
        )
        shape_with_spacing = coarse_shape | spacing << 8

        is_key_token = IS_KEY_CHAR[first_bytes]
        is_field_start = ~(adjacent_to_prev & is_key_token & self._before(is_key_token))
        field_starts = np.flatnonzero(is_field_start)
        field_sizes = np.diff(field_starts, append=len(lengths))
        field_shape = np.repeat(
            np.bitwise_or.reduceat(charset_bits, field_starts)
            | _bucketize(np.add.reduceat(lengths, field_starts), LENGTH_BINS) << 8
            | _bucketize(np.maximum.reduceat(lengths, field_starts), LENGTH_BINS[1::2])
            << 12
            | _bucketize(
                np.add.reduceat(self.switches, field_starts), TRANSITION_BINS[1::2]
            )
            << 16,
            field_sizes,
        )
        role = is_field_start + 2 * is_punct * (1 + (spacing >> 1))
        role = role.astype(np.uint32) << 20

        prev_word = self._before(self._carried(word_hash, ~is_punct))
        word_before_field = np.repeat(prev_word[field_starts], field_sizes)
        second_prev_word = self._before(self._carried(prev_word, ~is_punct))
        left_context = (
            self._before(shape_with_spacing)
            | self._before(self._before(shape_with_spacing * is_punct)) << 10
        )
        templates = [
            role,
            word_hash,
            shape,
            shape_with_spacing | role,
            field_shape | role,
            field_shape & 0xFF | role,
            field_shape >> 8 | role,
            self._before(shape) | spacing << 16 | role,
            self._after(shape) | spacing << 16 | role,
            np.repeat(left_context[field_starts], field_sizes) | role,
            word_before_field + role,
            np.repeat(
                prev_word[field_starts] + self._before(coarse_shape)[field_starts],
                field_sizes,
            )
            + role,
            word_before_field + (field_shape & 1) + role,
            second_prev_word + (field_shape & 1),
            self._after(word_hash),
            self._file_kinds(is_punct, charset_bits & 1)[self.text_no] << 8
            | coarse_shape,
        ]
        return np.stack(
            [_hash_feature(values, salt) for salt, values in enumerate(templates)]
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~self.opens_line

    def _after(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values * ~self.opens_line, -1)

    def _carried(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Forward-fill values within each line, from its first token and those where `mask` is set."""
        source_indices = np.flatnonzero(mask | self.opens_line)
        return np.repeat(
            values[source_indices], np.diff(source_indices, append=len(values))
        )

    def _file_kinds(self, is_punct: np.ndarray, has_digit: np.ndarray) -> np.ndarray:
        """Bin each text's token count, punctuation ratio and digit ratio to separate prose, code and data."""
        offsets = np.searchsorted(self.starts, self.text_offsets)
        token_counts = np.maximum(np.diff(offsets), 1)
        punct_bins, digit_bins = (
            np.searchsorted(
                FILE_FRACTION_BINS, row_sums(flags, offsets, np.int64) / token_counts
            )
            for flags in (is_punct, has_digit)
        )
        return (
            _bucketize(token_counts, FILE_TOKEN_BINS)
            | punct_bins << 2
            | digit_bins << 5
        ).astype(np.uint32)


def _bucketize(values: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    bin_lookup = np.searchsorted(steps, np.arange(steps[-1] + 1), "right").astype(
        np.uint32
    )
    return bin_lookup.take(values, mode="clip")


def _hash_feature(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values + np.uint32(salt << 26)) * np.uint32(HASH_MULTIPLIER)
    return (mixed ^ mixed >> 15) * np.uint32(HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
