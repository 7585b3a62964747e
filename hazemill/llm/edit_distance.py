"""Banded bit-parallel Levenshtein distance (Hyyrö, 2003), vectorized over string pairs."""

import numpy as np

MAX_EDITS = 15
STRIP_COLUMNS = 32


def within_edit_distance(
    characters: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return whether rows `left` and `right` of a ragged array are within `max_edits` edits.

    One bit vector per pair and sign holds the vertical deltas for a band of 2 * max_edits + 1
    diagonals, which slides down the dynamic programming matrix. The distance is tracked along the
    diagonal that ends in the last cell. It never decreases, so a pair is pruned as soon as it
    exceeds the limit.
    """
    lengths = np.diff(offsets)
    swap = lengths[left] < lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    length_diff = lengths[longer] - lengths[shorter]
    n_columns = lengths[shorter]
    distance = length_diff.copy()
    vertical_pos = np.full(len(left), 0xFFFFFFFF << max_edits & 0xFFFFFFFF, np.uint32)
    vertical_neg = np.zeros(len(left), np.uint32)

    active, strip_start = np.arange(len(left)), 0
    while len(
        active := active[
            (distance[active] <= max_edits) & (n_columns[active] > strip_start)
        ]
    ):
        strip = np.arange(strip_start, strip_start + STRIP_COLUMNS)[:, None]
        band = np.arange(
            strip_start - max_edits, strip_start + STRIP_COLUMNS + max_edits
        )[:, None]
        column_chars = characters.take(offsets[shorter[active]] + strip, mode="clip")
        row_chars = characters.take(offsets[longer[active]] + band, mode="clip")
        row_chars[band[:, 0] < 0] = np.iinfo(characters.dtype).max
        match_masks = np.zeros(column_chars.shape, np.uint32)
        for diagonal in range(2 * max_edits + 1):
            is_match = row_chars[diagonal : diagonal + STRIP_COLUMNS] == column_chars
            match_masks |= is_match * np.uint32(1 << diagonal)
        diag_zero_masks, vertical_pos[active], vertical_neg[active] = _advance_band(
            match_masks, vertical_pos[active], vertical_neg[active]
        )
        is_edit = (
            diag_zero_masks >> (max_edits + length_diff[active]).astype(np.uint32) & 1
        ) == 0
        distance[active] += (is_edit & (strip < n_columns[active])).sum(axis=0)
        strip_start += STRIP_COLUMNS
    return distance <= max_edits


def _advance_band(
    match_masks: np.ndarray, vertical_pos: np.ndarray, vertical_neg: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's mask of zero diagonal deltas (D0) and the final vertical deltas."""
    diag_zero_masks = np.empty_like(match_masks)
    for column, match in enumerate(match_masks):
        diag_zero_masks[column] = diag_zero = (
            (((match & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diag_zero | vertical_pos)
        horizontal_neg = diag_zero & vertical_pos
        shifted_zero = diag_zero >> 1
        vertical_pos = horizontal_neg | ~(shifted_zero | horizontal_pos)
        vertical_neg = shifted_zero & horizontal_pos
    return diag_zero_masks, vertical_pos, vertical_neg
