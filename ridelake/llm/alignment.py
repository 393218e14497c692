"""Sequence alignment by banded dynamic programming. Cell ``d`` of row ``i`` aligns pattern ``i`` with text ``i + d``."""

from __future__ import annotations

import numpy as np

_MATCH, _MISMATCH, _GAP = 2, -1, -1


def banded_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each full pattern within its text window in one batch; return the minimum edit distances, starts and ends.

    Both arrays have one column per pattern. Patterns are padded beyond their ``lengths``, and the band width is
    ``len(windows) - len(patterns) + 1``. Ties are broken by earliest start, then earliest end.
    """
    band_width = len(windows) - len(patterns) + 1
    num_patterns = patterns.shape[1]
    # Each cell encodes edits * band_width + start, so a single minimum compares edits and breaks ties by start.
    diagonals = np.arange(band_width, dtype=np.int32)[:, None]
    row = np.repeat(diagonals, num_patterns, axis=1)
    final_row = np.zeros((band_width, num_patterns), np.int32)
    for position, characters in enumerate(patterns):
        prev_row = row
        row = prev_row + (
            windows[position : position + band_width] != characters
        ) * np.int32(band_width)
        np.minimum(row[:-1], prev_row[1:] + band_width, out=row[:-1])
        row = (
            np.minimum.accumulate(row - diagonals * band_width, axis=0)
            + diagonals * band_width
        )
        at_pattern_end = lengths == position + 1
        final_row[:, at_pattern_end] = row[:, at_pattern_end]
    edits, starts = np.divmod(final_row.min(axis=0), band_width)
    return edits, starts, final_row.argmin(axis=0) + lengths


def banded_local_alignment(
    pattern: np.ndarray, window: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (pattern, window) index pairs of exact matches in the best Smith-Waterman local alignment.

    The band width is ``len(window) - len(pattern) + 1``.
    """
    band_width = len(window) - len(pattern) + 1
    match_scores = np.where(
        np.lib.stride_tricks.sliding_window_view(window, band_width)
        == pattern[:, None],
        _MATCH,
        _MISMATCH,
    )
    gap_penalties = _GAP * np.arange(band_width)
    scores = np.zeros((len(pattern) + 1, band_width + 1), np.int64)
    for position, match_score in enumerate(match_scores):
        prev_row = scores[position]
        row = np.maximum(
            np.maximum(prev_row[:-1] + match_score, prev_row[1:] + _GAP), 0
        )
        scores[position + 1, :-1] = (
            np.maximum.accumulate(row - gap_penalties) + gap_penalties
        )

    pairs = []
    position, diagonal = divmod(int(scores.argmax()), band_width + 1)
    while (score := scores[position, diagonal]) > 0:
        match_score = match_scores[position - 1, diagonal]
        if score == scores[position - 1, diagonal] + match_score:
            position -= 1
            if match_score == _MATCH:
                pairs.append((position, position + diagonal))
        elif score == scores[position - 1, diagonal + 1] + _GAP:
            position, diagonal = position - 1, diagonal + 1
        else:
            diagonal -= 1
    return pairs[::-1]
