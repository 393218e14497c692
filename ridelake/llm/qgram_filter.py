"""Task-local approximate passage matching, using the q-gram lemma as a lossless filter.

See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length" (2006).
An edit changes at most q of a passage's q-grams. So a passage of n characters that matches with k edits shares at least
n + 1 - q(k + 1) q-grams with the text, and its alignment spans at most k + 1 adjacent diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ridelake.llm.alignment import banded_edit_distances
from ridelake.llm.text import (
    to_code_points,
    normalize_texts,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

_HITS_AT_ONCE = 1 << 18
_ALIGNMENTS_AT_ONCE = 1 << 12
# A key packs a diagonal band into its high 32 bits and a position in the concatenated items into its low 32 bits.
_POSITION_MASK = (1 << 32) - 1


class PassageIndex:
    """A q-gram index over normalized items, each at least ``q`` characters long.

    Every substring of ``passage_chars`` characters of an item is a passage; a shorter item is a single passage.
    Passage IDs are consecutive across items. A passage's edit budget is ``error_rate`` times its length, capped so that
    the lemma guarantees at least one shared q-gram.
    """

    def __init__(
        self, items: Sequence[str], q: int, error_rate: float, passage_chars: int = 80
    ) -> None:
        self._q = q
        sizes = np.array([len(item) for item in items])
        self._codes = to_code_points("".join(items))
        self._bounds = lengths_to_offsets(sizes)
        self._item_at = lengths_to_segment_ids(sizes)
        self._lengths = np.minimum(sizes, passage_chars)
        self._first_passages = lengths_to_offsets(sizes - self._lengths + 1)
        self._budgets = np.minimum(
            (self._lengths * error_rate + 1e-9).astype(int), self._lengths // q - 1
        )
        self._needed = self._lengths + 1 - q * (self._budgets + 1)

        # Hits are binned by diagonal. Each pair of adjacent bins forms a band, so every alignment fits within a band.
        self._bin_bits = int(max(self._budgets.max() - 1, 0)).bit_length()
        self._window = self._lengths.max() + (2 << self._bin_bits)

        # Hash collisions only add false positives, so the table does not need to store the q-grams.
        positions = concat_ranges(self._bounds[:-1], sizes - q + 1)
        table_bits = min(len(positions).bit_length() + 5, 24)
        self._shift = np.uint32(32 - table_bits)
        buckets = hash_ngrams(self._codes, q)[positions] >> self._shift
        self._firsts = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << table_bits)
        ).astype(np.int32)
        self._occupied = self._firsts[1:] > self._firsts[:-1]
        self._postings = positions[np.argsort(buckets)]

    def quotes(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Aggregate matches by ``row`` and ``item``: ``passages`` count, minimum ``edits``, ``start`` and ``end``."""
        matches = self.search(texts)
        group_starts = find_run_starts(
            matches["row"] * len(self._lengths) + matches["item"]
        )
        return {
            "row": matches["row"][group_starts],
            "item": matches["item"][group_starts],
            "passages": np.diff(group_starts, append=len(matches["row"])),
            "edits": np.minimum.reduceat(matches["edits"], group_starts),
            "start": np.minimum.reduceat(matches["start"], group_starts),
            "end": np.maximum.reduceat(matches["end"], group_starts),
        }

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the best match per ``row`` and ``passage``, with its ``item``, ``edits``, ``start`` and ``end``."""
        normalized = normalize_texts(texts)
        padding = np.zeros(self._window, np.uint32)
        segments = [
            normalized.codes[start:end] for start, end in pairwise(normalized.bounds)
        ]
        codes = np.concatenate(
            [padding, *(part for segment in segments for part in (segment, padding))]
        )
        text_starts = normalized.bounds[:-1] + len(padding) * np.arange(
            1, len(segments) + 1
        )

        matches = [np.zeros((5, 0), np.int64)]
        num_pending = 0
        for positions, edits, starts, ends in self._occurrences(codes):
            rows = np.searchsorted(text_starts, (starts + ends) // 2, side="right") - 1
            matches.append(np.array([rows, positions, edits, starts, ends]))
            num_pending += len(rows)
            if num_pending > max(matches[0].shape[1], _HITS_AT_ONCE):
                matches, num_pending = [_best(matches)], 0
        rows, positions, edits, starts, ends = _best(matches)

        first = np.maximum(starts - text_starts[rows], 0)
        last = (
            np.minimum(ends - text_starts[rows], np.diff(normalized.bounds)[rows] - 1)
            - 1
        )
        span = {
            "start": normalized.original_position(rows, first),
            "end": normalized.original_position(rows, last) + 1,
        }
        items = self._item_at[positions]
        passages = self._first_passages[items] + positions - self._bounds[items]
        return {"row": rows, "item": items, "passage": passages, "edits": edits, **span}

    def _occurrences(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches within the edit budget, as passage positions, edits, starts and ends."""
        buckets = hash_ngrams(codes, self._q) >> self._shift
        positions = np.flatnonzero(
            self._occupied.take(buckets) & (codes[: len(buckets)] != 0)
        )
        buckets = buckets[positions]
        offsets = self._firsts[buckets]
        pending, num_pending = [], 0
        for runs in self._candidates(
            positions, offsets, self._firsts[buckets + 1] - offsets
        ):
            pending.append(runs)
            num_pending += runs.shape[1]
            if num_pending >= _ALIGNMENTS_AT_ONCE:
                yield from self._verify(codes, *np.concatenate(pending, axis=1))
                pending, num_pending = [], 0
        if num_pending:
            yield from self._verify(codes, *np.concatenate(pending, axis=1))

    def _candidates(
        self, positions: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate ``_runs`` for the even and the odd bands; each set covers every hit once.

        Large inputs are split into halves that overlap by one window, which bounds memory even for repetitive texts.
        """
        if counts.sum() > _HITS_AT_ONCE and len(positions) > 4 * self._window:
            for half in slice(len(positions) // 2 + self._window), slice(
                len(positions) // 2, None
            ):
                yield from self._candidates(
                    positions[half], offsets[half], counts[half]
                )
            return

        item_positions = self._postings[concat_ranges(offsets, counts)]
        bins = (np.repeat(positions, counts) - item_positions) >> self._bin_bits
        for bands in bins & ~1, (bins - 1) | 1:
            yield self._runs(np.sort(bands << 32 | item_positions))

    def _runs(self, keys: np.ndarray) -> np.ndarray:
        """Return (start key, count) for runs of consecutive passages that meet the lemma's hit threshold in a band."""
        shifted_keys = keys[self._needed.min() - 1 :]
        hits = np.flatnonzero(
            shifted_keys - keys[: len(shifted_keys)] <= self._lengths.max() - self._q
        )
        positions = keys[hits] & _POSITION_MASK
        items = self._item_at[positions]
        bands = keys[hits] - positions
        lengths = self._lengths[items]
        last_hits = hits + self._needed[items] - 1

        # Find the passages that start at or before a hit and also cover the last required hit.
        lows = np.maximum(
            keys.take(last_hits, mode="clip") + self._q - lengths,
            bands + self._bounds[items],
        )
        highs = np.minimum(keys[hits], bands + self._bounds[items + 1] - lengths)
        is_valid = (last_hits < len(keys)) & (lows <= highs)
        lows, highs = lows[is_valid], highs[is_valid]
        is_run_start = np.ones(len(lows), bool)
        is_run_start[1:] = lows[1:] > highs[:-1] + 1
        run_starts = np.flatnonzero(is_run_start)
        return np.array(
            [
                lows[run_starts],
                np.maximum.reduceat(highs, run_starts) - lows[run_starts] + 1,
            ]
        )

    def _verify(
        self, codes: np.ndarray, start_keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidate runs by aligning each passage within its band.

        A passage needs at least as many edits as any of its substrings. Runs are therefore split into groups that share
        at least half a passage. If the shared substring exceeds the edit budget, one alignment prunes the whole group.
        """
        step = self._lengths.max() // 2
        num_groups = -(-counts // step)
        offsets = concat_ranges(np.zeros_like(num_groups), num_groups) * step
        start_keys = np.repeat(start_keys, num_groups) + offsets
        counts = np.minimum(np.repeat(counts, num_groups) - offsets, step)
        for indices in _iter_batches(np.arange(len(start_keys))):
            is_candidate, _ = self._align(
                codes, start_keys[indices], counts[indices] - 1
            )
            for keys in _iter_batches(
                concat_ranges(
                    start_keys[indices[is_candidate]], counts[indices[is_candidate]]
                )
            ):
                within_budget, alignments = self._align(codes, keys)
                yield alignments[:, within_budget]

    def _align(
        self, codes: np.ndarray, keys: np.ndarray, skip: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each passage from offset ``skip``; return a within-budget mask and (position, edits, start, end)."""
        items = self._item_at[keys & _POSITION_MASK]
        positions = (keys & _POSITION_MASK) + skip
        lengths = self._lengths[items] - skip
        window_starts = positions + (keys >> 32 << self._bin_bits)
        patterns = self._codes.take(
            positions + np.arange(lengths.max())[:, None], mode="clip"
        )
        windows = codes.take(
            window_starts
            + np.arange(len(patterns) + (2 << self._bin_bits) - 1)[:, None],
            mode="clip",
        )
        edits, starts, ends = banded_edit_distances(patterns, lengths, windows)
        return edits <= self._budgets[items], np.array(
            [positions, edits, window_starts + starts, window_starts + ends]
        )


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _ALIGNMENTS_AT_ONCE]
        for start in range(0, len(values), _ALIGNMENTS_AT_ONCE)
    )


def _best(batches: list[np.ndarray]) -> np.ndarray:
    """Sort matches, one per column, by (row, position, edits, start, end) and keep the first per row and position."""
    matches = np.concatenate(batches, axis=1)
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, find_run_starts(matches[0] << 32 | matches[1])]
