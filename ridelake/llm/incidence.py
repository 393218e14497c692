"""Build and multiply blocks of the document-by-shingle incidence matrix within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridelake.llm.text import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    iter_slices,
    split_words,
)

_PANEL_COLUMNS = 1024


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_size`` words yields
    one shingle, and a text with no words yields none.
    """
    shingle_sets = []
    for _, text_slice in iter_slices(texts):
        words = split_words(pc.ascii_lower(text_slice))
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )

        # Zero-pad the end of each text so that even a short one fills its first shingle.
        offsets = lengths_to_offsets(words.counts + shingle_size - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
        hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)

        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        for start, count in zip(offsets.tolist(), shingle_counts.tolist()):
            shingles = np.sort(hashes[start : start + count])
            shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def count_overlaps(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply a sparse binary matrix by its transpose. Each row is given as its distinct column indices.

    Columns are renumbered by first appearance and processed in panels. Each panel uses a dense multiplication over only
    the rows that have an entry in it, so disjoint rows add almost no cost.
    """
    counts = np.zeros((len(rows), len(rows)), np.int32)
    _, first_indices, column_ids = np.unique(
        np.concatenate(rows), return_index=True, return_inverse=True
    )
    panel_ids, panel_cols = np.divmod(
        np.argsort(np.argsort(first_indices))[column_ids], _PANEL_COLUMNS
    )
    order = np.argsort(panel_ids, kind="stable")
    entry_rows = lengths_to_segment_ids([len(row) for row in rows])[order]
    panel_cols = panel_cols[order]

    for start, end in pairwise([*find_run_starts(panel_ids[order]), len(order)]):
        active_rows = entry_rows[start:end][find_run_starts(entry_rows[start:end])]
        panel = np.zeros((len(active_rows), _PANEL_COLUMNS), np.float32)
        panel[
            np.searchsorted(active_rows, entry_rows[start:end]), panel_cols[start:end]
        ] = 1
        counts[np.ix_(active_rows, active_rows)] += (panel @ panel.T).astype(np.int32)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its component's smallest index, or -1 if it has no edges."""
    roots = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
