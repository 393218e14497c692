"""Finding short phrases in texts, inside a task: exactly, and as whole words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ridelake.llm.text import normalize_texts


class PhraseIndex:
    """Some distinct folded items, none of them empty, sorted within each length."""

    def __init__(self, items: Sequence[str]) -> None:
        phrases = np.array(items)
        lengths = np.array([len(item) for item in items])
        order = np.argsort(phrases)
        by_length = (
            (length, order[lengths[order] == length]) for length in np.unique(lengths)
        )
        self._groups = [
            (length, numbers, phrases[numbers].astype(f"U{length}"))
            for length, numbers in by_length
        ]

    def quotes(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The first occurrence of each item in each text, with the fields of ``PassageIndex.quotes``."""
        folded = normalize_texts(texts)
        is_blank = folded.codes == ord(" ")
        word_starts = np.flatnonzero(np.roll(is_blank, 1))
        word_rows = np.searchsorted(folded.bounds, word_starts, side="right") - 1
        room = folded.bounds[word_rows + 1] - word_starts

        found = []
        for length, numbers, phrases in self._groups:
            words = np.flatnonzero(
                (room > length) & is_blank.take(word_starts + length, mode="clip")
            )
            stretches = (
                folded.codes[word_starts[words, None] + np.arange(length)]
                .view(phrases.dtype)
                .ravel()
            )
            nearest = np.searchsorted(phrases, stretches)
            equal = phrases.take(nearest, mode="clip") == stretches
            rows = word_rows[words[equal]]
            starts = word_starts[words[equal]] - folded.bounds[rows]
            firsts = np.unique(rows * len(phrases) + nearest[equal], return_index=True)[
                1
            ]
            found.append(
                np.array([rows, numbers[nearest[equal]], starts, starts + length - 1])[
                    :, firsts
                ]
            )

        rows, items, first, last = np.concatenate(found, axis=1)
        span = {
            "start": folded.original_position(rows, first),
            "end": folded.original_position(rows, last) + 1,
        }
        return {
            "row": rows,
            "item": items,
            "passages": np.ones_like(rows),
            "edits": np.zeros_like(rows),
            **span,
        }
