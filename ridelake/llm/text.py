"""Task-local array operations on batches of texts: size-bounded slicing, normalization and tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ridelake.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 13

# Major Unicode categories that count as word characters.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

_SPACE = ord(" ")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(column))


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to ``column`` one slice at a time, producing a value of ``return_type`` for each text."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_slices(texts)]
        )

    return apply_to_slices(sanitize_utf8(column))


def iter_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (row offset, slice) pairs without splitting a text. A slice exceeds ``SLICE_BYTES`` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = find_run_starts(
        byte_offsets // SLICE_BYTES + np.arange(len(texts)) // SLICE_ROWS
    )
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        yield start, texts[start:end]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment ID of each element in consecutive segments with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of ``size`` characters. The high bits are the best distributed."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(size):
        hashes += codes[shift : shift + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts normalized to lowercase words, each followed by one space, stored as a single array of code points."""

    codes: np.ndarray
    bounds: (
        np.ndarray
    )  # start offset of each text in ``codes``, followed by the final end offset
    _origins: np.ndarray
    _original_bounds: np.ndarray

    def strings(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def original_position(
        self, row: np.ndarray | int, position: np.ndarray | int
    ) -> np.ndarray:
        """Map ``position`` in a normalized text to its code point offset in the original text."""
        return self._origins[self.bounds[row] + position] - self._original_bounds[row]


def normalize_texts(
    texts: pa.Array, categories: str = LETTERS_AND_DIGITS
) -> NormalizedTexts:
    """Lowercase the texts and treat each run of characters outside ``categories`` as a single word separator."""
    strings = texts.to_pylist()
    original = to_code_points(" ".join([*strings, ""]))
    present = np.zeros(original.max(initial=0) + 1, bool)
    present[:128] = present[original[original >= 128]] = True
    table = np.full(len(present), _SPACE, np.uint32)
    for character in map(chr, np.flatnonzero(present)):
        if unicodedata.category(character)[0] in categories:
            table[ord(character)] = ord(character.lower()[0])

    codes = table.take(original)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    positions = np.flatnonzero(keep_mask)
    original_bounds = lengths_to_offsets([len(string) + 1 for string in strings])
    return NormalizedTexts(
        codes.take(positions),
        np.searchsorted(positions, original_bounds),
        positions,
        original_bounds,
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    ids: np.ndarray  # index of each word in ``vocabulary``
    rows: np.ndarray  # row index of the text containing each word
    counts: np.ndarray  # word count per text


def split_words(texts: pa.Array) -> Words:
    """Tokenize the texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_empty = ids != encoded.dictionary.index("").as_py()
    rows = lengths_to_segment_ids(tokens.value_lengths().to_numpy())[non_empty]
    return Words(
        encoded.dictionary,
        ids[non_empty],
        rows,
        np.bincount(rows, minlength=len(texts)),
    )
