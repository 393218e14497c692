"""Detect license texts and notices in documents.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum character
n-gram hash in each sliding window is kept, so any common substring of ``gram_chars + window - 1`` characters yields a
common fingerprint. An inverted index of template fingerprints selects candidate regions where many hits cluster near
one diagonal. Banded word-level alignment then determines each candidate's template coverage and span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.alignment import banded_local_alignment
from ridelake.llm.license_templates import TEMPLATES, Template
from ridelake.llm.text import (
    to_code_points,
    normalize_texts,
    hash_ngrams,
    lengths_to_offsets,
    map_text_slices,
    find_run_starts,
)

# Cap the index size because it is serialized and sent with the tasks.
MAX_TEMPLATE_CHARS = 1 << 22

_PREFILTER_BITS = 18
_MATCHES_SQL_TYPE = "ARRAY<STRUCT<license: STRING, form: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def with_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Scan each row's full ``text`` and add a ``matches`` column of license matches, ordered by position.

    Each match has a ``license``, ``form``, ``coverage``, ``start`` and ``end``. Offsets are zero-based code points,
    with ``end`` exclusive. Matching ignores case, punctuation and layout. Overlaps are resolved by most matched words,
    then highest coverage, then template order. Null or empty text has no matches. Rows are processed independently
    without a shuffle, so duplicates get the same matches and empty input produces empty output.
    """
    return docs.withColumn(
        "matches", map_text_slices((index or LicenseIndex()).scan, _MATCHES_SQL_TYPE)
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions whose hash is the minimum of at least one sliding window of size ``window``."""
    num_windows = max(len(hashes) - window + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    is_selected = np.zeros(len(hashes), bool)
    for shift in range(1, window):
        np.minimum(min_hashes, hashes[shift : shift + num_windows], out=min_hashes)
    for shift in range(window):
        is_selected[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == min_hashes
        )
    return np.flatnonzero(is_selected)


@dataclass(frozen=True)
class _CompiledTemplate:
    license: str
    form: str
    words: np.ndarray
    key_phrases: list[range]
    fingerprints: int


class LicenseIndex:
    """Inverted index of license template fingerprints.

    A region is an alignment candidate if it contains at least a ``min_shared`` fraction of a template's fingerprints on
    diagonals with gaps of at most ``band_words``. It matches if the alignment includes every key phrase and at least a
    ``min_coverage`` fraction of the template's words.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = 0.7,
        min_shared: float = 0.25,
        gram_chars: int = 10,
        window: int = 4,
        band_words: int = 32,
    ) -> None:
        if sum(len(template.wording) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates of one index may have {MAX_TEMPLATE_CHARS} characters"
            )
        self._min_coverage = min_coverage
        self._min_shared = min_shared
        self._gram_chars = gram_chars
        self._window = window
        self._band = band_words
        self._vocabulary: dict[str, int] = {}
        # Maps each fingerprint to (template ID, fingerprint index within the template, starting word position).
        self._postings: dict[int, list[tuple[int, int, int]]] = {}
        self._patterns = [
            self._add(template_id, template)
            for template_id, template in enumerate(templates)
        ]
        self._known = np.array(sorted(self._postings), np.uint32)

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        positions, fingerprints = self._fingerprints(normalized.codes)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._known % len(prefilter)] = True
        hits = np.flatnonzero(prefilter[fingerprints % len(prefilter)])
        hits = hits[np.isin(fingerprints[hits], self._known)]
        rows = np.searchsorted(normalized.bounds, positions[hits], side="right") - 1

        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in rows[find_run_starts(rows)]:
            for match in self._matches(
                normalized.codes[normalized.bounds[row] : normalized.bounds[row + 1]]
            ):
                start, last = normalized.original_position(
                    row, np.array([match["start"], match["end"] - 1])
                )
                matches[row].append(match | {"start": start, "end": last + 1})
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _fingerprints(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_ngrams(codes, self._gram_chars)
        positions = winnow(hashes, self._window)
        return positions, hashes[positions]

    def _add(self, template_id: int, template: Template) -> _CompiledTemplate:
        parts = [
            part.split()
            for part in normalize_texts(
                pa.array(re.split("[{}]", template.wording))
            ).strings()
        ]
        key_phrases = [
            range(*bounds)
            for bounds in pairwise(lengths_to_offsets([len(part) for part in parts]))
        ][1::2]
        words = [word for part in parts for word in part]
        codes = to_code_points(" ".join(words))
        positions, fingerprints = self._fingerprints(codes)
        if not len(positions):
            raise ValueError(
                f"a template of {template.license} is too short to have a fingerprint"
            )
        word_positions = np.searchsorted(np.flatnonzero(codes == ord(" ")), positions)
        for fingerprint_idx, (fingerprint, word_pos) in enumerate(
            zip(fingerprints.tolist(), word_positions.tolist())
        ):
            self._postings.setdefault(fingerprint, []).append(
                (template_id, fingerprint_idx, word_pos)
            )
        word_ids = np.array(
            [self._vocabulary.setdefault(word, len(self._vocabulary)) for word in words]
        )
        return _CompiledTemplate(
            template.license,
            template.form,
            word_ids,
            [span for span in key_phrases if span],
            len(positions),
        )

    def _matches(self, codes: np.ndarray) -> list[dict]:
        """Return the non-overlapping matches in one normalized text, with spans relative to that text."""
        word_ends = np.flatnonzero(codes == ord(" "))
        candidates = list(self._candidates(codes, word_ends))
        if not candidates:
            return []
        word_ids = np.array(
            [
                self._vocabulary.get(word, -1)
                for word in codes.tobytes().decode("utf-32-le").split()
            ]
        )
        alignments = [
            (
                -num_matched,
                -num_matched / len(self._patterns[template_id].words),
                template_id,
                first,
                last,
            )
            for template_id, low, high in candidates
            for num_matched, first, last in self._alignments(
                self._patterns[template_id], word_ids, low, high
            )
        ]

        is_covered = np.zeros(len(word_ids), bool)
        matches = []
        for _, neg_coverage, template_id, first, last in sorted(alignments):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                template = self._patterns[template_id]
                span = {
                    "start": word_ends[first - 1] + 1 if first else 0,
                    "end": word_ends[last],
                }
                matches.append(
                    {
                        "license": template.license,
                        "form": template.form,
                        "coverage": -neg_coverage,
                        **span,
                    }
                )
        return sorted(matches, key=lambda match: match["start"])

    def _candidates(
        self, codes: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template ID, lowest diagonal, highest diagonal) for clusters with enough matching fingerprints."""
        positions, fingerprints = self._fingerprints(codes)
        is_indexed = np.isin(fingerprints, self._known)
        word_positions = np.searchsorted(word_ends, positions[is_indexed])
        hits_by_template = defaultdict(list)
        for fingerprint, word_pos in zip(
            fingerprints[is_indexed].tolist(), word_positions.tolist()
        ):
            for template_id, fingerprint_idx, template_word_pos in self._postings[
                fingerprint
            ]:
                hits_by_template[template_id].append(
                    (word_pos - template_word_pos, fingerprint_idx)
                )

        for template_id, hits in hits_by_template.items():
            min_hits = self._min_shared * self._patterns[template_id].fingerprints
            if len(hits) < min_hits:
                continue
            diagonals, fingerprint_indices = np.array(sorted(hits)).T
            # Split clusters into overlapping bands to keep runtime linear when a notice repeats throughout a text.
            stride = self._band + len(self._patterns[template_id].words) // 2
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(diagonals) > self._band) + 1, len(hits)]
            ):
                if len(set(fingerprint_indices[start:end])) >= min_hits:
                    for low in range(
                        diagonals[start],
                        max(diagonals[end - 1] - stride, diagonals[start]) + 1,
                        stride,
                    ):
                        yield template_id, low, min(
                            low + 2 * stride, diagonals[end - 1]
                        )

    def _alignments(
        self, template: _CompiledTemplate, word_ids: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (matched word count, first position, last position) per match near these diagonals, best first."""
        offset = low - self._band // 4
        positions = np.arange(offset, high + self._band // 4 + len(template.words))
        window = np.where(
            (positions >= 0) & (positions < len(word_ids)),
            word_ids.take(positions, mode="clip"),
            -1,
        )
        required_word_ids = {
            template.words[pos] for phrase in template.key_phrases for pos in phrase
        }
        while required_word_ids.issubset(window.tolist()):
            alignment = dict(banded_local_alignment(template.words, window))
            if not alignment or len(alignment) < self._min_coverage * len(
                template.words
            ):
                return
            first = min(alignment.values())
            last = max(alignment.values())
            if all(
                _is_contiguous_match(phrase, alignment)
                for phrase in template.key_phrases
            ):
                yield len(alignment), offset + first, offset + last
            window[first : last + 1] = -1


def _is_contiguous_match(phrase: range, alignment: dict[int, int]) -> bool:
    return (
        all(pos in alignment for pos in phrase)
        and alignment[phrase[-1]] - alignment[phrase[0]] == len(phrase) - 1
    )
