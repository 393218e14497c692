"""Term counting (words and their stems) and selection of the terms that predict a label."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from ridelake.llm.text import normalize_texts, iter_slices, split_words
from ridelake.sources.workspace import checkpoint

# A stem is a word prefix of one of these lengths plus "*". It covers inflections and compounds in any language.
STEM_LENGTHS = (5, 7)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix with entries sorted by row."""

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    variants: np.ndarray  # number of distinct words contributing to each count
    lengths: np.ndarray  # word count per text


def count_terms(texts: pa.Array, vocabulary: list[str] | None = None) -> TermCounts:
    """Normalize the texts and count their terms, restricted to ``vocabulary`` if given."""
    words = split_words(pa.array(normalize_texts(texts).strings(), pa.string()))
    word_lengths = pc.utf8_length(words.vocabulary)
    forms = [words.vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(word_lengths, length), stems, None))
    terms = (
        pa.concat_arrays(forms).drop_null().unique()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )
    term_ids_by_word = (
        pc.index_in(pa.concat_arrays(forms), terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )

    in_vocab = (term_ids_by_word >= 0).any(axis=0)[words.ids]
    word_keys, word_counts = np.unique(
        (words.rows[in_vocab] << 32) | words.ids[in_vocab], return_counts=True
    )
    term_ids = term_ids_by_word[:, word_keys & 0xFFFFFFFF]
    form_indices, word_indices = np.nonzero(term_ids >= 0)
    term_keys = (word_keys[word_indices] >> 32 << 32) | term_ids[
        form_indices, word_indices
    ]
    unique_keys, inverse, variants = np.unique(
        term_keys, return_inverse=True, return_counts=True
    )
    counts = np.bincount(inverse, word_counts[word_indices])
    return TermCounts(
        terms,
        unique_keys >> 32,
        unique_keys & 0xFFFFFFFF,
        counts,
        variants,
        words.counts,
    )


def select_predictive_terms(
    examples: DataFrame, max_terms: int, min_precision: float, min_g_statistic: float
) -> list[str]:
    """Return up to ``max_terms`` terms in ``text`` that predict a high ``label`` (0 to 1), most significant first.

    Each term occurrence is an observation: a word counts once per text, and a stem once per distinct matching word.
    A term qualifies if its mean label is at least ``min_precision`` and its G statistic against the base rate is at
    least ``min_g_statistic``. The base rate is computed over all terms to account for long texts containing more terms.
    """
    partial_sums = examples.select("text", "label").mapInArrow(
        _sum_labels_by_term, "term STRING, uses DOUBLE, positive DOUBLE"
    )
    term_stats = checkpoint(
        partial_sums.groupBy("term").agg(
            F.sum("uses").alias("uses"), F.sum("positive").alias("positive")
        )
    )
    base_rate = term_stats.agg(F.sum("positive") / F.sum("uses")).first()[0]
    if not base_rate or base_rate >= 1:
        return []

    def g_component(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("uses") * rate))
        ).otherwise(0)

    positive = col("positive")
    g_statistic = F.round(
        g_component(positive, base_rate)
        + g_component(col("uses") - positive, 1 - base_rate),
        6,
    )
    candidates = term_stats.filter(
        (positive / col("uses") >= max(min_precision, base_rate))
        & (g_statistic >= min_g_statistic)
    )
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _sum_labels_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_offset, texts in iter_slices(batch["text"]):
            term_counts = count_terms(texts)
            occurrences, label_sums = (
                np.bincount(
                    term_counts.terms,
                    term_counts.variants * weights,
                    len(term_counts.vocabulary),
                ).astype(float)
                for weights in (1, labels[row_offset + term_counts.rows])
            )
            yield pa.record_batch(
                {
                    "term": term_counts.vocabulary,
                    "uses": occurrences,
                    "positive": label_sums,
                }
            ).filter(occurrences > 0)
