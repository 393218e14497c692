"""Language identification by cross-parsing entropy.

Based on Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences" (1993). A text is parsed into the
longest phrases that occur in a language's training sample. Each phrase is encoded as a pointer into that sample, so the
phrase count is scaled by the log of the sample size. The prediction is the language with the shortest encoding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    octet_length,
    substring,
)

from ridelake.llm.corpus import SAMPLE_HASH_BITS, draw, with_struct_fields
from ridelake.llm.suffix_automaton import count_phrases, build_transition_table
from ridelake.llm.text import LETTERS, normalize_texts, map_text_slices, sanitize_utf8
from ridelake.operators.keyed import top_n_per_key
from ridelake.sources.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Bits per phrase in addition to its pointer. Without this, a tiny sample would encode any text in very few bits.
_LENGTH_BITS = 8
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Sample size and suffix automaton for each language, with languages sorted in code point order."""

    languages: list[str]
    sample_bytes: list[int]
    tables: Broadcast


def train_language_model(
    train_df: DataFrame,
    sample_documents: int = 256,
    excerpt_chars: int = 256,
    max_model_bytes: int = 1 << 28,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` in ``train_df``.

    Each language's sample is limited to one excerpt of ``excerpt_chars`` from each of at most ``sample_documents``
    documents, both selected by hash. Rows with a null language or no letters are ignored, and empty input gives a model
    with no languages. Raises ``ValueError`` before collecting the model to the driver if it exceeds ``max_model_bytes``
    or ``MAX_LANGUAGES``.
    """
    valid_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    lang_counts = checkpoint(
        valid_df.groupBy("lang").agg(count("*").alias("documents"))
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample to about twice the sample size first, so that no task has to rank every document of a language.
    candidates = valid_df.select(
        "lang", sanitize_utf8().alias("text"), draw(0).alias("draw")
    ).join(broadcast(lang_counts), "lang")
    candidates = candidates.filter(
        col("draw") / 2.0**SAMPLE_HASH_BITS * col("documents")
        < 2 * sample_documents + 30
    )
    start = col("draw") % greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpts = candidates.select(
        "lang",
        "draw",
        substring("text", start.cast("int") + 1, excerpt_chars).alias("text"),
    )
    samples = top_n_per_key(excerpts, ["lang"], ["draw"], sample_documents)

    schema = "lang STRING, sample_bytes BIGINT, table BINARY"
    automata = checkpoint(
        samples.groupBy("lang").applyInArrow(_build_automaton, schema)
    )
    model_bytes = automata.agg(F.sum(octet_length("table"))).first()[0] or 0
    if model_bytes > max_model_bytes:
        raise ValueError(
            f"the automata take {model_bytes} bytes; sample less or raise max_model_bytes"
        )
    sorted_automata = sorted(
        automata.toArrow().to_pylist(), key=lambda automaton: automaton["lang"]
    )
    tables = [
        np.frombuffer(automaton["table"], np.int64) for automaton in sorted_automata
    ]
    return LanguageModel(
        [automaton["lang"] for automaton in sorted_automata],
        [automaton["sample_bytes"] for automaton in sorted_automata],
        train_df.sparkSession.sparkContext.broadcast(tables),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` (cross entropy), computed from each row's full ``text``.

    The score, from 0 to 1, is the predicted language's posterior among the model's languages times the fraction of
    bytes that extend a phrase. It is therefore low both for ambiguous text and for text that matches no language. Ties
    resolve to the first language. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with a score of 0 and null entropy. Rows are scored independently, so duplicates get the same prediction
    and empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs,
        map_text_slices(
            lambda texts: _predict_language(texts, model), _PREDICTION_SCHEMA
        ),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose match ratio is at least ``min_score`` for any of the model's languages.

    The match ratio is the fraction of bytes that extend a phrase, so text that matches several languages is kept. If
    the model has no languages, there is nothing to match against and only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    return docs.filter(
        map_text_slices(
            lambda texts: _matches_known_language(texts, model, min_score), "BOOLEAN"
        )
    )


def _build_automaton(excerpts: pa.Table) -> pa.Table:
    sample = "".join(
        [" ", *normalize_texts(excerpts.sort_by("rank")["text"], LETTERS).strings()]
    ).encode()
    table = build_transition_table(sample).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "sample_bytes": [len(sample)], "table": [table]}
    )


def _matches_known_language(
    texts: pa.Array, model: LanguageModel, min_score: float
) -> pa.Array:
    strings = normalize_texts(texts, LETTERS).strings()
    encoded = [f" {string}".encode() for string in strings]
    match_ratios = 1 - count_phrases(encoded, model.tables.value).min(axis=1) / [
        len(text) for text in encoded
    ]
    has_letter = np.array([any(map(str.isalpha, string)) for string in strings], bool)
    return pa.array(has_letter & (match_ratios >= min_score))


def _predict_language(texts: pa.Array, model: LanguageModel) -> pa.Array:
    strings = normalize_texts(texts, LETTERS).strings()
    lang_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    valid_rows = [
        row for row, string in enumerate(strings) if any(map(str.isalpha, string))
    ]
    if valid_rows and model.languages:
        encoded = [f" {strings[row]}".encode() for row in valid_rows]
        lengths = np.array([len(text) for text in encoded])
        phrase_counts = count_phrases(encoded, model.tables.value)
        bits = phrase_counts * (np.log2(model.sample_bytes) + _LENGTH_BITS)
        best_indices = np.arange(len(valid_rows)), bits.argmin(axis=1)
        posterior = 1 / np.exp2(bits[best_indices][:, None] - bits).sum(axis=1)
        lang_indices[valid_rows], entropies[valid_rows] = (
            best_indices[1],
            bits[best_indices] / lengths,
        )
        scores[valid_rows] = posterior * (1 - phrase_counts[best_indices] / lengths)

    predicted_langs = pa.array([UNDETERMINED, *model.languages]).take(lang_indices + 1)
    columns = [
        predicted_langs,
        pa.array(scores),
        pa.array(entropies, mask=lang_indices < 0),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])
