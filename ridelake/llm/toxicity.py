"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every document. Ground-truth labels, if provided, are used to learn
   additional lexicons, which cover words and languages missing from the predefined lists.
2. Spark counts the vote patterns over the whole corpus. From those counts ``label_model`` estimates the accuracies and
   correlations of the labeling functions and assigns each pattern a probability.
3. A logistic regression on words and stems is trained on these probabilistic labels. It generalizes beyond the labeling
   functions and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridelake.llm.corpus import SAMPLE_HASH_BITS, draw
from ridelake.llm.label_model import (
    MAX_LABELING_FUNCTIONS,
    UNKNOWN,
    LabelModel,
    fit_label_model,
)
from ridelake.llm.terms import TermCounts, count_terms, select_predictive_terms
from ridelake.llm.text import (
    lengths_to_offsets,
    map_text_slices,
    sanitize_utf8,
    iter_slices,
)
from ridelake.llm.toxic_voters import (
    LABELING_FUNCTIONS,
    Lexicon,
    LabelingFunction,
    apply_labeling_functions,
)
from ridelake.sources.workspace import checkpoint

_LEARNED_LEXICONS = 8
_LEARNED_TERMS = 512
# About one term in 100,000 reaches this G statistic by chance.
_MIN_EVIDENCE = 18.0
_REG_PARAM = 0.005
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier (``vocabulary``, ``weights``, ``intercept``), with its labeling functions and label model."""

    vocabulary: list[str]
    weights: np.ndarray
    intercept: float
    voters: Sequence[LabelingFunction]
    label_model: LabelModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    training_rows: int = 30_000,
    vocabulary_size: int = 4096,
) -> ToxicityModel:
    """Train on ``docs``, with optional ground-truth ``labels`` (``doc_id``, ``toxic`` 0 or 1) for a subset of them.

    The label model is fitted on the votes for all documents. The learned lexicons and the classifier are each fitted on
    a hash-based sample of up to roughly ``training_rows`` documents, deduplicated by text.

    Labels with a null ID or value are ignored, and conflicting labels resolve to toxic. If no text looks toxic, or the
    input is empty, the classifier uses no terms and gives every text the same low score.
    """
    if not 1 <= len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters")
    spark = docs.sparkSession
    labels = (
        spark.createDataFrame([], "doc_id BIGINT, toxic INT")
        if labels is None
        else labels
    )
    ground_truth = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    ground_truth = checkpoint(
        ground_truth.agg(F.max("toxic").cast("bigint").alias("known"))
    )

    labeling_functions = [
        *labeling_functions,
        *_learn_lexicons(
            docs,
            ground_truth,
            training_rows,
            MAX_LABELING_FUNCTIONS - len(labeling_functions),
        ),
    ]
    votes = map_text_slices(
        lambda texts: apply_labeling_functions(texts, labeling_functions), "BIGINT"
    ).alias("votes")
    is_sampled = draw(1) / 2.0**SAMPLE_HASH_BITS * docs.count() < training_rows
    doc_votes = docs.select(
        "doc_id", votes, when(is_sampled, sanitize_utf8()).alias("text")
    )
    doc_votes = checkpoint(
        doc_votes.join(ground_truth, "doc_id", "left").fillna(UNKNOWN, ["known"])
    )

    # Collects at most three rows for each of the 2 ** MAX_LABELING_FUNCTIONS vote patterns.
    patterns = (
        doc_votes.groupBy("votes", "known").count().orderBy("votes", "known").toArrow()
    )
    masks, known_labels, counts = (
        patterns[name].to_numpy() for name in ("votes", "known", "count")
    )
    fired = np.column_stack(
        [masks & (1 << bit) > 0 for bit in range(len(labeling_functions))]
    )
    label_model = fit_label_model(fired, counts, known_labels)
    soft_labels = np.where(
        known_labels == UNKNOWN, label_model.posterior(fired), known_labels
    )
    soft_labels = spark.createDataFrame(
        pa.table({"votes": masks, "known": known_labels, "label": soft_labels})
    )

    examples = _deduplicate_examples(
        doc_votes.where("text IS NOT NULL").join(
            broadcast(soft_labels), ["votes", "known"]
        )
    )
    vocabulary = select_predictive_terms(examples, vocabulary_size, 0.5, _MIN_EVIDENCE)
    lexicon_terms = {
        term
        for lf in labeling_functions
        if isinstance(lf, Lexicon)
        for term in lf.terms
    }
    vocabulary = sorted({*vocabulary, *lexicon_terms})
    return ToxicityModel(
        vocabulary,
        *_fit_classifier(examples, vocabulary, label_model.prior),
        labeling_functions,
        label_model,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's full ``text`` is toxic.

    A null or empty text gets the same score as one with no vocabulary terms. Rows are scored independently, without a
    shuffle, so duplicates get the same score and empty input produces empty output.
    """
    vocabulary = model.vocabulary
    weights = model.weights
    intercept = model.intercept

    def score_texts(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, vocabulary)
        margins = intercept + np.bincount(
            term_counts.rows,
            weights[term_counts.terms] * _compute_feature_values(term_counts),
            len(texts),
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return docs.withColumn("score", map_text_slices(score_texts, "DOUBLE"))


def _learn_lexicons(
    docs: DataFrame, ground_truth: DataFrame, training_rows: int, max_lexicons: int
) -> list[Lexicon]:
    """Distribute terms that predict the ground truth round-robin across lexicons, so they can corroborate each other."""
    sample = ground_truth.orderBy(xxhash64("doc_id"), "doc_id").limit(training_rows)
    labeled_docs = docs.select("doc_id", sanitize_utf8().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = _deduplicate_examples(
        labeled_docs.withColumn("label", col("known").cast("double"))
    )
    terms = select_predictive_terms(examples, _LEARNED_TERMS, 0.7, _MIN_EVIDENCE)
    num_lexicons = min(_LEARNED_LEXICONS, max_lexicons, len(terms))
    return [
        Lexicon(f"learned_{index + 1}", terms[index::num_lexicons])
        for index in range(num_lexicons)
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    return checkpoint(examples.groupBy("text").agg(avg("label").alias("label")))


def _compute_feature_values(term_counts: TermCounts) -> np.ndarray:
    """Return the square root of relative term frequency, which downweights repeats and isolated hits in long texts."""
    return np.sqrt(term_counts.counts / term_counts.lengths[term_counts.rows])


def _fit_classifier(
    examples: DataFrame, vocabulary: list[str], prior: float
) -> tuple[np.ndarray, float]:
    """Minimize the expected log loss: each text appears in both classes, weighted by its probabilistic label."""
    num_examples, label_sum = examples.agg(count("*"), F.sum("label")).first()
    if not vocabulary or not num_examples or not 0 < label_sum < num_examples:
        return np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior)))
    vector_type = to_arrow_type(VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_slices(batch["text"]):
                features = _to_sparse_vectors(
                    count_terms(texts, vocabulary), vector_type
                )
                yield pa.record_batch(
                    {
                        "features": features,
                        "label": batch["label"][row_offset : row_offset + len(texts)],
                    }
                )

    schema = StructType().add("features", VectorUDT()).add("label", "double")
    vectors = checkpoint(examples.mapInArrow(vectorize, schema))
    weighted_examples = vectors.selectExpr(
        "features", "stack(2, 1D, label, 0D, 1 - label) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / num_examples,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(
        weighted_examples.where("weight > 0").coalesce(
            num_examples // _EXAMPLES_PER_TASK + 1
        )
    )
    return model.coefficients.toArray(), model.intercept


def _to_sparse_vectors(term_counts: TermCounts, vector_type: pa.StructType) -> pa.Array:
    """Convert each row to a Spark ML sparse vector: a struct of type tag (0 for sparse), size, indices and values."""
    num_rows = len(term_counts.lengths)
    offsets = lengths_to_offsets(
        np.bincount(term_counts.rows, minlength=num_rows)
    ).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (term_counts.terms, _compute_feature_values(term_counts))
    ]
    children = zip(
        [
            pa.repeat(0, num_rows),
            pa.repeat(len(term_counts.vocabulary), num_rows),
            *lists,
        ],
        vector_type,
    )
    return pa.StructArray.from_arrays(
        [array.cast(field.type) for array, field in children], type=vector_type
    )
