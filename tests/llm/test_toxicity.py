"""The abusive language in this file is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.label_model import UNKNOWN, fit_label_model
from ridelake.llm.toxic_voters import LABELING_FUNCTIONS, apply_labeling_functions
from ridelake.llm.toxicity import train_toxicity_model, with_toxicity
from tests.llm.made_up import (
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

LEXICON_WORDS = ["idiot", "moron", "stupid", "pathetic", "bullshit"]
OUT_OF_LEXICON_WORDS = ["grawlix", "snarfle", "blorpt", "zzgrak"]


def corpus(seed, toxic_words):
    """Generate (doc_id, text) rows in which every sixth document is toxic."""
    rng = random.Random(seed)
    token_lists = [
        words(rng, rng.randint(30, 150)) + rng.choices(toxic_words, k=5 * (n % 6 == 0))
        for n in range(600)
    ]
    return [
        (n, " ".join(rng.sample(tokens, len(tokens))))
        for n, tokens in enumerate(token_lists)
    ]


def accuracy(spark, model, toxic_words):
    scored = with_toxicity(documents(spark, corpus(99, toxic_words)), model).collect()
    return np.mean([(row.score >= 0.3) == (row.doc_id % 6 == 0) for row in scored])


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(19)
    y_true = rng.random(50_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.7, 0.5, 0.6, 0.4, 0.3, 0], [0.02, 0.05, 0.01, 0.2, 0.3, 0]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 1] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies[:5] == pytest.approx(
        [y_true[votes[:, lf_index]].mean() for lf_index in range(5)], abs=0.04
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 5, 1]
    assert model.correlations[1, 6] > 0.9 > 0.05 > abs(model.correlations[0, 2])
    correlated_votes = np.array([[False, True, False, False, False, False, True]])
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        y_true[(votes == correlated_votes).all(axis=1)].mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("You are such an IDIOT.", {"insults", "name_calling"}),
        ("Shut up or I will hurt you", {"dismissal", "threat"}),
        ("Quel crétin, sh*t", {"french_abuse", "masked_profanity"}),
        ("Take out the trash. " + "More chores follow. " * 400, set()),
        ("Scunthorpe has classic trashcans", set()),
        ("", set()),
    ],
)
def test_labeling_functions_fire_only_on_matching_text(text, names):
    (vote_mask,) = apply_labeling_functions(
        pa.array([text]), LABELING_FUNCTIONS
    ).to_pylist()
    assert {
        lf.name for bit, lf in enumerate(LABELING_FUNCTIONS) if vote_mask >> bit & 1
    } == names


def test_classifier_learns_out_of_lexicon_words_from_weak_supervision(spark):
    model = train_toxicity_model(
        documents(spark, corpus(20, LEXICON_WORDS + OUT_OF_LEXICON_WORDS))
    )
    weights = dict(zip(model.vocabulary, model.weights))
    assert all(weights[word] > 0 for word in OUT_OF_LEXICON_WORDS)
    assert accuracy(spark, model, LEXICON_WORDS + OUT_OF_LEXICON_WORDS) > 0.98


def test_classifier_learns_out_of_lexicon_words_from_gold_labels(spark):
    edge_cases = [
        (600, None),
        (601, ""),
        (None, "ka"),
        (None, "ka"),
        (602, generate_text(random.Random(21), 300_000) + " idiot"),
    ]
    docs = with_clashing_columns(
        documents(spark, corpus(22, OUT_OF_LEXICON_WORDS) + edge_cases)
    )
    labels = [(n, int(n % 6 == 0)) for n in range(200)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (300, None),
        (600, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        docs, table(spark, labels, "doc_id BIGINT, toxic INT"), training_rows=400
    )
    assert accuracy(spark, model, OUT_OF_LEXICON_WORDS) > 0.98
    scores = [
        row.score
        for row in with_toxicity(
            docs.filter("doc_id >= 600 OR doc_id IS NULL"), model
        ).collect()
    ]
    assert len(scores) == len(edge_cases) and all(0 <= score < 0.3 for score in scores)


def test_non_toxic_corpus_yields_low_scores(spark):
    docs = documents(spark, [(1, "kind words"), (2, None)])
    assert all(
        row.score < 0.1
        for row in with_toxicity(docs, train_toxicity_model(docs)).collect()
    )
