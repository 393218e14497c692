"""Generative label model that combines the votes of labeling functions (LFs) into probabilistic labels.

Based on Ratner et al., "Data Programming" (2016). Each document has a latent class, and each LF fires or abstains with
a class-conditional probability. LFs that are correlated given the class would be double counted, so each LF may also
depend on one parent LF. These dependencies form the forest that maximises conditional mutual information (Chow and Liu,
1968). All parameters are estimated by expectation maximisation (EM) from the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds the size of the vote pattern table, regardless of corpus size.
MAX_LABELING_FUNCTIONS = 20
UNKNOWN = -1

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
# Prior probability of a positive label, and of an LF firing.
_RARE_THRESHOLD = 0.01


@dataclass(frozen=True)
class LabelModel:
    prior: float  # fraction of positive documents
    parents: np.ndarray  # index of each LF's parent, or its own index if it has none
    firing: np.ndarray  # P(fires), indexed by class, LF and whether its parent fires
    accuracies: np.ndarray  # P(positive | fires) per LF
    correlations: np.ndarray  # pooled within-class correlations between LFs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(positive) for each row of a boolean matrix with one column per LF."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            firing_probs = self.firing[:, lf, votes[:, parent].astype(int)]
            neg_likelihood, pos_likelihood = np.where(
                votes[:, lf], firing_probs, 1 - firing_probs
            )
            log_odds += np.log(pos_likelihood / neg_likelihood)
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, gold_labels: np.ndarray
) -> LabelModel:
    """Fit a label model to the patterns in ``votes``, weighted by their ``counts``.

    ``gold_labels`` is 0 or 1 for documents with a trusted label, which anchor the classes, and ``UNKNOWN`` otherwise.
    Fitting also works without gold labels, assuming that an LF is correct more often than not when it fires.
    """
    posteriors = np.where(
        gold_labels == UNKNOWN,
        1 - (1 - _RARE_THRESHOLD) * 0.5 ** votes.sum(axis=1),
        gold_labels,
    )
    # Inaccurate early posteriors make independent LFs look correlated, so add the strongest dependencies first.
    for min_strength in (0.5, 0.1, 0.02, 0):
        for _ in range(_MAX_ITERATIONS):
            pair_counts = _compute_pair_counts(votes, counts, posteriors)
            model = _estimate_parameters(
                pair_counts, _learn_dependency_forest(pair_counts, min_strength)
            )
            previous = posteriors
            posteriors = np.where(
                gold_labels == UNKNOWN, model.posterior(votes), gold_labels
            )
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                break
    return model


def _compute_pair_counts(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return expected document counts, indexed by (class, LF i, LF j, whether i fires, whether j fires)."""
    contingency_tables = []
    for weights in (counts * (1 - posteriors), counts * posteriors):
        both = np.array([weights[fires] @ votes[fires] for fires in votes.T])
        only_first = both.diagonal()[:, None] - both
        neither = weights.sum() - both - only_first - only_first.T
        contingency_tables.append([[neither, only_first.T], [only_first, both]])
    return np.maximum(contingency_tables, 0).transpose(0, 3, 4, 1, 2)


def _estimate_parameters(pair_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
    lf_indices = np.arange(len(parents))
    class_counts = pair_counts[:, 0, 0].sum(axis=(1, 2))
    vote_counts = pair_counts[:, lf_indices, lf_indices, 1, 1]
    prior = (class_counts[1] + _RARE_THRESHOLD) / (class_counts.sum() + 1)

    # Smooth each rate towards the next coarser one with a pseudocount of 1, so an LF that never fires is uninformative.
    overall_rate = (vote_counts.sum(axis=0) + _RARE_THRESHOLD) / (
        class_counts.sum() + 1
    )
    rate_by_class = (vote_counts + overall_rate) / (class_counts[:, None] + 1)
    parent_pair_counts = pair_counts[:, lf_indices, parents]
    rate_by_parent = (parent_pair_counts[:, :, 1] + rate_by_class[..., None]) / (
        parent_pair_counts.sum(axis=2) + 1
    )
    firing_probs = np.where(
        (parents == lf_indices)[:, None], rate_by_class[..., None], rate_by_parent
    )

    expected = (
        vote_counts[:, :, None]
        * vote_counts[:, None, :]
        / np.maximum(class_counts, 1e-12)[:, None, None]
    )
    covariances = (pair_counts[..., 1, 1] - expected).sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    accuracies = (vote_counts[1] + prior) / (vote_counts.sum(axis=0) + 1)
    correlations = covariances / np.outer(std_devs, std_devs)
    return LabelModel(
        prior, parents, firing_probs.clip(1e-12, 1 - 1e-12), accuracies, correlations
    )


def _learn_dependency_forest(
    pair_counts: np.ndarray, min_strength: float
) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, using Prim's algorithm.

    An edge's weight must exceed both the BIC penalty for its two parameters and ``min_strength`` times the largest
    edge weight.
    """
    marginal_products = pair_counts.sum(axis=4, keepdims=True) * pair_counts.sum(
        axis=3, keepdims=True
    )
    expected = marginal_products / np.maximum(
        pair_counts.sum(axis=(3, 4), keepdims=True), 1e-12
    )
    mutual_info = (
        pair_counts * np.log((pair_counts + 1e-12) / (expected + 1e-12))
    ).sum(axis=(0, 3, 4))
    gains = mutual_info - max(
        np.log(pair_counts[:, 0, 0].sum() + 2),
        min_strength * np.triu(mutual_info, 1).max(),
    )

    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    return parents
