"""A generalized additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are an intercept plus one lookup table entry per term, where a term is a binned feature or feature pair.
The tables are learned by cyclic gradient boosting of shallow trees, and can be inspected and plotted directly.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

_FEATURE_BINS, _PAIR_BINS = 64, 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink the update for leaves with few samples.
_L2_PENALTY = 2.0


class Term(NamedTuple):
    """A lookup table with one axis per feature. ``edges`` holds the upper bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialized term. ``edges`` must have an entry for every feature of the model."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, samples[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model. It has a few thousand parameters regardless of corpus size."""

    intercept: float
    terms: list[Term]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, *, cycles: int = 60, pairs: int = 6
) -> AdditiveModel:
    """Fit a main effect per feature, then the ``pairs`` pairwise interactions that best explain the residuals.

    Unless both classes are present, the model is intercept-only and predicts the smoothed positive rate (0.5 if empty).
    """
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    main_edges, pair_edges = (
        [_bin_edges(column, n_bins) for column in samples.T]
        for n_bins in (_FEATURE_BINS, _PAIR_BINS)
    )
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, cycles)

    def compute_gain(term: Term) -> float:
        gradient, hessian = _compute_histograms(
            term, term.cells(samples), labels, log_odds
        )
        return float((gradient * _fit_tree(gradient, hessian, _TREE_DEPTH)).sum())

    interactions = sorted(
        (Term.blank(pair, pair_edges) for pair in combinations(features, 2)),
        key=compute_gain,
        reverse=True,
    )[:pairs]
    _boost(interactions, samples, labels, log_odds, cycles)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile bins (dense regions) and equal-width bins (sparse tails), with edges midway between values."""
    unique_values = np.unique(values)
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    candidate_edges = np.concatenate(
        [
            np.quantile(values, fractions),
            unique_values[0] + fractions * (unique_values[-1] - unique_values[0]),
        ]
    )
    upper_indices = np.unique(np.searchsorted(unique_values, candidate_edges, "right"))
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> None:
    """Update ``terms`` and ``log_odds`` in place. Small round-robin steps spread effects across correlated features."""
    cell_indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            step = _LEARNING_RATE * _fit_tree(
                *_compute_histograms(term, cell_indices, labels, log_odds), _TREE_DEPTH
            )
            np.add(term.table, step, out=term.table)
            log_odds += step.ravel()[cell_indices]


def _compute_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each cell of the term's table."""
    probabilities = _sigmoid(log_odds)
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree to the histograms and return the Newton step for every cell."""
    axes = [axis for axis, n_bins in enumerate(gradient.shape) if n_bins > 1]
    if not depth or not axes:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))

    def find_best_split(axis: int) -> tuple[float, int, int]:
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        cum_grad, cum_hess = (
            histogram.sum(axis=other_axes).cumsum() for histogram in (gradient, hessian)
        )
        gains = (
            cum_grad**2 / (cum_hess + _L2_PENALTY)
            + (cum_grad[-1] - cum_grad) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
        )[:-1]
        return gains.max(), axis, int(gains.argmax()) + 1

    _, axis, split_index = max(map(find_best_split, axes))
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
