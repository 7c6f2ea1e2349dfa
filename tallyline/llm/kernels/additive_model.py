"""Generalised additive model with pairwise interactions (GA2M), fitted by cyclic boosting.

Based on Lou et al., "Accurate intelligible models with pairwise interactions" (2013).
The log-odds are a sum of terms, each a lookup table over the bins of one or two features.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

_MAIN_BINS, _PAIR_BINS = 64, 16
_MAIN_EFFECT_SPLITS = 2
_LEARNING_RATE = 0.1
_MAX_CYCLES, _PATIENCE = 300, 10

# Hold out every fifth row as a validation set for early stopping.
_VALIDATION_STEP = 5

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup ``table`` with one axis per feature and ``cuts`` as bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_cuts: Sequence[np.ndarray]) -> Term:
        """Create a term with a zero-initialised table."""
        cuts = tuple(all_cuts[feature] for feature in features)
        return cls(features, cuts, np.zeros([len(edges) + 1 for edges in cuts]))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(cuts, rows[:, i])
            for i, cuts in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an ``intercept`` plus a sum of ``terms``."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, interactions: int
    ) -> AdditiveModel:
        """Fit the main effects, then the interactions that best explain the residuals.

        Labels must be in [0, 1]. With too few rows for validation, only the intercept is fitted.
        """
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        )
        if len(rows) < _VALIDATION_STEP:
            return model
        features = range(rows.shape[1])
        main_cuts, pair_cuts = (
            [_compute_bin_edges(values, n) for values in rows.T]
            for n in (_MAIN_BINS, _PAIR_BINS)
        )
        model = model._boosted(
            [Term.blank((i,), main_cuts) for i in features], rows, labels
        )

        predictions = model.probabilities(rows)

        def interaction_gain(pair: Term) -> float:
            return _fit_interaction_tree(
                _build_gradient_histogram(pair, pair.cells(rows), labels, predictions)
            )[0]

        pairs = (Term.blank(pair, pair_cuts) for pair in combinations(features, 2))
        return model._boosted(
            heapq.nlargest(interactions, pairs, key=interaction_gain), rows, labels
        )

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus every term's contribution."""
        total = np.full(len(rows), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(rows))
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _sigmoid(self.log_odds(rows))

    def _boosted(
        self, terms: list[Term], rows: np.ndarray, labels: np.ndarray
    ) -> AdditiveModel:
        """Boost the terms round-robin with shallow trees until validation loss stops improving."""
        is_validation = np.arange(len(rows)) % _VALIDATION_STEP == 0
        order = np.argsort(is_validation, kind="stable")
        split = int((~is_validation).sum())
        rows, labels = rows[order], labels[order]
        logits, cells = self.log_odds(rows), [term.cells(rows) for term in terms]

        def validation_loss() -> float:
            return float(
                np.sum(
                    np.logaddexp(0, logits[split:]) - labels[split:] * logits[split:]
                )
            )

        best_terms = ()
        best_loss = validation_loss()
        best_cycle = 0
        for cycle in range(_MAX_CYCLES):
            for i, (term, term_cells) in enumerate(zip(terms, cells)):
                hist = _build_gradient_histogram(
                    term, term_cells[:split], labels[:split], _sigmoid(logits[:split])
                )
                tree = (
                    _fit_main_effect_tree(hist)
                    if len(term.features) == 1
                    else _fit_interaction_tree(hist)[1]
                )
                terms[i] = replace(term, table=term.table + _LEARNING_RATE * tree)
                logits += _LEARNING_RATE * tree.take(term_cells)
            if (loss := validation_loss()) < best_loss:
                best_terms = tuple(terms)
                best_loss = loss
                best_cycle = cycle
            elif cycle - best_cycle >= _PATIENCE:
                break
        return replace(self, terms=self.terms + best_terms)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place edges at evenly spaced quantiles and in the widest gaps, which often divide classes."""
    sorted_values = np.sort(values)
    widest_gaps = np.argsort(np.diff(sorted_values), kind="stable")[-num_bins // 4 :]
    quantiles = np.linspace(0, len(values) - 2, num_bins - num_bins // 4 + 1)[
        1:-1
    ].astype(int)
    indices = np.concatenate([widest_gaps, quantiles])
    return np.unique((sorted_values[indices] + sorted_values[indices + 1]) / 2)


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Sum the log loss's negative gradients and Hessians per cell, stacked on the last axis."""
    derivatives = labels - predictions, predictions * (1 - predictions)
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_REGULARIZATION)


def _find_best_split(hist: np.ndarray) -> tuple[float, int]:
    """Return the gain of a 1-D histogram's best split and the number of bins to its left."""
    left_sums = np.cumsum(hist, axis=0)
    gains = _gain(left_sums) + _gain(left_sums[-1] - left_sums) - _gain(left_sums[-1])
    return float(gains.max()), int(gains.argmax()) + 1


def _fit_main_effect_tree(
    hist: np.ndarray, cuts: int = _MAIN_EFFECT_SPLITS
) -> np.ndarray:
    """Split a 1-D histogram greedily and return the Newton step of each bin's leaf."""
    edges = [0, len(hist)]
    for _ in range(cuts):
        candidates = [
            (*_find_best_split(hist[start:stop]), start)
            for start, stop in zip(edges, edges[1:])
        ]
        _, left_size, start = max(candidates)
        edges = sorted({*edges, start + left_size})
    leaf_sums = np.add.reduceat(hist, edges[:-1])
    return np.repeat(
        leaf_sums[:, 0] / (leaf_sums[:, 1] + _L2_REGULARIZATION), np.diff(edges)
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Split one axis, then each half on the other; return the best tree's gain and Newton steps."""
    candidates = []
    for axis in (0, 1):
        grid = hist.swapaxes(0, axis)
        prefix_sums = grid.cumsum(axis=0).cumsum(axis=1)
        gains = sum(
            (_gain(half) + _gain(half[:, -1:] - half)).max(axis=1)
            for half in (prefix_sums, prefix_sums[-1] - prefix_sums)
        )
        split = int(gains.argmax()) + 1
        steps = np.empty(grid.shape[:2])
        for half in (slice(split), slice(split, None)):
            steps[half] = _fit_main_effect_tree(grid[half].sum(axis=0), cuts=1)
        candidates.append((float(gains.max()), steps.swapaxes(0, axis)))
    return max(candidates, key=lambda candidate: candidate[0])
