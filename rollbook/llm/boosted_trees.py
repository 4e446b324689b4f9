"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import sigmoid

_BINS = 64
_L2 = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        """Predict log-odds by traversing all trees level by level and summing the leaf values."""
        n_trees, n_nodes = self.values.shape
        roots = np.arange(n_trees) * n_nodes
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                samples, self.features.take(roots + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds.take(roots + nodes))
            )
        return self.base + self.values.take(roots + nodes).sum(axis=1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit the log-odds of binary labels using Newton boosting on binned features.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features
    with constraint -1. With no training samples, the model always predicts a probability of 0.9.
    """
    prior = (labels.sum() + 0.9) / (len(labels) + 1)
    shape = n_trees, 2 ** (depth + 1) - 1
    forest = Forest(
        np.log(prior / (1 - prior)),
        np.zeros(shape, int),
        np.full(shape, np.inf),
        np.zeros(shape),
    )
    if len(samples):
        grower = _TreeGrower(samples, monotone_constraints)
        logits = np.full(len(samples), forest.base)
        for features, thresholds, values in zip(
            forest.features, forest.thresholds, forest.values, strict=True
        ):
            leaves = grower.grow(sigmoid(logits), labels, features, thresholds, values)
            values *= learning_rate
            logits += values[leaves]
    return forest


class _TreeGrower:
    """Grows histogram-based trees on a training set whose features are binned once."""

    def __init__(self, samples: np.ndarray, monotone_constraints: np.ndarray):
        self._directions = monotone_constraints
        self._edges = np.array([_bin_edges(column) for column in samples.T])
        self._bins = np.array(list(map(np.searchsorted, self._edges, samples.T)))

    def grow(
        self,
        probs: np.ndarray,
        labels: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Fill one tree's arrays in place and return the leaf index of each sample.

        A split on a constrained feature tightens its children's value bounds, so later splits
        cannot violate monotonicity. A node with no useful split sends all samples left.
        """
        grad_stats = np.array(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        node_ids = np.zeros(len(labels), int)
        bounds = np.tile([-np.inf, np.inf], (len(values), 1))
        for node in range(len(values) // 2):
            rows = np.flatnonzero(node_ids == node)
            children = [2 * node + 1, 2 * node + 2]
            node_ids[rows] = children[0]
            values[children], bounds[children] = values[node], bounds[node]
            if split := self._best_split(rows, grad_stats[:, rows], bounds[node]):
                feature, split_bin, values[children] = split
                features[node], thresholds[node] = (
                    feature,
                    self._edges[feature, split_bin],
                )
                node_ids[rows] += self._bins[feature, rows] > split_bin
                if direction := self._directions[feature]:
                    lower, upper = children[::direction]
                    bounds[lower, 1] = bounds[upper, 0] = values[children].mean()
        return node_ids

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: np.ndarray
    ) -> tuple[int, int, np.ndarray] | None:
        """Return the highest-gain split as (feature, last left bin, child values), or None."""
        bins = self._bins[:, rows]
        left = np.cumsum(
            [[np.bincount(b, stat, _BINS) for b in bins] for stat in grad_stats], 2
        )
        neg_gradient, hessian, count = np.stack([left, left[..., -1:] - left], axis=1)
        values = np.clip(neg_gradient / (hessian + _L2), *bounds)
        gains = (values * (neg_gradient - 0.5 * (hessian + _L2) * values)).sum(axis=0)
        gains = gains - gains[:, -1:]
        is_monotonic = self._directions[:, None] * (values[1] - values[0]) >= 0
        gains[~is_monotonic | (count.min(axis=0) < _MIN_LEAF_ROWS)] = 0
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature, split_bin, values[:, feature, split_bin])
            if gains.max() > 1e-9
            else None
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute bin edges: half from quantiles, half equal-width to find gaps between clusters."""
    values = np.unique(column)
    quantile_edges = np.quantile(
        column, np.arange(1, _BINS // 2 + 1) / (_BINS // 2 + 1)
    )
    uniform_edges = np.linspace(values[0], values[-1], _BINS // 2)[:-1]
    lower_indices = (
        np.searchsorted(values, np.sort([*quantile_edges, *uniform_edges]), "right") - 1
    )
    return (values[lower_indices] + values.take(lower_indices + 1, mode="clip")) / 2
