"""Histogram-based decision trees and gradient-boosted trees, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts ``bias`` plus the sum of leaf values. Arrays except ``roots`` are indexed by node.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise.
    A leaf is its own left child and has an infinite threshold, so rows that reach it early stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict by traversing the trees one level at a time, vectorised over all rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def as_column(self, features: Sequence[Column]) -> Column:
        """Return the equivalent of `predict` as nested CASE expressions. Suitable for a few small trees."""

        def build_subtree_expr(node: int) -> Column:
            if self.left[node] == node:
                return F.lit(float(self.value[node]))
            goes_right = features[self.feature[node]] > float(self.threshold[node])
            return F.when(
                goes_right, build_subtree_expr(self.left[node] + 1)
            ).otherwise(build_subtree_expr(self.left[node]))

        return sum(map(build_subtree_expr, self.roots), F.lit(self.bias))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    min_gain: float = _MIN_SPLIT_GAIN,
) -> Forest:
    """Fit a single tree by minimising Gini impurity. It predicts the fraction of label 1 in a row's leaf.

    A split must reduce the sum of squared errors by more than ``min_gain``; isolating one row gains less than 1.
    """
    builder = _TreeBuilder(features, depth, min_gain=min_gain)
    builder.add_tree(
        -labels.astype(float), np.ones(len(labels)), np.arange(features.shape[1])
    )
    return builder.forest(bias=0.0)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
    min_leaf_rows: int,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. The forest predicts the log odds of label 1.

    Each tree uses a random half of the features, so no single feature dominates when labelled data is scarce.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    builder = _TreeBuilder(
        features, depth, min_leaf_rows, ridge=1.0, shrinkage=learning_rate
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    for _ in range(trees):
        probs = sigmoid(log_odds)
        log_odds += builder.add_tree(
            probs - labels,
            probs * (1 - probs),
            rng.permutation(n_features)[n_features // 2 :],
        )
    return builder.forest(bias)


@dataclass
class _TreeBuilder:
    """Bin the features once, then grow trees from gradient histograms."""

    features: np.ndarray
    depth: int
    min_leaf_rows: int = 1
    min_gain: float = _MIN_SPLIT_GAIN
    ridge: float = 1e-9
    shrinkage: float = 1.0

    def __post_init__(self):
        self.bins = np.column_stack(
            [np.searchsorted(_bin_edges(column), column) for column in self.features.T]
        )
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self.roots: list[int] = []

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        """Grow a tree on the features in ``feature_ids`` and return its prediction for each training row."""
        bins = self.bins[:, feature_ids]
        predictions = np.zeros(len(gradients))
        self.roots.append(len(self.nodes))
        self.nodes.append(None)
        stack = [(self.roots[-1], np.arange(len(gradients)), 0)]
        while stack:
            node, rows, level = stack.pop()
            split = (
                self._best_split(bins[rows], gradients[rows], hessians[rows])
                if level < self.depth
                else None
            )
            if split is None:
                leaf_value = (
                    -self.shrinkage
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + self.ridge)
                )
                self.nodes[node], predictions[rows] = (
                    0,
                    np.inf,
                    node,
                    leaf_value,
                ), leaf_value
                continue
            column, split_bin = split
            goes_left = bins[rows, column] <= split_bin
            values = self.features[rows, feature_ids[column]]
            left = len(self.nodes)
            self.nodes[node] = (
                feature_ids[column],
                (values[goes_left].max() + values[~goes_left].min()) / 2,
                left,
                0.0,
            )
            self.nodes += [None, None]
            stack += [
                (left, rows[goes_left], level + 1),
                (left + 1, rows[~goes_left], level + 1),
            ]
        return predictions

    def forest(self, bias: float) -> Forest:
        return Forest(
            *map(np.array, zip(*self.nodes)), np.array(self.roots), self.depth, bias
        )

    def _best_split(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        n_features = bins.shape[1]
        flat_bins = (bins + BINS * np.arange(n_features)).ravel()

        def sum_per_child(weights: np.ndarray | None) -> np.ndarray:
            left = (
                np.bincount(flat_bins, weights, n_features * BINS)
                .reshape(n_features, BINS)
                .cumsum(axis=1)
            )
            return np.stack([left, left[:, -1:] - left])

        gradient_sums, hessian_sums = (
            sum_per_child(values.repeat(n_features)) for values in (gradients, hessians)
        )
        score = (gradient_sums**2 / (hessian_sums + self.ridge)).sum(axis=0)
        gain = np.where(
            sum_per_child(None).min(axis=0) >= self.min_leaf_rows,
            score - score[:, -1:],
            0.0,
        )
        return divmod(int(gain.argmax()), BINS) if gain.max() > self.min_gain else None


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than `BINS` midpoints between adjacent distinct values, sampled at quantiles if necessary."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    # Use quantiles of all values for half the edges and of distinct values for the rest, so that sparse
    # features keep their resolution.
    levels = np.arange(1, BINS // 2) / (BINS // 2)
    quantiles = np.concatenate(
        [np.quantile(values, levels), np.quantile(distinct, levels)]
    )
    return np.unique(
        midpoints[np.searchsorted(midpoints, quantiles).clip(max=len(midpoints) - 1)]
    )
