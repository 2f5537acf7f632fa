"""Histogram-based gradient-boosted trees for binary classification, stored as three flat arrays.

Each tree is a complete binary tree in heap layout, so a batch of rows traverses all trees at once
with one vectorized comparison per level. Training uses second-order boosting of the logistic loss
on binned features (Chen and Guestrin, 2016; Ke et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree.

    Node n has children 2n + 1 and 2n + 2. Values above its threshold go to the latter.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(feature_matrix), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    edges = np.full(num_bins, np.inf)
    if len(column):
        values = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        edges[:-1] = (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: list,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each node in a level.

    ``grad_hess`` holds the per-row gradients and hessians. A node with no gain sends all rows left.
    """
    shape = (num_nodes, len(binned), settings.bins)
    histograms = np.zeros((3, *shape))
    for feature, column in enumerate(binned):
        flat_indexes = nodes * settings.bins + column
        for histogram, weight in zip(histograms, [*grad_hess, None]):
            sums = np.bincount(flat_indexes, weight, num_nodes * settings.bins)
            histogram[:, feature] = sums.reshape(num_nodes, -1)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    gain = sum(
        sign * stats[0] ** 2 / (stats[1] + settings.l2)
        for sign, stats in ((1, left), (1, right), (-1, parent))
    )
    gain[np.minimum(left[2], right[2]) < settings.min_leaf_rows] = -np.inf
    gain[..., -1] = 1e-9
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), settings.bins)


def fit_forest(
    feature_matrix: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> Forest:
    """Fit an ensemble to binary labels. With no training rows, it always predicts 0.5."""
    edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in feature_matrix.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, feature_matrix.T)])
    leaf_count = 2**settings.depth
    forest = Forest(
        features=np.zeros((settings.trees, leaf_count - 1), np.intp),
        thresholds=np.zeros((settings.trees, leaf_count - 1)),
        leaves=np.zeros((settings.trees, leaf_count)),
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    rng = np.random.default_rng(settings.seed)
    margins = np.full(len(labels), forest.base)
    row_ids = np.arange(len(labels))
    for tree_id in range(settings.trees):
        predicted = sigmoid(margins)
        grad_hess = [predicted - labels, predicted * (1 - predicted)]
        feature_subset = rng.permutation(len(edges))[
            : max(1, int(settings.feature_share * len(edges)))
        ]
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(settings.depth):
            best_in_subset, split_bins = _find_best_splits(
                binned[feature_subset], nodes, num_nodes, grad_hess, settings
            )
            features = feature_subset[best_in_subset]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree_id, level] = features
            forest.thresholds[tree_id, level] = edges[features, split_bins]
            nodes = 2 * nodes + (binned[features[nodes], row_ids] > split_bins[nodes])
        gradients, hessians = (
            np.bincount(nodes, weight, leaf_count) for weight in grad_hess
        )
        forest.leaves[tree_id] = (
            -settings.learning_rate * gradients / (hessians + settings.l2)
        )
        margins += forest.leaves[tree_id, nodes]
    return forest
