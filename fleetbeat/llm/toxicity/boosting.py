"""Gradient-boosted trees and isotonic calibration, fitted to a bounded sample of feature rows."""

from dataclasses import dataclass

import numpy as np

from fleetbeat.llm.support.arrays import logit, sigmoid

NUM_BINS = 64
TREE_DEPTH = 3
LEARNING_RATE = 0.25
L2_PENALTY = 1.0
MIN_GAIN = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order; rows above a node's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), int)
        row_idx = np.arange(len(rows))
        for _ in range(TREE_DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (rows[row_idx, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int = 40
    ) -> "BoostedTrees":
        """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
        edges = np.stack([_bin_edges(column) for column in rows.T])
        bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)], axis=1)
        base_margin = float(logit((labels.sum() + 1) / (len(labels) + 2)))
        margins = np.full(len(rows), base_margin)
        trees = []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(_grow_tree(bins, edges, labels - probs, probs * (1 - probs)))
            margins += trees[-1].predict(rows)
        return cls(base_margin, tuple(trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return self.base + sum(tree.predict(rows) for tree in self.trees)


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing calibration from margins to probabilities, fitted to held-out labels."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. With no labels, all margins map to 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            min_margin = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        table = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between distinct values, so sparse features keep resolution."""
    unique_values = np.unique(column)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), NUM_BINS - 1), dtype=int)
    ]
    return np.concatenate([edges, np.full(NUM_BINS - len(edges), np.inf)])


def _grow_tree(
    bins: np.ndarray, edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    n_rows, n_features = bins.shape
    nodes, features, thresholds = np.zeros(n_rows, int), [], []
    for level in range(TREE_DEPTH):
        shape = (2**level, n_features, NUM_BINS)
        hist_idx = (
            (nodes[:, None] * n_features + np.arange(n_features)) * NUM_BINS + bins
        ).ravel()
        left_sum, left_weight = (
            np.bincount(hist_idx, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        node_sum = left_sum[..., -1:]
        node_weight = left_weight[..., -1:]
        right_score = _leaf_score(node_sum - left_sum, node_weight - left_weight)
        gains = (
            _leaf_score(left_sum, left_weight)
            + right_score
            - _leaf_score(node_sum, node_weight)
        )
        gains[..., -1] = (
            MIN_GAIN  # Splitting after the last bin is equivalent to no split
        )
        feature, split_bin = np.divmod(
            gains.reshape(shape[0], -1).argmax(axis=1), NUM_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        nodes = 2 * nodes + (bins[np.arange(n_rows), feature[nodes]] > split_bin[nodes])
    node_sum, node_weight = (
        np.bincount(nodes, values, 2**TREE_DEPTH) for values in (residuals, hessians)
    )
    leaves = LEARNING_RATE * node_sum / (node_weight + L2_PENALTY)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def _leaf_score(residual_sum: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (weight + L2_PENALTY)
