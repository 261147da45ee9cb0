"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes with no positive-gain
    split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_internal_nodes].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting of the logistic loss, with splits chosen among ``bins`` quantiles."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_child_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to labels in [0, 1]. With no training samples, it always predicts 0.5."""
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        features = np.zeros((self.trees, 2**self.depth - 1), np.intp)
        thresholds = np.full(features.shape, np.inf)
        leaves = np.zeros((self.trees, 2**self.depth))
        if len(labels):
            bin_edges = np.array([self._cuts(column) for column in samples.T])
            binned = np.array(list(map(np.searchsorted, bin_edges, samples.T)))
            margins = np.full(len(labels), base_margin)
            for tree in range(self.trees):
                probs = _sigmoid(margins)
                grad_hess = np.stack([probs - labels, probs * (1 - probs)])
                features[tree], split_bins, leaf_ids = self._grow(binned, grad_hess)
                thresholds[tree] = bin_edges[features[tree], split_bins]
                gradient, hessian = (
                    np.bincount(leaf_ids, weights, 2**self.depth)
                    for weights in grad_hess
                )
                leaves[tree] = -self.learning_rate * gradient / (hessian + self.l2)
                margins += leaves[tree, leaf_ids]
        return TreeEnsemble(base_margin, features, thresholds, leaves)

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway from each quantile to the next value; the last is inf."""
        values = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2

    def _grow(
        self, binned: np.ndarray, grad_hess: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level.

        Return each node's split feature and split bin (the last bin that goes left), and each
        sample's leaf index.
        """
        sample_ids = np.arange(binned.shape[1])
        node_ids = np.zeros_like(sample_ids)
        level_splits = []
        for level in range(self.depth):
            feature, split_bin = self._best_splits(
                binned, grad_hess, node_ids, 2**level
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
            level_splits.append([feature, split_bin])
        return *np.concatenate(level_splits, axis=1), node_ids

    def _best_splits(
        self,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        bin_ids = node_ids * self.bins + binned
        histograms = [
            [np.bincount(ids, weights, n_nodes * self.bins) for ids in bin_ids]
            for weights in grad_hess
        ]
        left = np.reshape(histograms, (2, len(binned), n_nodes, self.bins)).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        right = parent - left

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2)

        is_valid_split = np.minimum(left[1], right[1]) >= self.min_child_weight
        gains = np.where(
            is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
        )
        gains = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)
