"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_RIDGE = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right when ``features[feature] > threshold``. A node that does not split has an
    infinite threshold, so every traversal takes the same number of steps and needs no branching.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Minimise the logistic loss by Newton boosting. With no training samples, the model always predicts 0.5."""
        edges = _bin_edges(features)
        bins = np.array(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, features.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), prior)
        trees = []
        for _ in range(n_trees):
            probs = _logistic(margins)
            residual, hessian = labels - probs, probs * (1 - probs)
            feature, last_left_bin, leaf = _grow_tree(bins, residual, hessian, depth)
            residual_sum, hessian_sum = (
                np.bincount(leaf, values, 1 << depth) for values in (residual, hessian)
            )
            leaf_value = learning_rate * residual_sum / (hessian_sum + _RIDGE)
            margins += leaf_value[leaf]
            trees.append((feature, edges[feature, last_left_bin], leaf_value))
        return cls(prior, *map(np.array, zip(*trees)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. All rows traverse all trees at once, level by level."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _logistic(
            self.prior + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(features: np.ndarray) -> np.ndarray:
    """Compute each feature's upper bin edges, ending in infinity.

    Half are placed at quantiles and the rest in the widest gaps between values, which tend to
    separate out a rare class. Edges lie midway between values to leave a margin on both sides.
    """
    edges = np.full((features.shape[1], _BINS), np.inf)
    for feature_edges, column in zip(edges, features.T):
        values, counts = np.unique(column.astype(np.float64), return_counts=True)
        quantile_idx = np.searchsorted(
            np.cumsum(counts), len(column) * np.arange(1, _BINS // 2) / (_BINS // 2)
        )
        gap_idx = np.argsort(np.diff(values), kind="stable")[-_BINS // 2 :]
        lower_idx = np.union1d(quantile_idx[quantile_idx < len(values) - 1], gap_idx)
        feature_edges[: len(lower_idx)] = (
            values[lower_idx] + values[lower_idx + 1]
        ) / 2
    return edges


def _grow_tree(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each internal node's split feature and last left bin, and each sample's leaf index."""
    node = np.zeros(len(residual), np.int64)
    sample_idx = np.arange(len(residual))
    splits = []
    for level in range(depth):
        n_nodes = 1 << level
        hist_idx = node * _BINS + bins
        residual_sum, hessian_sum = (
            np.stack(
                [
                    np.bincount(idx, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
                    for idx in hist_idx
                ],
                1,
            ).cumsum(2)
            for values in (residual, hessian)
        )
        left_score = residual_sum**2 / (hessian_sum + _RIDGE)
        right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _RIDGE
        )
        gain = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
        best_split = np.where(gain.max(1) > _MIN_SPLIT_GAIN, gain.argmax(1), _BINS - 1)
        feature, last_left_bin = np.divmod(best_split, _BINS)
        node = 2 * node + (bins[feature[node], sample_idx] > last_left_bin[node])
        splits.append(best_split)
    return *np.divmod(np.concatenate(splits), _BINS), node
