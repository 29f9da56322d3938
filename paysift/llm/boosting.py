"""Gradient-boosted trees for binary classification, small enough to train on a sample and serialise with a task."""

from typing import NamedTuple

import numpy as np

_N_BINS = 32
_L2 = 5.0
_LEARNING_RATE = 0.3
_ROWS_PER_TREE = 8000


class BoostedTrees(NamedTuple):
    """Complete binary trees stored in heap order. A row takes the right branch if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds by summing its leaf values across all trees."""
        flat_values = np.ascontiguousarray(rows).ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        margin = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            node = np.zeros(len(rows), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (
                        flat_values.take(row_offsets + features.take(node))
                        > thresholds.take(node)
                    )
                )
            margin += leaves.take(node - len(features))
        return margin


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, sampling each tree's rows by gradient magnitude."""
    rng, rows = np.random.default_rng(0), np.ascontiguousarray(rows)
    bin_edges = np.quantile(
        rows, np.arange(_N_BINS) / _N_BINS, axis=0, method="lower"
    ).T
    binned = np.column_stack(
        [
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(bin_edges, rows.T)
        ]
    )
    bin_edges[:, -1] = np.inf
    margin, fitted_trees = np.zeros(len(rows)), []
    for _ in range(trees):
        probability = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        gradient = probability - labels
        hessian = probability * (1 - probability)
        sample_prob = np.minimum(
            1, _ROWS_PER_TREE * np.abs(gradient) / np.abs(gradient).sum()
        )
        mask = rng.random(len(rows)) < sample_prob
        features, bins, leaves = _grow_tree(
            binned[mask],
            (gradient / sample_prob)[mask],
            (hessian / sample_prob)[mask],
            depth,
        )
        fitted_trees.append((features, bin_edges[features, bins], leaves))
        margin += BoostedTrees(*(array[None] for array in fitted_trees[-1])).log_odds(
            rows
        )
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    n_rows, n_features = binned.shape
    feature_bin_indices = binned + np.arange(n_features) * _N_BINS
    node = np.zeros(n_rows, np.intp)
    features = []
    bins = []
    for level in range(depth):
        hist_indices = (
            feature_bin_indices + (node * n_features * _N_BINS)[:, None]
        ).ravel()
        g, h = (
            np.bincount(
                hist_indices,
                np.repeat(values, n_features),
                n_features * _N_BINS << level,
            )
            .reshape(-1, n_features, _N_BINS)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        gain = g**2 / (h + _L2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + _L2)
        split_feature, split_bin = np.divmod(
            gain.reshape(len(gain), -1).argmax(axis=1), _N_BINS
        )
        node = 2 * node + (
            binned[np.arange(n_rows), split_feature[node]] > split_bin[node]
        )
        features.append(split_feature)
        bins.append(split_bin)
    leaves = -np.bincount(node, gradient, 1 << depth) / (
        np.bincount(node, hessian, 1 << depth) + _L2
    )
    return np.concatenate(features), np.concatenate(bins), _LEARNING_RATE * leaves
