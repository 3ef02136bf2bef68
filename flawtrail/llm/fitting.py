"""Logistic regression and boosted trees for small labelled samples. Callers bound the size; inference runs in tasks."""

from dataclasses import dataclass

import numpy as np

_BLOCK_ROWS = 2048
_NEWTON_STEPS = 25
_SPLIT_POINTS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def row_blocks(rows: int) -> list[slice]:
    """Return slices for processing rows in blocks, keeping temporary arrays much smaller than the sample."""
    return [slice(start, start + _BLOCK_ROWS) for start in range(0, rows, _BLOCK_ROWS)]


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularized logistic regression without an intercept using Newton's method, and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights.astype(features.dtype))
        gradient = (
            features.T @ (probs - targets).astype(features.dtype) + ridge * weights
        )
        variances = probs * (1 - probs)
        hessian = ridge * np.eye(len(weights))
        for block in row_blocks(len(features)):
            hessian += (features[block].T * variances[block]) @ features[block]
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order. Internal nodes split on ``features[column] > threshold``."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's uncalibrated log-odds, the sum of its leaf values."""
        tree_indices = np.arange(len(self.columns))
        n_internal = self.columns.shape[1]
        nodes = np.zeros((len(features), len(tree_indices)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                features, self.columns[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_internal].sum(axis=1)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Fit trees by second-order gradient boosting on logistic loss, with histogram splits (Chen and Guestrin 2016)."""
    row_indices = np.arange(len(features))
    n_features = features.shape[1]
    split_points = np.stack([_choose_split_points(column) for column in features.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(split_points, features.T)
        ]
    )
    flat_bins = bins + np.arange(n_features) * _SPLIT_POINTS
    margins = np.zeros(len(features))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(features), np.int64)
        splits = []
        for level in range(depth):
            hist_indices = (flat_bins + nodes[:, None] * split_points.size).ravel()
            cum_resid, cum_hess = (
                np.bincount(
                    hist_indices,
                    np.repeat(weights, n_features),
                    split_points.size << level,
                )
                .reshape(-1, *split_points.shape)
                .cumsum(2)
                for weights in (residuals, hessians)
            )
            gains = cum_resid**2 / (cum_hess + ridge) + (
                cum_resid[..., -1:] - cum_resid
            ) ** 2 / (cum_hess[..., -1:] - cum_hess + ridge)
            column, split_bin = np.divmod(
                gains.reshape(1 << level, -1).argmax(axis=1), _SPLIT_POINTS
            )
            splits.append((column, split_points[column, split_bin]))
            nodes = 2 * nodes + (bins[row_indices, column[nodes]] > split_bin[nodes])
        leaves = (
            learning_rate
            * np.bincount(nodes, residuals, 1 << depth)
            / (np.bincount(nodes, hessians, 1 << depth) + ridge)
        )
        margins += leaves[nodes]
        trees.append((*map(np.concatenate, zip(*splits)), leaves))
    return BoostedTrees(*map(np.stack, zip(*trees)))


def _choose_split_points(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values) if len(values) else np.zeros(1, values.dtype)
    return distinct[
        np.linspace(0, len(distinct) - 1, _SPLIT_POINTS).round().astype(int)
    ]
