"""Gradient-boosted decision trees for binary classification, small enough to ship with every task.

The trees are oblivious: all nodes at a level share the same split, so inference takes only a few
vectorized comparisons per tree.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """An oblivious tree with one (feature, threshold) split per level and one value per leaf."""

    tests: list[tuple[int, float]]
    values: np.ndarray


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each example (column) in ``features``."""
    log_odds = np.zeros(features.shape[1])
    for tree in trees:
        log_odds += tree.values[_get_leaf_indices(tree.tests, features)]
    return log_odds


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.35,
    examples_per_tree: int = 2_500,
) -> list[Tree]:
    """Fit ``n_trees`` trees to minimize logistic loss. ``features`` has one column per example.

    Each tree's splits are chosen on a sample of about ``examples_per_tree`` examples, weighted by
    absolute residual. Leaf values are Newton steps computed over all examples.
    """
    bin_edges = [_compute_bin_edges(row) for row in features]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features)], np.uint8
    ).T.copy()
    rng = np.random.default_rng(0)
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(margins / 2)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampling_weights = abs(residuals) + abs(residuals).mean() / 4 + 1e-12
        sampling_rates = np.minimum(
            1, sampling_weights * examples_per_tree / sampling_weights.sum()
        )
        sample_mask = rng.random(len(labels)) < sampling_rates
        bin_splits = _find_best_splits(
            bins[sample_mask],
            (residuals / sampling_rates)[sample_mask],
            (hessians / sampling_rates)[sample_mask],
            depth,
        )

        splits = [
            (feature, float(bin_edges[feature][split_bin]))
            for feature, split_bin in bin_splits
        ]
        leaf_indices = _get_leaf_indices(splits, features)
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, stat, 2**depth) for stat in (residuals, hessians)
        )
        trees.append(
            Tree(
                splits,
                learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION),
            )
        )
        margins += trees[-1].values[leaf_indices]
    return trees


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: distinct values for a low-cardinality feature, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    n_features = bins.shape[1]
    feature_bin_indices = bins + np.arange(n_features) * _NUM_BINS
    weights = [np.repeat(stat, n_features) for stat in (residuals, hessians)]
    splits = []
    leaf_indices = np.zeros(len(bins), np.int64)
    for level in range(depth):
        histogram_indices = (
            feature_bin_indices + leaf_indices[:, None] * (n_features * _NUM_BINS)
        ).ravel()
        residual_sums, hessian_sums = (
            np.bincount(histogram_indices, stat, 2**level * n_features * _NUM_BINS)
            .reshape(-1, n_features, _NUM_BINS)
            .cumsum(2)
            for stat in weights
        )
        left_gain = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
        residual_sums = residual_sums[..., -1:] - residual_sums
        hessian_sums = hessian_sums[..., -1:] - hessian_sums
        right_gain = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), _NUM_BINS
        )
        splits.append((feature, split_bin))
        leaf_indices = 2 * leaf_indices + (bins[:, feature] > split_bin)
    return splits


def _get_leaf_indices(
    splits: list[tuple[int, float]], features: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in splits:
        leaf_indices = 2 * leaf_indices + (features[feature] > threshold)
    return leaf_indices
