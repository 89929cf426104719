"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    max_bins: int = 256


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A row moves from a node to `child`, or to `child + 1` if its feature exceeds the threshold.
    Leaves point to themselves and have an infinite threshold, so traversal can be vectorized
    across all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return 1 / (1 + np.exp(-self.prior - self.value[nodes].sum(axis=1)))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a binary classifier on 0/1 labels by second-order boosting of the logistic loss.

    The probability is non-decreasing in features with constraint 1 and non-increasing in features
    with constraint -1. Splits that violate a constraint are rejected, and the midpoint of an
    accepted split bounds the leaf values in its subtrees. With no training rows, every predicted
    probability is 0.5.
    """
    bin_edges = [_cuts(values, params.max_bins) for values in features.T]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T, strict=True)]
    )
    prior = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    margins = np.full(len(labels), prior)
    nodes, roots = [], []

    def grow_tree(
        node: int, rows: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        probs = 1 / (1 + np.exp(-margins[rows]))
        grad_stats = weights[rows] * np.array(
            [labels[rows] - probs, probs * (1 - probs)]
        )
        split = depth and _find_best_split(
            bins[:, rows], grad_stats, constraints, low, high
        )
        if not split:
            value = (
                params.learning_rate
                * _compute_leaf_value(grad_stats.sum(axis=1), low, high)[0]
            )
            nodes[node] = (0, np.inf, node, value)
            margins[rows] += value
            return
        feature, split_bin, midpoint = split
        child = len(nodes)
        nodes[node] = (feature, bin_edges[feature][split_bin], child, 0.0)
        nodes.extend([None, None])
        intervals = [(low, midpoint), (midpoint, high)]
        child_bounds = (
            intervals[:: constraints[feature]]
            if constraints[feature]
            else [(low, high)] * 2
        )
        is_above = bins[feature, rows] > split_bin
        grow_tree(child, rows[~is_above], depth - 1, *child_bounds[0])
        grow_tree(child + 1, rows[is_above], depth - 1, *child_bounds[1])

    for _ in range(params.trees):
        roots.append(len(nodes))
        nodes.append(None)
        grow_tree(roots[-1], np.arange(len(labels)), params.depth, -np.inf, np.inf)
    return Forest(
        *map(np.array, zip(*nodes, strict=True)), np.array(roots), params.depth, prior
    )


def _cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values as bin edges, picked by quantile if over `max_bins`."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    ranks = np.arange(1, max_bins) * len(values) / max_bins
    return midpoints[np.unique(np.searchsorted(np.cumsum(counts)[:-2], ranks))]


def _compute_leaf_value(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and its loss reduction from residual and Hessian sums."""
    residual, hessian = sums[0], sums[1] + _L2_PENALTY
    value = np.clip(residual / hessian, low, high)
    return value, value * (residual - hessian * value / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: Sequence[int],
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the feature, bin and midpoint of the best valid split, or None if its gain is too low."""
    num_bins = bins.max(initial=0) + 1
    left_sums = np.cumsum(
        [[np.bincount(row, stat, num_bins) for row in bins] for stat in grad_stats],
        axis=2,
    )
    total_sums = left_sums[:, :, -1:]
    left_value, left_gain = _compute_leaf_value(left_sums, low, high)
    right_value, right_gain = _compute_leaf_value(total_sums - left_sums, low, high)
    gain = left_gain + right_gain - _compute_leaf_value(total_sums, low, high)[1]
    gain[np.array(constraints)[:, None] * (right_value - left_value) < 0] = 0
    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, split_bin] <= _MIN_SPLIT_GAIN:
        return None
    return (
        int(feature),
        int(split_bin),
        (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
    )
