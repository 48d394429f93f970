"""Gradient-boosted trees with monotonic constraints, stored as flat arrays for vectorized batch scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from emberwick.functions.arrays import sigmoid

_MAX_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: tree count, maximum depth, learning rate, L2 penalty on leaf values and minimum leaf size."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class FlatForest:
    """A tree ensemble stored as parallel arrays indexed by node.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` value exceeds ``threshold``.
    Leaves point to themselves and have an infinite threshold, so every row is at a leaf after ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Choose up to 255 midpoints between adjacent distinct values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    widest = np.argsort(np.diff(distinct))[-_MAX_BINS // 4 :]
    return midpoints[
        np.union1d(
            np.linspace(0, len(midpoints) - 1, _MAX_BINS - 1 - len(widest)).astype(int),
            widest,
        )
    ]


class _TreeBuilder:
    """Grows trees on binned features and appends their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: Sequence[int], params: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._settings = params
        self._directions = np.array(constraints)[:, None]
        self._thresholds = [_thresholds(column) for column in features.T]
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._thresholds, features.T, strict=True)
        ]
        self._bins = np.column_stack(binned) + np.arange(len(binned)) * _MAX_BINS

    def _step(
        self, gradient, hessian, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        curvature = hessian + self._settings.penalty
        value = np.clip(-gradient / curvature, *bounds)
        return value, -value * (gradient + curvature * value / 2)

    def _best_split(
        self, rows: np.ndarray, grad_hess: np.ndarray, bounds: tuple[float, float]
    ):
        """Return the gain, feature, bin and mean child value of the best split that satisfies the constraints."""
        num_features = self._bins.shape[1]
        bin_ids = self._bins[rows].ravel()
        weights = (*np.repeat(grad_hess[:, rows], num_features, axis=1), None)
        left = (
            np.array(
                [np.bincount(bin_ids, w, num_features * _MAX_BINS) for w in weights]
            )
            .reshape(3, num_features, -1)
            .cumsum(axis=2)
        )
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._step(*side[:2], bounds) for side in (left, right)
        )
        has_min_rows = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        gains = np.where(
            has_min_rows & (self._directions * (right_value - left_value) >= 0),
            left_gain + right_gain,
            -np.inf,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return gains[best], *best, (left_value[best] + right_value[best]) / 2

    def grow(self, grad_hess: np.ndarray) -> np.ndarray:
        """Fit one tree to the given gradients and Hessians, and return its contribution to each row's margin.

        A split on a constrained feature sets a shared bound: an upper bound on the leaf values of one subtree and a
        lower bound on those of the other. This enforces monotonicity across the whole tree, not just at each split.
        """
        margin_updates = np.zeros(grad_hess.shape[1])
        stack = [
            (len(self.nodes), np.arange(len(margin_updates)), (-np.inf, np.inf), 0)
        ]
        self.nodes.append(None)
        while stack:
            node, rows, bounds, depth = stack.pop()
            value, leaf_gain = self._step(*grad_hess[:, rows].sum(axis=1), bounds)
            gain, *split = (
                self._best_split(rows, grad_hess, bounds)
                if depth < self._settings.depth
                else (-np.inf,)
            )
            if gain <= leaf_gain + 1e-9:
                margin_updates[rows] = value * self._settings.learning_rate
                self.nodes[node] = 0, np.inf, node, value * self._settings.learning_rate
                continue
            feature, split_bin, midpoint = split
            direction = self._directions[feature, 0]
            child_bounds = (
                [(bounds[0], midpoint), (midpoint, bounds[1])][::direction]
                if direction
                else [bounds, bounds]
            )
            goes_right = self._bins[rows, feature] > feature * _MAX_BINS + split_bin
            child = len(self.nodes)
            self.nodes[node] = feature, self._thresholds[feature][split_bin], child, 0.0
            self.nodes += [None, None]
            stack += [
                (child + side, rows[goes_right == side], child_bounds[side], depth + 1)
                for side in (0, 1)
            ]
        return margin_updates


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> FlatForest:
    """Fit gradient-boosted trees with log loss on labels in [0, 1]. With no training rows, the model predicts 0.5.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, constraints, params)
    roots = []
    margins = np.full(len(labels), prior)
    for _ in range(params.trees):
        probs = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.grow(np.array([probs - labels, probs * (1 - probs)]))
    return FlatForest(
        *map(np.array, zip(*builder.nodes, strict=True)),
        np.array(roots),
        params.depth,
        prior,
    )
