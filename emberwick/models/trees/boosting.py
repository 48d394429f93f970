"""Boosted trees: adaptive boosting, gradient boosting and regularised second-order boosting.

All three grow shallow trees level by level from histograms per node, feature and bin. The training data is aggregated
into cells (groups of rows with identical bins), which stay on the executors. Each level takes one pass over the cells
and collects only its histogram. Where the cluster allows it, all passes of a fit run in one barrier stage.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberwick.functions.arrays import sigmoid, to_numpy
from emberwick.models.storage import load_model, save_model
from emberwick.models.trees.binning import DEFAULT_BINS, MISSING_BIN, Binning
from emberwick.models.trees.tree import Tree, trees_to_arrays, trees_from_arrays
from emberwick.operators.shards import ShardExecutor, Shard, Shards, Sums, shard_count
from emberwick.workspace import store

# Computes the per-cell statistics a tree is fitted to: the negative gradient, the weight (such as the Hessian),
# and any further sums needed for the leaf values.
Targets = Callable[[Shard], Sequence[np.ndarray]]

# Gains within this relative tolerance are tied, so floating-point summation order cannot affect the chosen split.
_GAIN_TOLERANCE = 1e-10


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose trees sum to the log odds of class 1, or to its weighted vote margin if ``vote`` is set."""

    binning: Binning
    trees: Sequence[Tree]
    vote: bool = False

    def _outputs(self, bins: np.ndarray) -> np.ndarray:
        margin = sum((tree.predict(bins) for tree in self.trees), np.zeros(len(bins)))
        if not self.vote:
            return sigmoid(margin)
        total_weight = sum(abs(stump.values[0]) for stump in self.trees) or 1.0
        return np.clip((1 + margin / total_weight) / 2, 0, 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1, or its weighted vote fraction as ``score`` if ``vote`` is set."""
        return self.binning.score(
            df, "score" if self.vote else "probability", self._outputs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, feature names and bin edges to a new directory."""
        save_model(
            spark,
            path,
            trees_to_arrays(self.trees),
            lower_edges=self.binning.lower_edges,
            vote=self.vote,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        arrays, metadata = load_model(spark, path)
        return cls(
            Binning(metadata["lower_edges"]),
            trees_from_arrays(arrays),
            metadata["vote"],
        )


class Ensemble:
    """Boosting state: the trees fitted so far, and the cells with their cumulative prediction in ``margin``.

    Several ``models`` can be trained in the same passes. Each cell then holds its ``model`` index, and each tree has
    one root per model.
    """

    def __init__(self, cells: ShardExecutor, width: int, models: int = 1):
        self.cells = cells
        self.width = width
        self.models = models
        self.trees: list[Tree] = []

    def add(self, tree: Tree) -> None:
        """Append a fitted tree and add its predictions to the margins."""
        self.trees.append(tree)
        self.cells.update(
            lambda shard: {
                "margin": shard["margin"] + tree.predict(shard["bins"], shard["model"])
            }
        )

    def totals(self, targets: Targets) -> Sums:
        """Sum each target by model."""
        return self.cells.total(partial(_sum_targets_by_model, targets, self.models))

    def add_prior(self) -> None:
        """Initialise the margins to the log odds of class 1, or to zero for a model with no rows."""
        rows, positives = self.totals(itemgetter("rows", "positives"))
        prior = np.where(rows > 0, positives / np.maximum(rows, 1), 0.5).clip(
            1e-9, 1 - 1e-9
        )
        self.add(Tree.roots(np.log(prior / (1 - prior))))

    def grow(
        self,
        targets: Targets,
        depth: int,
        penalty: float = 0.0,
        min_child_weight: float = 0.0,
    ) -> Tree:
        """Grow a tree level by level, storing each node's target sums as its values."""
        tree = Tree.roots(np.zeros(self.models))
        first_open = 0
        for level in range(depth):
            (histograms,) = self.cells.total(
                partial(_build_level_histograms, tree, first_open, targets, self.width)
            )
            if level == 0:
                tree = Tree.roots(histograms[:, 0].sum(axis=-1).T)
            leaves, *splits = _find_best_splits(histograms, penalty, min_child_weight)
            if not len(leaves):
                break
            tree, first_open = tree.split(first_open + leaves, *splits), len(tree)
        return tree


def _sum_targets_by_model(targets: Targets, models: int, _: int, shard: Shard) -> Sums:
    return tuple(
        np.bincount(shard["model"], values, models) for values in targets(shard)
    )


def _build_level_histograms(
    tree: Tree, first_open: int, targets: Targets, width: int, _: int, shard: Shard
) -> Sums:
    """Sum each target by feature, open leaf and bin. Leaves from index ``first_open`` on are open for splitting."""
    # Cells in closed leaves are accumulated in a dummy first row, which is then dropped.
    offsets = (tree.leaf_of(shard["bins"], shard["model"]) - first_open + 1).clip(
        min=0
    ) * width
    slots = [offsets + bins for bins in shard["bins"].T]
    size = (len(tree) - first_open + 1) * width
    sums = np.array(
        [
            [np.bincount(slot, values, size)[width:] for slot in slots]
            for values in targets(shard)
        ]
    )
    return (sums.reshape(*sums.shape[:2], -1, width),)


def _find_best_splits(
    histograms: np.ndarray, penalty: float, min_child_weight: float
) -> tuple[np.ndarray, ...]:
    """Return the leaves with positive gain and the best split of each, scored by gradient**2 / (weight + penalty).

    Only thresholds after a bin with non-zero weight are considered. Ties prefer missing values on the left,
    then the earlier feature, then the lower threshold.
    """

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / np.maximum(sums[1] + penalty, 1e-300)

    cumulative = np.cumsum(histograms, axis=-1).reshape(len(histograms), -1)
    candidates = np.flatnonzero(histograms[1])
    width = histograms.shape[-1]
    starts = candidates - candidates % width
    with_missing, missing, parent = (
        cumulative.take(idx, axis=1)
        for idx in (candidates, starts + MISSING_BIN, starts + width - 1)
    )
    left = np.stack([with_missing, with_missing - missing], axis=1)
    right = parent[:, None] - left
    epsilon = 1e-12 * parent[1]
    meets_min_weight = np.minimum(left[1], right[1]) >= np.maximum(
        min_child_weight, epsilon
    )
    gain = np.where(
        meets_min_weight, score(left) + score(right) - score(parent) - epsilon, 0
    )

    feature, leaf, threshold = np.unravel_index(candidates, histograms.shape[1:])
    best_gain = np.zeros(histograms.shape[2])
    np.maximum.at(best_gain, leaf, gain.max(axis=0))
    missing_directions, tied = np.nonzero(
        (gain > 0) & (gain >= best_gain[leaf] * (1 - _GAIN_TOLERANCE))
    )
    leaves, first = np.unique(leaf[tied], return_index=True)
    missing_right = missing_directions[first]
    best = tied[first]
    children = left[:, missing_right, best].T, right[:, missing_right, best].T
    return leaves, feature[best], threshold[best], missing_right, *children


def _init_boosting_shard(cells: pa.Table) -> Shard:
    initial_state = {
        "margin": np.zeros(len(cells)),
        "model": np.zeros(len(cells), np.uint8),
    }
    return {name: to_numpy(cells[name]) for name in cells.column_names} | initial_state


def _fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_bins: int,
    boost: Callable[[Ensemble], None],
) -> tuple[Binning, list[Tree]]:
    binning = Binning.fit(df, features, max_bins)

    def fit(cells: ShardExecutor) -> list[np.ndarray]:
        ensemble = Ensemble(cells, max(binning.shape))
        boost(ensemble)
        return trees_to_arrays(ensemble.trees)

    cells_df = store(binning.cells(df, label))
    if not (cell_count := cells_df.count()):
        return binning, []
    with Shards(
        cells_df,
        ["bins"],
        cells_df.columns,
        shard_count(cell_count, estimate_cell_bytes(features)),
        _init_boosting_shard,
    ) as shards:
        return binning, trees_from_arrays(shards.run(fit))


def estimate_cell_bytes(features: Sequence[str]) -> int:
    """Estimate the bytes of memory needed per cell during one pass."""
    return 10 * len(features) + 64


def _residual_and_curvature(shard: Shard) -> list[np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss, summed over each cell's rows."""
    prob = sigmoid(shard["margin"])
    return [
        shard["positives"] - shard["rows"] * prob,
        shard["rows"] * prob * (1 - prob),
    ]


@dataclass(frozen=True)
class NewtonStep:
    """One iteration of second-order boosting and its hyperparameters. ``penalty`` is the L2 penalty on leaf values."""

    rate: float = 0.15
    depth: int = 5
    penalty: float = 1.0
    min_curvature: float = 1.0

    def __call__(self, ensemble: Ensemble) -> None:
        """Fit one tree and add it to the ensemble."""
        tree = ensemble.grow(
            _residual_and_curvature, self.depth, self.penalty, self.min_curvature
        )
        residual, hessian = tree.values.T
        ensemble.add(
            tree.with_values(
                self.rate * residual / np.maximum(hessian + self.penalty, 1e-300)
            )
        )


def newton_boosting(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    max_bins: int = DEFAULT_BINS,
    **step,
) -> BoostedTrees:
    """Fit second-order boosted trees on the log loss (Chen and Guestrin, 2016). ``step`` configures :class:`NewtonStep`.

    Null and non-finite feature values are treated as missing, and each split learns a default direction for them.
    """
    add_tree = NewtonStep(**step)

    def boost(ensemble: Ensemble) -> None:
        ensemble.add_prior()
        for _ in range(trees):
            add_tree(ensemble)

    return BoostedTrees(*_fit(df, features, label, max_bins, boost))


def _residual_count_and_curvature(shard: Shard) -> list[np.ndarray]:
    residual, hessian = _residual_and_curvature(shard)
    return [residual, shard["rows"], hessian]


def gradient_boosting(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 150,
    rate: float = 0.1,
    depth: int = 1,
    max_bins: int = DEFAULT_BINS,
) -> BoostedTrees:
    """Fit gradient-boosted trees on the log loss (Friedman, 2001): least-squares splits, one Newton step per leaf."""

    def boost(ensemble: Ensemble) -> None:
        ensemble.add_prior()
        for _ in range(trees):
            tree = ensemble.grow(_residual_count_and_curvature, depth)
            residual, _, hessian = tree.values.T
            ensemble.add(tree.with_values(rate * residual / np.maximum(hessian, 1e-12)))

    return BoostedTrees(*_fit(df, features, label, max_bins, boost))


def _signed_and_total_weight(shard: Shard) -> list[np.ndarray]:
    """Return each cell's signed and total weight, using exp(-y * margin / 2), y = ±1, to apply all past reweightings."""
    positive_weight = shard["positives"] * np.exp(-shard["margin"] / 2)
    negative_weight = (shard["rows"] - shard["positives"]) * np.exp(shard["margin"] / 2)
    return [positive_weight - negative_weight, positive_weight + negative_weight]


def adaboost(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    max_bins: int = DEFAULT_BINS,
) -> BoostedTrees:
    """Fit AdaBoost stumps (Freund and Schapire, 1997). The output ``score`` is the weighted vote fraction of class 1.

    A stump with weighted error e gets the vote weight ln((1 - e) / e), and the weights of the rows it
    misclassifies are multiplied by (1 - e) / e. Boosting stops early when e is 0 or reaches 0.5.
    """

    def boost(ensemble: Ensemble) -> None:
        for _ in range(trees):
            stump = ensemble.grow(_signed_and_total_weight, depth=1)
            signed_weight, total_weight = stump.values[-2:].T
            error = (1 - np.abs(signed_weight).sum() / total_weight.sum()) / 2
            if error > 0.5 - 1e-12:
                return
            is_perfect_fit = error < 1e-12
            alpha = 1.0 if is_perfect_fit else math.log((1 - error) / error)
            ensemble.add(
                stump.with_values(np.where(stump.values[:, 0] > 0, alpha, -alpha))
            )
            if is_perfect_fit:
                return

    return BoostedTrees(*_fit(df, features, label, max_bins, boost), vote=True)
