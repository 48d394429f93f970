"""Cross-validation of second-order boosting, training the models of all folds in the same passes.

The examples are ranked, binned, shuffled and materialised once. Each model's bins are still computed from its own
training rows, so it is identical to a model fitted on those rows alone. Its held-out rows pass through its trees with
zero weight, which gives their loss after every tree without rescoring them.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy
from emberwick.functions.columns import named
from emberwick.models.holdout import compute_fold_accuracies
from emberwick.models.trees.binning import DEFAULT_BINS, Binning
from emberwick.models.trees.boosting import Ensemble, NewtonStep, estimate_cell_bytes
from emberwick.operators.sampling import stratified_folds
from emberwick.operators.shards import ShardExecutor, Shard, Shards, shard_count
from emberwick.workspace import create_small_df, store

_CURVE_SCHEMA = (
    "trees int, fold int, train_log_loss double, test_log_loss double, test_accuracy double, "
    "mean_test_log_loss double, is_best boolean"
)


class CrossValidationResult(NamedTuple):
    """The final models' held-out accuracy (``folds``) and their loss at each boosting iteration (``curve``).

    The curve has one row per non-empty fold and number of ``trees``, starting at 0. ``is_best`` marks the fewest trees
    that reach the lowest ``mean_test_log_loss``, which is the number to use when refitting on all rows.
    """

    folds: DataFrame
    curve: DataFrame


def _replicate_cells_per_fold(k: int, cells: pa.Table) -> Shard:
    """Replicate each cell once per model, with that model's bins, holding its counts out of its own fold's model."""
    model = np.repeat(np.arange(k), len(cells))
    is_held_out = model == np.tile(to_numpy(cells["fold"]), k)
    shard = {
        "model": model,
        "margin": np.zeros(len(model)),
        "bins": np.vstack(np.hsplit(to_numpy(cells["bins"]), k)),
    }
    for name in ("rows", "positives"):
        counts = np.tile(to_numpy(cells[name]), k)
        shard |= {name: counts * ~is_held_out, f"held_{name}": counts * is_held_out}
    return shard


def _compute_fold_metrics(shard: Shard) -> list[np.ndarray]:
    """Return per-cell training row count and loss, then held-out row count, loss, positives and correct predictions."""
    margin = shard["margin"]
    rows = shard["held_rows"]
    positives = shard["held_positives"]
    loss_if_negative = np.logaddexp(0, margin)
    train_metrics = (
        shard["rows"],
        shard["rows"] * loss_if_negative - shard["positives"] * margin,
    )
    correct = np.where(margin > 0, positives, rows - positives)
    return [
        *train_metrics,
        rows,
        rows * loss_if_negative - positives * margin,
        positives,
        correct,
    ]


def _build_validation_result(
    spark: SparkSession, history: np.ndarray
) -> CrossValidationResult:
    """Build both DataFrames from the :func:`_compute_fold_metrics` sums, indexed by number of trees, metric and model."""
    train_rows, train_loss, test_rows, test_loss, positives, correct = history.swapaxes(
        0, 1
    )
    non_empty_folds = np.flatnonzero(test_rows[0]).tolist()
    train_loss = np.where(train_rows > 0, train_loss / np.maximum(train_rows, 1), None)
    test_loss, accuracy = test_loss / np.maximum(test_rows, 1), correct / np.maximum(
        test_rows, 1
    )
    mean_loss = test_loss.sum(axis=1) / max(len(non_empty_folds), 1)
    best_num_trees = int(mean_loss.argmin())
    curve = [
        (
            num_trees,
            fold,
            train_loss[num_trees, fold],
            test_loss[num_trees, fold],
            accuracy[num_trees, fold],
            mean_loss[num_trees],
            num_trees == best_num_trees,
        )
        for num_trees in range(len(history))
        for fold in non_empty_folds
    ]
    final_counts = [
        (fold, *[round(counts[-1, fold]) for counts in (test_rows, positives, correct)])
        for fold in non_empty_folds
    ]
    return CrossValidationResult(
        compute_fold_accuracies(spark, final_counts),
        create_small_df(spark, curve, _CURVE_SCHEMA),
    )


def cross_validate_boosting(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    k: int = 4,
    trees: int = 100,
    step: NewtonStep = NewtonStep(),
    max_bins: int = DEFAULT_BINS,
) -> CrossValidationResult:
    """Cross-validate boosted trees for the 0/1 label ``actual`` on ``k`` stratified folds assigned in ``key`` order."""
    folds_df = stratified_folds(
        examples.select(*map(named, [key, "actual", *features])), "actual", key, k
    )
    model_features = {
        f"_{model}_{i}": (model, named(name))
        for model in range(k)
        for i, name in enumerate(features)
    }
    train_cols = [
        F.when(F.col("fold") != model, col).alias(alias)
        for alias, (model, col) in model_features.items()
    ]
    binning = Binning.fit(folds_df.select(*train_cols), list(model_features), max_bins)

    def fit(cells: ShardExecutor) -> np.ndarray:
        ensemble = Ensemble(cells, max(binning.shape), k)
        ensemble.add_prior()
        history = [ensemble.totals(_compute_fold_metrics)]
        for _ in range(trees):
            step(ensemble)
            history.append(ensemble.totals(_compute_fold_metrics))
        return np.array(history)

    wide_df = folds_df.select(
        "fold",
        "actual",
        *[col.alias(alias) for alias, (_, col) in model_features.items()],
    )
    cells_df = store(binning.cells(wide_df, "actual", "fold"))
    if not (cell_count := cells_df.count()):
        return _build_validation_result(examples.sparkSession, np.zeros((1, 6, k)))
    num_shards = shard_count(cell_count, k * estimate_cell_bytes(features))
    with Shards(
        cells_df,
        ["bins", "fold"],
        cells_df.columns,
        num_shards,
        partial(_replicate_cells_per_fold, k),
    ) as shards:
        return _build_validation_result(examples.sparkSession, shards.run(fit))
