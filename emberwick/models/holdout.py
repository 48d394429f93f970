"""Shared steps for classification jobs: example selection, holdout evaluation and cross-validation."""

from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import all_finite, map_lookup, named
from emberwick.operators.metrics import scores_to_labels
from emberwick.operators.sampling import stratified_folds, train_rows, with_split
from emberwick.operators.skew import repartition_if_small
from emberwick.workspace import run_in_parallel, create_small_df, store


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's score column."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, from which its class can load it."""


# Fits a model given the training DataFrame, the feature column names and the 0/1 label column name.
Learner = Callable[[DataFrame, Sequence[str], str], Model]


def yes_no_to_binary(column: str) -> Column:
    """Map exactly 'Yes' to 1, exactly 'No' to 0, and anything else to null."""
    return map_lookup(named(column), {"Yes": 1, "No": 0})


def filter_labelled_examples(
    df: DataFrame, label: Column, finite_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the label as ``actual`` and keep the rows where it is 0 or 1 and all ``finite_cols`` are finite."""
    return df.withColumn("actual", label).filter(
        F.col("actual").isin(0, 1) & all_finite(finite_cols)
    )


def holdout_predictions(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    learner: Learner,
    test_size: float,
    score_col: str = "probability",
    out_dir: str | None = None,
) -> DataFrame:
    """Fit on a seeded training split, and materialize every row's ``split``, ``actual``, score and ``predicted``.

    If ``out_dir`` is given, the fitted model is saved to its ``model`` subdirectory.
    """
    model = learner(
        train_rows(with_split(examples, key, test_size)), features, "actual"
    )
    if out_dir:
        model.save(examples.sparkSession, f"{out_dir}/model")
    input_df = repartition_if_small(
        examples.select(*map(named, [key, "actual", *features]))
    )
    scored_df = scores_to_labels(
        model.transform(with_split(input_df, key, test_size)), score_col
    )
    return store(
        scored_df.select(named(key), "split", "actual", score_col, "predicted")
    )


def cross_validate(
    examples: DataFrame, key: str, features: Sequence[str], learner: Learner, k: int = 4
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the accuracy of each non-empty fold, with the mean.

    Folds are assigned in ``key`` order and fitted in parallel.
    """
    folds_df = store(
        stratified_folds(
            examples.select(*map(named, [key, "actual", *features])), "actual", key, k
        )
    )
    count_exprs = (
        F.count("*"),
        F.count_if(F.col("actual") == 1),
        F.count_if(F.col("actual") == F.col("predicted")),
    )

    def evaluate_fold(fold: int) -> tuple[int, int, int, int]:
        model = learner(folds_df.filter(F.col("fold") != fold), features, "actual")
        scored_df = scores_to_labels(
            model.transform(folds_df.filter(F.col("fold") == fold)), "probability"
        )
        return fold, *scored_df.agg(*count_exprs).first()

    return compute_fold_accuracies(
        examples.sparkSession,
        run_in_parallel(examples.sparkSession, evaluate_fold, range(k)),
    )


def compute_fold_accuracies(
    spark: SparkSession, fold_counts: Iterable[Sequence[int]]
) -> DataFrame:
    """Compute per-fold and mean accuracy from ``(fold, test_rows, positives, correct)``, skipping empty folds."""
    folds = [
        (fold, test_rows, positives, correct, correct / test_rows)
        for fold, test_rows, positives, correct in fold_counts
        if test_rows
    ]
    accuracies = [fold[-1] for fold in folds]
    return create_small_df(
        spark,
        [(*fold, sum(accuracies) / len(accuracies)) for fold in folds],
        "fold int, test_rows bigint, test_positives bigint, correct bigint, accuracy double, mean_accuracy double",
    )
