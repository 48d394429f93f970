"""Score-to-label conversion and evaluation metrics for classification and regression."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberwick.functions.columns import (
    all_finite,
    element_at_index,
    named,
    ratio_or_zero,
)
from emberwick.functions.vectors import argmax
from emberwick.operators.ordering import with_running_totals
from emberwick.operators.skew import TILE_KEY, tile_cross_join
from emberwick.workspace import store

_CLASSES_PER_TILE = 1024
_METRIC_NAMES = ["precision", "recall", "f1"]
# Probabilities are clipped to this minimum before taking the log, so a confident wrong prediction has a finite loss.
_MIN_PROBABILITY = 1e-15


def scores_to_labels(
    df: DataFrame,
    score_col: str,
    output_col: str = "predicted",
    threshold: float = 0.5,
    strict: bool = True,
    names: Sequence[str] = (),
) -> DataFrame:
    """Add the predicted class, as a zero-based index or as the corresponding entry of ``names``.

    A scalar score maps to class 1 if it exceeds ``threshold``, or also if it equals it when ``strict``
    is false. An array of scores maps to its argmax.
    """
    score = named(score_col)
    if isinstance(df.schema[score_col].dataType, ArrayType):
        class_index = argmax(score)
    else:
        class_index = (score > threshold if strict else score >= threshold).cast("int")
    return df.withColumn(
        output_col, element_at_index(names, class_index) if names else class_index
    )


def _select_label_pairs(df: DataFrame, label: str, prediction: str) -> DataFrame:
    pairs = df.select(
        named(label).alias("actual"), named(prediction).alias("predicted")
    )
    return pairs.filter("actual IS NOT NULL AND predicted IS NOT NULL")


def _cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return (
        _select_label_pairs(df, label, prediction)
        .groupBy("actual", "predicted")
        .agg(F.count("*").alias("rows"))
    )


def _precision_recall_f1(
    tp: Column, num_predicted: Column, support: Column
) -> list[Column]:
    ratios = [(tp, num_predicted), (tp, support), (2 * tp, num_predicted + support)]
    return [
        ratio_or_zero(*ratio).alias(name)
        for name, ratio in zip(_METRIC_NAMES, ratios, strict=True)
    ]


def accuracy(
    df: DataFrame, label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Return one row with the number of rows evaluated, the number of correct predictions and the accuracy."""
    total = F.count("*")
    correct = F.count_if(F.col("actual") == F.col("predicted"))
    return _select_label_pairs(df, label, prediction).agg(
        total.alias("tested"),
        correct.alias("correct"),
        F.try_divide(correct, total).alias("accuracy"),
    )


def binary_metrics(
    df: DataFrame, label: str = "actual", prediction: str = "predicted", pos_label=1
) -> DataFrame:
    """Return one row with accuracy and the positive class's precision, recall and F1 (0 if undefined)."""
    is_positive = F.col("actual") == pos_label
    predicted_positive = F.col("predicted") == pos_label
    counts = map(
        F.count_if, (is_positive & predicted_positive, predicted_positive, is_positive)
    )
    return _select_label_pairs(df, label, prediction).agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("int")).alias("accuracy"),
        *_precision_recall_f1(*counts),
    )


def confusion_matrix(
    df: DataFrame, label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class, filling empty cells with zero.

    The result has a row for every pair of classes, so the cross join is tiled when there are many classes.
    """
    counts = store(_cells(df, label, prediction))
    classes = counts.select(F.explode(F.array("actual", "predicted"))).distinct()
    num_splits = math.ceil(classes.count() / _CLASSES_PER_TILE)
    left, right = tile_cross_join(
        classes.toDF("actual"), classes.toDF("predicted"), num_splits, num_splits
    )
    zeros = left.join(right, TILE_KEY).select("actual", "predicted", F.lit(0))
    return (
        counts.union(zeros)
        .groupBy("actual", "predicted")
        .agg(F.sum("rows").alias("rows"))
    )


def classification_report(
    df: DataFrame, label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus 'macro', 'weighted' and 'accuracy' summary rows."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_actual = F.col("role") == 0
    support = count_where(is_actual)
    tp = count_where(is_actual & (F.col("actual") == F.col("predicted")))
    class_metrics = (
        _cells(df, label, prediction)
        .select(
            "*", F.posexplode(F.array("actual", "predicted")).alias("role", "class")
        )
        .groupBy(F.col("class").cast("string").alias("label"))
        .agg(
            *_precision_recall_f1(tp, count_where(~is_actual), support),
            support.alias("support"),
            tp.alias("hits"),
        )
    )

    total = F.sum("support")
    average_fns = {
        "macro": F.avg,
        "weighted": lambda name: F.sum(F.col(name) * F.col("support")) / total,
        "accuracy": lambda _: F.sum("hits") / total,
    }
    summary_rows = [
        F.struct(
            F.lit(kind).alias("label"),
            *[fn(name).alias(name) for name in _METRIC_NAMES],
            total.alias("support"),
        )
        for kind, fn in average_fns.items()
    ]
    summaries = class_metrics.agg(F.array(*summary_rows).alias("lines")).select(
        F.lit("summary"), F.inline("lines")
    )
    per_class = class_metrics.select(
        F.lit("class").alias("row_type"), "label", *_METRIC_NAMES, "support"
    )
    return per_class.union(summaries.filter("support > 0"))


def regression_metrics(
    df: DataFrame, label: str = "actual", prediction: str = "predicted"
) -> DataFrame:
    """Return one row with the count, MAE, MSE, RMSE and R squared of rows with a finite label and prediction.

    If the label is constant, R squared is 1 for a perfect prediction and 0 otherwise.
    """
    actual = named(label).cast("double")
    error = actual - named(prediction)
    mse = F.avg(error * error)
    variance = F.var_pop(actual)
    return df.filter(all_finite([label, prediction])).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(variance > 0, 1 - mse / variance)
        .otherwise((mse == 0).cast("double"))
        .alias("r2"),
    )


def _threshold_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with totals and running sums in descending score order."""
    counts = (
        df.filter(
            named(label).isin(0, 1) & named(score).isNotNull() & ~F.isnan(named(score))
        )
        .groupBy(*by, named(score).alias("threshold"))
        .agg(
            F.count_if(named(label) == 1).alias("positives"),
            F.count_if(named(label) == 0).alias("negatives"),
        )
    )
    return with_running_totals(
        counts,
        by,
        [F.desc("threshold")],
        points=F.lit(1),
        positives=F.col("positives"),
        negatives=F.col("negatives"),
    )


def _roc_auc() -> Column:
    positives_above = F.col("running_positives") - F.col("positives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("negatives") * positives_above), num_pairs).alias(
        "auc"
    )


class RocResult(NamedTuple):
    """An exact ROC ``curve``, with one point per distinct score in descending order, and its ``area`` (AUC).

    The AUC is the probability that a positive scores higher than a negative, with ties counted as 0.5.
    It is null if either class is absent.
    """

    curve: DataFrame
    area: DataFrame


def compute_roc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> RocResult:
    """Compute the ROC curve and AUC for a 0/1 label, per group. Both reuse a single sort of the scores."""
    counts = _threshold_counts(df, label, score, by)
    curve = counts.select(
        *by,
        F.col("running_points").alias("point"),
        "threshold",
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )
    return RocResult(curve, counts.groupBy(*by).agg(_roc_auc()))


def _negative_log_likelihood(prob: Column) -> Column:
    return -F.log(F.greatest(prob, F.lit(_MIN_PROBABILITY)))


def log_loss(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean cross-entropy from the probability of class 1 or an array of per-class probabilities."""
    probs, actual = named(probability), named(label)
    if isinstance(df.schema[probability].dataType, ArrayType):
        true_class_prob = F.get(probs, actual)
    else:
        true_class_prob = F.when(actual == 1, probs).otherwise(1 - probs)
    valid_df = df.filter(actual.isNotNull() & probs.isNotNull())
    return valid_df.groupBy(*by).agg(
        F.avg(_negative_log_likelihood(true_class_prob)).alias("log_loss")
    )


def probability_metrics(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``rows`` and ``positives`` counts, ROC AUC and :func:`log_loss` in a single scan."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    prob = F.col("threshold")
    total = F.sum(positives + negatives)
    loss = (
        F.sum(
            positives * _negative_log_likelihood(prob)
            + negatives * _negative_log_likelihood(1 - prob)
        )
        / total
    )
    return (
        _threshold_counts(df, label, probability, by)
        .groupBy(*by)
        .agg(
            total.alias("rows"),
            F.sum(positives).alias("positives"),
            _roc_auc(),
            loss.alias("log_loss"),
        )
    )


def running_loss(training_log: DataFrame, loss_cols: Sequence[str]) -> DataFrame:
    """Add the running mean of each loss column within each ``epoch``, ordered by ``batch``."""
    window = (
        Window.partitionBy("epoch")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return training_log.withColumns(
        {f"running_{name}": F.avg(name).over(window) for name in loss_cols}
    )
