"""Dense neural networks for binary classification with 0/1 labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import sigmoid
from emberwick.functions.columns import named
from emberwick.models.neural.layers import Dense, Stack, Weights
from emberwick.models.neural.optimizers import Adam, Optimizer
from emberwick.models.neural.training import Schedule, Trained, steady, train
from emberwick.models.storage import load_model, save_model
from emberwick.operators.sampling import train_rows
from emberwick.operators.scaling import Scales, compute_scales, z_score
from emberwick.operators.shards import Shard, Sums, open_counts
from emberwick.workspace import create_small_df, store


def _feature_array(features: Sequence[str]) -> Column:
    return F.array(*[named(name).cast("double") for name in features])


class LogOddsNetwork(Stack):
    """A layer stack that outputs a single logit, trained with binary cross-entropy."""

    measures = ("loss", "accuracy")

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(weights, x)[0])

    def assess(
        self, weights: Weights, x: np.ndarray, y: np.ndarray, _: np.random.Generator
    ):
        logits, backward = self.forward(weights, x)
        metric_sums = (np.logaddexp(0, logits) - y * logits).sum(), (
            (logits > 0) == y
        ).sum()
        return metric_sums, lambda: backward((sigmoid(logits) - y) / len(x))[1]


def _build_relu_network(layer_sizes: Sequence[int]) -> LogOddsNetwork:
    return LogOddsNetwork(
        *[Dense(*shape, "relu") for shape in pairwise(layer_sizes)],
        Dense(layer_sizes[-1], 1),
    )


def _scaled_feature_array(scales: Scales) -> Column:
    return F.array(*[z_score(name, *scale) for name, scale in scales.items()])


@dataclass(frozen=True)
class DenseClassifier:
    """A model trained by :func:`fit_mlp_classifier`, with the mean and standard deviation of each feature."""

    scales: Scales
    trained: Trained

    @property
    def features(self) -> list[str]:
        return list(self.scales)

    @property
    def train_rows(self) -> int:
        return self.trained.train_rows

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to rows whose features are finite."""
        return df.withColumn(
            "probability", self.trained.output(_scaled_feature_array(self.scales))[0]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights, feature names and scaling parameters to a new directory."""
        save_model(
            spark,
            path,
            self.trained.weights,
            scales=self.scales,
            train_rows=self.train_rows,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DenseClassifier":
        """Load a model written by :meth:`save`."""
        weights, metadata = load_model(spark, path)
        network = _build_relu_network([len(kernel) for kernel in weights[::2]])
        return cls(
            metadata["scales"], Trained(network, weights, metadata["train_rows"])
        )


def fit_mlp_classifier(
    df: DataFrame,
    key_col: str,
    features: Sequence[str],
    label_col: str,
    hidden: Sequence[int] = (8, 24),
    optimizer: Optimizer = Adam(),
    schedule: Schedule = Schedule(epochs=1000),
) -> DenseClassifier:
    """Train an MLP with ReLU hidden layers and a sigmoid output on the 'train' split, evaluating on all rows.

    Features are standardised using statistics from the training rows.
    """
    # Round the statistics: floating-point means depend on row order, and the fit must be deterministic.
    scales = {
        name: steady(np.array(scale)).tolist()
        for name, scale in compute_scales(train_rows(df), features).items()
    }
    xy_cols = _scaled_feature_array(scales).alias("x"), _feature_array(
        [label_col]
    ).alias("y")
    examples_df = df.select(named(key_col).alias("key"), "split", *xy_cols)
    network = _build_relu_network([len(features), *hidden])
    return DenseClassifier(
        scales, train(examples_df, ["key"], network, optimizer, schedule)
    )


@dataclass(frozen=True)
class SigmoidNetwork:
    """A model trained by :func:`fit_sigmoid_network`. ``history`` holds the mean squared error during training."""

    features: Sequence[str]
    weights: Weights
    history: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the network's output as ``probability``."""

        def apply_layer(
            inputs: Sequence[Column], kernel: np.ndarray, biases: np.ndarray
        ) -> list[Column]:
            logits = [
                sum(
                    (
                        value * weight
                        for value, weight in zip(inputs, unit_weights, strict=True)
                    ),
                    F.lit(bias),
                )
                for unit_weights, bias in zip(
                    kernel.T.tolist(), biases.tolist(), strict=True
                )
            ]
            return [1 / (1 + F.exp(-logit)) for logit in logits]

        activations = apply_layer(
            [named(name) for name in self.features], *self.weights[:2]
        )
        return df.withColumn(
            "probability", apply_layer(activations, *self.weights[2:])[0]
        )


def _sum_gradients(layers: Stack, weights: Weights, _: int, shard: Shard) -> Sums:
    """Return the sum of squared errors (SSE) and the gradients of SSE / 2, weighting each input by its row count."""
    output, backward = layers.forward(weights, shard["x"])
    row_counts = shard["rows"][:, None]
    positive_counts = shard["positives"][:, None]
    squared_error = (
        row_counts * output**2 - 2 * positive_counts * output + positive_counts
    ).sum()
    return squared_error, *backward(row_counts * output - positive_counts)[1]


def fit_sigmoid_network(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    hidden: int = 2,
    learning_rate: float = 0.4,
    steps: int = 5000,
    start: tuple[Sequence[Sequence[float]], Sequence[float]] | None = None,
    seed: int = 0,
    report_every: int = 1000,
) -> SigmoidNetwork:
    """Train a sigmoid network with one hidden layer by full-batch gradient descent on half the mean squared error.

    ``start`` holds the initial hidden weights (one row per feature) and output weights. By default they are
    sampled uniformly from [0, 1). Biases start at 0. Rows with identical inputs share a gradient computation, so
    they are pre-aggregated into counts; binary inputs then need a single scan for any number of steps.
    """
    rng = np.random.default_rng(seed)
    w_hidden, w_output = map(
        np.array, start or (rng.random((len(features), hidden)), rng.random(hidden))
    )
    layers = Stack(
        Dense(*w_hidden.shape, "sigmoid"), Dense(len(w_output), 1, "sigmoid")
    )
    weights, history = [
        w_hidden,
        np.zeros(len(w_output)),
        w_output[:, None],
        np.zeros(1),
    ], []

    counts_df = store(
        df.groupBy(_feature_array(features).alias("x")).agg(
            F.count("*").alias("rows"),
            F.count_if(named(label_col) == 1).alias("positives"),
        )
    )
    num_distinct, num_rows = counts_df.agg(F.count("*"), F.sum("rows")).first()
    if num_distinct:
        with open_counts(
            counts_df, "x", num_distinct, 8 * (len(features) + 4 * len(w_output))
        ) as shards:
            for step in range(steps + 1):
                squared_error, *grads = shards.total(
                    partial(_sum_gradients, layers, weights)
                )
                if step % report_every == 0:
                    history.append((step, squared_error / num_rows))
                if step < steps:
                    weights = [
                        w - learning_rate / num_rows * grad
                        for w, grad in zip(weights, grads, strict=True)
                    ]
    return SigmoidNetwork(
        features,
        weights,
        create_small_df(df.sparkSession, history, "step int, mse double"),
    )
