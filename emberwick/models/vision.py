"""Transfer learning for image classification: a linear head trained on features from a frozen backbone."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import constant
from emberwick.functions.vectors import array_sum
from emberwick.models.linear import fit_logistic_regression
from emberwick.models.neural.layers import Weights
from emberwick.models.neural.optimizers import Adam, Optimizer
from emberwick.models.neural.training import Schedule, Trained, train
from emberwick.models.storage import load_model, save_model
from emberwick.operators.cleaning import subset_classes
from emberwick.operators.images import Preprocessing, backbone_features
from emberwick.operators.inference import Loader
from emberwick.operators.metrics import scores_to_labels
from emberwick.operators.sampling import sample_exact, train_rows
from emberwick.workspace import store

HEAD_SCHEDULE = Schedule(epochs=5, batch_size=32, patience=None)


def fit_image_classifier(
    images: DataFrame,
    load_backbone: Loader,
    classes: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = 42,
    preprocessing: Preprocessing = Preprocessing(),
) -> tuple[DataFrame, "ImageHead"]:
    """Train a classifier on an exact-size random sample of the images in ``classes``, then score both splits.

    Returns the predictions (``image_id``, ``split``, ``actual``, ``predicted``, ``confidence``) and the fitted head.
    The backbone runs once per image; training iterates only over the materialized features.
    """
    labelled = subset_classes(images, "class_name", classes)
    features = store(
        backbone_features(
            labelled,
            load_backbone,
            ["image_id", "class_name", "class_id"],
            preprocessing,
        )
    )
    examples = sample_exact(features, "image_id", train_fraction, seed)
    model = fit_logistic_regression(
        train_rows(examples), "features", "class_id", len(classes), standardize=True
    )
    predictions = scores_to_labels(
        model.transform(examples), "probabilities", names=classes
    ).select(
        "image_id",
        "split",
        F.col("class_name").alias("actual"),
        "predicted",
        F.array_max("probabilities").alias("confidence"),
    )
    return predictions, ImageHead(
        list(classes), preprocessing, model.layer(), model.train_rows, model.losses()
    )


@dataclass(frozen=True)
class SoftmaxLayer:
    """A zero-initialized linear layer trained with cross-entropy loss on one-hot labels."""

    inputs: int
    classes: int
    measures = ("loss", "accuracy")

    def initial(self, _: np.random.Generator) -> Weights:
        return [np.zeros((self.inputs, self.classes)), np.zeros(self.classes)]

    def _log_probabilities(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        logits = x @ weights[0] + weights[1]
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        return np.exp(self._log_probabilities(weights, x))

    def assess(
        self, weights: Weights, x: np.ndarray, y: np.ndarray, _: np.random.Generator
    ):
        log_probs = self._log_probabilities(weights, x)
        grad_logits = (np.exp(log_probs) - y) / len(x)
        metric_sums = (
            -(y * log_probs).sum(),
            (log_probs.argmax(axis=1) == y.argmax(axis=1)).sum(),
        )
        return metric_sums, lambda: [x.T @ grad_logits, grad_logits.sum(axis=0)]


@dataclass(frozen=True)
class ImageHead:
    """A linear head on backbone features, with its class names, preprocessing settings and per-epoch training loss."""

    classes: Sequence[str]
    steps: Preprocessing
    weights: Weights
    train_rows: int
    epoch_losses: Sequence[float]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        classes: Sequence[str],
        preprocessing: Preprocessing = Preprocessing(),
        optimizer: Optimizer = Adam(0.001, weight_decay=0.01),
        schedule: Schedule = HEAD_SCHEDULE,
    ) -> "ImageHead":
        """Train on the precomputed ``features`` of the images whose ``class_name`` is in ``classes``.

        ``preprocessing`` must match the settings used to extract the features. The features are standardized
        for training, and the scaling is then folded into the weights.
        """
        labelled = subset_classes(features_df, "class_name", classes)
        moments = (
            labelled.select(F.posexplode("features"))
            .groupBy("pos")
            .agg(F.avg("col"), F.stddev_pop("col"))
        )
        scales = [
            (mean, stddev or 1.0) for _, mean, stddev in sorted(moments.collect())
        ]

        def standardize(value: Column, scale: Column) -> Column:
            return (value - scale[0]) / scale[1]

        examples = labelled.select(
            "image_id",
            F.lit("train").alias("split"),
            F.zip_with(
                "features", constant(scales, "array<array<double>>"), standardize
            ).alias("x"),
            F.array(
                *[
                    (F.col("class_id") == class_id).cast("double")
                    for class_id in range(len(classes))
                ]
            ).alias("y"),
        )
        model = train(
            examples,
            ["image_id"],
            SoftmaxLayer(len(scales), len(classes)),
            optimizer,
            schedule,
        )
        (kernel, bias), (means, stddevs) = model.weights, np.reshape(scales, (-1, 2)).T
        weights = [kernel / stddevs[:, None], bias - means / stddevs @ kernel]
        losses = [row.loss for row in sorted(model.history.collect())]
        return cls(list(classes), preprocessing, weights, model.train_rows, losses)

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with the class ``probabilities`` and the ``predicted`` class name."""
        model = Trained(
            SoftmaxLayer(*self.weights[0].shape), self.weights, self.train_rows
        )
        scored = features_df.withColumn(
            "probabilities", model.output(F.col("features"))
        ).drop("features")
        normalized = F.transform(
            "probabilities", lambda value: value / array_sum(F.col("probabilities"))
        )
        return scores_to_labels(
            scored.withColumn("probabilities", normalized),
            "probabilities",
            names=self.classes,
        )

    def label(
        self, images: DataFrame, load_backbone: Loader, keep: Sequence[str]
    ) -> DataFrame:
        """Extract features and apply :meth:`transform`, reusing the training preprocessing. The backbone must match."""
        return self.transform(
            backbone_features(images, load_backbone, keep, self.steps)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the head, including its class names and preprocessing settings, to a new directory."""
        settings = asdict(self)
        save_model(spark, path, settings.pop("weights"), **settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImageHead":
        """Load a head written by :meth:`save`."""
        weights, settings = load_model(spark, path)
        return cls(
            **settings
            | {"steps": Preprocessing(**settings["steps"]), "weights": weights}
        )
