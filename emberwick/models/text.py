"""Text classifiers for spam detection and topic classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import element_at_index, named
from emberwick.functions.text import terms
from emberwick.models.term_regression import TermRegression
from emberwick.operators.metrics import scores_to_labels

VERDICTS = ["NOT SPAM", "SPAM"]


def predict_spam(model: TermRegression, df: DataFrame, text_col: str) -> DataFrame:
    """Add the spam ``probability`` and a ``verdict``: 'SPAM' if it exceeds 0.5, otherwise 'NOT SPAM'."""
    return scores_to_labels(
        model.transform(df, text_col), "probability", "verdict", names=VERDICTS
    )


@dataclass(frozen=True)
class TopicClassifier:
    """A model trained by :func:`fit_topic_classifier`."""

    fitted: PipelineModel
    names: Sequence[str]

    def transform(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the most probable class as ``predicted``, its ``topic_name``, and its probability as ``confidence``."""
        scored_df = self.fitted.transform(
            df.withColumn("_terms", terms(named(text_col)))
        )
        predicted = F.col("prediction").cast("int")
        return scored_df.select(
            *map(named, df.columns),
            predicted.alias("predicted"),
            element_at_index(self.names, predicted).alias("topic_name"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def fit_topic_classifier(
    df: DataFrame,
    text_col: str,
    label_col: str,
    names: Sequence[str],
    num_features: int = 2**16,
) -> TopicClassifier:
    """Fit multinomial naive Bayes on binary hashed term features. Labels are indices into ``names``.

    Training takes one pass, produces a fixed-size model, and is deterministic because it only sums integers.
    One empty example is added per class so that class indices stay aligned when a class is missing from the data.
    """
    placeholders_df = df.sparkSession.range(len(names), numPartitions=1).select(
        F.lit(""), "id"
    )
    examples_df = df.select(named(text_col), named(label_col)).union(placeholders_df)
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_counts", numFeatures=num_features, binary=True
    )
    # Most hash buckets are empty, so the default add-one smoothing would dominate the observed counts.
    naive_bayes = NaiveBayes(featuresCol="_counts", labelCol="_label", smoothing=0.05)
    train_df = examples_df.select(
        terms(named(text_col)).alias("_terms"),
        named(label_col).cast("double").alias("_label"),
    )
    return TopicClassifier(
        Pipeline(stages=[hashing_tf, naive_bayes]).fit(train_df), names
    )
