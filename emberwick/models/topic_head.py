"""Topic classification by transfer learning: a softmax head on embeddings from a frozen text encoder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import element_at_index, named
from emberwick.functions.vectors import argmax
from emberwick.models.linear import fit_logistic_regression
from emberwick.models.storage import load_model, save_model
from emberwick.operators.inference import Loader, batch_predict
from emberwick.operators.retrieval import embed_text
from emberwick.workspace import store


def _with_non_null_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_text", F.coalesce(named(text_col), F.lit("")))


@dataclass(frozen=True)
class TopicHead:
    """A softmax head with a ``kernel`` column and ``bias`` per topic in ``names``. Its width is 0 if fit on no rows."""

    names: Sequence[str]
    kernel: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str,
        label_col: str,
        names: Sequence[str],
        load_encoder: Loader,
        inverse_penalty: float = 20.0,
    ) -> "TopicHead":
        """Minimise cross-entropy on rows whose label is a valid index into ``names``. Null text is treated as empty.

        Each text is encoded once; training then iterates over the materialised embeddings. The default penalty suits
        embeddings with roughly unit norm.
        """
        labelled_df = _with_non_null_text(
            df.filter(named(label_col).isin(*range(len(names)))), text_col
        )
        embeddings_df = store(
            embed_text(labelled_df, "_text", load_encoder, [label_col], "double")
        )
        return cls(
            list(names),
            *fit_logistic_regression(
                embeddings_df, "embedding", label_col, len(names), inverse_penalty
            ).layer(),
        )

    @property
    def width(self) -> int:
        """The embedding dimension that the head was trained on."""
        return len(self.kernel)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the head to a new directory. The encoder is not saved."""
        save_model(
            spark, path, [self.kernel, self.bias], names=self.names, width=self.width
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicHead":
        """Load a head written by :meth:`save`."""
        weights, metadata = load_model(spark, path)
        return cls(metadata["names"], *weights)

    def _probabilities(self, vectors: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != self.width:
            raise ValueError(
                f"the head takes vectors of width {self.width}, but the encoder gives {vectors.shape[1]}"
            )
        # Avoid matmul, whose rounding can depend on a row's position in the batch.
        logits = (
            np.column_stack(
                [(vectors * weights).sum(axis=1) for weights in self.kernel.T]
            )
            + self.bias
        )
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def label(
        self,
        df: DataFrame,
        text_col: str,
        load_encoder: Loader,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return ``keep_cols`` with the ``probabilities``, the most probable topic ``predicted`` and its ``topic_name``.

        Ties go to the lowest index. Embeddings are scored in the same Python worker as the encoder and are never
        transferred to the JVM. An untrained head returns nulls.
        """

        def load_scorer() -> Callable:
            encode = load_encoder()
            return lambda texts: self._probabilities(
                np.ascontiguousarray(encode(texts), float)
            )

        if self.width:
            texts_df = _with_non_null_text(df, text_col)
            scored_df = batch_predict(
                texts_df,
                ["_text"],
                load_scorer,
                "probabilities array<double>",
                keep_cols,
                batch_size=256,
            )
        else:
            scored_df = df.select(
                *map(named, keep_cols),
                F.lit(None).cast("array<double>").alias("probabilities"),
            )
        predicted = argmax(F.col("probabilities"))
        return scored_df.withColumns(
            {
                "predicted": predicted,
                "topic_name": element_at_index(self.names, predicted),
            }
        )
