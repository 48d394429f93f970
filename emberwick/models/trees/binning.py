"""Quantile binning of features, and row counts per combination of bins."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy
from emberwick.functions.columns import finite_or_null, named
from emberwick.operators.distributions import melt_finite_values, rank_values

MISSING_BIN = 0
DEFAULT_BINS, MAX_BINS = 255, 2**15 - 1


@dataclass(frozen=True)
class Binning:
    """The lower bin edges of each feature. Bins are numbered from 1; bin 0 is reserved for missing values."""

    lower_edges: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], max_bins: int) -> "Binning":
        """Fit roughly equal-frequency bins, or one bin per distinct value for low-cardinality features.

        The quantiles are exact. An approximate sketch would give different edges, and a different model, on every run.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}")
        midrank = F.col("running_rows") - F.col("rows") / 2
        bin_index = F.when(
            F.col("total_values") <= max_bins, F.col("running_values")
        ).otherwise(F.floor(max_bins * midrank / F.col("total_rows")))
        ranked_df = rank_values(melt_finite_values(df, features), "column_name")
        edges = (
            ranked_df.groupBy("column_name", bin_index).agg(F.min("value")).collect()
        )
        return cls(
            {
                name: sorted(edge for feature, _, edge in edges if feature == name)
                for name in features
            }
        )

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature, including the missing-value bin."""
        return tuple(max(len(edges), 1) + 1 for edges in self.lower_edges.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``bins``, an array of each feature's bin index. Out-of-range values are clipped to the outer bins."""
        value_cols = {
            f"_value{i}": finite_or_null(named(name).cast("double"))
            for i, name in enumerate(self.lower_edges)
        }
        bucket_cols = [f"_bucket{i}" for i in range(len(value_cols))]
        splits = [
            [-math.inf, *(edges or [0.0]), math.inf]
            for edges in self.lower_edges.values()
        ]
        bucketed_df = Bucketizer(
            splitsArray=splits, inputCols=list(value_cols), outputCols=bucket_cols
        ).transform(df.withColumns(value_cols))
        bins = [
            F.when(F.col(value_col).isNull(), MISSING_BIN)
            .otherwise(F.greatest(bucket_col, F.lit(1)))
            .cast("smallint")
            for value_col, bucket_col in zip(value_cols, bucket_cols, strict=True)
        ]
        return bucketed_df.select(*map(named, df.columns), F.array(*bins).alias("bins"))

    def cells(self, df: DataFrame, label_col: str, *group_cols: str) -> DataFrame:
        """Count the ``rows`` and ``positives`` for each observed combination of ``bins`` and ``group_cols``."""
        return (
            self.transform(df)
            .groupBy("bins", *group_cols)
            .agg(
                F.count("*").alias("rows"),
                F.count_if(named(label_col) == 1).alias("positives"),
            )
        )

    def score(
        self,
        df: DataFrame,
        output_col: str,
        predict_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add ``output_col`` by applying ``predict_fn`` to each batch of binned features."""
        return (
            self.transform(df)
            .withColumn(output_col, predicted(predict_fn, F.col("bins")))
            .drop("bins")
        )


def predicted(
    predict_fn: Callable[[np.ndarray], np.ndarray], array_col: Column
) -> Column:
    """Return one prediction per row of an array column, passing each batch to ``predict_fn`` as a matrix."""

    @F.arrow_udf("double")
    def predict_udf(batch: pa.Array) -> pa.Array:
        return pa.array(predict_fn(to_numpy(batch)))

    return predict_udf(array_col)
