"""Summary statistics, quantiles, correlations, histograms and density estimates for numeric columns."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwick.functions.columns import any_of, is_finite, named
from emberwick.operators.cleaning import melt
from emberwick.operators.ordering import with_running_totals
from emberwick.workspace import create_small_df, store

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Up to this many distinct values, sorting in a single task is faster than range partitioning.
MAX_SINGLE_TASK_VALUES = 2**19

_SKETCH_GROUPS = 1024
_BUCKETS_PER_LOG_UNIT = 256
# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
# Bins per bandwidth. Merging the values within a bin changes any density by at most 0.3%.
_KERNEL_BINS = 256


def _with_cumulative_counts(counts: DataFrame, by: str) -> DataFrame:
    return with_running_totals(
        counts, [by], ["value"], rows=F.col("rows"), values=F.lit(1)
    )


def _value_counts(values: DataFrame, by: str) -> DataFrame:
    return values.groupBy(named(by), "value").agg(F.count("*").alias("rows"))


def rank_values(
    values: DataFrame, by: str, max_single_task_values: int = MAX_SINGLE_TASK_VALUES
) -> DataFrame:
    """Count ``rows`` per group and distinct ``value``, and add running and total counts of rows and values.

    The input is scanned once. Up to ``max_single_task_values`` distinct values are ranked with a window per
    group; larger inputs are range partitioned.
    """
    counts = store(_value_counts(values, by))
    if counts.count() > max_single_task_values:
        return _with_cumulative_counts(counts, by)
    window = Window.partitionBy(named(by)).orderBy("value")
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    return counts.withColumns(
        {
            f"{prefix}_{name}": agg_expr.over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for name, agg_expr in {
                "rows": F.sum("rows"),
                "values": F.count("*"),
            }.items()
            for prefix, frame_end in frame_ends.items()
        }
    )


def melt_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, keeping only finite values."""
    numeric_df = df.select(
        *[named(name).cast("double").alias(name) for name in columns]
    )
    return melt(numeric_df, [], columns, "column_name", "value").filter(
        is_finite(F.col("value"))
    )


def _quantile(q: float) -> Column:
    """Build an aggregate over :func:`rank_values` output that linearly interpolates the value at position q(n - 1)."""
    position = q * (F.col("total_rows") - 1)
    lower, upper = (
        F.min(F.when(F.col("running_rows") > rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _contains_quartile(by: str) -> Column:
    """Build a predicate that is true for buckets containing a value adjacent to a quartile position."""
    window = Window.partitionBy(named(by))
    end_rank = F.sum("rows").over(window.orderBy("bucket"))
    total = F.sum("rows").over(window)
    return any_of(
        (q * (total - 1)).between(end_rank - F.col("rows") - 1, end_rank)
        for q in QUARTILES.values()
    )


def _summarize_groups(values: DataFrame, by: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of ``value`` per non-null group.

    The built-in exact ``percentile`` holds all of a group's distinct values in one task. To avoid that, a first
    scan aggregates into logarithmic buckets (at most 363,000 per group over the range of doubles). A second scan
    expands only the buckets that contain a quartile, and their values are ranked across tasks.
    """
    value, rows = F.col("value"), F.col("rows")
    bucketed = values.withColumn(
        "bucket",
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
    )
    window = Window.partitionBy(named(by))
    buckets = store(
        bucketed.groupBy(named(by), "bucket")
        .agg(
            F.count("*").alias("rows"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("value"),
            F.max(value).alias("top"),
        )
        .withColumn(
            "group_mean",
            F.sum(rows * F.col("mean")).over(window) / F.sum(rows).over(window),
        )
        .withColumn("is_open", _contains_quartile(by))
    )
    expanded = _value_counts(
        bucketed.join(buckets.filter("is_open"), [by, "bucket"], "left_semi"), by
    )
    ranked = _with_cumulative_counts(
        expanded.union(buckets.filter("NOT is_open").select(named(by), value, rows)), by
    )
    quartiles = ranked.groupBy(named(by)).agg(
        *[_quantile(q).alias(name) for name, q in QUARTILES.items()]
    )

    sum_of_squares = F.sum(
        rows * (F.col("variance") + F.pow(F.col("mean") - F.col("group_mean"), 2))
    )
    moments = buckets.groupBy(named(by)).agg(
        F.sum(rows).alias("value_count"),
        F.max("group_mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(rows) - 1)).alias("std_dev"),
        F.min(value).alias("min_value"),
        F.max("top").alias("max_value"),
    )
    return moments.join(quartiles, by).select(
        *map(named, moments.columns[:-1]), *QUARTILES, "max_value"
    )


def _include_empty_columns(summaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a summary row with a zero count for each column that has no values."""
    names_df = create_small_df(
        summaries.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(summaries, "column_name", "left").fillna({"value_count": 0})


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, mean, sample standard deviation, min, max and quartiles of each column's finite values."""
    return _include_empty_columns(
        _summarize_groups(melt_finite_values(df, columns), "column_name"), columns
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate quartiles with KLL sketches and compute exact count, min and max, in one scan without a sort.

    At the default sketch size the rank error is about 0.02%. Sketches are merged in two stages,
    so no single task has to merge the sketches from every input partition.
    """
    sketches = (
        melt_finite_values(df, columns)
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    summaries = sketches.groupBy("column_name").agg(
        F.sum("rows").alias("value_count"),
        F.min("least").alias("min_value"),
        *[
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(q)).alias(name)
            for name, q in QUARTILES.items()
        ],
        F.max("greatest").alias("max_value"),
    )
    return _include_empty_columns(summaries, columns)


def _compute_gram_matrix(numeric_df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, where ``X`` is the input with a leading column of ones.

    Values are shifted by a reference row, which keeps the sums small and makes a constant column
    exactly 0. Nulls become NaN and propagate to every sum that includes them. One matrix product
    per batch is many times faster than an aggregate expression per column pair.
    """
    dim = len(numeric_df.columns) + 1
    reference_row = np.array(numeric_df.first() or 0, dtype=float)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            x = np.insert(
                batch.to_tensor(null_to_nan=True).to_numpy() - reference_row,
                0,
                1,
                axis=1,
            )
            gram += x.T @ x
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    entries = (
        numeric_df.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .collect()
    )
    return np.reshape(
        [total for _, total in sorted(entries)] or np.zeros(dim**2), (dim, dim)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every pair of columns in a single scan.

    No rows are dropped: the coefficient is null if either column is constant or contains any missing or
    infinite value.
    """
    gram = _compute_gram_matrix(
        df.select(*[named(name).cast("double") for name in columns])
    )
    with np.errstate(all="ignore"):
        scatter = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / gram[0, 0]
        norms = np.sqrt(np.diag(scatter))
        coefficients = scatter / np.outer(norms, norms)
    rows = [
        (
            columns[a],
            columns[b],
            (
                np.clip(coefficients[a, b], -1, 1)
                if np.isfinite(coefficients[a, b])
                else None
            ),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_small_df(
        df.sparkSession, rows, "column_a string, column_b string, correlation double"
    )


def _get_class_values_and_range(
    df: DataFrame, column: str, by: str
) -> tuple[DataFrame, float, float]:
    """Return the finite values with a non-null class, along with their overall min and max."""
    values = df.select(named(by), named(column).cast("double").alias("value"))
    values = values.filter(named(by).isNotNull() & is_finite(F.col("value")))
    low, high = values.agg(F.min("value"), F.max("value")).first()
    return values, low or 0.0, high or 0.0


def histogram(df: DataFrame, column: str, by: str, bins: int = 30) -> DataFrame:
    """Count rows per class in equal-width bins between the overall min and max, including empty bins."""
    values, low, high = _get_class_values_and_range(df, column, by)
    raw_bin_index = (
        F.floor(bins * (F.col("value") - low) / (high - low))
        if high > low
        else F.lit(0)
    )
    bin_counts = (
        values.groupBy(
            named(by), F.least(raw_bin_index, F.lit(bins - 1)).cast("int").alias("bin")
        )
        .count()
        .groupBy(named(by))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "per_bin"
            )
        )
    )
    bin_index = F.col("bin")
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        named(by),
        bin_index,
        (low + bin_index * (high - low) / bins).alias("bin_start"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_end"),
        F.coalesce(F.try_element_at("per_bin", bin_index), F.lit(0)).alias("rows"),
    )


def _silverman_bandwidths(values: DataFrame, by: str) -> DataFrame:
    """Compute Silverman's rule-of-thumb bandwidth for each class with at least two distinct values."""
    scaled_iqr = F.nullif((F.col("q75") - F.col("q25")) / 1.34, F.lit(0.0))
    bandwidth = 0.9 * F.least("std_dev", scaled_iqr) * F.pow("value_count", -0.2)
    non_constant = _summarize_groups(values, by).filter("max_value > min_value")
    return non_constant.select(named(by), "value_count", bandwidth.alias("bandwidth"))


def density(df: DataFrame, column: str, by: str, num_points: int = 512) -> DataFrame:
    """Compute a Gaussian kernel density estimate per class on a uniform grid between the overall min and max.

    Values are first binned and represented by the bin mean, and each bin contributes only to the grid points
    within the kernel cutoff. After the scans, the cost depends on the grid size rather than the row count.
    """
    values, low, high = _get_class_values_and_range(df, column, by)
    step = (high - low) / (num_points - 1) or 1.0
    class_bandwidths = store(_silverman_bandwidths(values, by))
    bandwidth = F.col("bandwidth")
    x = low + F.col("point") * step

    binned = (
        values.join(class_bandwidths, by)
        .groupBy(
            named(by), bandwidth, F.rint(F.col("value") / bandwidth * _KERNEL_BINS)
        )
        .agg(F.avg("value").alias("centre"), F.count("*").alias("rows"))
    )
    offset = F.col("centre") - low
    radius = _KERNEL_CUTOFF * bandwidth
    first_point = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int")
    last_point = F.least(F.ceil((offset + radius) / step), F.lit(num_points - 1)).cast(
        "int"
    )
    kernel_sums = (
        binned.withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .groupBy(named(by), "point")
        .agg(
            F.sum(
                F.col("rows")
                * F.exp(-0.5 * F.pow((x - F.col("centre")) / bandwidth, 2))
            ).alias("mass")
        )
    )
    grid = class_bandwidths.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    estimate = F.coalesce("mass", F.lit(0.0)) / (
        F.col("value_count") * bandwidth * math.sqrt(2 * math.pi)
    )
    return grid.join(kernel_sums, [by, "point"], "left").select(
        named(by), "point", x.alias("x"), bandwidth, estimate.alias("density")
    )
