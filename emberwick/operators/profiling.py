"""Data profiling: column types, missing values, category counts and cross-tabulations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import (
    element_at_index,
    finite_or_null,
    is_missing,
    named,
)
from emberwick.operators.cleaning import columns_of_kind, melt
from emberwick.operators.ordering import with_running_totals


def table_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its present and missing counts, in a single scan.

    Null and NaN count as missing. ``table_missing`` is the total across all columns.
    """
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count_if(is_missing(field)) for field in df.schema]).alias("gaps"),
    )
    position = F.col("position")
    return counts.select("*", F.posexplode("gaps").alias("position", "missing")).select(
        element_at_index(df.columns, position).alias("column_name"),
        (position + 1).alias("column_no"),
        element_at_index([data_type for _, data_type in df.dtypes], position).alias(
            "data_type"
        ),
        "row_count",
        (F.col("row_count") - F.col("missing")).alias("present"),
        "missing",
        F.aggregate("gaps", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "table_missing"
        ),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count missing values per column and across the whole table."""
    return table_info(df).select("column_name", "missing", "table_missing")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count and relative frequency of each non-null value in a column, most frequent first."""
    counts = (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(F.count("*").alias("rows"))
    )
    share = F.col("rows") / counts.agg(F.sum("rows")).scalar()
    return counts.withColumn("share", share).orderBy(F.desc("rows"), named(column))


def distinct_values(df: DataFrame) -> DataFrame:
    """Count ``rows`` per distinct ``category`` of every text column, including null."""
    melted = melt(df, [], columns_of_kind(df, "text"), "column_name", "category")
    return melted.groupBy("column_name", "category").agg(F.count("*").alias("rows"))


def category_counts(df: DataFrame) -> DataFrame:
    """Extend :func:`distinct_values` with each non-null value's ``share`` of its column and its rank (``place``).

    A column's cardinality can be as high as the row count, so ranking is distributed across tasks.
    """
    is_not_null = F.col("category").isNotNull()
    ranked = with_running_totals(
        distinct_values(df),
        ["column_name"],
        [F.desc("rows"), "category"],
        values=is_not_null.cast("int"),
        rows=F.when(is_not_null, F.col("rows")).otherwise(0),
    )
    return ranked.select(
        "column_name",
        "category",
        "rows",
        F.when(is_not_null, F.col("rows") / F.col("total_rows")).alias("share"),
        F.when(is_not_null, F.col("running_values")).alias("place"),
    )


def group_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the non-null values of every other column per non-null key, as ``n_<column>``."""
    counts = [
        F.count(named(name)).alias(f"n_{name}") for name in df.columns if name != key
    ]
    return df.filter(named(key).isNotNull()).groupBy(named(key)).agg(*counts)


def crosstab(df: DataFrame, row: str, column: str, levels: Sequence = ()) -> DataFrame:
    """Count rows per pair of values. If ``levels`` of ``column`` are given, pivot to one count column per level."""
    if levels:
        counts = [
            F.count_if(named(column).eqNullSafe(level)).alias(f"{column}_{level}")
            for level in levels
        ]
        return df.groupBy(named(row)).agg(*counts)
    return df.groupBy(named(row), named(column)).agg(F.count("*").alias("rows"))


def level_profile(
    df: DataFrame, factors: Sequence[str], value_col: str, by: str
) -> DataFrame:
    """Return the row count and the min, mean and max of finite values, per factor level and ``by`` group."""
    finite_value = finite_or_null(named(value_col))
    return (
        melt(df, [by, value_col], factors, "factor", "level")
        .groupBy("factor", "level", named(by))
        .agg(
            F.count("*").alias("rows"),
            F.min(finite_value).alias("min_value"),
            F.avg(finite_value).alias("mean_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
