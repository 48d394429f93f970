"""Deterministic data splits. Rows are assigned by key and seed, independently of partitioning."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import keyed_hash, keyed_uniform, named
from emberwick.operators.ordering import with_row_index, with_running_totals

# Number of leading hash bits used to bucket and count rows for exact sampling.
_BUCKET_BITS = 12


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` in integer arithmetic, so 0.29 * 100 gives 29 rather than 28."""
    ratio = Fraction(str(fraction))
    return F.call_function("div", count * ratio.numerator, F.lit(ratio.denominator))


def with_split(df: DataFrame, key: str, test_size: float, seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_size``, else 'train'. Rows with the same key get the same split."""
    is_test = keyed_uniform(seed, named(key)) < test_size
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return df.filter(F.col("split") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'test'."""
    return df.filter(F.col("split") == "test")


def train_test_split(
    df: DataFrame, key: str, test_size: float, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint train and test DataFrames without a shuffle."""
    split_df = with_split(df, key, test_size, seed)
    return train_rows(split_df).drop("split"), filter_test_rows(split_df).drop("split")


def sample_exact(
    df: DataFrame, key: str, size: int | float, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'train' for exactly ``size`` random rows, 'test' for the rest. ``key`` must be unique.

    A float ``size`` is a fraction of the row count, rounded down. The rows with the lowest hashes are selected.
    Only the keys in the hash bucket containing the cutoff are sorted; the full DataFrame is not shuffled.
    """
    key_hash = keyed_hash(seed, named(key))
    hashes_df = df.select(key_hash.alias("draw"), named(key).alias("key"))
    bucket = F.shiftright("draw", 64 - _BUCKET_BITS)
    bucket_sizes = sorted(hashes_df.groupBy(bucket).count().collect())
    total_rows = sum(row_count for _, row_count in bucket_sizes)
    remaining = size if isinstance(size, int) else int(Fraction(str(size)) * total_rows)

    is_sampled = F.lit(True)
    for bucket_id, row_count in bucket_sizes:
        if remaining < row_count:
            ranked_df = with_row_index(
                hashes_df.filter(bucket == bucket_id), ["draw", "key"]
            )
            cutoff = ranked_df.filter(F.col("row_index") == remaining).first()
            is_sampled = (key_hash < cutoff.draw) | (
                (key_hash == cutoff.draw) & (named(key) < cutoff.key)
            )
            break
        remaining -= row_count
    return df.withColumn("split", F.when(is_sampled, "train").otherwise("test"))


def stratified_folds(
    df: DataFrame, label_col: str, order_by: str, k: int = 4
) -> DataFrame:
    """Add ``fold`` by sorting each class and splitting it into ``k`` contiguous folds that differ in size by at most 1."""
    ranked_df = with_running_totals(df, [label_col], [named(order_by)], rows=F.lit(1))
    fold = F.expr(f"{k} * (running_rows - 1) div total_rows").cast("int")
    return ranked_df.withColumn("fold", fold).drop("running_rows", "total_rows")
