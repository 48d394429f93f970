"""Utilities for mitigating data skew and low parallelism."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.operators.ordering import with_running_totals
from emberwick.workspace import store

TILE_KEY = ["_left_part", "_right_part"]

# Overhead in bytes of the offsets and null flags for each struct in an array.
_ITEM_OVERHEAD_BYTES = 64
# Heap headroom: sorting, joining, encoding and writing each copy a value into buffers that grow by doubling, and concurrent tasks share the heap.
_HEAP_PER_VALUE_BYTE, _MAX_VALUE_BYTES = 24, 2**30
_PARTS_PER_LIMIT, _MAX_PART_BYTES = 16, 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a materialized table that is too small to give each core a split. Use before expensive per-row work.

    A large table is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores:
        return df.repartition(num_cores)
    return df


def _salt_and_replicate(
    df: DataFrame, col_names: Sequence[str], salt_col: str, other_salt_col: str
) -> DataFrame:
    """Salt each row by its hash, and replicate it for every salt value on the other side of the join."""
    num_salts, num_other_salts = (
        F.greatest(f"{name}s", F.lit(1)).cast("bigint")
        for name in (salt_col, other_salt_col)
    )
    columns = [named(name) for name in col_names]
    return df.select(
        *columns,
        F.pmod(F.xxhash64(*columns), num_salts).alias(salt_col),
        F.explode(F.sequence(F.lit(0), num_other_salts - 1)).alias(other_salt_col),
    )


def tile_cross_join(
    left: DataFrame, right: DataFrame, num_left_salts: int, num_right_salts: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides like :func:`tile_join`, without a join key. Cogrouping on ``TILE_KEY`` covers every pair of rows."""
    salt_counts = {
        "_left_parts": F.lit(num_left_salts),
        "_right_parts": F.lit(num_right_salts),
    }
    return (
        _salt_and_replicate(left.withColumns(salt_counts), left.columns, *TILE_KEY),
        _salt_and_replicate(
            right.withColumns(salt_counts), right.columns, *reversed(TILE_KEY)
        ),
    )


def tile_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join so that each tile has at most about ``tile_side`` rows from either input.

    Adaptive query execution detects skew by input size, so it misses keys whose join output is
    large. Here each side of a hot key is salted and replicated once per salt value on the other
    side. Joining or cogrouping on ``join_keys + TILE_KEY`` pairs rows with equal keys exactly once.
    Keys that fit in one tile are not replicated. Duplicate rows get the same salt, so aggregate
    them into counts first.
    """
    keys_df = left.select(*join_keys, F.lit(True).alias("is_left")).union(
        right.select(*join_keys, F.lit(False))
    )
    hot_keys_df = store(
        keys_df.groupBy(*join_keys)
        .agg(
            F.ceil(F.count_if("is_left") / tile_side).alias("_left_parts"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_side).alias("_right_parts"),
        )
        .filter(F.greatest("_left_parts", "_right_parts") > 1)
    )
    return (
        _salt_and_replicate(
            left.join(hot_keys_df, list(join_keys), "left"), left.columns, *TILE_KEY
        ),
        _salt_and_replicate(
            right.join(hot_keys_df, list(join_keys), "left"),
            right.columns,
            *reversed(TILE_KEY),
        ),
    )


def split_ranges(
    df: DataFrame, first: Column, last: Column, length: int = 65_536
) -> DataFrame:
    """Split each row's inclusive range into chunks of at most ``length`` values, bounded by ``run_first`` and ``run_last``.

    A row that represents millions of output rows can then be shuffled across many tasks before
    :func:`explode_ranges` expands it. Empty ranges produce no rows.
    """
    return (
        df.filter(first <= last)
        .withColumn("run_first", F.explode(F.sequence(first, last, F.lit(length))))
        .withColumn("run_last", F.least(F.col("run_first") + (length - 1), last))
    )


def explode_ranges(ranges_df: DataFrame, output_col: str) -> DataFrame:
    """Explode each range into one row per integer, stored in ``output_col``."""
    return ranges_df.withColumn(
        output_col, F.explode(F.sequence("run_first", "run_last"))
    ).drop("run_first", "run_last")


def max_value_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the largest value this session's executors can safely build, capped at 1 GiB."""
    sc = spark.sparkContext
    is_local = sc._jsc.sc().isLocal()
    heap_bytes = (
        spark._jvm.Runtime.getRuntime().maxMemory()
        if is_local
        else sc._jsc.sc().executorMemory() * 2**20
    )
    return min(heap_bytes // _HEAP_PER_VALUE_BYTE, _MAX_VALUE_BYTES)


class CollectedGroups(NamedTuple):
    """Groups that fit in a single row (``whole``) and chunks of oversized groups (``parts``, or None if there are none).

    Both have the key and a sorted ``items`` array. Each chunk also has ``first_item``, its zero-based offset in the
    group, and the group's ``item_count``.
    """

    whole: DataFrame
    parts: DataFrame | None


def collect_sorted_groups(
    df: DataFrame,
    key: str,
    item: Column,
    item_bytes: Column,
    max_bytes: int | None = None,
) -> CollectedGroups:
    """Collect each key's items into a sorted array, for outputs that need a group as a single value.

    Spark cannot split one value across tasks, so group sizes are computed first, with map-side combining. A group over
    ``max_bytes`` (default: :func:`max_value_bytes`) is sorted across tasks and split into chunks of at most 1 MiB,
    plus one item.
    """
    max_bytes = max_bytes or max_value_bytes(df.sparkSession)
    size_bytes = (F.coalesce(item_bytes, F.lit(0)) + _ITEM_OVERHEAD_BYTES).alias(
        "bytes"
    )
    items_df = df.select(
        F.struct(named(key)).alias("group"), item.alias("item"), size_bytes
    )
    oversized_groups_df = store(
        items_df.groupBy("group")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > max_bytes)
    )
    sorted_items = F.sort_array(F.collect_list("item")).alias("items")

    def collect_items(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy("group").agg(sorted_items).select("group.*", "items")

    if oversized_groups_df.isEmpty():
        return CollectedGroups(collect_items(items_df), None)
    skewed_df = store(
        items_df.join(oversized_groups_df, "group", "left_semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    running_totals_df = with_running_totals(
        skewed_df, ["group"], ["item", "copy"], bytes=F.col("bytes"), items=F.lit(1)
    )
    chunk_id = F.floor(
        (F.col("running_bytes") - F.col("bytes"))
        / min(max_bytes / _PARTS_PER_LIMIT, _MAX_PART_BYTES)
    )
    chunks_df = running_totals_df.groupBy(
        "group", F.col("total_items").alias("item_count"), chunk_id
    ).agg((F.min("running_items") - 1).alias("first_item"), sorted_items)
    whole_groups_df = collect_items(
        items_df.join(oversized_groups_df, "group", "left_anti")
    )
    return CollectedGroups(
        whole_groups_df,
        chunks_df.select("group.*", "first_item", "item_count", "items"),
    )
