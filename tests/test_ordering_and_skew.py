import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from emberwick.operators.ordering import top_n_rows, with_row_index, with_running_totals
from emberwick.operators.skew import TILE_KEY, explode_ranges, split_ranges, tile_join
from emberwick.workspace import create_small_df, store
from tests.support import (
    assert_rows,
    create_df_from_columns,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_index_follows_sort_order_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    indexed_df = with_row_index(
        create_df_from_columns(spark, value=values), [F.desc("value")]
    )
    assert_rows(
        indexed_df,
        [(value, index) for index, value in enumerate(sorted(values, reverse=True))],
    )


def test_row_index_handles_empty_dataframe(spark):
    assert with_row_index(spark.range(0), ["id"]).count() == 0


def test_running_totals_with_hot_key_null_key_and_small_groups(spark):
    rng = random.Random(2)
    groups = ["hot"] * 300 + [None] * 120 + [f"g{i % 40}" for i in range(80)]
    rows = [
        (group, step, rng.randint(-3, 9))
        for step, group in enumerate(rng.sample(groups, len(groups)))
    ]
    df = create_small_df(spark, rows, "`the group` string, step int, weight int")

    expected = []
    for group in set(groups):
        group_rows = [row for row in rows if row[0] == group]
        running_totals = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals, strict=True)
        ]
    assert_rows(
        with_running_totals(df, ["the group"], ["step"], weight=F.col("weight")),
        expected,
    )


def test_running_totals_without_groups(spark):
    totals_df = with_running_totals(spark.range(100), [], [F.desc("id")], rows=F.lit(1))
    assert_rows(totals_df, [(i, 100 - i, 100) for i in range(100)])


def test_top_n_rows_supports_mixed_sort_directions(spark):
    df = create_df_from_columns(spark, size=[1, 2, 2, None], name=["a", "c", "b", "d"])
    assert_rows(top_n_rows(df, [F.desc("size"), "name"], 2), [(1, 2, "b"), (2, 2, "c")])


def test_tile_join_matches_each_pair_once_and_bounds_tile_size(spark):
    left_rows = [("hot", i) for i in range(120)] + [("cold", 0), ("left only", 0)]
    right_rows = (
        [("hot", i) for i in range(90)]
        + [("cold", 1), ("cold", 2)]
        + [("right only", i) for i in range(50)]
    )
    left_df, right_df = tile_join(
        create_small_df(spark, left_rows, "key string, a int"),
        create_small_df(spark, right_rows, "key string, b int"),
        ["key"],
        20,
    )

    expected = [
        (key, x, y)
        for (key, x), (right_key, y) in product(left_rows, right_rows)
        if key == right_key
    ]
    assert_rows(left_df.join(right_df, ["key", *TILE_KEY]).drop(*TILE_KEY), expected)
    tile_sizes = Counter(collect_sorted_rows(left_df.select("key", *TILE_KEY)))
    assert max(tile_sizes.values()) <= 40
    assert sum(size for (key, *_), size in tile_sizes.items() if key == "cold") == 1


def test_split_ranges_covers_each_range_with_bounded_chunks(spark):
    ranges_df = create_df_from_columns(spark, first=[2, 5, 4], last=[11, 5, 3])
    chunks_df = split_ranges(ranges_df, F.col("first"), F.col("last"), length=4)
    assert chunks_df.count() == 4
    assert_rows(
        explode_ranges(chunks_df, "number"),
        [(2, 11, number) for number in range(2, 12)] + [(5, 5, 5)],
    )


def test_aqe_skew_join_applies_when_stored_table_cannot_be_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined_df = skewed_df.join(store(skewed_df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)
