import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwick.models.clustering import fit_kmeans, kmeans_segments
from emberwick.operators import customers, orders, sales, stock
from emberwick.plans import retail, shop
from emberwick.sources.csv import write_csv
from emberwick.sources.tables import RETAIL_LINES_SCHEMA, read_table
from emberwick.workspace import create_small_df
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    connect_duckdb,
    create_df_from_columns,
    get_physical_plan,
    collect_sorted_rows,
    read_parquet_rows,
)


def test_recency_counts_full_days_relative_to_global_latest_invoice(spark):
    rows = [
        ("1", "A", "", 1, "1/1/2024 23:00", Decimal("2.00"), 7, ""),
        ("2", "A", "", 1, "1/2/2024 1:00", Decimal("2.00"), None, ""),
    ]
    lines_df = sales.prepare_lines(create_small_df(spark, rows, RETAIL_LINES_SCHEMA))
    assert_rows(sales.compute_rfm(lines_df), [(7, 1, 1, 2.0)])
    assert_rows(
        sales.compute_rfm(lines_df, F.expr("TIMESTAMP_NTZ '2024-01-11 23:00'")),
        [(7, 10, 1, 2.0)],
    )


def test_revenue_by_country_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = get_physical_plan(retail.revenue_by_country(spark, small_dir))
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert "description" not in plan


def _compute_transfers(spark, quantities, **options):
    num_warehouses = len(quantities)
    inventory_df = create_df_from_columns(
        spark,
        product_id=[1] * num_warehouses,
        warehouse_id=range(num_warehouses),
        warehouse_name=["W"] * num_warehouses,
        quantity=quantities,
    )
    transfers_df = stock.warehouse_transfers(
        inventory_df,
        create_df_from_columns(spark, product_id=[1], product_name=["lamp"]),
        **options,
    )
    return transfers_df.select("from_warehouse_id", "to_warehouse_id", "units")


def test_transfers_pair_every_surplus_with_every_deficit(spark):
    assert_rows(
        _compute_transfers(spark, [10, 10, 0, 0]),
        [(0, 2, 5), (0, 3, 5), (1, 2, 5), (1, 3, 5)],
    )


def test_transfers_for_product_spanning_multiple_tiles(spark):
    expected = [
        (src, dst, min(src - 20, 20 - dst))
        for src in range(21, 41)
        for dst in range(20)
    ]
    assert_rows(_compute_transfers(spark, list(range(41)), tile_side=4), expected)


@pytest.mark.parametrize(
    ("job", "sort_key"),
    [
        (shop.reorder_products, lambda row: (-row.reorder_qty, row.product_name)),
        (shop.warehouse_transfers, lambda row: (-row.units, row.product_id)),
        (shop.warehouse_revenue, lambda row: -row.revenue),
        (
            shop.loyalty_upgrade_gap,
            lambda row: (row.amount_needed is None, row.amount_needed or 0),
        ),
    ],
)
def test_job_output_is_sorted(spark, small_dir, many_partitions, job, sort_key):
    keys = [sort_key(row) for row in job(spark, small_dir).collect()]
    assert len(keys) > 10
    assert keys == sorted(keys)


def test_monthly_churn_counts_non_returning_customers(spark):
    order_rows = [
        (customer_id, datetime(2024, 1, 5), "Shipped") for customer_id in (1, 2, 3)
    ]
    order_rows += [
        (customer_id, datetime(2024, 2, 5), "Shipped") for customer_id in (1, 1, 4)
    ]
    churn_df = customers.monthly_churn(
        create_small_df(
            spark,
            order_rows,
            "customer_id int, order_date timestamp_ntz, order_status string",
        )
    )
    assert_rows(
        churn_df,
        [
            (date(2024, 1, 1), 0, 3, 0, 0, None, -3),
            (date(2024, 2, 1), 3, 2, 1, 2, 2 / 3, -1),
        ],
    )


def _make_baskets(kind: str) -> list[list[int]]:
    rng = random.Random(3)
    return {
        "popular products": [
            [int(rng.paretovariate(0.7)) for _ in range(rng.randint(1, 6))]
            for _ in range(300)
        ],
        "best sellers sold alone": [[product_id] for product_id in range(20)] * 9
        + [[50, 51], [50, 51, 52], [53, 54]] * 2,
        "one huge order of ties": [list(range(60)), [58, 59]],
    }[kind]


@pytest.mark.parametrize(
    "kind", ["popular products", "best sellers sold alone", "one huge order of ties"]
)
def test_pruned_product_pairs_match_brute_force(spark, kind):
    baskets = _make_baskets(kind)
    counts = Counter(
        pair
        for basket in baskets
        for pair in combinations(sorted(basket), 2)
        if pair[0] != pair[1]
    )
    top_pairs = sorted(counts, key=lambda pair: (-counts[pair], pair))[:4]
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    pairs_df = orders.top_product_pairs(
        create_small_df(spark, lines, "order_id int, product_id bigint"),
        k=4,
        tile_side=16,
    )
    assert_rows(
        pairs_df,
        [(rank, *pair, counts[pair]) for rank, pair in enumerate(top_pairs, 1)],
    )


def _assign_clusters(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def test_scaled_segments_match_reference_lloyd_algorithm(spark, small_dir):
    rfm = np.array(
        connect_duckdb(small_dir).execute(retail.CUSTOMER_RFM_SQL).fetchall()
    )[:, 1:]
    log_rfm = np.log1p(rfm)
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array(retail.SEGMENT_CENTRES, float)
    for _ in range(300):
        labels = _assign_clusters(points, centroids)
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
    expected = [
        (
            cluster_id,
            metric,
            int((labels == cluster_id).sum()),
            float(round(Decimal(f"{mean:.8f}"), 2)),
        )
        for cluster_id in set(labels.tolist())
        for metric, mean in zip(
            map(str.title, sales.RFM_COLUMNS),
            rfm[labels == cluster_id].mean(axis=0),
            strict=True,
        )
    ]
    assert_rows(retail.scaled_segment_profile(spark, small_dir), expected)


def test_segments_converge_and_match_for_parquet_and_csv_input(
    spark, small_dir, tmp_path, out_dir
):
    segments_df = retail.customer_segmentation(spark, small_dir, out_dir)
    segments_pdf = to_sorted_pandas(segments_df, "customer_id")
    means = segments_pdf.groupby("cluster")[sales.RFM_COLUMNS].mean()
    assert means.index.tolist() == [0, 1, 2, 3]
    assert (
        _assign_clusters(segments_pdf[sales.RFM_COLUMNS].to_numpy(), means.to_numpy())
        == segments_pdf.cluster
    ).all()
    for row in read_parquet_rows(out_dir, "profile"):
        assert [row[name] for name in sales.RFM_COLUMNS] == pytest.approx(
            means.loc[row["cluster"]].tolist(), abs=0.00501
        )
    assert len(read_parquet_rows(out_dir, "profile_by_metric")) == 12

    write_csv(
        read_table(spark, small_dir, "retail_lines").repartition(3),
        f"{tmp_path}/retail_lines.csv",
        "cp1252",
    )
    assert_rows(
        retail.customer_segmentation(spark, str(tmp_path)),
        collect_sorted_rows(segments_df),
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_kmeans_assigns_up_to_k_distinct_points_to_separate_clusters(spark, distinct):
    points_df = spark.range(distinct * 20).withColumn(
        "x", F.least("id", F.lit(distinct - 1))
    )
    assignments = set(
        collect_sorted_rows(
            kmeans_segments(points_df, "id", ["x"]).select("x", "cluster")
        )
    )
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == distinct
    )


def test_kmeans_keeps_empty_cluster_centroids_and_breaks_ties_by_lowest_index(spark):
    model = fit_kmeans(
        create_df_from_columns(spark, key=[1, 2], x=[0.0, 0.0]),
        "key",
        ["x"],
        start=[(1,), (-1,), (9,)],
    )
    assert model.centres.tolist() == [[0], [-1], [9]]


def test_kmeans_fully_converges_on_large_dataset(spark):
    x = np.random.default_rng(0).lognormal(size=30_000)
    centroids = fit_kmeans(
        create_df_from_columns(spark, key=range(len(x)), x=x), "key", ["x"], k=3
    ).centres.ravel()
    labels = np.abs(x[:, None] - centroids).argmin(axis=1)
    np.testing.assert_allclose(
        centroids,
        [x[labels == cluster_id].mean() for cluster_id in range(3)],
        rtol=1e-12,
    )
