"""Tests that compare reports with hand-computed results on small synthetic datasets with nulls and ties."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emberwick.models import stand_ins
from emberwick.operators import customers, inference, orders, profiling, sales, stock
from emberwick.sources.tables import RETAIL_LINES_SCHEMA
from emberwick.workspace import create_small_df
from tests.support import assert_rows, create_df_from_columns

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def collect_in_order(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def lines(spark):
    rows = [
        ("1", "a", "mug", 2, "1/5/2024 9:00", Decimal(5), 7, "France"),
        ("1", None, None, 1, "1/5/2024 9:30", Decimal(10), 7, "France"),
        ("2", "a", "mug", 4, "1/9/2024 8:00", Decimal(5), None, "Chile"),
        ("3", "b", "pot", 3, "2/30/2024 8:00", Decimal(20), 8, None),
        ("C4", "a", "mug", 1, "2/1/2024 8:00", Decimal(5), None, "Peru"),
        ("5", "b", "pot", 0, "2/2/2024 8:00", Decimal(20), 8, "Peru"),
    ]
    return sales.prepare_lines(create_small_df(spark, rows, RETAIL_LINES_SCHEMA))


def test_anonymous_audit_uses_valid_sales_for_revenue_and_all_lines_for_line_share(
    lines,
):
    assert_rows(
        sales.anonymous_revenue_audit(lines), [(1, 2 / 6, 100.0, 25.0, 20.0, 20.0)]
    )


def test_country_revenue_excludes_null_country_and_breaks_ties_by_name(lines):
    assert_rows(
        sales.revenue_by_country(sales.valid_sales(lines)),
        [("France", 20.0), ("Chile", 20.0)],
    )
    top_countries_df = sales.top_groups(
        lines, "country", {"revenue": F.col("revenue")}, n=2
    )
    assert_rows(
        top_countries_df,
        [("revenue", 1, "Chile", 20.0), ("revenue", 2, "France", 20.0)],
    )


def test_invoices_preserve_null_keys_and_aggregate_by_customer_type_and_month(lines):
    invoices_df = sales.invoice_summary(sales.valid_sales(lines))
    assert_rows(
        invoices_df,
        [
            (
                "1",
                7,
                "France",
                datetime(2024, 1, 5, 9, 30),
                1,
                3,
                20.0,
                "Known",
                "2024-01",
            ),
            (
                "2",
                None,
                "Chile",
                datetime(2024, 1, 9, 8),
                1,
                4,
                20.0,
                "Anonymous",
                "2024-01",
            ),
            ("3", 8, None, None, 1, 3, 60.0, "Known", None),
        ],
    )
    assert_rows(
        sales.customer_type_share(invoices_df),
        [("Known", 2, 80, 40, 80), ("Anonymous", 1, 20, 20, 20)],
    )
    assert_rows(
        sales.monthly_revenue(invoices_df), [("2024-01", 40.0, 2), (None, 60.0, 1)]
    )


def test_loyalty_upgrade_gaps_sort_ascending_with_nulls_last(spark):
    customers_df = create_df_from_columns(
        spark,
        customer_id=[6, 5, 4, 3, 2, 1],
        first_name=["A"] * 6,
        last_name=["B"] * 6,
        loyalty_tier=["Bronze", "Gold", "Silver", "Tin", "Platinum", None],
        total_spent=[400, 4900, 2500, 1, 1, 1],
    )
    gaps_df = customers.loyalty_upgrade_gap(customers_df).select(
        "customer_id", "amount_needed"
    )
    assert collect_in_order(gaps_df) == [(4, -500), (5, 100), (6, 100), (3, None)]


def test_cohort_retention_counts_distinct_customers_per_month_since_registration(spark):
    registration_dates = [date(2024, 1, 31), JANUARY, date(2024, 1, 9), FEBRUARY, None]
    customers_df = create_df_from_columns(
        spark, customer_id=[1, 2, 3, 4, 5], registration_date=registration_dates
    )
    orders_df = create_df_from_columns(
        spark,
        customer_id=[1, 1, 2, 3, 3, 4, 5, None],
        order_date=[
            FEBRUARY,
            date(2024, 2, 9),
            FEBRUARY,
            FEBRUARY,
            date(2025, 1, 2),
            JANUARY,
            JANUARY,
            JANUARY,
        ],
        order_status=["Shipped", "Returned", "Shipped", "Cancelled"] + ["Shipped"] * 4,
    )
    assert_rows(
        customers.cohort_sizes(customers_df), [(JANUARY, 3), (FEBRUARY, 1), (None, 1)]
    )
    assert_rows(
        customers.cohort_retention(customers_df, orders_df),
        [(JANUARY, 1, 2, 3, 0.6667), (JANUARY, 12, 1, 3, 0.3333)],
    )


def test_reorder_treats_missing_stock_as_zero(spark):
    products_df = create_df_from_columns(
        spark,
        product_id=[1, 2, 3, 4, 5, 6],
        product_name=["pot", "mug", "jar", "pan", "cup", "lid"],
        reorder_level=[10, 4, 5, 9, None, 1],
        cost_price=[2.0, None, 1.0, 1.0, 1.0, 3.0],
        is_active=[True, True, True, None, True, True],
    )
    inventory_df = create_df_from_columns(
        spark, product_id=[1, 1, 1, 3, 6], quantity=[8, -2, None, 5, None]
    )
    expected = [(2, "mug", 0, 4, 4), (1, "pot", 6, 10, 4), (6, "lid", 0, 1, 1)]
    assert (
        collect_in_order(stock.reorder_products(products_df, inventory_df)) == expected
    )
    assert_rows(stock.restock_cost(products_df, inventory_df), [(11.0, 3)])
    assert_rows(
        stock.restock_cost(products_df.filter("product_id = 3"), inventory_df),
        [(None, 0)],
    )


def test_order_lines_by_discount_warehouse_and_product(spark):
    items_df = create_df_from_columns(
        spark,
        order_id=[1, 1, 2, 3],
        product_id=[7, 7, None, 8],
        discount=[0.1, 0, None, -0.2],
        subtotal=[4, 6, 20, 1],
    )
    shipments_df = create_df_from_columns(
        spark,
        order_id=[1, 2, 3, 4],
        shipped_from=[["West", "West", None], ["East"], None, ["Z"]],
    )
    assert_rows(
        orders.discount_effect(items_df), [("Discount Applied", 4), ("No Discount", 27)]
    )
    assert collect_in_order(orders.warehouse_revenue(shipments_df, items_df)) == [
        ("East", 20),
        ("West", 20),
    ]
    assert_rows(
        orders.ordered_products(
            create_df_from_columns(spark, product_id=[7, 8, 9, None]), items_df
        ),
        [(7,), (8,)],
    )


def test_profiling_handles_null_and_nan_values(spark):
    df = create_df_from_columns(
        spark,
        colour=["red", "red", "blue", "blue", None],
        size=[1.0, 3.0, math.nan, None, 5.0],
    )
    expected_info = [
        ("colour", 1, "string", 5, 4, 1, 3),
        ("size", 2, "double", 5, 3, 2, 3),
    ]
    assert_rows(profiling.table_info(df), expected_info)
    assert collect_in_order(profiling.value_counts(df, "colour")) == [
        ("blue", 2, 0.5),
        ("red", 2, 0.5),
    ]
    assert_rows(
        profiling.distinct_values(df),
        [("colour", "red", 2), ("colour", "blue", 2), ("colour", None, 1)],
    )
    assert_rows(profiling.group_counts(df, "colour"), [("red", 2), ("blue", 1)])
    expected_levels = [
        ("red", 0, 2, 1.0, 2.0, 3.0),
        ("blue", 0, 2, None, None, None),
        (None, 0, 1, 5.0, 5.0, 5.0),
    ]
    profile_df = profiling.level_profile(
        df.withColumn("class", F.lit(0)), ["colour"], "size", "class"
    )
    assert_rows(profile_df, [("colour", *level) for level in expected_levels])


def test_sentiment_is_negative_on_a_tie(spark):
    texts_df = create_df_from_columns(
        spark, key=range(3), text=["Great, great and lovely, if awful", "greater", None]
    )
    expected = [
        (0, "POSITIVE", 1 / (1 + math.exp(-2))),
        (1, "NEGATIVE", 0.5),
        (2, None, None),
    ]
    assert_rows(
        inference.predict_sentiment(
            texts_df, "text", stand_ins.word_list_sentiment, ["key"]
        ),
        expected,
    )
