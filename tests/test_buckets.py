import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from emberwick.plans import shop
from emberwick.sources.buckets import read_bucketed, write_bucketed
from emberwick.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (shop.product_sales_and_stock, shop.PRODUCT_SALES_AND_STOCK_SQL, "order_items"),
        (shop.customer_order_activity, shop.CUSTOMER_ORDER_ACTIVITY_SQL, "shop_orders"),
    ],
    ids=["products", "customers"],
)
def test_new_session_reuses_bucketed_tables_without_shuffle(
    spark, awkward_dir, out_dir, job, sql, table
):
    job(spark, awkward_dir, out_dir)
    new_session = spark.newSession()
    report_df = job(new_session, "no such folder", layout_dir=out_dir)
    assert_matches_sql(report_df, awkward_dir, sql)
    assert "Exchange" not in get_physical_plan(
        report_df
    ) and "SortMergeJoin" in get_physical_plan(report_df)
    assert_rows(
        read_bucketed(new_session, f"{out_dir}/{table}").rows(),
        collect_sorted_rows(read_table(spark, awkward_dir, table)),
    )
    assert not new_session.catalog.listTables()


def test_skewed_keys_are_stored_separately_without_changing_results(spark, tmp_path):
    sales = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS `shop id`", "id AS sold"
    )
    staff = spark.range(200).selectExpr(
        "if(id < 60, id, 9) AS `shop id`", "id AS person"
    )
    layout_dir = f"{tmp_path}/shop's tables"
    write_bucketed(
        {"sales": sales, "staff": staff}, "shop id", layout_dir, bucket_rows=100
    )
    sales_table, staff_table = (
        read_bucketed(spark, f"{layout_dir}/{name}") for name in ("sales", "staff")
    )
    assert_rows(sales_table.crowded.groupBy("shop id").count(), [(None, 300), (7, 308)])
    assert_rows(sales_table.rows(), collect_sorted_rows(sales))

    joined = sales_table.join(staff_table)
    assert_rows(joined.rows(), collect_sorted_rows(sales.join(staff, "shop id")))
    assert "Exchange" not in get_physical_plan(joined.bucketed)
    distinct_count = F.count_distinct(F.col("sold") % 50)
    expected_df = staff.join(
        sales.groupBy("shop id").agg(distinct_count), "shop id", "left"
    )
    assert_rows(
        staff_table.with_totals(sales_table, kinds=distinct_count).rows(),
        collect_sorted_rows(expected_df),
    )
    for key in (7, 8):
        assert_rows(
            sales_table.lookup(key),
            collect_sorted_rows(sales.filter(f"`shop id` = {key}")),
        )
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 16" in get_physical_plan(
            sales_table.lookup(8)
        )


def test_write_rejects_mismatched_key_types_and_existing_paths(spark, out_dir):
    numbers = spark.range(5)
    with pytest.raises(ValueError, match="one type"):
        write_bucketed(
            {"long": numbers, "int": numbers.selectExpr("int(id)")}, "id", out_dir
        )
    write_bucketed({"numbers": numbers}, "id", out_dir)
    with pytest.raises(AnalysisException):
        write_bucketed({"numbers": spark.range(9)}, "id", out_dir)
    assert read_bucketed(spark, f"{out_dir}/numbers").rows().count() == 5
