"""Jobs for an online shop: inventory, cohorts, loyalty and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.operators import customers, orders, stock
from emberwick.operators.cleaning import lookup
from emberwick.sources.buckets import BucketedTable, read_bucketed, write_bucketed
from emberwick.sources.tables import (
    cast_decimals_to_double,
    read_table,
    write_clustered,
)
from emberwick.workspace import run_in_parallel, new_workspace_path

# The most common lookup key for each table.
LOOKUP_KEYS = {
    "shop_orders": "customer_id",
    "order_items": "product_id",
    "inventory": "product_id",
}


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def reorder_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products whose stock is below their reorder level, largest shortfall first."""
    return stock.reorder_products(
        *_read_tables(spark, data_dir, "products", "inventory")
    )


REORDER_PRODUCTS_SQL = """
SELECT product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS total_on_hand, reorder_level,
       reorder_level - total_on_hand AS reorder_qty
FROM products LEFT JOIN inventory USING (product_id)
WHERE is_active GROUP BY product_id, product_name, reorder_level HAVING total_on_hand < reorder_level
"""


def restock_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of restocking every active product to its reorder level."""
    return cast_decimals_to_double(
        stock.restock_cost(*_read_tables(spark, data_dir, "products", "inventory"))
    )


RESTOCK_COST_SQL = f"""
SELECT sum(reorder_qty * cost_price)::DOUBLE AS total_restock_cost, count(*) AS product_count
FROM ({REORDER_PRODUCTS_SQL}) JOIN products USING (product_id)
"""


def warehouse_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate transfers from warehouses above a product's mean stock to those below it."""
    return stock.warehouse_transfers(
        *_read_tables(spark, data_dir, "inventory", "products")
    )


WAREHOUSE_TRANSFERS_SQL = """
WITH means AS (
    SELECT product_id, sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(*)) // (2 * count(*))) AS hundredths
    FROM inventory WHERE quantity IS NOT NULL GROUP BY product_id
), stock AS (
    SELECT *, 100 * quantity::BIGINT - hundredths AS excess FROM inventory JOIN means USING (product_id)
)
SELECT product_id, product_name, a.warehouse_id AS from_warehouse_id, a.warehouse_name AS from_warehouse,
       b.warehouse_id AS to_warehouse_id, b.warehouse_name AS to_warehouse,
       (least(a.excess, -b.excess) // 100)::BIGINT AS units
FROM stock a JOIN stock b USING (product_id) JOIN products USING (product_id)
WHERE a.excess > 0 AND b.excess < 0 AND units > 0
"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by registration month."""
    return customers.cohort_sizes(read_table(spark, data_dir, "shop_customers"))


COHORT_SIZES_SQL = """
SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS total_customers
FROM shop_customers GROUP BY 1
"""

_WITH_ACTIVITY = """
WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS active_in FROM shop_orders
    WHERE order_status <> 'Cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each registration cohort that places an order in each month since signup."""
    return customers.cohort_retention(
        *_read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


COHORT_RETENTION_SQL = f"""{_WITH_ACTIVITY}
SELECT cohort_month, datediff('month', cohort_month, active_in)::INT AS months_since_signup,
       count(*) AS active_customers, total_customers AS customers_in_cohort,
       (20000 * count(*) + total_customers) // (2 * total_customers) / 10000 AS retention_rate
FROM activity JOIN shop_customers USING (customer_id)
JOIN ({COHORT_SIZES_SQL}) ON cohort_month = date_trunc('month', registration_date)
WHERE active_in >= cohort_month GROUP BY cohort_month, active_in, total_customers
"""


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and churned customers month over month."""
    return customers.monthly_churn(read_table(spark, data_dir, "shop_orders"))


MONTHLY_CHURN_SQL = f"""{_WITH_ACTIVITY}
SELECT coalesce(this.active_in, (prior.active_in + INTERVAL 1 MONTH)::DATE) AS activity_month,
       count(prior.customer_id) AS active_previous, count(this.customer_id) AS active_current,
       count(*) FILTER (this.customer_id = prior.customer_id) AS retained, active_previous - retained AS lost,
       lost / nullif(active_previous, 0) AS churn_rate, retained - active_current AS churn_count_as_written
FROM activity this FULL JOIN activity prior
  ON this.customer_id = prior.customer_id AND this.active_in = prior.active_in + INTERVAL 1 MONTH
WHERE activity_month <= (SELECT max(active_in) FROM activity) GROUP BY 1
"""


def loyalty_upgrade_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much more each customer must spend to reach the next loyalty tier, smallest gap first."""
    return cast_decimals_to_double(
        customers.loyalty_upgrade_gap(read_table(spark, data_dir, "shop_customers"))
    )


LOYALTY_UPGRADE_GAP_SQL = """
SELECT customer_id, first_name, last_name, loyalty_tier, total_spent::DOUBLE AS total_spent,
       (CASE loyalty_tier WHEN 'Bronze' THEN 500 WHEN 'Silver' THEN 2000 WHEN 'Gold' THEN 5000 END
        - total_spent)::DOUBLE AS amount_needed
FROM shop_customers WHERE loyalty_tier <> 'Platinum'
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 product pairs most often bought in the same order."""
    return orders.top_product_pairs(read_table(spark, data_dir, "order_items"), k=20)


PRODUCT_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, a.product_id, b.product_id)::INT AS place,
       a.product_id AS product_a, b.product_id AS product_b, count(*) AS times_bought_together
FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id QUALIFY place <= 20
"""


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of order lines with and without a discount."""
    return cast_decimals_to_double(
        orders.discount_effect(read_table(spark, data_dir, "order_items"))
    )


DISCOUNT_EFFECT_SQL = """
SELECT if(discount > 0, 'Discount Applied', 'No Discount') AS discount_type, sum(subtotal)::DOUBLE AS total_revenue
FROM order_items GROUP BY 1
"""


def warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order revenue attributed to each shipping warehouse, highest first."""
    return cast_decimals_to_double(
        orders.warehouse_revenue(
            *_read_tables(spark, data_dir, "shop_orders", "order_items")
        )
    )


WAREHOUSE_REVENUE_SQL = """
SELECT warehouse_name, sum(subtotal)::DOUBLE AS revenue
FROM (SELECT order_id, unnest(shipped_from) AS warehouse_name FROM shop_orders) JOIN order_items USING (order_id)
WHERE warehouse_name IS NOT NULL GROUP BY warehouse_name
"""


def ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that were ordered at least once."""
    return cast_decimals_to_double(
        orders.ordered_products(
            *_read_tables(spark, data_dir, "products", "order_items")
        )
    )


ORDERED_PRODUCTS_SQL = """
SELECT * REPLACE (cost_price::DOUBLE AS cost_price) FROM products
WHERE product_id IN (SELECT product_id FROM order_items)
"""


def clustered_order_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, customer_id: int = 5
) -> DataFrame:
    """Write orders, order lines and inventory clustered by their lookup keys, then fetch one customer's orders."""
    clustered_dir = out_dir or new_workspace_path(spark, "clustered")

    def cluster_table(name: str) -> None:
        write_clustered(
            read_table(spark, data_dir, name),
            LOOKUP_KEYS[name],
            f"{clustered_dir}/{name}.parquet",
        )

    run_in_parallel(spark, cluster_table, LOOKUP_KEYS)
    return lookup(
        read_table(spark, clustered_dir, "shop_orders"), "customer_id", customer_id
    )


CLUSTERED_ORDER_LOOKUP_SQL = "SELECT * FROM shop_orders WHERE customer_id = 5"


def _get_or_create_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    key: str,
    out_dir: str | None,
    layout_dir: str | None,
) -> list[BucketedTable]:
    """Load a previous run's bucketed tables from ``layout_dir`` if given; otherwise create them in ``out_dir``."""
    if not layout_dir:
        layout_dir = out_dir or new_workspace_path(spark, "bucketed")
        write_bucketed(
            {name: read_table(spark, data_dir, name) for name in table_names},
            key,
            layout_dir,
        )
    return run_in_parallel(
        spark, lambda name: read_bucketed(spark, f"{layout_dir}/{name}"), table_names
    )


def product_sales_and_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Bucket products, order lines and inventory by ``product_id``, and report sales and stock per product.

    If ``layout_dir`` points to the output of a previous run, nothing is written and no rows are shuffled.
    """
    table_names = ["products", "order_items", "inventory"]
    products, items, inventory = _get_or_create_bucketed_tables(
        spark, data_dir, table_names, "product_id", out_dir, layout_dir
    )
    sales_aggs = {
        "order_lines": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "revenue": F.sum("subtotal"),
    }
    report = (
        products.with_totals(items, **sales_aggs)
        .with_totals(inventory, total_on_hand=F.sum("quantity"))
        .rows()
    )
    total_cols = [
        F.zeroifnull(name).alias(name) for name in (*sales_aggs, "total_on_hand")
    ]
    return cast_decimals_to_double(
        report.select("product_id", "product_name", *total_cols)
    )


PRODUCT_SALES_AND_STOCK_SQL = """
SELECT product_id, product_name, coalesce(line_count, 0) AS order_lines, coalesce(orders, 0) AS order_count,
       coalesce(sold, 0)::DOUBLE AS revenue, coalesce(units, 0)::BIGINT AS total_on_hand
FROM products
LEFT JOIN (SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS orders, sum(subtotal) AS sold
           FROM order_items GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM inventory GROUP BY ALL) USING (product_id)
"""


def customer_order_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Bucket customers and orders by ``customer_id``, and report order frequency and recency per customer.

    Orders of every status are included. Pass ``layout_dir`` to reuse the bucketed tables of a previous run.
    """
    shop_customers, shop_orders = _get_or_create_bucketed_tables(
        spark,
        data_dir,
        ["shop_customers", "shop_orders"],
        "customer_id",
        out_dir,
        layout_dir,
    )
    order_month = F.trunc(F.col("order_date").cast("date"), "month")
    count_aggs = {
        "order_count": F.count("*"),
        "active_months": F.count_distinct(order_month),
    }
    report = shop_customers.with_totals(
        shop_orders,
        **count_aggs,
        first_order=F.min("order_date"),
        last_order=F.max("order_date"),
    )
    total_cols = [F.zeroifnull(name).alias(name) for name in count_aggs]
    return report.rows().select(
        "customer_id", "loyalty_tier", *total_cols, "first_order", "last_order"
    )


CUSTOMER_ORDER_ACTIVITY_SQL = """
SELECT customer_id, loyalty_tier, count(order_id) AS order_count,
       count(DISTINCT date_trunc('month', order_date)) AS active_months,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
"""
