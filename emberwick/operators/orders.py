"""Reports on order line items: discounts, warehouse revenue and products bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.operators.ordering import top_n_rows
from emberwick.operators.skew import TILE_KEY, tile_join
from emberwick.workspace import store


def discount_effect(items: DataFrame) -> DataFrame:
    """Return total revenue for line items with a positive discount and for all others."""
    discount_type = F.when(F.col("discount") > 0, "Discount Applied").otherwise(
        "No Discount"
    )
    return items.groupBy(discount_type.alias("discount_type")).agg(
        F.sum("subtotal").alias("total_revenue")
    )


def warehouse_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return revenue per warehouse in descending order. Each shipment is credited with the full order value."""
    order_values = items.groupBy("order_id").agg(F.sum("subtotal").alias("order_value"))
    return (
        orders.join(order_values, "order_id")
        .select(F.explode("shipped_from").alias("warehouse_name"), "order_value")
        .filter(F.col("warehouse_name").isNotNull())
        .groupBy("warehouse_name")
        .agg(F.sum("order_value").alias("revenue"))
        .orderBy(F.desc("revenue"), "warehouse_name")
    )


def ordered_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return products ordered at least once. Join keys are deduplicated to avoid skew from best sellers."""
    return products.join(
        items.select("product_id").distinct(), "product_id", "left_semi"
    )


def _count_product_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Count line item pairs per product pair. Each pair is counted once, with the higher ``strength`` on the left."""
    a = F.col("a.product_id")
    b = F.col("b.product_id")
    a_ranks_higher = F.struct("a.strength", a) > F.struct("b.strength", b)
    return (
        left.alias("a")
        .join(right.alias("b"), join_keys)
        .filter(a_ranks_higher)
        .groupBy(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b"))
        .agg(F.sum(F.col("a.lines") * F.col("b.lines")).alias("times_bought_together"))
    )


def top_product_pairs(
    items: DataFrame, k: int = 20, tile_side: int = 2048
) -> DataFrame:
    """Return the exact top ``k`` product pairs, ranked by the number of line item pairs in the same order.

    Enumerating all pairs in an order is quadratic, so products that cannot reach the top ``k`` are pruned
    first. A product's ``strength`` is the squared L2 norm of its per-order line counts. By the
    Cauchy-Schwarz inequality, a pair's count is at most the geometric mean of the two strengths. The
    k-th highest count among the highest-strength products is a lower bound for every top-k pair, so such a
    pair needs one product with ``strength >= bound`` and another with ``strength >= bound**2 / max_strength``.
    Only those candidates are joined, and very large orders are tiled across tasks.
    """
    order_by = [F.desc("times_bought_together"), "product_a", "product_b"]
    valid_items = items.filter(F.col("product_id").isNotNull())
    baskets = store(
        valid_items.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"))
    )
    strengths = store(
        baskets.groupBy("product_id").agg(F.sum(F.pow("lines", 2)).alias("strength"))
    )

    top_products = strengths.orderBy(F.desc("strength"), "product_id").limit(3 * k)
    seed_baskets = baskets.join(F.broadcast(top_products), "product_id")
    seed_pairs = (
        _count_product_pairs(seed_baskets, seed_baskets, ["order_id"])
        .orderBy(*order_by)
        .take(k)
    )
    # Relax the bound slightly so that floating-point error cannot prune a tie.
    bound = (
        seed_pairs[-1].times_bought_together * (1 - 1e-9)
        if len(seed_pairs) == k
        else 0.0
    )

    max_strength = strengths.agg(F.max("strength")).scalar()
    candidates = store(
        baskets.join(
            strengths.filter(F.col("strength") * max_strength >= bound**2), "product_id"
        )
    )
    left, right = tile_join(
        candidates.filter(F.col("strength") >= bound),
        candidates,
        ["order_id"],
        tile_side,
    )
    return top_n_rows(
        _count_product_pairs(left, right, ["order_id", *TILE_KEY]), order_by, k
    )
