"""Inventory reports for reordering, restocking costs and warehouse transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.operators.skew import TILE_KEY, explode_ranges, split_ranges, tile_join
from emberwick.workspace import store


def _find_stock_shortfalls(products: DataFrame, inventory: DataFrame) -> DataFrame:
    on_hand_df = inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("total_on_hand")
    )
    return (
        products.filter("is_active")
        .join(on_hand_df, "product_id", "left")
        .fillna({"total_on_hand": 0})
        .withColumn("reorder_qty", F.col("reorder_level") - F.col("total_on_hand"))
        .filter("reorder_qty > 0")
    )


def reorder_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return active products whose stock across all warehouses is below the reorder level, largest shortfall first."""
    return (
        _find_stock_shortfalls(products, inventory)
        .select(
            "product_id",
            "product_name",
            "total_on_hand",
            "reorder_level",
            "reorder_qty",
        )
        .orderBy(F.desc("reorder_qty"), "product_name", "product_id")
    )


def restock_cost(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row with the cost of restocking active products to their reorder level and the number of products affected."""
    return _find_stock_shortfalls(products, inventory).agg(
        F.sum(F.col("reorder_qty") * F.col("cost_price")).alias("total_restock_cost"),
        F.count("*").alias("product_count"),
    )


def _find_stock_imbalances(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct inventory rows at least one unit from their product's mean, with the signed ``excess`` and duplicate count."""
    non_null_df = inventory.filter(F.col("quantity").isNotNull())
    mean_quantity = F.round(F.avg(F.col("quantity").cast("decimal(30,12)")), 2)
    product_means_df = store(
        non_null_df.groupBy("product_id")
        .agg(mean_quantity.alias("mean"))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    return (
        non_null_df.groupBy("product_id", "warehouse_id", "warehouse_name", "quantity")
        .agg(F.count("*").alias("copies"))
        .join(product_means_df, "product_id")
        .withColumn("excess", F.col("quantity") - F.col("mean"))
        .filter(F.abs("excess") >= 1)
    )


def warehouse_transfers(
    inventory: DataFrame, products: DataFrame, tile_side: int = 1024
) -> DataFrame:
    """Return candidate transfers from each inventory row above its product's mean to each row below it, largest first.

    ``units`` is the smaller of the surplus and the deficit, rounded down. Every surplus is paired with
    every deficit, so a warehouse's candidate transfers can add up to more than its surplus.

    Rows with a surplus or deficit under one unit are filtered out before the join, so no joined rows are
    discarded. Duplicates are aggregated into counts, and skewed products are salted across tasks.
    """
    imbalances_df = store(_find_stock_imbalances(inventory, products))

    def build_join_side(prefix: str, sign: int, *extra_cols: str) -> DataFrame:
        return imbalances_df.filter(sign * F.col("excess") > 0).select(
            "product_id",
            *extra_cols,
            F.col("warehouse_id").alias(f"{prefix}_warehouse_id"),
            F.col("warehouse_name").alias(f"{prefix}_warehouse"),
            F.floor(F.abs("excess")).cast("bigint").alias(f"{prefix}_units"),
            F.col("copies").alias(f"{prefix}_copies"),
        )

    surplus_df, deficit_df = tile_join(
        build_join_side("from", 1, "product_name"),
        build_join_side("to", -1),
        ["product_id"],
        tile_side,
    )
    transfers_df = surplus_df.join(deficit_df, ["product_id", *TILE_KEY]).withColumn(
        "units", F.least("from_units", "to_units")
    )
    route_cols = [
        "from_warehouse_id",
        "from_warehouse",
        "to_warehouse_id",
        "to_warehouse",
    ]
    ranges_df = split_ranges(
        transfers_df, F.lit(1), F.col("from_copies") * F.col("to_copies")
    )
    sorted_df = ranges_df.orderBy(
        F.desc("units"), "product_id", *route_cols, "run_first"
    )
    return explode_ranges(sorted_df, "copy").select(
        "product_id", "product_name", *route_cols, "units"
    )
