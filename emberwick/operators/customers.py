"""Customer cohort, retention, churn and loyalty metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwick.functions.columns import map_lookup
from emberwick.functions.dates import calendar_months_between, month_start

# Total spend required to upgrade from each tier to the next.
UPGRADE_SPEND = {"Bronze": 500, "Silver": 2000, "Gold": 5000}
TOP_TIER = "Platinum"


def active_months(orders: DataFrame) -> DataFrame:
    """Return one row per non-null customer and month with at least one non-cancelled order.

    Deduplicating by calendar month keeps high-volume customers from skewing downstream joins and windows.
    """
    valid_orders = orders.filter(
        "order_status <> 'Cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    return valid_orders.select(
        "customer_id", month_start(F.col("order_date")).alias("activity_month")
    ).distinct()


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", month_start(F.col("registration_date")).alias("cohort_month")
    )


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Count customers by registration month. Customers without a registration date form a null cohort."""
    return (
        _assign_cohorts(customers)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("total_customers"))
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the fraction of each registration cohort that placed an order in each month since signup."""
    sizes = cohort_sizes(customers).withColumnRenamed(
        "total_customers", "customers_in_cohort"
    )
    return (
        active_months(orders)
        .join(_assign_cohorts(customers), "customer_id")
        .withColumn(
            "months_since_signup",
            calendar_months_between(F.col("cohort_month"), F.col("activity_month")),
        )
        .filter("months_since_signup >= 0")
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count("*").alias("active_customers"))
        .join(sizes, "cohort_month")
        .withColumn(
            "retention_rate",
            F.round(F.col("active_customers") / F.col("customers_in_cohort"), 4),
        )
    )


def monthly_churn(orders: DataFrame) -> DataFrame:
    """Count retained and churned customers month over month, up to the last month with any activity.

    ``churn_count_as_written`` is retained minus current customers. Legacy reports call this churn,
    although it is never positive. ``lost`` and ``churn_rate`` measure actual churn.
    """
    month = F.col("activity_month")
    prev_active_month = F.lag(month).over(
        Window.partitionBy("customer_id").orderBy(month)
    )
    monthly_counts = (
        active_months(orders)
        .withColumn("stayed", prev_active_month == F.add_months(month, -1))
        .groupBy(month)
        .agg(F.count("*").alias("active"), F.count_if("stayed").alias("stayed"))
    )

    def sum_at_lag(column: str, months_back: int):
        return F.sum(
            F.when(F.col("months_back") == months_back, F.col(column)).otherwise(0)
        )

    churned = sum_at_lag("active", 1) - sum_at_lag("stayed", 0)
    return (
        monthly_counts.withColumn("last_month", F.max(month).over(Window.partitionBy()))
        .withColumn("months_back", F.explode(F.lit([0, 1])))
        .withColumn("activity_month", F.add_months(month, F.col("months_back")))
        .filter(month <= F.col("last_month"))
        .groupBy(month)
        .agg(
            sum_at_lag("active", 1).alias("active_previous"),
            sum_at_lag("active", 0).alias("active_current"),
            sum_at_lag("stayed", 0).alias("retained"),
            churned.alias("lost"),
            F.try_divide(churned, sum_at_lag("active", 1)).alias("churn_rate"),
            (sum_at_lag("stayed", 0) - sum_at_lag("active", 0)).alias(
                "churn_count_as_written"
            ),
        )
    )


def loyalty_upgrade_gap(
    customers: DataFrame,
    thresholds: Mapping[str, int] = UPGRADE_SPEND,
    top_tier: str = TOP_TIER,
) -> DataFrame:
    """Return the remaining spend each customer below the top tier needs for an upgrade, in ascending order.

    The amount is negative where an upgrade is overdue and null for a tier without a threshold.
    """
    gap = map_lookup(F.col("loyalty_tier"), thresholds) - F.col("total_spent")
    return (
        customers.filter(F.col("loyalty_tier") != top_tier)
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "loyalty_tier",
            "total_spent",
            gap.alias("amount_needed"),
        )
        .orderBy(F.asc_nulls_last("amount_needed"), "customer_id")
    )
