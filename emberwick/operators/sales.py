"""Revenue, invoice and customer-value reports on invoice lines.

The reports expect the output of :func:`prepare_lines`. Monetary amounts are summed as exact decimals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwick.functions.columns import named, ratio_or_zero
from emberwick.functions.dates import format_year_month, full_days_between
from emberwick.operators.cleaning import fill_missing, melt, parse_timestamps
from emberwick.workspace import store

INVOICE_KEY = ["invoice_no", "customer_id", "country"]
RFM_COLUMNS = ["recency", "frequency", "monetary"]


def _is_sale() -> Column:
    return ~F.col("is_return") & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def _to_cents(amount: Column) -> Column:
    """Convert to cents. Whole cents are exact as doubles, so dividing them preserves rounding ties."""
    return (amount * 100).cast("double")


def flag_returns(lines_df: DataFrame, prefix: str = "C") -> DataFrame:
    """Add ``is_return``, which is true when the invoice number, cast to a string, starts with ``prefix``."""
    has_prefix = F.col("invoice_no").cast("string").startswith(prefix)
    return lines_df.withColumn("is_return", F.coalesce(has_prefix, F.lit(False)))


def prepare_lines(raw_df: DataFrame, day_first: bool = False) -> DataFrame:
    """Fill missing descriptions and add ``invoice_time``, ``revenue``, ``is_return`` and ``is_sale``."""
    filled_df = fill_missing(raw_df, {"description": "Unknown"})
    parsed_df = parse_timestamps(filled_df, "invoice_date", "invoice_time", day_first)
    revenue_df = parsed_df.withColumn(
        "revenue", F.col("quantity") * F.col("unit_price")
    )
    return flag_returns(revenue_df).withColumn(
        "is_sale", F.coalesce(_is_sale(), F.lit(False))
    )


def valid_sales(lines_df: DataFrame) -> DataFrame:
    """Keep the lines that are not returns and have a positive quantity and price."""
    return lines_df.filter(_is_sale())


def anonymous_revenue_audit(lines_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the lines and sales revenue with no customer ID."""
    is_anonymous = F.col("customer_id").isNull()
    sale_revenue = F.when(F.col("is_sale"), F.col("revenue"))
    total_revenue = F.coalesce(F.sum(sale_revenue), F.lit(0))
    anonymous_revenue = F.coalesce(F.sum(F.when(is_anonymous, sale_revenue)), F.lit(0))
    return lines_df.agg(
        F.count_if(is_anonymous & F.col("is_sale")).alias("anonymous_rows"),
        F.try_divide(F.count_if(is_anonymous), F.count("*")).alias(
            "anonymous_line_share"
        ),
        total_revenue.alias("total_revenue"),
        F.try_divide(total_revenue.cast("double"), F.count(sale_revenue)).alias(
            "mean_revenue"
        ),
        anonymous_revenue.alias("anonymous_revenue"),
        F.bround(
            ratio_or_zero(100 * _to_cents(anonymous_revenue), _to_cents(total_revenue)),
            2,
        ).alias("anonymous_revenue_pct"),
    )


def revenue_by_country(sales_df: DataFrame) -> DataFrame:
    """Sum revenue by country, excluding null countries."""
    return (
        sales_df.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("revenue").alias("revenue"))
    )


def invoice_totals(sales_df: DataFrame) -> DataFrame:
    """Return each invoice's latest timestamp, line count, units and revenue. Keeps null keys and supports streaming."""
    return sales_df.groupBy(*INVOICE_KEY).agg(
        F.max("invoice_time").alias("invoice_time"),
        F.count("stock_code").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def invoice_summary(sales_df: DataFrame) -> DataFrame:
    """Return invoice totals with ``customer_type`` and ``invoice_month`` added."""
    return invoice_totals(sales_df).withColumns(
        {
            "customer_type": F.when(
                F.col("customer_id").isNull(), "Anonymous"
            ).otherwise("Known"),
            "invoice_month": format_year_month(F.col("invoice_time")),
        }
    )


def customer_type_share(invoices_df: DataFrame) -> DataFrame:
    """Return invoice count, revenue, average invoice value and revenue share for anonymous and known customers."""
    revenue = F.sum("revenue").cast("double")
    by_type_df = invoices_df.groupBy("customer_type").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        revenue.alias("revenue"),
        (revenue / F.count("*")).alias("avg_invoice_value"),
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return by_type_df.withColumn(
        "revenue_share_pct", 100 * F.col("revenue") / total_revenue
    )


def monthly_revenue(invoices_df: DataFrame) -> DataFrame:
    """Return monthly revenue and distinct invoice counts. Missing or unparseable timestamps fall under a null month."""
    return invoices_df.groupBy("invoice_month").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def top_groups(
    df: DataFrame, key: str, measures: Mapping[str, Column], n: int = 15
) -> DataFrame:
    """Return the top ``n`` non-null keys by ``total`` for each ``measure``, breaking ties by ascending key.

    All measures are computed in one scan, and each task shuffles only its local top ``n`` per measure for ranking.
    """
    sum_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
    totals_df = df.filter(named(key).isNotNull()).groupBy(named(key)).agg(*sum_exprs)
    rank = F.row_number().over(
        Window.partitionBy("measure").orderBy(F.desc("total"), named(key))
    )
    return (
        melt(totals_df, [key], list(measures), "measure", "total")
        .filter(F.col("total").isNotNull())
        .select("measure", rank.alias("place"), named(key), "total")
        .filter(F.col("place") <= n)
    )


def compute_rfm(lines_df: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Compute recency, frequency and net spend (RFM), keeping known customers for whom all three are positive.

    Recency is the number of full days before ``snapshot``, which defaults to one day after the latest invoice time.
    The input is scanned once: anonymous lines are kept as a null-key group so they count toward that default.
    """
    customers_df = store(
        lines_df.groupBy("customer_id").agg(
            F.max("invoice_time").alias("last_seen"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )
    if snapshot is None:
        snapshot = customers_df.agg(F.max("last_seen")).scalar() + F.expr(
            "INTERVAL 1 DAY"
        )
    return (
        customers_df.withColumn(
            "recency", full_days_between(F.col("last_seen"), snapshot)
        )
        .filter(
            "customer_id IS NOT NULL AND recency > 0 AND frequency > 0 AND monetary > 0"
        )
        .select("customer_id", *RFM_COLUMNS)
    )


def segment_profile(
    customers_df: DataFrame,
    segment_col: str = "cluster",
    measures: Sequence[str] = RFM_COLUMNS,
) -> DataFrame:
    """Return each segment's customer count and the mean of each measure, rounded half-even to 2 decimal places."""
    customer_count = F.count("*")
    mean_exprs = [
        F.bround(_to_cents(F.sum(name)) / _to_cents(customer_count), 2).alias(name)
        for name in measures
    ]
    return customers_df.groupBy(segment_col).agg(
        customer_count.alias("customers"), *mean_exprs
    )
