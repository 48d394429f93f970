"""Jobs on retail invoice lines: revenue reports, RFM analysis and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import constant
from emberwick.models.clustering import Clusters, fit_kmeans, kmeans_segments
from emberwick.operators import sales
from emberwick.operators.cleaning import drop_missing, melt, select_columns
from emberwick.operators.ordering import top_n_rows
from emberwick.operators.scaling import log1p_features, standardize
from emberwick.sources.csv import read_csv
from emberwick.sources.tables import (
    RETAIL_LINES_SCHEMA,
    cast_decimals_to_double,
    read_table,
)
from emberwick.workspace import (
    glob_paths,
    new_workspace_path,
    write_output_tables,
    store,
)

EXPORT_ENCODING = "windows-1252"

# Initial centroids as z-scores of recency, frequency and monetary value. In order: lapsed low-value,
# active low-value, lapsed high-value and active high-value customers.
SEGMENT_CENTRES = [(1, -1, -1), (-1, -1, -1), (1, 1, 1), (-1, 1, 1)]


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and prepare invoice lines from the Parquet table, falling back to ``retail_lines.csv`` if it is missing."""
    if glob_paths(spark, f"{data_dir}/retail_lines.parquet"):
        return sales.prepare_lines(read_table(spark, data_dir, "retail_lines"))
    return sales.prepare_lines(
        read_csv(
            spark, f"{data_dir}/retail_lines.csv", RETAIL_LINES_SCHEMA, EXPORT_ENCODING
        )
    )


def _load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_summary(sales.valid_sales(_load_lines(spark, data_dir)))


_INVOICES_CTE = r"""
WITH RECURSIVE lines AS (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price AS revenue,
           coalesce(NOT starts_with(invoice_no, 'C') AND quantity > 0 AND unit_price > 0, false) AS is_sale,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_time
    FROM retail_lines
), invoices AS (
    SELECT invoice_no, customer_id, country, max(invoice_time) AS invoice_time, count(stock_code) AS line_count,
           sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue,
           if(customer_id IS NULL, 'Anonymous', 'Known') AS customer_type,
           strftime(max(invoice_time), '%Y-%m') AS invoice_month
    FROM lines WHERE is_sale GROUP BY invoice_no, customer_id, country
), rfm AS (
    SELECT customer_id,
           floor(epoch((SELECT max(invoice_time) FROM lines) - max(invoice_time)) / 86400)::BIGINT + 1 AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(revenue)::DOUBLE AS monetary
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING recency > 0 AND monetary > 0
)
"""


def ingest_retail_export(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load an invoice export from Windows-1252 CSV files into the cleaned table ``clean_lines``.

    Large files are split across tasks unless a value contains a line break. Set ``multiline`` explicitly to skip
    the scan that detects embedded line breaks.
    """
    lines = sales.prepare_lines(
        read_csv(
            spark, export_dir, RETAIL_LINES_SCHEMA, EXPORT_ENCODING, multiline=multiline
        )
    )
    columns = [
        "invoice_time" if name == "invoice_date" else name
        for name in lines.columns
        if name != "invoice_time"
    ]
    output_path = out_dir or new_workspace_path(spark, "retail")
    write_output_tables(
        output_path, clean_lines=cast_decimals_to_double(lines.select(*columns))
    )
    return spark.read.parquet(f"{output_path}/clean_lines")


def attributable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale lines with a customer ID and a valid timestamp, as the base table for customer analysis."""
    customer_sales = drop_missing(
        sales.valid_sales(_load_lines(spark, data_dir)), ["customer_id", "invoice_time"]
    )
    return cast_decimals_to_double(
        select_columns(customer_sales, drop=["invoice_date", "is_return", "is_sale"])
    )


ATTRIBUTABLE_SALES_SQL = f"""{_INVOICES_CTE}
SELECT invoice_no, stock_code, coalesce(description, 'Unknown') AS description, quantity,
       unit_price::DOUBLE AS unit_price, customer_id, country, invoice_time, revenue::DOUBLE AS revenue
FROM lines WHERE is_sale AND customer_id IS NOT NULL AND invoice_time IS NOT NULL
"""


def anonymous_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and sales revenue of lines with no customer ID."""
    return cast_decimals_to_double(
        sales.anonymous_revenue_audit(_load_lines(spark, data_dir))
    )


ANONYMOUS_REVENUE_AUDIT_SQL = f"""{_INVOICES_CTE}
SELECT count(*) FILTER (is_sale AND customer_id IS NULL) AS anonymous_rows,
       avg((customer_id IS NULL)::INT) AS anonymous_line_share,
       coalesce(sum(revenue) FILTER (is_sale), 0)::DOUBLE AS total_revenue,
       avg(revenue) FILTER (is_sale) AS mean_revenue,
       coalesce(sum(revenue) FILTER (is_sale AND customer_id IS NULL), 0)::DOUBLE AS anonymous_revenue,
       if(total_revenue = 0, 0, round_even(100 * anonymous_revenue / total_revenue, 2)) AS anonymous_revenue_pct
FROM lines
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales revenue by country."""
    return cast_decimals_to_double(
        sales.revenue_by_country(sales.valid_sales(_load_lines(spark, data_dir)))
    )


REVENUE_BY_COUNTRY_SQL = f"""{_INVOICES_CTE}
SELECT country, sum(revenue)::DOUBLE AS revenue FROM lines WHERE is_sale AND country IS NOT NULL GROUP BY country
"""


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to invoice level, including invoices with a null customer or country."""
    return cast_decimals_to_double(_load_invoices(spark, data_dir))


INVOICE_SUMMARY_SQL = f"{_INVOICES_CTE} SELECT * FROM invoices"


def largest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 invoices by revenue, for manual review of outliers that could skew reports."""
    order_by = [F.desc("revenue"), *map(F.asc_nulls_last, sales.INVOICE_KEY)]
    return cast_decimals_to_double(
        top_n_rows(_load_invoices(spark, data_dir), order_by, 20)
    )


LARGEST_INVOICES_SQL = f"""{_INVOICES_CTE}
SELECT row_number() OVER (ORDER BY revenue DESC, invoice_no, customer_id, country)::INT AS place, *
FROM invoices QUALIFY place <= 20
"""


def customer_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anonymous and known customers by invoice count, revenue, average invoice value and revenue share."""
    return sales.customer_type_share(_load_invoices(spark, data_dir))


CUSTOMER_TYPE_SHARE_SQL = f"""{_INVOICES_CTE}
SELECT customer_type, count(DISTINCT invoice_no) AS invoices, sum(revenue) AS revenue,
       avg(revenue) AS avg_invoice_value, 100 * sum(revenue) / sum(sum(revenue)) OVER () AS revenue_share_pct
FROM invoices GROUP BY customer_type
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales revenue and invoice count by month."""
    return cast_decimals_to_double(
        sales.monthly_revenue(_load_invoices(spark, data_dir))
    )


MONTHLY_REVENUE_SQL = f"""{_INVOICES_CTE}
SELECT invoice_month, sum(revenue) AS revenue, count(DISTINCT invoice_no) AS invoices FROM invoices GROUP BY 1
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by revenue net of returns, and the top 15 by units sold."""
    measures = {
        "revenue": F.col("revenue"),
        "quantity": F.when(F.col("is_sale"), F.col("quantity")),
    }
    return cast_decimals_to_double(
        sales.top_groups(_load_lines(spark, data_dir), "country", measures)
    )


TOP_COUNTRIES_SQL = f"""{_INVOICES_CTE}
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY total DESC, country)::INT AS place, country, total
FROM (SELECT 'revenue' AS measure, country, sum(revenue)::DOUBLE AS total FROM lines GROUP BY country
      UNION ALL SELECT 'quantity', country, sum(quantity)::DOUBLE FROM lines WHERE is_sale GROUP BY country)
WHERE country IS NOT NULL AND total IS NOT NULL QUALIFY place <= 15
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (net spend) for each known customer."""
    return cast_decimals_to_double(sales.compute_rfm(_load_lines(spark, data_dir)))


CUSTOMER_RFM_SQL = f"{_INVOICES_CTE} SELECT * FROM rfm"


def rfm_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform and standardise each customer's RFM values for use as model features."""
    return standardize(
        log1p_features(
            sales.compute_rfm(_load_lines(spark, data_dir)), sales.RFM_COLUMNS
        ),
        sales.RFM_COLUMNS,
    )


RFM_SCALED_FEATURES_SQL = f"""{_INVOICES_CTE}
SELECT customer_id,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS recency,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS frequency,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS monetary
FROM (SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM rfm)
"""


def _unpivot_profile(profile: DataFrame) -> DataFrame:
    unpivoted = melt(
        profile, ["cluster", "customers"], sales.RFM_COLUMNS, "metric", "mean_value"
    )
    return unpivoted.select(
        "cluster", F.initcap("metric").alias("metric"), "customers", "mean_value"
    )


def customer_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments using k-means on unscaled RFM features.

    Also writes the per-segment ``profile`` table and its unpivoted form, ``profile_by_metric``.
    """
    segments = kmeans_segments(
        store(sales.compute_rfm(_load_lines(spark, data_dir))),
        "customer_id",
        sales.RFM_COLUMNS,
        k=4,
        seed=42,
    )
    profile = sales.segment_profile(segments)
    write_output_tables(
        out_dir, profile=profile, profile_by_metric=_unpivot_profile(profile)
    )
    return cast_decimals_to_double(segments)


def scaled_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile segments fitted on RFM features that are log-transformed and standardised so spend does not dominate."""
    customers = store(sales.compute_rfm(_load_lines(spark, data_dir)))
    segments = kmeans_segments(
        customers, "customer_id", sales.RFM_COLUMNS, scale=True, start=SEGMENT_CENTRES
    )
    return _unpivot_profile(sales.segment_profile(segments))


def assign_customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign customers to segments using a saved model, without refitting, and write the segment ``profile``.

    Every row includes all centroids in ``centres``. Returns no rows if the model was fitted on an empty dataset.
    """
    model = Clusters.load(spark, model_dir)
    assignments = store(
        model.transform(sales.compute_rfm(_load_lines(spark, data_dir))).filter(
            F.lit(len(model.centres) > 0)
        )
    )
    write_output_tables(out_dir, profile=sales.segment_profile(assignments))
    return cast_decimals_to_double(assignments).withColumn(
        "centres", constant(model.centres.tolist(), "array<array<double>>")
    )


def customer_segment_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a four-cluster ``segments`` model on data before the latest month, then assign current customers.

    A saved model keeps cluster IDs stable across runs, so customer movement between segments can be tracked.
    """
    output_path = out_dir or new_workspace_path(spark, "segments")
    lines = _load_lines(spark, data_dir)
    invoice_date = F.col("invoice_time").cast("date")
    history = lines.filter(
        invoice_date < lines.agg(F.trunc(F.max(invoice_date), "month")).scalar()
    )
    fit_kmeans(
        sales.compute_rfm(history), "customer_id", sales.RFM_COLUMNS, k=4, seed=42
    ).save(spark, f"{output_path}/segments")
    return assign_customer_segments(
        spark, data_dir, f"{output_path}/segments", output_path
    )
