"""Exploratory data analysis jobs that profile raw tables and compute the data for common charts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.operators import distributions, profiling
from emberwick.operators.cleaning import columns_of_kind, find_duplicate_rows
from emberwick.operators.sales import prepare_lines
from emberwick.sources.tables import read_table

_MONTHS = range(1, 7)
CREDIT_AMOUNTS = [
    "limit_bal",
    "age",
    *[f"bill_amt{i}" for i in _MONTHS],
    *[f"pay_amt{i}" for i in _MONTHS],
]
REPAYMENT_STATUS = [f"pay_{i}" for i in _MONTHS]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, column types and missing value counts for ``retail_lines`` and ``shop_customers``."""
    profiles = [
        profiling.table_info(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("retail_lines", "shop_customers")
    ]
    return reduce(DataFrame.union, profiles)


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
           replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, present, (SELECT count(*) FROM {table}) - present AS missing,
           sum((SELECT count(*) FROM {table}) - present) OVER ()::BIGINT AS table_missing
    FROM (UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
                   FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE present)
    JOIN information_schema.columns USING (column_name) WHERE table_name = '{table}'
    """ for table in ("retail_lines", "shop_customers"))


def customer_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each invoice line column, grouped by customer."""
    return profiling.group_counts(
        read_table(spark, data_dir, "retail_lines"), "customer_id"
    )


CUSTOMER_COLUMN_COUNTS_SQL = r"""
SELECT customer_id, count(COLUMNS(* EXCLUDE customer_id)) AS "n_\0"
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines by invoice, item, quantity, price and customer, excluding the first occurrence."""
    return find_duplicate_rows(
        read_table(spark, data_dir, "retail_lines"),
        subset=["invoice_no", "stock_code", "quantity", "unit_price", "customer_id"],
        order_by=["invoice_date", "description", "country"],
    )


DUPLICATE_LINES_SQL = """
SELECT invoice_no, stock_code, quantity, unit_price, customer_id,
       row_number() OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id
                          ORDER BY invoice_date, description, country) AS occurrence,
       invoice_date, description, country
FROM retail_lines QUALIFY occurrence > 1
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and rank of each distinct value in every string column of ``shop_customers``."""
    counts = profiling.category_counts(read_table(spark, data_dir, "shop_customers"))
    return counts.withColumnRenamed("rows", "customers")


CATEGORY_COUNTS_SQL = """
SELECT column_name, category, count(*) AS customers,
       if(category IS NULL, NULL, count(*) / sum(count(*)) OVER known) AS share,
       if(category IS NULL, NULL, row_number() OVER (known ORDER BY count(*) DESC, category)) AS place
FROM shop_customers UNPIVOT INCLUDE NULLS (
    category FOR column_name
    IN (first_name, last_name, loyalty_tier, internet_service, contract_type, churn_reason, churn)
)
GROUP BY column_name, category WINDOW known AS (PARTITION BY column_name, category IS NULL)
"""


def order_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by raw status value, exposing spelling variants that a filter on 'Cancelled' would miss."""
    counts = profiling.value_counts(
        read_table(spark, data_dir, "shop_orders"), "order_status"
    )
    return counts.withColumnRenamed("rows", "orders")


ORDER_STATUS_SHARES_SQL = """
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each numeric account column."""
    accounts = read_table(spark, data_dir, "credit_accounts").drop("account_id")
    return distributions.describe(accounts, columns_of_kind(accounts, "numeric"))


NUMERIC_SUMMARY_SQL = """
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT column_name, if(isfinite(cell), cell, NULL) AS x
      FROM (SELECT COLUMNS(* EXCLUDE (account_id, loan_approved))::DOUBLE FROM credit_accounts)
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
GROUP BY column_name
"""


def numeric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of quantity, price and line revenue in a single scan, without sorting."""
    lines = prepare_lines(read_table(spark, data_dir, "retail_lines"))
    quartiles = distributions.approximate_quartiles(
        lines, ["quantity", "unit_price", "revenue"]
    )
    return quartiles.withColumnRenamed("column_name", "measure")


def credit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the quantitative account columns."""
    return distributions.correlation_matrix(
        read_table(spark, data_dir, "credit_accounts"), CREDIT_AMOUNTS
    )


CREDIT_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT account_id, name, list_position({CREDIT_AMOUNTS}, name) AS place, if(isfinite(cell), cell, NULL) AS x
    FROM credit_accounts UNPIVOT INCLUDE NULLS (cell FOR name IN ({", ".join(CREDIT_AMOUNTS)}))
)
SELECT a.name AS column_a, b.name AS column_b,
       if(count(a.x + b.x) = count(*) AND isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.account_id = b.account_id AND a.place < b.place GROUP BY a.name, b.name
"""


def credit_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of account holder age, grouped by default status."""
    bins = distributions.histogram(
        read_table(spark, data_dir, "credit_accounts"), "age", by="target"
    )
    return bins.withColumnRenamed("rows", "accounts")


CREDIT_AGE_HISTOGRAM_SQL = """
WITH used AS (
    SELECT target, age, min(age) OVER () AS lo, max(age) OVER () - min(age) OVER () AS span
    FROM credit_accounts WHERE age IS NOT NULL AND target IS NOT NULL
)
SELECT target, bin::INT AS bin, lo + bin * span / 30 AS bin_start, lo + (bin + 1) * span / 30 AS bin_end,
       count(*) FILTER (bin = if(span = 0, 0, least(30 * (age - lo) // span, 29))) AS accounts
FROM (SELECT *, unnest(range(30)) AS bin FROM used) GROUP BY target, bin, lo, span
"""


def credit_limit_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of credit limits, grouped by default status."""
    return distributions.density(
        read_table(spark, data_dir, "credit_accounts"), "limit_bal", by="target"
    )


def credit_marriage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate accounts by marital status and default status."""
    return profiling.crosstab(
        read_table(spark, data_dir, "credit_accounts"),
        "marriage",
        "target",
        levels=[0, 1],
    )


CREDIT_MARRIAGE_CROSSTAB_SQL = """
SELECT marriage, count(*) FILTER (target = 0) AS target_0, count(*) FILTER (target = 1) AS target_1
FROM credit_accounts GROUP BY marriage
"""


def credit_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise account counts and credit limits for each marital and repayment status, split by default status."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    profile = profiling.level_profile(
        accounts, ["marriage", *REPAYMENT_STATUS], "limit_bal", by="target"
    )
    return profile.toDF(
        "factor", "level", "target", "accounts", "min_limit", "mean_limit", "max_limit"
    )


CREDIT_LEVEL_PROFILE_SQL = """
SELECT factor, level, target, count(*) AS accounts, min(x) AS min_limit, avg(x) AS mean_limit, max(x) AS max_limit
FROM (SELECT *, if(isfinite(limit_bal), limit_bal, NULL) AS x FROM credit_accounts)
UNPIVOT INCLUDE NULLS (level FOR factor IN (marriage, pay_1, pay_2, pay_3, pay_4, pay_5, pay_6))
GROUP BY factor, level, target
"""
