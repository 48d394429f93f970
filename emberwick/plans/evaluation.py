"""Jobs that evaluate predictions and forecasts already stored in the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import all_finite
from emberwick.models.holdout import yes_no_to_binary
from emberwick.operators import metrics
from emberwick.sources.tables import read_table
from emberwick.workspace import write_output_tables


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for a naive baseline that forecasts this month's bill as last month's."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    return metrics.regression_metrics(
        accounts, "bill_amt1", "bill_amt2"
    ).withColumnRenamed("rows", "accounts")


REGRESSION_METRICS_SQL = """
SELECT count(*) AS accounts, avg(abs(bill_amt1 - bill_amt2)) AS mae, avg((bill_amt1 - bill_amt2) ** 2) AS mse,
       sqrt(mse) AS rmse, if(var_pop(bill_amt1) = 0, (mse = 0)::DOUBLE, 1 - mse / var_pop(bill_amt1)) AS r2
FROM credit_accounts WHERE isfinite(bill_amt1) AND isfinite(bill_amt2)
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for the loan-to-income ratio as a predictor of default."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    valid_accounts = accounts.filter(
        all_finite(["loan_amount", "monthly_income"]) & (F.col("monthly_income") > 0)
    )
    scored = valid_accounts.withColumn(
        "burden", F.col("loan_amount") / F.col("monthly_income")
    )
    return metrics.compute_roc(scored, "target", "burden").curve


ROC_CURVE_SQL = """
SELECT row_number() OVER down AS point, threshold,
       sum(positives) OVER down::BIGINT AS true_positives, sum(negatives) OVER down::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
FROM (SELECT loan_amount / monthly_income AS threshold, sum(target) AS positives, sum(1 - target) AS negatives
      FROM credit_accounts
      WHERE target IN (0, 1) AND isfinite(loan_amount) AND isfinite(monthly_income) AND monthly_income > 0 GROUP BY 1)
WINDOW down AS (ORDER BY threshold DESC)
"""


def _read_recorded_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "shop_customers").withColumn(
        "actual", yes_no_to_binary("churn")
    )
    return customers.filter(
        F.col("actual").isNotNull() & F.col("churn_probability").between(0, 1)
    )


_RECORDED_CHURN_CTE = """
WITH recorded AS (
    SELECT contract_type, churn = 'Yes' AS churned, churn_probability AS p FROM shop_customers
    WHERE churn IN ('Yes', 'No') AND churn_probability BETWEEN 0 AND 1
)
"""


def auc_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and log loss of the recorded churn probabilities for each contract type."""
    customers = _read_recorded_churn(spark, data_dir)
    metrics_df = metrics.probability_metrics(
        customers, "actual", "churn_probability", ["contract_type"]
    )
    return metrics_df.withColumnsRenamed({"rows": "customers", "positives": "churners"})


AUC_AND_LOG_LOSS_SQL = f"""{_RECORDED_CHURN_CTE}
SELECT contract_type, count(*) AS customers, count(*) FILTER (churned) AS churners,
       (sum(mid_rank) FILTER (churned) - churners * (churners + 1) / 2)
           / nullif(churners * (customers - churners), 0) AS auc,
       avg(-ln(greatest(if(churned, p, 1 - p), 1e-15))) AS log_loss
FROM (SELECT *, rank() OVER (PARTITION BY contract_type ORDER BY p)
                + (count(*) OVER (PARTITION BY contract_type, p) - 1) / 2 AS mid_rank FROM recorded)
GROUP BY contract_type
"""


def churn_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1, predicting churn when the recorded probability is at least 0.5."""
    predictions = metrics.scores_to_labels(
        _read_recorded_churn(spark, data_dir), "churn_probability", strict=False
    )
    return metrics.binary_metrics(predictions)


CHURN_THRESHOLD_METRICS_SQL = f"""{_RECORDED_CHURN_CTE}
SELECT accuracy, coalesce(hits / nullif(calls, 0), 0) AS precision, coalesce(hits / nullif(churners, 0), 0) AS recall,
       coalesce(2 * hits / nullif(calls + churners, 0), 0) AS f1
FROM (SELECT avg((churned = (p >= 0.5))::INT) AS accuracy, count(*) FILTER (churned AND p >= 0.5) AS hits,
             count(*) FILTER (p >= 0.5) AS calls, count(*) FILTER (churned) AS churners FROM recorded)
"""


def evaluate_predictions(
    spark: SparkSession, table_path: str, out_dir: str | None = None
) -> DataFrame:
    """Return the classification report for a Parquet table with ``actual`` and ``predicted`` columns.

    Also writes the confusion matrix to the ``confusion`` table.
    """
    predictions = spark.read.parquet(table_path)
    write_output_tables(out_dir, confusion=metrics.confusion_matrix(predictions))
    return metrics.classification_report(predictions)
