"""Churn prediction jobs for shop customers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emberwick.functions.columns import all_finite
from emberwick.models.holdout import (
    holdout_predictions,
    filter_labelled_examples,
    yes_no_to_binary,
)
from emberwick.models.linear import (
    LinearClassifier,
    LinearModel,
    linear_probability,
    linear_regression,
)
from emberwick.models.trees.boosting import NewtonStep, newton_boosting
from emberwick.models.trees.forest import bagging
from emberwick.models.trees.validation import cross_validate_boosting
from emberwick.operators import metrics
from emberwick.operators.cleaning import drop_missing, find_duplicate_rows, fill_missing
from emberwick.operators.encoding import label_encode
from emberwick.operators.profiling import null_counts
from emberwick.operators.sampling import filter_test_rows, train_rows, with_split
from emberwick.sources.csv import read_csv, write_csv
from emberwick.sources.tables import read_table
from emberwick.workspace import new_workspace_path, write_output_tables

BEHAVIOUR_FEATURES = [
    "monthly_spend",
    "visits_per_month",
    "discount_usage",
    "satisfaction_score",
]
SUBSCRIPTION_FEATURES = ["internet_service", "contract_type"]
BOOSTING_FEATURES = ["monthly_spend", "visits_per_month", "satisfaction_score"]


def _load_examples(
    spark: SparkSession, data_dir: str, finite_cols: Sequence[str] = ()
) -> DataFrame:
    return filter_labelled_examples(
        read_table(spark, data_dir, "shop_customers"),
        yes_no_to_binary("churn"),
        finite_cols,
    )


def churn_table_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute, clean and label-encode the churn table, and export it as ``churn.csv`` with a row index.

    Also writes per-column null counts before and after imputation. Returns the exported data, read back from CSV.
    """
    columns = [
        "customer_id",
        *BEHAVIOUR_FEATURES,
        *SUBSCRIPTION_FEATURES,
        "churn_reason",
        "churn_probability",
        "churn",
    ]
    raw = read_table(spark, data_dir, "shop_customers").select(*columns)
    filled = fill_missing(
        raw, {"internet_service": "Unknown", "churn_reason": "Unknown"}
    )
    encoded = label_encode(
        drop_missing(filled).filter(
            all_finite([*BEHAVIOUR_FEATURES, "churn_probability"])
        )
    )

    output_dir = out_dir or new_workspace_path(spark, "churn")
    write_output_tables(
        output_dir, missing_before=null_counts(raw), missing_after=null_counts(filled)
    )
    write_csv(encoded, f"{output_dir}/churn.csv", index_by=["customer_id"])
    schema = StructType([StructField("row_index", LongType()), *encoded.schema])
    return read_csv(spark, f"{output_dir}/churn.csv", schema, multiline=False)


def _clean_customers(customers: DataFrame) -> DataFrame:
    filled = fill_missing(customers, {"internet_service": "Unknown"})
    return drop_missing(filled, SUBSCRIPTION_FEATURES).filter(
        all_finite(BEHAVIOUR_FEATURES)
    )


def _fit_and_score_least_squares(
    customers: DataFrame,
    fit_fn: Callable[..., LinearModel | LinearClassifier],
    out_dir: str | None,
) -> DataFrame:
    """Fit on a 75% training split and score all complete rows. Label encoding is fitted on the training split only.

    If ``out_dir`` is given, the model is saved there as ``model``, along with the encoder's ``categories``.
    """
    split = with_split(_clean_customers(customers), "customer_id", 0.25)
    examples = label_encode(split, SUBSCRIPTION_FEATURES, fit_on=train_rows(split))
    model = fit_fn(
        train_rows(examples), [*BEHAVIOUR_FEATURES, *SUBSCRIPTION_FEATURES], "actual"
    )
    if out_dir:
        model.save(customers.sparkSession, f"{out_dir}/model/weights")
        write_output_tables(
            f"{out_dir}/model",
            categories=train_rows(split).select(*SUBSCRIPTION_FEATURES).distinct(),
        )
    return model.transform(examples)


def churn_linear_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict churn by least squares on the 0/1 label, and write holdout metrics."""
    scored = _fit_and_score_least_squares(
        _load_examples(spark, data_dir), linear_probability, out_dir
    )
    predictions = scored.select("customer_id", "split", "actual", "score", "predicted")
    test = filter_test_rows(predictions)
    write_output_tables(
        out_dir,
        test_metrics=metrics.binary_metrics(test),
        test_report=metrics.classification_report(test),
    )
    return predictions


def churn_probability_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress the recorded churn probability on customer features, and write holdout error metrics."""
    customers = read_table(spark, data_dir, "shop_customers").withColumn(
        "actual", F.col("churn_probability")
    )
    scored = _fit_and_score_least_squares(
        customers.filter(all_finite(["actual"])), linear_regression, out_dir
    )
    predictions = scored.select("customer_id", "split", "actual", "predicted")
    write_output_tables(
        out_dir, test_metrics=metrics.regression_metrics(filter_test_rows(predictions))
    )
    return predictions


def score_customer_churn(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Compute a ``score`` for every customer with complete features using a saved least-squares model."""
    customers = _clean_customers(read_table(spark, data_dir, "shop_customers"))
    encoded = label_encode(
        customers,
        SUBSCRIPTION_FEATURES,
        fit_on=spark.read.parquet(f"{model_dir}/categories"),
    )
    return encoded.select(
        "customer_id",
        LinearModel.load(spark, f"{model_dir}/weights").value().alias("score"),
    )


def churn_bagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict churn with 100 bagged trees, and write null counts, duplicate rows and holdout metrics."""
    output_dir = out_dir or new_workspace_path(spark, "churn")
    customers = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", *BEHAVIOUR_FEATURES, "churn"
    )
    duplicates = find_duplicate_rows(customers, ["customer_id", *BEHAVIOUR_FEATURES])
    write_output_tables(
        output_dir, missing_values=null_counts(customers), repeated_records=duplicates
    )

    examples = filter_labelled_examples(
        customers, yes_no_to_binary("churn"), BEHAVIOUR_FEATURES
    )
    predictions = holdout_predictions(
        examples,
        "customer_id",
        BEHAVIOUR_FEATURES,
        bagging,
        test_size=0.29,
        out_dir=out_dir,
    )
    test = filter_test_rows(predictions)
    write_output_tables(
        output_dir,
        test_accuracy=metrics.accuracy(test),
        test_confusion=metrics.confusion_matrix(test),
    )
    return predictions


def churn_newton_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict churn with second-order boosted trees. Customers with missing features are not dropped."""
    examples = _load_examples(spark, data_dir)
    predictions = holdout_predictions(
        examples,
        "customer_id",
        BOOSTING_FEATURES,
        newton_boosting,
        0.3,
        out_dir=out_dir,
    )
    write_output_tables(
        out_dir,
        test_report=metrics.classification_report(filter_test_rows(predictions)),
    )
    return predictions


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the boosted churn model's accuracy with four-fold stratified cross-validation."""
    cv_result = cross_validate_boosting(
        _load_examples(spark, data_dir), "customer_id", BOOSTING_FEATURES, k=4
    )
    return cv_result.folds.withColumnRenamed("test_positives", "test_churners")


def churn_learning_curve(
    spark: SparkSession,
    data_dir: str,
    trees: int = 100,
    step: NewtonStep = NewtonStep(),
) -> DataFrame:
    """Return the training and validation loss per boosting round for each of four folds, and the best tree count."""
    return cross_validate_boosting(
        _load_examples(spark, data_dir),
        "customer_id",
        BOOSTING_FEATURES,
        4,
        trees,
        step,
    ).curve
