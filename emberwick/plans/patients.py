"""Jobs that predict which patients will be readmitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.models.holdout import (
    Learner,
    holdout_predictions,
    filter_labelled_examples,
    yes_no_to_binary,
)
from emberwick.models.trees.boosting import gradient_boosting
from emberwick.models.trees.forest import random_forest
from emberwick.operators.metrics import classification_report, confusion_matrix
from emberwick.operators.profiling import null_counts, value_counts
from emberwick.operators.sampling import filter_test_rows, train_test_split, with_split
from emberwick.sources.tables import read_table
from emberwick.workspace import new_workspace_path, write_output_tables, store

FOREST_FEATURES = [
    "age",
    "bmi",
    "blood_pressure",
    "days_hospitalized",
    "satisfaction_score",
]
BOOSTING_FEATURES = ["days_hospitalized", "num_lab_tests", "satisfaction_score"]
TEST_SIZE = 0.2


def holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write reproducible ``train`` and ``test`` splits of the stays and return each patient's split assignment."""
    stays = read_table(spark, data_dir, "patient_stays")
    train, test = train_test_split(stays, "patient_id", TEST_SIZE, seed)
    write_output_tables(out_dir, train=train, test=test)
    patients = stays.groupBy("patient_id").agg(F.count("*").alias("copies"))
    return with_split(patients, "patient_id", TEST_SIZE, seed).select(
        "patient_id", "split", "copies"
    )


def _predict_readmission(
    stays: DataFrame, features: Sequence[str], learner: Learner, out_dir: str | None
) -> DataFrame:
    labelled = filter_labelled_examples(stays, yes_no_to_binary("readmitted"), features)
    patients = store(
        labelled.select("patient_id", "actual", *features).dropDuplicates(
            ["patient_id"]
        )
    )
    predictions = holdout_predictions(
        patients, "patient_id", features, learner, TEST_SIZE, out_dir=out_dir
    )
    test = filter_test_rows(predictions)
    write_output_tables(
        out_dir,
        class_counts=value_counts(patients, "actual"),
        test_report=classification_report(test),
        test_confusion=confusion_matrix(test),
    )
    return predictions


def readmission_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write missing value counts, then predict readmission with a random forest and evaluate on a holdout set."""
    output_path = out_dir or new_workspace_path(spark, "readmission")
    stays = read_table(spark, data_dir, "patient_stays")
    write_output_tables(output_path, missing_values=null_counts(stays))
    return _predict_readmission(stays, FOREST_FEATURES, random_forest, output_path)


def readmission_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict readmission with 150 gradient-boosted decision stumps and evaluate on a holdout set."""
    stays = read_table(spark, data_dir, "patient_stays")
    return _predict_readmission(stays, BOOSTING_FEATURES, gradient_boosting, out_dir)
