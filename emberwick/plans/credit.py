"""Jobs that model credit card default and loan approval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import all_finite, named
from emberwick.models.holdout import (
    holdout_predictions,
    filter_labelled_examples,
    yes_no_to_binary,
)
from emberwick.models.linear import Logit, fit_binomial_glm
from emberwick.models.neural.classifiers import (
    DenseClassifier,
    fit_mlp_classifier,
    fit_sigmoid_network,
)
from emberwick.models.neural.training import Schedule
from emberwick.models.storage import load_model, save_model
from emberwick.models.trees.boosting import adaboost
from emberwick.models.trees.forest import Forest, random_forest
from emberwick.operators import metrics, sampling
from emberwick.operators.cleaning import columns_of_kind, recode
from emberwick.operators.encoding import DummyCoding
from emberwick.operators.ordering import with_row_index
from emberwick.operators.profiling import null_counts, value_counts
from emberwick.operators.skew import repartition_if_small
from emberwick.plans.exploration import CREDIT_AMOUNTS, REPAYMENT_STATUS
from emberwick.sources.csv import read_csv
from emberwick.sources.tables import read_table
from emberwick.workspace import (
    run_in_parallel,
    new_workspace_path,
    write_output_tables,
    store,
)

CATEGORICAL_FEATURES = ["sex", "education", "marriage", *REPAYMENT_STATUS]
FOREST_FEATURES = ["age", "monthly_income", "credit_score", "loan_amount"]
NETWORK_FEATURES = ["monthly_income", "credit_score"]
NETWORK_SCHEDULE = Schedule(epochs=1000)

# Maps undocumented category codes to each column's "other" level.
CATEGORY_RECODES = {"education": {4: 0, 5: 0, 6: 0}, "marriage": {0: 3}}

# Minimum monthly income and credit score for loan approval; both must be met.
LEAST_INCOME, LEAST_CREDIT_SCORE = 3000, 620

# Initial weights of the sigmoid network: input to hidden layer (two units), then hidden layer to output.
SIGMOID_INITIAL_WEIGHTS = ([[0.5488, 0.7152], [0.6028, 0.5449]], [0.4237, 0.6459])


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_accounts")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled accounts, in id order, to four folds that preserve the class proportions."""
    labelled = (
        _read_accounts(spark, data_dir)
        .select("account_id", "target")
        .filter("target IS NOT NULL")
    )
    return sampling.stratified_folds(labelled, "target", "account_id", k=4)


STRATIFIED_FOLDS_SQL = """
SELECT account_id, target,
       (4 * (row_number() OVER (own ORDER BY account_id) - 1) // count(*) OVER own)::INT AS fold
FROM credit_accounts WHERE target IS NOT NULL WINDOW own AS (PARTITION BY target)
"""


def credit_dummy_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recode undocumented categories, dummy-encode the categorical account columns, and write the ``legend``."""
    accounts = recode(_read_accounts(spark, data_dir), CATEGORY_RECODES)
    encoder = DummyCoding.fit(
        accounts, CATEGORICAL_FEATURES, last_as_baseline=["marriage"]
    )
    write_output_tables(out_dir, legend=encoder.legend(spark))
    return encoder.transform(accounts).select(
        "account_id", "education", "marriage", "indicators"
    )


CREDIT_DUMMY_ENCODE_SQL = f"""
WITH recoded AS (
    SELECT *, [{", ".join(CATEGORICAL_FEATURES)}] AS codes
    FROM (SELECT * REPLACE (if(education IN (4, 5, 6), 0, education) AS education,
                            if(marriage = 0, 3, marriage) AS marriage) FROM credit_accounts)
), levels AS (
    SELECT factor, level
    FROM (SELECT DISTINCT generate_subscripts(codes, 1) AS factor, unnest(codes) AS level FROM recoded)
    QUALIFY level <> if(factor = 3, max(level) OVER (PARTITION BY factor), min(level) OVER (PARTITION BY factor))
)
SELECT account_id, education, marriage,
       if(list_count(codes) = 9, [(codes[entry[1]] = entry[2])::INT FOR entry IN legend], NULL) AS indicators
FROM (SELECT *, (SELECT coalesce(list([factor, level] ORDER BY factor, level), []) FROM levels) AS legend FROM recoded)
"""


def _build_default_examples(accounts: DataFrame) -> DataFrame:
    return filter_labelled_examples(
        recode(accounts, CATEGORY_RECODES),
        F.col("target"),
        [*CREDIT_AMOUNTS, *CATEGORICAL_FEATURES],
    )


def _fit_default_logit(
    examples: DataFrame,
    last_as_baseline: Sequence[str] = (),
    out_dir: str | None = None,
) -> Logit:
    encoder = DummyCoding.fit(examples, CATEGORICAL_FEATURES, last_as_baseline)
    model = fit_binomial_glm(
        examples,
        {name: F.col(name) for name in CREDIT_AMOUNTS} | encoder.indicators(),
        "actual",
    )
    if out_dir:
        model.save(examples.sparkSession, f"{out_dir}/model/weights")
        save_model(
            examples.sparkSession, f"{out_dir}/model/coding", [], **vars(encoder)
        )
    return model


def credit_logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logit of default on all complete accounts, returning coefficients, significance tests, deviance and AIC."""
    return _fit_default_logit(
        _build_default_examples(_read_accounts(spark, data_dir)), ["marriage"]
    ).summary(spark)


def credit_default_logit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logit of default on an exact 80% sample and score every complete account.

    Also writes null counts, the class distribution, the model summary, and the ROC curve and AUC for the
    training and test splits. If ``out_dir`` is given, the fitted model is saved there as ``model``.
    """
    accounts = _read_accounts(spark, data_dir)
    examples = sampling.sample_exact(
        _build_default_examples(accounts), "account_id", 0.8, seed=666
    )
    model = _fit_default_logit(sampling.train_rows(examples), out_dir=out_dir)
    scored = metrics.scores_to_labels(model.transform(examples), "probability")
    predictions = store(
        scored.select("account_id", "split", "actual", "probability", "predicted")
    )
    roc_curves, roc_auc = metrics.compute_roc(
        predictions, "actual", "probability", by=["split"]
    )
    write_output_tables(
        out_dir,
        missing_values=null_counts(accounts),
        class_counts=value_counts(predictions, "actual"),
        model_summary=model.summary(spark),
        roc_curves=roc_curves,
        roc_areas=roc_auc,
    )
    return predictions


def score_default_risk(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score each account's ``probability`` of default with a saved logit; null if a feature is missing or not finite."""
    encoder = DummyCoding(**load_model(spark, f"{model_dir}/coding")[1])
    model = Logit.load(spark, f"{model_dir}/weights", encoder.indicators())
    scored = model.transform(recode(_read_accounts(spark, data_dir), CATEGORY_RECODES))
    return scored.select(
        "account_id",
        F.when(all_finite(CREDIT_AMOUNTS), F.col("probability")).alias("probability"),
    )


def _predict_approval(
    loans: DataFrame, key: str, features: Sequence[str], label: str, out_dir: str | None
) -> DataFrame:
    output_dir = out_dir or new_workspace_path(loans.sparkSession, "loans")
    write_output_tables(
        output_dir,
        missing_values=null_counts(loans.select(*map(named, [*features, label]))),
    )
    examples = filter_labelled_examples(loans, yes_no_to_binary(label), features)
    predictions = holdout_predictions(
        examples, key, features, random_forest, test_size=0.2, out_dir=out_dir
    )
    test = sampling.filter_test_rows(predictions)
    write_output_tables(
        output_dir,
        class_counts=value_counts(predictions, "actual"),
        test_report=metrics.classification_report(test),
        test_confusion=metrics.confusion_matrix(test),
    )
    return predictions


def loan_approval_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict loan approval with a random forest, and write null counts and holdout metrics."""
    return _predict_approval(
        _read_accounts(spark, data_dir),
        "account_id",
        FOREST_FEATURES,
        "loan_approved",
        out_dir,
    )


def loan_approval_from_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Predict loan approval with a random forest from a CSV file whose last column is the Yes/No label.

    The schema is inferred, and every numeric column is used as a feature, regardless of its name. Rows are sorted
    by all columns and numbered as ``application_no``. ``multiline`` is passed to :func:`read_csv`.
    """
    loans = read_csv(spark, csv_path, multiline=multiline)
    indexed = with_row_index(
        loans, [named(name) for name in loans.columns], "application_no"
    )
    return _predict_approval(
        indexed,
        "application_no",
        columns_of_kind(loans, "numeric"),
        loans.columns[-1],
        out_dir,
    )


def loan_default_adaboost(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict default using AdaBoost with 100 decision stumps, and write holdout metrics."""
    features = ["monthly_income", "loan_amount", "credit_score"]
    examples = filter_labelled_examples(
        _read_accounts(spark, data_dir), F.col("target"), features
    )
    predictions = holdout_predictions(
        examples, "account_id", features, adaboost, 0.3, "score", out_dir
    )
    test = sampling.filter_test_rows(predictions)
    write_output_tables(
        out_dir,
        test_report=metrics.classification_report(test),
        test_confusion=metrics.confusion_matrix(test),
    )
    return predictions


def loan_approval_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = NETWORK_SCHEDULE,
) -> DataFrame:
    """Predict loan approval from income and credit score with a dense network, and write the training ``history``."""
    labelled = filter_labelled_examples(
        _read_accounts(spark, data_dir),
        yes_no_to_binary("loan_approved"),
        NETWORK_FEATURES,
    )
    examples = sampling.with_split(labelled, "account_id", 0.3)
    model = fit_mlp_classifier(
        examples, "account_id", NETWORK_FEATURES, "actual", schedule=schedule
    )
    write_output_tables(out_dir, history=model.trained.history)
    if out_dir:
        model.save(spark, f"{out_dir}/model")
    scored = metrics.scores_to_labels(model.transform(examples), "probability")
    return scored.select("account_id", "split", "actual", "probability", "predicted")


def loan_application_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = NETWORK_SCHEDULE,
) -> DataFrame:
    """Fit a forest and a network on all labelled applications, save them as ``models``, and score every application."""
    output_dir = out_dir or new_workspace_path(spark, "loans")
    accounts = _read_accounts(spark, data_dir)

    def build_training_set(features: Sequence[str]) -> DataFrame:
        return filter_labelled_examples(
            accounts, yes_no_to_binary("loan_approved"), features
        ).withColumn("split", F.lit("train"))

    trainers = {
        "forest": lambda: random_forest(
            build_training_set(FOREST_FEATURES), FOREST_FEATURES, "actual"
        ),
        "network": lambda: fit_mlp_classifier(
            build_training_set(NETWORK_FEATURES),
            "account_id",
            NETWORK_FEATURES,
            "actual",
            schedule=schedule,
        ),
    }
    run_in_parallel(
        spark,
        lambda name: trainers[name]().save(spark, f"{output_dir}/models/{name}"),
        trainers,
    )
    return score_loan_applications(spark, data_dir, f"{output_dir}/models", output_dir)


def score_loan_applications(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score both labelled and pending applications with the saved forest and network, without retraining.

    The probability is null if any of the model's features is missing, or if the model had no training rows.
    Writes the ``predictions``, and each model's classification report and confusion matrix on the labelled rows.
    """
    output_dir = out_dir or new_workspace_path(spark, "loans")
    applications = repartition_if_small(_read_accounts(spark, data_dir))
    actual = (
        yes_no_to_binary("loan_approved")
        if "loan_approved" in applications.columns
        else F.lit(None).cast("int")
    )

    def score_with_model(
        name: str, model_cls: type[Forest | DenseClassifier]
    ) -> DataFrame:
        model = model_cls.load(spark, f"{model_dir}/{name}")
        probability = F.when(
            all_finite(model.features) & F.lit(model.train_rows > 0),
            F.col("probability"),
        )
        columns = (
            F.lit(name).alias("model"),
            "account_id",
            actual.alias("actual"),
            probability.alias("probability"),
        )
        return model.transform(applications).select(*columns)

    scored = score_with_model("forest", Forest).union(
        score_with_model("network", DenseClassifier)
    )
    write_output_tables(
        output_dir, predictions=metrics.scores_to_labels(scored, "probability")
    )
    predictions = spark.read.parquet(f"{output_dir}/predictions")
    reports = {
        f"{name}_{report_type}": report_fn(
            predictions.filter(F.col("model") == name).dropna()
        )
        for name in ("forest", "network")
        for report_type, report_fn in (
            ("report", metrics.classification_report),
            ("confusion", metrics.confusion_matrix),
        )
    }
    write_output_tables(output_dir, **reports)
    return predictions


def sigmoid_network_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a 2-2-1 sigmoid network to learn loan approval as the logical AND of income and credit score conditions.

    Returns the network's output for each combination of the two conditions, and writes the training ``history``.
    """
    features = ["monthly_income", "credit_score"]
    conditions = filter_labelled_examples(
        _read_accounts(spark, data_dir), yes_no_to_binary("loan_approved"), features
    ).select(
        (F.col("monthly_income") >= LEAST_INCOME).cast("int").alias("x1"),
        (F.col("credit_score") >= LEAST_CREDIT_SCORE).cast("int").alias("x2"),
        "actual",
    )
    network = fit_sigmoid_network(
        conditions, ["x1", "x2"], "actual", start=SIGMOID_INITIAL_WEIGHTS
    )
    write_output_tables(out_dir, history=network.history)
    combinations = conditions.groupBy("x1", "x2").agg(F.count("*").alias("accounts"))
    return metrics.scores_to_labels(
        network.transform(combinations), "probability", strict=False
    )
