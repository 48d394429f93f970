"""Tests for saving models, reloading them and scoring new rows."""

from functools import partial

import numpy as np
import pytest

from emberwick.models.linear import (
    LinearClassifier,
    linear_probability,
    fit_logistic_regression,
)
from emberwick.models.trees.boosting import BoostedTrees, adaboost, newton_boosting
from emberwick.models.trees.forest import Forest, random_forest
from emberwick.models.vision import SoftmaxLayer
from emberwick.plans import churn, credit, evaluation
from tests.support import (
    to_sorted_pandas,
    create_df_from_columns,
    brute_force_roc_auc,
    collect_sorted_rows,
    read_parquet_rows,
)


@pytest.mark.parametrize(
    ("learner", "kind"),
    [
        (partial(random_forest, trees=3), Forest),
        (partial(newton_boosting, trees=2, depth=2), BoostedTrees),
        (partial(adaboost, trees=3), BoostedTrees),
        (partial(linear_probability, threshold=0.3), LinearClassifier),
    ],
)
def test_reloaded_classifier_matches_original_predictions(
    spark, out_dir, learner, kind
):
    a, b = np.random.default_rng(0).normal(size=(2, 300))
    df = create_df_from_columns(
        spark, key=range(300), **{"an amount": a, "b": b}, y=(a * b > 0.1).astype(int)
    )
    model = learner(df.filter("key < 200"), ["an amount", "b"], "y")
    model.save(spark, out_dir)
    assert collect_sorted_rows(
        kind.load(spark, out_dir).transform(df)
    ) == collect_sorted_rows(model.transform(df))


@pytest.mark.parametrize(
    ("fit", "column", "score"),
    [
        (churn.churn_linear_classifier, "score", churn.score_customer_churn),
        (churn.churn_probability_regression, "predicted", churn.score_customer_churn),
        (credit.credit_default_logit, "probability", credit.score_default_risk),
    ],
)
def test_saved_linear_model_reproduces_training_job_scores(
    spark, medium_dir, out_dir, fit, column, score
):
    original_scores = {
        row[0]: row[column] for row in fit(spark, medium_dir, out_dir).collect()
    }
    reloaded_scores = dict(score(spark, medium_dir, f"{out_dir}/model").collect())
    assert (
        len(original_scores) > 1000
        and {key: reloaded_scores[key] for key in original_scores} == original_scores
    )


def test_saved_loan_models_mostly_agree_on_pending_applications(
    spark, large_dir, out_dir
):
    scores_pdf = to_sorted_pandas(
        credit.loan_application_scoring(spark, large_dir, out_dir), "account_id"
    )
    accounts_pdf = to_sorted_pandas(
        spark.read.parquet(f"{large_dir}/credit_accounts.parquet"), "account_id"
    )
    for model_name, features in (
        ("forest", credit.FOREST_FEATURES),
        ("network", credit.NETWORK_FEATURES),
    ):
        model_scores_pdf = scores_pdf[scores_pdf.model == model_name]
        assert (
            model_scores_pdf.probability.isna().tolist()
            == accounts_pdf[features].isna().any(axis=1).tolist()
        )
        assert (
            brute_force_roc_auc(
                model_scores_pdf.dropna().actual, model_scores_pdf.dropna().probability
            )
            >= 0.9
        )
        assert sum(
            row["rows"] for row in read_parquet_rows(out_dir, f"{model_name}_confusion")
        ) == len(model_scores_pdf.dropna())
    pending_pdf = (
        scores_pdf[scores_pdf.actual.isna()]
        .pivot(index="account_id", columns="model", values="predicted")
        .dropna()
    )
    assert (
        len(pending_pdf) >= 300
        and (pending_pdf.forest == pending_pdf.network).mean() >= 0.85
    )

    accuracy_df = evaluation.evaluate_predictions(
        spark, f"{out_dir}/predictions"
    ).filter("label = 'accuracy'")
    assert accuracy_df.first().f1 == pytest.approx(
        (scores_pdf.dropna().actual == scores_pdf.dropna().predicted).mean()
    )


@pytest.mark.parametrize("seen", [[0], [1], [0, 1], [0, 1, 2], [0, 1, 2, 3]])
def test_softmax_layer_matches_model_probabilities_for_any_class_subset(spark, seen):
    x = np.random.default_rng(0).normal(size=(60, 2))
    df = create_df_from_columns(
        spark, key=range(60), x=x.tolist(), y=np.resize(seen, 60)
    )
    model = fit_logistic_regression(df, "x", "y", classes=4)
    kernel, bias = model.layer()
    probabilities = SoftmaxLayer(2, 4).predict([kernel, bias], x)
    expected = np.stack(to_sorted_pandas(model.transform(df), "key").probabilities)
    np.testing.assert_allclose(
        probabilities, np.pad(expected, ((0, 0), (0, 4 - expected.shape[1]))), atol=1e-9
    )
