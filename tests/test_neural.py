import numpy as np
import pandas as pd
import pytest

from emberwick.functions.arrays import sigmoid
from emberwick.models.neural.classifiers import fit_sigmoid_network
from emberwick.plans import credit
from tests.support import (
    to_sorted_pandas,
    create_df_from_columns,
    brute_force_roc_auc,
    read_parquet_rows,
)


def test_sigmoid_network_learns_and_gate(spark):
    truth_table_df = create_df_from_columns(
        spark, a=[0, 0, 1, 1], b=[0, 1, 0, 1], y=[0, 0, 0, 1]
    )
    scored_pdf = to_sorted_pandas(
        fit_sigmoid_network(truth_table_df, ["a", "b"], "y").transform(truth_table_df),
        "a",
        "b",
    )
    assert scored_pdf.probability.round().tolist() == [0, 0, 0, 1]


def test_count_weighted_gradient_descent_matches_unaggregated_reference(
    spark, small_dir, out_dir
):
    accounts_pdf = pd.read_parquet(f"{small_dir}/credit_accounts.parquet")
    accounts_pdf = accounts_pdf.dropna(subset=["monthly_income", "credit_score"]).query(
        "loan_approved in ('Yes', 'No')"
    )
    x = (accounts_pdf[["monthly_income", "credit_score"]] >= [3000, 620]).to_numpy(
        float
    )
    y = (accounts_pdf.loan_approved == "Yes").to_numpy(float)
    w_hidden, w_output, b_hidden, b_output = (
        *map(np.array, credit.SIGMOID_INITIAL_WEIGHTS),
        np.zeros(2),
        0.0,
    )
    for _ in range(5000):
        hidden = sigmoid(x @ w_hidden + b_hidden)
        output = sigmoid(hidden @ w_output + b_output)
        d_output = 0.4 * (output - y) * output * (1 - output) / len(y)
        d_hidden = np.outer(d_output, w_output) * hidden * (1 - hidden)
        w_hidden = w_hidden - x.T @ d_hidden
        b_hidden = b_hidden - d_hidden.sum(axis=0)
        w_output = w_output - d_output @ hidden
        b_output = b_output - d_output.sum()

    result_pdf = to_sorted_pandas(
        credit.sigmoid_network_fit(spark, small_dir, out_dir), "x1", "x2"
    )
    unique_inputs, counts = np.unique(x, axis=0, return_counts=True)
    assert result_pdf.accounts.tolist() == counts.tolist()
    np.testing.assert_allclose(
        result_pdf.probability,
        sigmoid(sigmoid(unique_inputs @ w_hidden + b_hidden) @ w_output + b_output),
    )
    assert sorted(row["step"] for row in read_parquet_rows(out_dir, "history")) == list(
        range(0, 5001, 1000)
    )


def test_loan_network_holdout_auc_and_accuracy(spark, medium_dir, out_dir):
    test_pdf = to_sorted_pandas(
        credit.loan_approval_network(spark, medium_dir, out_dir), "account_id"
    ).query("split == 'test'")
    assert brute_force_roc_auc(test_pdf.actual, test_pdf.probability) >= 0.88
    (selected_metrics,) = [
        row
        for row in read_parquet_rows(out_dir, "history")
        if row["kept"] and row["split"] == "held_out"
    ]
    assert selected_metrics["accuracy"] == pytest.approx(
        (test_pdf.actual == test_pdf.predicted).mean()
    )


def _mae_relative_to_naive(
    forecasts_pdf: pd.DataFrame, data_dir: str, channel: str
) -> float:
    readings_pdf = pd.read_parquet(
        f"{data_dir}/sensor_readings.parquet"
    ).drop_duplicates(["series_id", "measured_at"])
    joined_pdf = forecasts_pdf.merge(
        readings_pdf.rename(columns={"measured_at": "as_of"})
    )
    assert len(joined_pdf) == len(forecasts_pdf) and joined_pdf.predicted.notna().all()
    return (joined_pdf.actual - joined_pdf.predicted).abs().mean() / (
        joined_pdf.actual - joined_pdf[channel]
    ).abs().mean()
