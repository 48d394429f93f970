"""Tests for train/test splitting, categorical encoding and feature scaling."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberwick.operators.encoding import DummyCoding, label_encode
from emberwick.operators.sampling import (
    sample_exact,
    stratified_folds,
    train_rows,
    with_split,
)
from emberwick.operators.scaling import log1p_features, standardize
from emberwick.plans import churn, patients
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    create_df_from_columns,
    collect_sorted_rows,
    read_parquet_rows,
)


def test_split_depends_only_on_key_and_seed(spark):
    keys_df = spark.range(4000)
    assignments = collect_sorted_rows(with_split(keys_df, "id", 0.2))
    assert assignments == collect_sorted_rows(
        with_split(keys_df.repartition(7), "id", 0.2)
    )
    assert assignments != collect_sorted_rows(with_split(keys_df, "id", 0.2, seed=43))
    for half in (assignments[:2000], assignments[2000:]):
        assert abs(sum(split == "test" for _, split in half) - 400) <= 2 * math.sqrt(
            2000
        )


def test_holdout_split_writes_each_row_exactly_once(spark, small_dir, out_dir):
    assignments = patients.holdout_split(spark, small_dir, out_dir).collect()
    for split in ("train", "test"):
        written_counts = Counter(
            row["patient_id"] for row in read_parquet_rows(out_dir, split)
        )
        assert written_counts == {
            row.patient_id: row.copies for row in assignments if row.split == split
        }
    assert sum(row.copies for row in assignments) == len(
        read_parquet_rows(small_dir, "patient_stays.parquet")
    )


@pytest.mark.parametrize(
    ("rows", "size", "chosen"),
    [(20_000, 0.8, 16_000), (100, 0.29, 29), (9, 0, 0), (9, 12, 9), (0, 0.8, 0)],
)
def test_sample_exact_selects_expected_row_count(spark, rows, size, chosen):
    assert train_rows(sample_exact(spark.range(rows), "id", size)).count() == chosen


def test_sample_exact_is_independent_of_partitioning(spark):
    keys_df = spark.range(300).select(F.col("id").cast("string"))
    assert collect_sorted_rows(sample_exact(keys_df, "id", 120)) == collect_sorted_rows(
        sample_exact(keys_df.repartition(5), "id", 120)
    )


def test_stratified_folds_are_contiguous_within_each_class(spark, many_partitions):
    df = spark.range(103).withColumn("label", (F.col("id") >= 100).cast("int"))
    expected = [(i, 0, i // 25) for i in range(100)] + [
        (100, 1, 0),
        (101, 1, 1),
        (102, 1, 2),
    ]
    assert_rows(stratified_folds(df, "label", "id"), expected)


@pytest.mark.parametrize("inline_limit", [500, 2])
def test_label_encode_orders_by_code_point_with_unseen_values_last(spark, inline_limit):
    known_labels = ["", "B", "a", 'say "hi"', "ﬀ", "😀"]
    df = create_df_from_columns(
        spark, place=range(8), text=[*known_labels, "unseen", None]
    )
    encoded_df = label_encode(
        df, fit_on=df.filter("place <> 6"), inline_limit=inline_limit
    )
    assert_rows(encoded_df, [(index, index) for index in range(7)] + [(7, None)])


def test_dummy_coding_drops_baseline_level(spark):
    df = create_df_from_columns(spark, a=[-1, 2, 10], b=[1, 3, None])
    encoder = DummyCoding.fit(df, ["a", "b"], last_as_baseline=["b"])
    assert_rows(encoder.legend(spark), [(0, "a", "2"), (1, "a", "10"), (2, "b", "1")])
    assert_rows(
        encoder.transform(df), [(-1, 1, [0, 0, 1]), (2, 3, [1, 0, 0]), (10, None, None)]
    )
    with pytest.raises(ValueError, match="levels"):
        DummyCoding.fit(df, ["a", "b"], max_levels=4)


def test_standardize_uses_fitted_statistics_and_zeroes_constant_columns(spark):
    df = create_df_from_columns(spark, x=[1, 3, 7, None], same=[0.1, 0.1, 5.0, None])
    scaled_df = standardize(df, df.columns, fit_on=df.filter("x < 5"))
    assert_rows(scaled_df, [(-1.0, 0.0), (1.0, 0.0), (5.0, 0.0), (None, None)])


def test_log1p_is_null_where_undefined(spark):
    assert_rows(
        log1p_features(create_df_from_columns(spark, x=[0.0, math.e - 1, -1.0]), ["x"]),
        [(0.0,), (1.0,), (None,)],
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_churn_export_matches_pandas_reference(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    exported_pdf = to_sorted_pandas(
        churn.churn_table_export(spark, data_dir, out_dir), "row_index"
    )

    raw_pdf = pd.read_parquet(f"{data_dir}/shop_customers.parquet")[
        exported_pdf.columns[1:]
    ].sort_values("customer_id")
    filled_pdf = raw_pdf.fillna(
        {"internet_service": "Unknown", "churn_reason": "Unknown"}
    )
    valid_pdf = filled_pdf.replace([np.inf, -np.inf], np.nan).dropna(ignore_index=True)
    encoded_pdf = valid_pdf.assign(
        **{
            name: pd.Categorical(valid_pdf[name]).codes
            for name in valid_pdf.select_dtypes(object)
        }
    )
    np.testing.assert_array_equal(exported_pdf, encoded_pdf.reset_index())
    for report, pdf in (("missing_before", raw_pdf), ("missing_after", filled_pdf)):
        assert {
            row["column_name"]: row["missing"]
            for row in read_parquet_rows(out_dir, report)
        } == dict(pdf.isna().sum())
    assert all(
        part.read_text().startswith("row_index,customer_id,")
        for part in Path(out_dir).glob("churn.csv/part*")
    )
