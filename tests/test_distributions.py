from itertools import combinations
from math import inf, nan

import numpy as np
import pytest

from emberwick.operators import distributions, profiling
from emberwick.plans import exploration
from emberwick.workspace import create_small_df
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    create_df_from_columns,
    read_parquet_rows,
)


def test_describe_matches_numpy_on_pathological_distributions(spark, many_partitions):
    rng = np.random.default_rng(0)
    columns = {
        "heavy_tails": rng.standard_cauchy(1002),
        "one_bucket": 1e6 + rng.random(1002),
        "mostly_zero": rng.poisson(0.4, 1002).astype(float),
        "tiny": rng.normal(0, 1e-9, 1002),
        "gap_at_the_median": np.repeat([-1e12, 5.0], 501),
    }
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in columns.items()
    ]
    assert_rows(
        distributions.describe(create_df_from_columns(spark, **columns), list(columns)),
        expected,
    )


def test_summary_statistics_with_zero_or_one_finite_value(spark):
    df = create_df_from_columns(spark, none=[nan, inf, None], one=[None, 2.0, -inf])
    assert_rows(
        distributions.describe(df, df.columns),
        [("none", 0, *[None] * 7), ("one", 1, 2.0, None, *[2.0] * 5)],
    )
    assert_rows(
        distributions.approximate_quartiles(df, df.columns),
        [("none", 0, *[None] * 5), ("one", 1, *[2.0] * 5)],
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, medium_dir):
    lines = [
        (row["quantity"], row["unit_price"])
        for row in read_parquet_rows(medium_dir, "retail_lines.parquet")
    ]
    measures = {
        "quantity": [quantity for quantity, _ in lines],
        "unit_price": [price for _, price in lines],
        "revenue": [
            quantity * price
            for quantity, price in lines
            if None not in (quantity, price)
        ],
    }
    for row in exploration.numeric_quartiles_approx(spark, medium_dir).collect():
        values = np.array(
            [float(value) for value in measures.pop(row.measure) if value is not None]
        )
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, q in distributions.QUARTILES.items():
            assert (
                (values < row[name]).mean() - 0.001
                <= q
                <= (values <= row[name]).mean() + 0.001
            )
    assert not measures


def test_correlations_are_invariant_to_shift_and_scale(spark):
    x = np.random.default_rng(1).normal(size=(3, 200)).cumsum(axis=0)
    df = create_df_from_columns(spark, a=x[0] * 1e-9, b=x[1] + 1e8, c=x[2] * 1e9)
    expected = [
        ("abc"[i], "abc"[j], np.corrcoef(x)[i, j]) for i, j in combinations(range(3), 2)
    ]
    assert_rows(
        distributions.correlation_matrix(df, df.columns), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1.0, 2.0)], [(1.0, 0.1), (2.0, 0.1)], [(1.0, 1.0), (2.0, 3.0), (3.0, None)]],
)
def test_undefined_correlations_are_null(spark, rows):
    df = create_small_df(spark, rows, "a double, b double")
    assert_rows(distributions.correlation_matrix(df, ["a", "b"]), [("a", "b", None)])


def test_histogram_puts_constant_column_in_first_bin(spark):
    df = create_df_from_columns(spark, age=[30, 30, None], target=[1, 1, 0])
    assert_rows(
        distributions.histogram(df, "age", "target", bins=2),
        [(1, 0, 30.0, 30.0, 2), (1, 1, 30.0, 30.0, 0)],
    )


def test_density_matches_exact_gaussian_kde(spark):
    rng = np.random.default_rng(2)
    samples_by_class = {
        "skewed": rng.lognormal(3, 1, 600),
        "no quartile range": np.array([50.0] * 40 + [10.0, 90.0]),
        "narrower than the grid": rng.normal(33.3, 0.1, 300),
        "constant": np.array([7.0, 7.0]),
    }
    values = np.concatenate(list(samples_by_class.values()))
    labels = [label for label, samples in samples_by_class.items() for _ in samples]
    df = create_df_from_columns(
        spark, value=[*values, nan, 1e9], name=[*labels, "skewed", None]
    )
    estimates = to_sorted_pandas(
        distributions.density(df, "value", "name"), "name", "point"
    )

    assert set(estimates.name) == set(samples_by_class) - {"constant"}
    grid = np.linspace(values.min(), values.max(), 512)
    for label, estimate in estimates.groupby("name"):
        samples = samples_by_class[label]
        scaled_iqr = np.ptp(np.quantile(samples, [0.25, 0.75])) / 1.34 or inf
        bandwidth = 0.9 * min(samples.std(ddof=1), scaled_iqr) * len(samples) ** -0.2
        exact = (
            np.exp(-0.5 * ((grid[:, None] - samples) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(estimate.x, grid)
        np.testing.assert_allclose(estimate.bandwidth, bandwidth)
        np.testing.assert_allclose(estimate.density, exact, atol=0.003 * exact.max())


def test_long_format_crosstab_preserves_nulls(spark):
    df = create_df_from_columns(spark, status=["a", "a", None], target=[1, 1, 0])
    assert_rows(profiling.crosstab(df, "status", "target"), [("a", 1, 2), (None, 0, 1)])
