"""Feature scaling for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import finite_or_null, named

Scales = dict[str, Sequence[float]]


def log1p_features(
    df: DataFrame, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Set ``<prefix><column>`` to ln(1 + x), or null where x <= -1."""
    return df.withColumns({prefix + name: F.log1p(named(name)) for name in columns})


def compute_scales(df: DataFrame, columns: Sequence[str]) -> Scales:
    """Return the mean and population standard deviation of each column's finite values, or zeros if it has none."""
    finite_values = [finite_or_null(named(name).cast("double")) for name in columns]
    moments = df.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in finite_values]
    ).first()
    return {
        name: [moment or 0.0 for moment in pair]
        for name, pair in zip(columns, moments, strict=True)
    }


def z_score(col_name: str, mean: float, stddev: float) -> Column:
    """Return the column's z-score, or 0 if ``stddev`` is 0. Nulls are preserved."""
    value = named(col_name).cast("double")
    return (value - mean) / stddev if stddev else F.when(value.isNotNull(), 0.0)


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    prefix: str = "",
) -> DataFrame:
    """Set ``<prefix><column>`` to the z-score, using the mean and population standard deviation of ``fit_on``.

    ``fit_on`` defaults to ``df``; pass the training set to avoid leaking holdout data. A column that is
    constant in ``fit_on`` is scaled to 0.
    """
    scales = compute_scales(df if fit_on is None else fit_on, columns)
    return df.withColumns(
        {prefix + name: z_score(name, *scale) for name, scale in scales.items()}
    )
