"""Label encoding and dummy encoding for categorical columns."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import all_of, constant, named
from emberwick.operators.cleaning import columns_of_kind, melt
from emberwick.operators.ordering import with_row_index
from emberwick.workspace import collect_if_small, create_small_df, store


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        melt(df, [], columns, "factor", "level")
        .filter(F.col("level").isNotNull())
        .distinct()
    )


def _sorted_levels(rows: Sequence, columns: Sequence[str]) -> dict[str, list]:
    return {
        name: sorted(level for factor, level in rows if factor == name)
        for name in columns
    }


def label_encode(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    fit_on: DataFrame | None = None,
    inline_limit: int = 500,
) -> DataFrame:
    """Replace each string with its index among the column's k distinct values, sorted by code point.

    The vocabulary comes from ``fit_on`` (``df`` by default). Unseen values map to k and nulls stay null.
    Up to ``inline_limit`` values in total are inlined in the query plan as map literals, which avoids a shuffle.
    Above that limit, each column is joined to a lookup table.
    """
    columns = columns or columns_of_kind(df, "text")
    levels = _levels(df if fit_on is None else fit_on, columns)

    def encode_column(
        input_df: DataFrame, name: str, code: Column, unseen_code: int
    ) -> DataFrame:
        return input_df.withColumn(
            name,
            F.when(named(name).isNotNull(), F.coalesce(code, F.lit(unseen_code))).cast(
                "int"
            ),
        )

    collected_levels = collect_if_small(levels, inline_limit)
    if collected_levels is not None:
        for name, values in _sorted_levels(collected_levels, columns).items():
            code_map = constant(
                {value: code for code, value in enumerate(values)}, "map<string,int>"
            )
            df = encode_column(
                df, name, F.try_element_at(code_map, named(name)), len(values)
            )
        return df

    levels = store(levels)
    for name in columns:
        values = levels.filter(F.col("factor") == name).select(
            F.col("level").alias("_level")
        )
        lookup_df = with_row_index(values, ["_level"], "_code")
        joined = df.join(lookup_df, named(name) == F.col("_level"), "left")
        df = encode_column(joined, name, F.col("_code"), lookup_df.count()).drop(
            "_level", "_code"
        )
    return df


@dataclass(frozen=True)
class DummyCoding:
    """Dummy encoding for categorical columns: one indicator per level, excluding each factor's baseline."""

    factors: tuple[str, ...]
    positions: tuple[tuple[str, object], ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        factors: Sequence[str],
        last_as_baseline: Collection[str] = (),
        max_levels: int = 4096,
    ) -> "DummyCoding":
        """Collect the levels of ``factors``, which must share a data type.

        The baseline is the smallest level, or the largest for factors in ``last_as_baseline``. Raises ValueError
        if there are more than ``max_levels`` levels in total, since each level adds an indicator to every row.
        """
        rows = collect_if_small(_levels(df, factors), max_levels)
        if rows is None:
            raise ValueError(
                f"the factors have over {max_levels} levels; use label_encode instead"
            )
        positions = [
            (factor, level)
            for factor, levels in _sorted_levels(rows, factors).items()
            for level in (levels[:-1] if factor in last_as_baseline else levels[1:])
        ]
        return cls(tuple(factors), tuple(positions))

    def indicators(self) -> dict[str, Column]:
        """Return the 0/1 indicator expressions, keyed by names like ``pay_1=-1``. Unseen levels encode as all zeros."""
        return {
            f"{factor}={level}": (named(factor) == level).cast("int")
            for factor, level in self.positions
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``indicators`` array column, which is null if any factor is null."""
        no_nulls = all_of(named(factor).isNotNull() for factor in self.factors)
        return df.withColumn(
            "indicators",
            F.when(no_nulls, F.array(*self.indicators().values()).cast("array<int>")),
        )

    def legend(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that maps each position in ``indicators`` to its factor and level."""
        rows = [
            (position, factor, str(level))
            for position, (factor, level) in enumerate(self.positions)
        ]
        return create_small_df(spark, rows, "position int, factor string, level string")
