"""Column selection, row filtering, missing value handling and duplicate detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from emberwick.functions.columns import all_of, is_missing, map_lookup, named
from emberwick.functions.dates import parse_slash_timestamp
from emberwick.operators.ordering import with_running_totals
from emberwick.operators.skew import explode_ranges, split_ranges
from emberwick.workspace import store

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind, either ``"numeric"`` or ``"text"``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def select_columns(
    df: DataFrame,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Drop and rename columns, and optionally keep only those of one kind."""
    selected_cols = [
        name
        for name in (columns_of_kind(df, kind) if kind else df.columns)
        if name not in drop
    ]
    return df.select(
        *[named(name).alias((rename or {}).get(name, name)) for name in selected_cols]
    )


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Return the rows where ``key`` equals ``value``. Predicate pushdown skips files that cannot match."""
    return df.filter(named(key) == value)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN with a constant per column."""
    fields = {name: df.schema[name] for name in values}
    return df.withColumns(
        {
            name: F.when(
                is_missing(field), F.lit(values[name]).cast(field.dataType)
            ).otherwise(named(name))
            for name, field in fields.items()
        }
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of the ``subset`` columns (all columns by default)."""
    return df.filter(
        all_of(~is_missing(df.schema[name]) for name in subset or df.columns)
    )


def parse_timestamps(
    df: DataFrame, column: str, into: str | None = None, day_first: bool = False
) -> DataFrame:
    """Read text like ``3/7/2024 9:05`` as a timestamp, in place or ``into`` a new column; bad text gives null."""
    return df.withColumn(
        into or column, parse_slash_timestamp(named(column), day_first)
    )


def recode(df: DataFrame, mappings: Mapping[str, Mapping]) -> DataFrame:
    """Remap category levels using ``{column: {old: new}}``. Unmapped levels and nulls are unchanged."""
    return df.withColumns(
        {
            name: F.coalesce(map_lookup(named(name), mapping), named(name))
            for name, mapping in mappings.items()
        }
    )


def subset_classes(df: DataFrame, label_col: str, classes: Sequence) -> DataFrame:
    """Filter to the given classes and add ``class_id``, the label's index in ``classes``."""
    class_ids = {name: index for index, name in enumerate(classes)}
    return df.filter(named(label_col).isin(*classes)).withColumn(
        "class_id", map_lookup(named(label_col), class_ids)
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to long format: one row per input row and value column, with that column's name in ``var_name``."""
    return df.unpivot(
        [named(name) for name in id_cols],
        [named(name) for name in value_cols],
        var_name,
        value_name,
    )


def find_duplicate_rows(
    df: DataFrame, subset: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return all but the first row of each group of duplicates on ``subset``, with ``occurrence`` starting at 2.

    Comparison is null-safe. Within a group, rows are ordered by ``order_by`` and then by the remaining
    columns, nulls last.

    Most rows are unique, so a first pass shuffles only 8-byte hashes to find candidate duplicates.
    Identical rows are then counted rather than sorted, and each group's distinct rows are numbered
    across tasks, so a skewed key cannot overload a single task.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*subset, *order_by)],
    ]
    hashed = df.withColumn("_fingerprint", F.xxhash64(*map(named, subset)))
    duplicate_hashes = store(
        hashed.groupBy("_fingerprint").count().filter("count > 1").drop("count")
    )
    output_cols = [named(name) for name in (*subset, "occurrence", *sort_cols)]
    if duplicate_hashes.isEmpty():
        return (
            df.filter(F.lit(False))
            .withColumn("occurrence", F.lit(2).cast("bigint"))
            .select(*output_cols)
        )

    row_counts = store(
        hashed.join(duplicate_hashes, "_fingerprint", "left_semi")
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    sort_order = [named(name).asc_nulls_last() for name in sort_cols or subset]
    numbered = with_running_totals(
        row_counts, subset, sort_order, rows=F.col("_copies")
    )
    range_end = F.col("running_rows")
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    ranges = split_ranges(
        numbered, F.greatest(range_end - F.col("_copies") + 1, F.lit(2)), range_end
    )
    return explode_ranges(
        ranges.repartition(num_partitions, *map(named, subset), "run_first"),
        "occurrence",
    ).select(*output_cols)
