"""Tables bucketed by a common key, so that aggregations and joins on that key need no shuffle.

Bucketing plays the role of a database's join indexes. Rows are hashed into the same buckets in all tables and sorted
within each bucket. The bucket spec is stored with the data, so any later session can register the files in its own
catalog without a metastore.

Each bucket is read by a single task. To avoid skew, hot keys (those with enough rows to fill a bucket) are stored
separately across many files, and only their partial aggregates are shuffled.
"""

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.models.storage import load_model, save_model
from emberwick.workspace import run_in_parallel, qualify_path, store

TARGET_ROWS_PER_BUCKET = 2**22

_MIN_BUCKETS = 8


@dataclass(frozen=True)
class BucketedTable:
    """A stored table, split into its ``bucketed`` rows and the rows of any hot keys (``crowded``)."""

    key: str
    bucketed: DataFrame
    crowded: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return all rows, including those of hot keys."""
        return (
            self.bucketed if self.crowded is None else self.bucketed.union(self.crowded)
        )

    def lookup(self, value) -> DataFrame:
        """Return the rows whose key equals ``value``. Bucket pruning skips all but one bucket."""
        return self.rows().filter(named(self.key) == value)

    def join(self, other: "BucketedTable") -> "BucketedTable":
        """Inner join on the key, bucket by bucket. Hot keys fall back to a regular join."""
        hot_key_joins = (
            [] if self.crowded is None else [self.crowded.join(other.rows(), self.key)]
        )
        hot_key_joins += (
            []
            if other.crowded is None
            else [self.bucketed.join(other.crowded, self.key)]
        )
        joined_df = self.bucketed.join(other.bucketed.hint("merge"), self.key)
        return BucketedTable(
            self.key,
            joined_df,
            reduce(DataFrame.union, hot_key_joins) if hot_key_joins else None,
        )

    def with_totals(
        self, details: "BucketedTable", **aggregates: Column
    ) -> "BucketedTable":
        """Aggregate ``details`` by key and left join the results onto this table. Unmatched rows get nulls."""

        def aggregate_by_key(df: DataFrame, output_col: str) -> DataFrame:
            agg_struct = F.struct(
                *[expr.alias(alias) for alias, expr in aggregates.items()]
            )
            return df.groupBy(named(self.key)).agg(agg_struct.alias(output_col))

        def join_aggregates(df: DataFrame) -> DataFrame:
            df = df.join(
                aggregate_by_key(details.bucketed, "_totals").hint("merge"),
                self.key,
                "left",
            )
            if details.crowded is not None:
                # Safe to broadcast: each hot key fills a bucket, so there are no more hot keys than buckets.
                df = df.join(
                    F.broadcast(aggregate_by_key(details.crowded, "_crowded")),
                    self.key,
                    "left",
                )
                df = df.withColumn("_totals", F.coalesce("_totals", "_crowded"))
            return df.select("*", "_totals.*").drop("_totals", "_crowded")

        hot_rows_df = None if self.crowded is None else join_aggregates(self.crowded)
        return BucketedTable(self.key, join_aggregates(self.bucketed), hot_rows_df)


def _unique_table_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"


def _write_bucketed_table(
    df: DataFrame,
    row_count: int,
    key: str,
    path: str,
    num_buckets: int,
    bucket_rows: int,
) -> None:
    spark = df.sparkSession
    columns = list(map(named, df.columns))
    has_hot_keys = False
    if row_count > bucket_rows:
        key_counts_df = df.groupBy(named(key).alias("_key")).agg(
            F.count("*").alias("_rows")
        )
        hot_keys_df = store(key_counts_df.filter(F.col("_rows") > bucket_rows))
        if has_hot_keys := not hot_keys_df.isEmpty():
            is_hot_key = named(key).eqNullSafe(F.col("_key"))
            df.join(hot_keys_df, is_hot_key, "left_semi").write.parquet(
                f"{path}/crowded"
            )
            df = df.join(hot_keys_df, is_hot_key, "left_anti")

    # Rebalance on the bucket ID that Spark's writer assigns, so each bucket gets as few files as its size allows.
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(named(key)), F.lit(num_buckets))
    ).hint("rebalance", "_bucket")
    table_name = _unique_table_name()
    location = qualify_path(spark, f"{path}/buckets")
    rebalanced_df.select(*columns).write.bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(table_name, "parquet", path=location)
    # The table is external, so dropping it leaves the data files in place.
    spark.sql(f"DROP TABLE {table_name}")
    layout = {
        "key": key,
        "buckets": num_buckets,
        "has_crowded": has_hot_keys,
        "schema": df.schema.toNullable().toDDL(),
    }
    save_model(spark, f"{path}/layout", [], **layout)


def write_bucketed(
    tables: Mapping[str, DataFrame],
    key: str,
    output_dir: str,
    bucket_rows: int = TARGET_ROWS_PER_BUCKET,
) -> None:
    """Write each table in full, bucketed by ``key``, to the new directory ``output_dir/<name>``.

    All tables share one bucket count, chosen so that the largest has about ``bucket_rows`` rows per bucket. Raises
    ValueError if the type of ``key`` differs between tables, since equal values would then hash to different buckets.
    """
    if len({df.schema[key].dataType for df in tables.values()}) > 1:
        raise ValueError(f"{key} must have one type in all tables")
    spark = next(iter(tables.values())).sparkSession
    row_counts = dict(
        zip(
            tables,
            run_in_parallel(spark, lambda df: df.count(), tables.values()),
            strict=True,
        )
    )
    num_buckets = 2 ** math.ceil(
        math.log2(max(max(row_counts.values()) / bucket_rows, _MIN_BUCKETS))
    )

    def write_table(name: str) -> None:
        _write_bucketed_table(
            tables[name],
            row_counts[name],
            key,
            f"{output_dir}/{name}",
            num_buckets,
            bucket_rows,
        )

    run_in_parallel(spark, write_table, tables)


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable:
    """Load a table written by :func:`write_bucketed` in this or an earlier session, preserving its bucket spec."""
    _, layout = load_model(spark, f"{path}/layout")
    table_name = _unique_table_name()
    quoted_key = "`" + layout["key"].replace("`", "``") + "`"
    location = (
        qualify_path(spark, f"{path}/buckets").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet "
        f"CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
    )
    bucketed_df = spark.table(table_name)
    # The resolved DataFrame retains the bucket spec, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    hot_rows_df = (
        spark.read.schema(layout["schema"]).parquet(f"{path}/crowded")
        if layout["has_crowded"]
        else None
    )
    return BucketedTable(layout["key"], bucketed_df, hot_rows_df)
