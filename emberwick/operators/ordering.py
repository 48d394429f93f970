"""Distributed row numbering and running totals that avoid a single-task bottleneck.

A plain window function shuffles a whole group, or the whole table, to one task. These operators
range-partition on the sort order instead, compute within each partition, and add an offset from the
preceding partitions. The partitioned data is materialized first, so that downstream stages and
retries all see the same partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwick.functions.columns import constant, named
from emberwick.workspace import store

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_index(
    df: DataFrame, order_by: Order, output_col: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order_by`` should have no ties between distinct rows."""
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    partitioned = store(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: row_offset})
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_offset = constant(offsets, "array<bigint>")[F.col("_range")]
    return partitioned.withColumn(
        output_col, partition_offset + named(output_col)
    ).drop("_range")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, **weights: Column
) -> DataFrame:
    """Add ``running_<name>``, which includes the current row, and ``total_<name>`` for each weight.

    Both are computed per ``by`` group, with null treated as a regular key. Groups may be of any size.
    Weights must not be null, and ``order_by`` should have no ties within a group.
    """
    local_window = Window.partitionBy("_range", *map(named, by)).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = store(
        df.repartitionByRange(*map(named, by), *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumns(
            {"_opens_piece": F.row_number().over(local_window) == 1}
            | {
                f"running_{name}": F.sum(weight).over(running_window)
                for name, weight in weights.items()
            }
            | {
                f"total_{name}": F.sum(weight).over(total_window)
                for name, weight in weights.items()
            }
        )
    ).withColumn("_group", F.struct(F.lit(0), *map(named, by)))

    sum_cols = [f"{kind}_{name}" for name in weights for kind in ("running", "total")]
    offsets = F.broadcast(_compute_partition_offsets(partitioned, list(weights)))
    return partitioned.join(offsets, ["_range", "_group"], "left").select(
        *map(named, df.columns),
        *[
            (F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ],
    )


def _compute_partition_offsets(
    partitioned: DataFrame, weight_names: Sequence[str]
) -> DataFrame:
    """Compute what other partitions contribute to each group's running and total sums.

    Only the first and last group of a partition can span its boundaries, so the result has at most two
    rows per shuffle partition and is safe to broadcast.
    """
    subtotals = F.struct("_group", *[f"total_{name}" for name in weight_names])
    boundary_groups = (
        partitioned.filter("_opens_piece")
        .groupBy("_range")
        .agg(
            F.array_distinct(F.array(F.min(subtotals), F.max(subtotals))).alias("edges")
        )
        .select("_range", F.inline("edges"))
    )
    window = Window.partitionBy("_group").orderBy("_range")
    frames = {
        "running": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return boundary_groups.select(
        "_range",
        "_group",
        *[
            (F.sum(f"total_{name}").over(frame) - F.col(f"total_{name}")).alias(
                f"_carried_{kind}_{name}"
            )
            for name in weight_names
            for kind, frame in frames.items()
        ],
    )


def top_n_rows(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``place``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
