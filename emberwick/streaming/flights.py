"""Ingest an aircraft feed and maintain its statistics: row count, distinct aircraft and maximum velocity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.sources.flight_feed import RecordedFlightsDataSource
from emberwick.sources.tables import FLIGHT_STATES_SCHEMA
from emberwick.streaming.feeds import (
    FILES_PER_BATCH,
    for_each_batch,
    stream_ingest,
    stream_source,
)
from emberwick.streaming.sinks import VersionedTable
from emberwick.workspace import qualify_path

_STATISTICS_SCHEMA = "num_flights bigint, num_aircraft bigint, max_velocity double"
_MICROSECOND = timedelta(microseconds=1)


def _max_velocity() -> Column:
    return F.max(F.when(~F.isnan("velocity"), F.col("velocity"))).alias("max_velocity")


def compute_flight_statistics(states: DataFrame) -> DataFrame:
    """Return one row with the number of states, the exact distinct aircraft count and the maximum velocity."""
    return states.agg(
        F.count("*").alias("num_flights"),
        F.count_distinct("icao24").alias("num_aircraft"),
        _max_velocity(),
    )


def ingest_flights(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append newly landed aircraft states, unchanged, to the ``states`` table."""
    stream = stream_source(spark, landing_dir, FLIGHT_STATES_SCHEMA, files_per_batch)
    return stream_ingest(stream, f"{out_dir}/states", f"{out_dir}/checkpoints/states")


def refresh_flight_stats(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new aircraft states, then recompute the statistics from the full table."""
    table = VersionedTable(spark, f"{out_dir}/statistics", _STATISTICS_SCHEMA)
    table.replace(
        compute_flight_statistics(
            ingest_flights(spark, landing_dir, out_dir, files_per_batch)
        )
    )
    return table.latest()


def _merge_statistics(statistics: DataFrame) -> DataFrame:
    """Aggregate any number of rows into exactly one, summing the counts and taking the maximum velocity."""
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in statistics.columns
        if name != "max_velocity"
    ]
    return statistics.agg(*counts, F.max("max_velocity").alias("max_velocity"))


def _compute_batch_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute per-aircraft statistics deltas. An aircraft is new if its cumulative count equals its batch count."""
    batch_count = F.count_if(F.col("seen_ever").isNull())
    is_new = F.col("icao24").isNotNull() & (F.max("seen_ever") == batch_count)
    per_aircraft = batch_df.groupBy("icao24").agg(
        batch_count.alias("num_flights"),
        is_new.cast("bigint").alias("num_aircraft"),
        _max_velocity(),
    )
    return per_aircraft.drop("icao24")


def update_flight_stats(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the exact statistics incrementally after each batch, without rereading earlier input.

    Structured Streaming has no exact distinct count. The state store holds a count per aircraft instead,
    and each batch adds its rows and newly seen aircraft to the previous totals.
    """
    table = VersionedTable(spark, f"{out_dir}/running_statistics", _STATISTICS_SCHEMA)
    states = stream_source(
        spark, landing_dir, FLIGHT_STATES_SCHEMA, files_per_batch
    ).select("icao24", "velocity")
    cumulative_counts = states.groupBy("icao24").agg(F.count("*").alias("seen_ever"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            _merge_statistics(_compute_batch_deltas(batch_df).union(table.latest())),
            batch_id,
        )

    states_and_counts = states.unionByName(cumulative_counts, allowMissingColumns=True)
    for_each_batch(
        states_and_counts,
        "update",
        merge_batch,
        f"{out_dir}/checkpoints/running_statistics",
    )
    return _merge_statistics(table.latest())


def estimate_flight_stats(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain statistics for an unbounded stream in fixed-size state, using an approximate aircraft count.

    The state is one row with a HyperLogLog sketch of 2^15 registers, which has a relative error of about 0.6%.
    """
    address_hash = F.when(F.col("icao24").isNotNull(), F.xxhash64("icao24"))
    statistics = stream_source(
        spark, landing_dir, FLIGHT_STATES_SCHEMA, files_per_batch
    ).agg(
        F.count("*").alias("num_flights"),
        F.hll_sketch_estimate(F.hll_sketch_agg(address_hash, 15)).alias(
            "approx_aircraft"
        ),
        _max_velocity(),
    )
    table = VersionedTable(spark, f"{out_dir}/estimated_statistics", statistics.schema)
    for_each_batch(
        statistics,
        "complete",
        table.write,
        f"{out_dir}/checkpoints/estimated_statistics",
    )
    return _merge_statistics(table.latest())


def replay_flights(
    spark: SparkSession,
    recording: str,
    out_dir: str,
    step: timedelta = timedelta(hours=1),
    until: datetime | None = None,
) -> DataFrame:
    """Replay a recorded feed, one ``step`` interval per batch, and log each snapshot's size and ``batch_no``.

    The replay pauses before ``until``; the next call resumes at the first undelivered snapshot.
    """
    spark.dataSource.register(RecordedFlightsDataSource)
    options = {
        "step": step // _MICROSECOND,
        "cursor": qualify_path(spark, f"{out_dir}/checkpoints/replay_cursor"),
    }
    if until is not None:
        options["until"] = (until - datetime(1970, 1, 1)) // _MICROSECOND
    stream = (
        spark.readStream.format(RecordedFlightsDataSource.name())
        .options(**options)
        .load(qualify_path(spark, recording))
    )
    table = VersionedTable(
        spark,
        f"{out_dir}/snapshots",
        "time_ingest timestamp_ntz, states bigint, aircraft bigint, batch_no bigint",
    )

    def log_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_counts = batch_df.groupBy("time_ingest").agg(
            F.count("*").alias("states"), F.count_distinct("icao24").alias("aircraft")
        )
        table.write(
            snapshot_counts.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    writer = stream.writeStream.foreachBatch(log_snapshots)
    query = writer.option(
        "checkpointLocation", f"{out_dir}/checkpoints/snapshots"
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.since()
