"""A streaming source that replays recorded aircraft snapshots in place of a live feed.

    write_flight_recording(states_df, recording_path)
    spark.dataSource.register(RecordedFlightsDataSource)
    spark.readStream.format("recorded_flights").options(cursor=cursor_dir, step=60_000_000).load(recording_path)

An offset is a timestamp in the recording, in microseconds; all earlier snapshots have been delivered. A snapshot is
therefore never split across micro-batches. Executors read the rows; planning reads only a file manifest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwick.sources.files import open_location
from emberwick.sources.tables import FLIGHT_STATES_SCHEMA, write_clustered


def write_flight_recording(states_df: DataFrame, path: str) -> None:
    """Write aircraft states clustered by ingest time, with per-file min/max timestamps for file pruning."""
    write_clustered(states_df, "time_ingest", f"{path}/states")
    written_df = states_df.sparkSession.read.schema(states_df.schema).parquet(
        f"{path}/states"
    )
    grouped_by_file = written_df.groupBy(F.col("_metadata.file_name").alias("file"))
    grouped_by_file.agg(
        F.min("time_ingest").alias("first"), F.max("time_ingest").alias("last")
    ).write.parquet(f"{path}/spans")


@dataclass
class _TimeRangePartition(InputPartition):
    """An input partition covering the rows of ``files`` from ``start`` (inclusive) to ``end`` (exclusive)."""

    files: list[str]
    start: int
    end: int


class _ReplayStreamReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.recording = options["path"]
        self.cursor = options["cursor"]
        self.step = int(options["step"])
        self.until = int(options.get("until", 2**63 - 1))
        self._spans: list[tuple[str, int, int]] | None = None
        self._position: int | None = None

    def spans(self) -> list[tuple[str, int, int]]:
        if self._spans is None:
            file_system, root = open_location(self.recording)
            manifest = ds.dataset(f"{root}/spans", filesystem=file_system).to_table()
            time_bounds = (
                manifest[name].cast(pa.int64()).to_pylist()
                for name in ("first", "last")
            )
            self._spans = list(
                zip(manifest["file"].to_pylist(), *time_bounds, strict=True)
            )
        return self._spans

    def initialOffset(self) -> dict:
        return {"before": min((min_ts for _, min_ts, _ in self.spans()), default=0)}

    def latestOffset(self) -> dict:
        """Advance the offset by one step.

        Spark does not pass the last offset to a restarted source, so each offset is persisted in the cursor
        directory before it is returned. This keeps offsets monotonic. Spark supplies the start offset of every
        batch, so an offset that was persisted but never used only makes the next batch larger.
        """
        file_system, cursor_dir = open_location(self.cursor)
        if self._position is None:
            file_system.create_dir(cursor_dir)
            saved_offsets = [
                int(entry.base_name)
                for entry in file_system.get_file_info(FileSelector(cursor_dir))
            ]
            self._position = max(saved_offsets, default=self.initialOffset()["before"])
        end_offset = max((max_ts + 1 for _, _, max_ts in self.spans()), default=0)
        next_offset = min(self._position + self.step, end_offset, self.until)
        if next_offset > self._position:
            file_system.open_output_stream(f"{cursor_dir}/{next_offset}").close()
            self._position = next_offset
        return {"before": self._position}

    def partitions(self, start: dict, end: dict) -> list[_TimeRangePartition]:
        start_ts, end_ts = start["before"], end["before"]
        file_groups = [
            [name]
            for name, min_ts, max_ts in self.spans()
            if min_ts < end_ts and max_ts >= start_ts
        ]
        return [
            _TimeRangePartition(files, start_ts, end_ts)
            for files in file_groups or [[]]
        ]

    def read(self, partition: _TimeRangePartition) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(self.recording)
        files = [f"{root}/states/{name}" for name in partition.files]
        start_ts, end_ts = (
            pa.scalar(micros, pa.timestamp("us"))
            for micros in (partition.start, partition.end)
        )
        time_filter = (ds.field("time_ingest") >= start_ts) & (
            ds.field("time_ingest") < end_ts
        )
        dataset = ds.dataset(
            files, to_arrow_schema(self.schema), "parquet", file_system
        )
        yield from (
            batch
            for batch in dataset.to_batches(filter=time_filter, use_threads=False)
            if batch.num_rows
        )


class RecordedFlightsDataSource(DataSource):
    """Streaming data source for the ``recorded_flights`` format.

    Options: ``path``, a directory written by :func:`write_flight_recording`; ``step``, the microseconds of
    recorded time per micro-batch; ``cursor``, a directory that must be kept as long as the query's checkpoint; and
    optionally ``until``, the timestamp at which the replay pauses.
    """

    @classmethod
    def name(cls) -> str:
        return "recorded_flights"

    def schema(self) -> str:
        return FLIGHT_STATES_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ReplayStreamReader(schema, self.options)
