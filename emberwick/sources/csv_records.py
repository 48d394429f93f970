"""Find the record boundaries of multiline CSV files in parallel.

Spark reads a multiline file in a single task, because a split (byte range) cannot tell whether it starts inside a
quoted value. It does so exactly when an odd number of quotes precedes it, and its own first quotes nearly always reveal
this. A speculative scan therefore predicts each split's starting state, joins its lines into records and counts its
quotes. A running quote count then validates every prediction, and only a misprediction requires a second scan. Only
fragments of records that cross split boundaries are shuffled. Field parsing is left to Spark.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwick.workspace import create_small_df, store

# The hash of the file path and the split's byte offset in that file.
SplitId = tuple[int, int]

_QUOTE = b'"'
_WHOLE, _CONTINUED, _OPENED = range(3)
_TALLIES = "file bigint, start bigint, quotes bigint, fits_outside boolean, fits_inside boolean, cut_as_inside boolean"
_PIECES = "file bigint, start bigint, kind bigint, is_header boolean, record binary"
# Approximate number of bytes to buffer while looking for a quote that reveals a split's starting state.
_LOOK_AHEAD_BYTES = 2**18
_BYTES_AT_ONCE = 2**19


def _ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SplitId, Iterator[pa.Array]]]:
    """Group a task's input by split, yielding each split ID with an iterator over its batches of lines."""

    def slice_by_split() -> Iterator[tuple[SplitId, pa.Array]]:
        for batch in batches:
            split_ids = np.column_stack([batch["file"], batch["start"]])
            boundaries = (
                np.flatnonzero((split_ids[1:] != split_ids[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(split_ids[start].tolist()), batch["line"][start:end]

    for split_id, group in groupby(slice_by_split(), itemgetter(0)):
        yield split_id, map(itemgetter(1), group)


def _join_lines(lines: pa.Array, ends: np.ndarray | int) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends), lines), b"\n")


@dataclass
class _QuoteStats:
    """A split's quote count, and whether all quotes are at field boundaries if it starts outside or inside quotes."""

    file: int
    start: int
    quotes: int = 0
    fits_outside: bool = True
    fits_inside: bool = True
    cut_as_inside: bool = False

    def _add(self, lines: pa.Array) -> None:
        data = np.pad(
            np.frombuffer(_join_lines(lines, len(lines))[0].as_py(), np.uint8),
            1,
            constant_values=ord("\n"),
        )
        quote_positions = np.flatnonzero(data == ord(_QUOTE))
        can_open = np.isin(data[quote_positions - 1], list(b',"\n'))
        can_close = np.isin(data[quote_positions + 1], list(b',"\r\n'))
        is_even = (self.quotes + np.arange(len(quote_positions))) % 2 == 0
        self.fits_outside &= np.where(is_even, can_open, can_close).all()
        self.fits_inside &= np.where(is_even, can_close, can_open).all()
        self.quotes += len(quote_positions)

    def counted(self, lines: pa.Array) -> pa.Array:
        """Update the stats with the split's next lines and return them. Counting copies data, so it runs in chunks."""
        chunk_size = len(lines) * _BYTES_AT_ONCE // lines.nbytes + 1
        for offset in range(0, len(lines), chunk_size):
            self._add(lines.slice(offset, chunk_size))
        return lines

    def fits(self, starts_in_quotes: bool) -> bool:
        """Return whether the quotes seen so far are consistent with the given starting state."""
        return self.fits_inside if starts_in_quotes else self.fits_outside

    def seems_inside(self) -> bool:
        """Predict whether the split starts inside quotes. If ambiguous, assume the lines so far end outside quotes."""
        return bool(
            self.start
            and self.fits_inside
            and (not self.fits_outside or self.quotes % 2)
        )


def _find_splits_starting_in_quotes(
    split_stats: Iterable[_QuoteStats],
) -> set[SplitId] | None:
    """Return the splits that start inside quotes, or None if malformed quoting makes quote parity unreliable.

    ``split_stats`` must be sorted by file and offset. It has one row per split, which is fine on the driver because
    Spark already lists the splits there.
    """
    split_ids = set()
    for _, file_stats in groupby(split_stats, attrgetter("file")):
        in_quotes = False
        for stats in file_stats:
            if not stats.fits(in_quotes):
                return None
            if in_quotes:
                split_ids.add((stats.file, stats.start))
            in_quotes ^= stats.quotes % 2 == 1
        if in_quotes:
            return None
    return split_ids


def _pieces(
    place: SplitId, line_batches: Iterator[pa.Array], is_continuation: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a split's record fragments: its complete records, plus any partial record at either boundary."""
    file, start = place
    in_quotes, expects_header, pending_lines = (
        is_continuation,
        start == 0,
        pa.array([], pa.binary()),
    )

    def to_record_batch(records: pa.Array, kind: int) -> pa.RecordBatch:
        is_first = np.arange(len(records)) == 0
        split_cols = {
            "file": np.full(len(records), file),
            "start": np.full(len(records), start),
        }
        label_cols = {
            "kind": np.where(is_first & is_continuation, _CONTINUED, kind),
            "is_header": is_first & expects_header,
        }
        return pa.record_batch(split_cols | label_cols | {"record": records})

    for lines in line_batches:
        ends_in_quotes = (
            in_quotes + np.cumsum(pc.count_substring(lines, _QUOTE))
        ) % 2 == 1
        ends = len(pending_lines) + 1 + np.flatnonzero(~ends_in_quotes)
        buffered_lines = pa.concat_arrays([pending_lines, lines])
        records, pending_lines, in_quotes = (
            _join_lines(buffered_lines, ends),
            buffered_lines[ends.max(initial=0) :],
            ends_in_quotes[-1],
        )
        if len(
            records := records.filter(
                pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
            )
        ):
            yield to_record_batch(records, _WHOLE)
            is_continuation = expects_header = False
    if len(pending_lines):
        yield to_record_batch(_join_lines(pending_lines, len(pending_lines)), _OPENED)


def _parse_split_speculatively(
    tally: _QuoteStats, line_batches: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Parse a split using the starting state predicted from its first quotes, updating ``tally`` in place.

    Once the prediction proves wrong, the remaining lines are only scanned for quote stats.
    """
    counted_batches = map(tally.counted, line_batches)
    lookahead = []
    for lines in counted_batches:
        lookahead.append(lines)
        if (
            not (tally.fits_outside and tally.fits_inside)
            or sum(batch.nbytes for batch in lookahead) >= _LOOK_AHEAD_BYTES
        ):
            break
    tally.cut_as_inside = tally.seems_inside()
    # Chain the iterator rather than the list, so the buffered lines are released once they are parsed.
    consistent_batches = (
        lines
        for lines in chain(iter(lookahead), counted_batches)
        if tally.fits(tally.cut_as_inside)
    )
    return _pieces((tally.file, tally.start), consistent_batches, tally.cut_as_inside)


def _parse_all_splits_speculatively(
    lines_df: DataFrame,
) -> tuple[DataFrame, list[_QuoteStats]]:
    """Parse all splits in one scan, returning the materialized fragments and the sorted per-split quote stats."""
    schema = StructType.fromDDL(f"{_PIECES}, tally struct<{_TALLIES}>")
    observation = Observation()
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, line_batches in _ranges(batches):
            stats = _QuoteStats(*split_id)
            for fragments in _parse_split_speculatively(stats, line_batches):
                yield fragments.append_column(
                    "tally", pa.nulls(len(fragments), arrow_schema.field("tally").type)
                )
            yield pa.RecordBatch.from_pylist([{"tally": asdict(stats)}], arrow_schema)

    observed_df = lines_df.mapInArrow(parse_partition, schema).observe(
        observation, F.collect_set("tally").alias("tallies")
    )
    fragments_df = store(observed_df.filter(F.col("tally").isNull()).drop("tally"))
    return fragments_df, [
        _QuoteStats(*row) for row in sorted(observation.get["tallies"])
    ]


def _reparse_splits(
    lines_df: DataFrame, fragments_df: DataFrame, starts_in_quotes: dict[SplitId, bool]
) -> DataFrame:
    """Re-parse the given splits with their correct starting states and replace their fragments."""
    spark = lines_df.sparkSession
    broadcast_states = spark.sparkContext.broadcast(starts_in_quotes)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, line_batches in _ranges(batches):
            if split_id in broadcast_states.value:
                yield from _pieces(
                    split_id, line_batches, broadcast_states.value[split_id]
                )

    split_ids_df = F.broadcast(
        create_small_df(spark, starts_in_quotes, "file bigint, start bigint")
    )
    return fragments_df.join(split_ids_df, ["file", "start"], "anti").unionByName(
        store(lines_df.mapInArrow(parse_partition, _PIECES))
    )


def _merge_partial_records(partials_df: DataFrame) -> DataFrame:
    """Reassemble records that cross split boundaries. Each split contributes at most two partial records."""
    record_number = F.count_if(F.col("kind") == _OPENED).over(
        Window.partitionBy("file").orderBy("start", "kind")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("start", F.col("record").cast("string").alias("part")))
    )["part"]
    return (
        partials_df.withColumn("number", record_number)
        .groupBy("file", "number")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_parts, "\n").cast("binary").alias("record"),
        )
    )


@contextmanager
def _pin_split_size(spark: SparkSession) -> Iterator[None]:
    """Pin the core count that Spark uses to size splits, so losing an executor cannot shift split boundaries."""
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each CSV record as a binary ``record`` column, excluding headers, blank lines and line terminators.

    Returns None if a quote appears in the middle of an unquoted value or is never closed, since such a quote can only
    be interpreted by reading the file sequentially.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    with _pin_split_size(spark):
        fragments_df, split_stats = _parse_all_splits_speculatively(lines_df)
        if (splits_in_quotes := _find_splits_starting_in_quotes(split_stats)) is None:
            return None
        if mispredicted := splits_in_quotes ^ {
            (stats.file, stats.start) for stats in split_stats if stats.cut_as_inside
        }:
            fragments_df = _reparse_splits(
                lines_df,
                fragments_df,
                {split_id: split_id in splits_in_quotes for split_id in mispredicted},
            )
    is_complete = F.col("kind") == _WHOLE
    record = F.col("record")
    records_df = fragments_df.filter(is_complete).unionByName(
        _merge_partial_records(fragments_df.filter(~is_complete)),
        allowMissingColumns=True,
    )
    trimmed_length = F.length(record) - (
        F.substring(record, -1, 1) == F.lit(b"\r")
    ).cast("int")
    return records_df.filter(~F.col("is_header")).select(
        F.substring(record, 1, trimmed_length).alias("record")
    )
