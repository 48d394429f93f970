"""Write texts that are too large for a single column value to files, one fragment at a time.

Fragments are sorted and encoded in parallel. Only appending them to a file, which cannot be parallelized, runs in a
single task, and that task holds one batch in memory at a time.
"""

import logging
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.sources.files import open_location
from emberwick.workspace import qualify_path, store

log = logging.getLogger(__name__)

LONG_FILE_GLOB = "long-*"

_LONG_FILE_NAME = r"^long-[0-9a-f]{8}-[0-9a-f]{56}\."
_MANIFEST_SCHEMA = "name string, item_count bigint, bytes bigint"


def is_long_file() -> Column:
    """Match files written by :func:`write_long_texts`. As a filter, this prunes other files without opening them."""
    return F.col("_metadata.file_name").rlike(_LONG_FILE_NAME)


def _write_fragments(
    out_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments to files. Each is hidden until complete, so a failed task exposes no partial file."""
    file_system, path = open_location(out_dir)
    rows = (
        (name, batch.slice(i, 1))
        for batch in batches
        for i, name in enumerate(batch["name"].to_pylist())
    )
    for name, fragments in groupby(rows, itemgetter(0)):
        file_system.create_dir(path)
        temp_path = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for _, fragment in fragments:
                stream.write(fragment["piece"][0].as_buffer())
            size = stream.tell()
        file_system.move(temp_path, f"{path}/{name}")
        yield fragment.drop_columns("piece").append_column(
            "bytes", pa.array([size], pa.int64())
        )


def write_long_texts(
    parts: DataFrame, key: str, out_dir: str, suffix: str
) -> DataFrame:
    """Write one UTF-8 file per key from the parts returned by :func:`~emberwick.operators.skew.collect_sorted_groups`.

    Each file concatenates the text column ``piece`` of its parts in order, with no separator. Returns a materialized
    manifest with each key's ``item_count``, ``file`` and ``bytes``.
    """
    out_dir = qualify_path(parts.sparkSession, out_dir)
    group = F.struct(named(key)).alias("group")
    file_name = F.concat(
        F.lit(f"long-{uuid.uuid4().hex[:8]}-"),
        F.sha2(F.to_json(group), 224),
        F.lit(suffix),
    )
    fragments = parts.select(
        group, file_name.alias("name"), "item_count", "first_item", "piece"
    )
    sorted_fragments = (
        fragments.repartition("name")
        .sortWithinPartitions("name", "first_item")
        .drop("first_item")
    )
    schema = f"{fragments.select('group').schema.toDDL()}, {_MANIFEST_SCHEMA}"
    manifest = store(
        sorted_fragments.mapInArrow(
            lambda batches: _write_fragments(out_dir, batches), schema
        )
    )
    log.warning(
        "some groups are too large for a row; their whole texts are the files long-* in %s",
        out_dir,
    )
    return manifest.select(
        "group.*",
        "item_count",
        F.concat(F.lit(f"{out_dir}/"), "name").alias("file"),
        "bytes",
    )
