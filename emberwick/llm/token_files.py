"""Read and write a corpus as compressed token-id files with random access to individual documents.

The folder contains ``frames/*.zst`` (see :mod:`emberwick.llm.seekable`) and two Parquet tables: ``index``, with each
document's file and frame, and ``files``, with each file's starting token offset. Every task attempt writes unique
file names, and only files referenced by the committed index belong to the corpus. A failed or speculative attempt
can therefore leave orphan files but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.llm.columns import valid_utf8_text
from emberwick.llm.seekable import TokenFileReader, TokenFileWriter
from emberwick.llm.subwords import Encoder, broadcast_tokenizer
from emberwick.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from emberwick.operators.ordering import with_running_totals
from emberwick.workspace import qualify_path

FILE_BYTES = 256 * 2**20

_INDEX_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
_FILES_SCHEMA = "file string, start bigint, n_tokens bigint"
_IDS_PER_BATCH = 2**20


def _resolve_frames_folder(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and ``frames`` path for a corpus folder given as a Hadoop URI."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}/frames"
    )


class _RollingFileWriter:
    """Writer for one task attempt that rolls over to a new file at the size limit. File names sort in document order."""

    def __init__(self, folder: str, id_bytes: int, file_bytes: int):
        self._file_system, self._path = _resolve_frames_folder(folder)
        self._id_bytes = id_bytes
        self._file_bytes = file_bytes
        self._writer = None
        self._name = None
        self._opened = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> tuple[str, int]:
        """Write a document and return its file name and frame index."""
        if self._writer is None or self._writer.size >= self._file_bytes:
            self.close()
            self._name = f"{TaskContext.get().partitionId():08d}-{self._opened:06d}-{uuid.uuid4().hex}.zst"
            self._opened += 1
            self._file_system.create_dir(self._path)
            stream = self._file_system.open_output_stream(
                f"{self._path}/{self._name}", None, buffer_size=2**20
            )
            self._writer = TokenFileWriter(stream, self._id_bytes)
        self._writer.add(doc_id, token_ids)
        return self._name, self._writer.frames - 1

    def close(self) -> None:
        if self._writer is not None:
            self._writer.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    The folder must be accessible to both Spark and PyArrow from the executors. A null or empty text is written as just
    ``end_id``. Null ids sort last, ties are broken by text hash, and duplicate rows are kept. Other columns are
    ignored, and empty input produces a corpus with no token files. Each text is written as a single frame, even if
    that makes its file exceed ``file_bytes``.
    """
    spark = docs.sparkSession
    folder, get_encoder = qualify_path(spark, folder), broadcast_tokenizer(
        spark, tokenizer_path, Encoder
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in rebatch_by_text_size(batches):
            writer = writer or _RollingFileWriter(
                folder,
                2 if max(get_encoder().largest_id, end_id) < 2**16 else 4,
                file_bytes,
            )
            tokens = get_encoder().ids(batch["text"])
            token_counts = tokens.value_lengths().to_numpy().astype(np.int64) + 1
            token_ids = np.insert(
                tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], end_id
            )
            locations = map(
                writer.add,
                batch["doc_id"].to_pylist(),
                np.split(token_ids, lengths_to_offsets(token_counts)[1:-1]),
            )
            file_names, frames = zip(*locations, strict=True)
            columns = [
                batch["doc_id"],
                pa.array(file_names),
                pa.array(frames, pa.int32()),
                pa.array(token_counts),
            ]
            yield pa.record_batch(columns, ["doc_id", "file", "frame", "n_tokens"])
        if writer:
            writer.close()

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    file_totals_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    running_totals_df = with_running_totals(
        file_totals_df, [], ["file"], tokens=F.col("n_tokens")
    )
    start = (F.col("running_tokens") - F.col("n_tokens")).alias("start")
    running_totals_df.select("file", start, "n_tokens").write.parquet(f"{folder}/files")


def _documents(
    reader: TokenFileReader, frames: np.ndarray, file_start: int
) -> Iterator[pa.RecordBatch]:
    for batch_frames in np.split(
        frames, np.flatnonzero(np.diff(reader.starts[frames] // _IDS_PER_BATCH)) + 1
    ):
        token_ids = [reader.ids(frame) for frame in batch_frames.tolist()]
        offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in token_ids])
        values = np.concatenate(token_ids).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [reader.doc_ids[frame] for frame in batch_frames.tolist()],
                    pa.int64(),
                ),
                "start": file_start + reader.starts[batch_frames],
                "token_ids": to_binary_array(
                    values.view(np.uint8), offsets * values.itemsize
                ),
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus) and ``token_ids``, including the end id.

    Token ids are packed as little-endian unsigned 32-bit integers, so a training data loader can map them without
    parsing. If ``doc_ids_df`` is given, only the frames for its ``doc_id`` values are fetched and decompressed;
    ids missing from the corpus are ignored. A frame checksum mismatch fails the job.
    """
    folder = qualify_path(spark, folder)
    files_df = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    num_partitions = max(
        min(files_df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    if doc_ids_df is None:
        files_df = files_df.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        matched_df = index_df.join(doc_ids_df.select("doc_id"), "doc_id", "left_semi")
        files_df = files_df.join(
            matched_df.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_frames_folder(folder)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                yield from _documents(
                    reader,
                    np.array(entry["frames"] or range(len(reader.doc_ids))),
                    entry["start"],
                )

    return files_df.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids binary"
    )
