"""Test seekable token files: lossless round trips, random access by document, and corruption handling."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberwick.llm import jobs
from emberwick.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from emberwick.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    word_tokenizer,
)
from tests.support import assert_rows


def encoded(rows, end_id):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    tokenized_rows = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, np.array([*ids, end_id], "<u4").tobytes())
        for doc_id, ids in tokenized_rows
    ]


@pytest.fixture
def token_file(tmp_path) -> bytes:
    writer = TokenFileWriter(pa.OSFile(str(tmp_path / "tokens"), "w"), 2)
    for doc_id, ids in [(-3, [5, 6, 1]), (None, [1]), (9, range(3000))]:
        writer.add(doc_id, np.array(ids))
    writer.close()
    return (tmp_path / "tokens").read_bytes()


def test_token_file_is_valid_zstandard_stream(token_file):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(token_file), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [5, 6, 1, 1, *range(3000)]
    reader = TokenFileReader(pa.BufferReader(token_file))
    assert (reader.doc_ids, reader.starts.tolist()) == ([-3, None, 9], [0, 3, 4])


def test_corruption_is_detected_and_isolated_to_its_frame(token_file):
    # Corrupt the file deliberately: first change one token ID, then truncate the file at either end.
    reader = TokenFileReader(
        pa.BufferReader(token_file.replace(b"\x05\x00\x06\x00", b"\x07\x00\x06\x00", 1))
    )
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.ids(0)
    assert reader.ids(2).tolist() == list(range(3000))
    for truncated in (token_file[:-1], token_file[1:], b""):
        with pytest.raises(CorruptFileError):
            TokenFileReader(pa.BufferReader(truncated))


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, many_partitions, tmp_path, end_id
):
    output_dir = str(tmp_path / "a corpus")
    docs = documents(spark, make_edge_case_rows()).withColumn("file", F.lit(0))
    write_token_files(docs, output_dir, word_tokenizer(), end_id, file_bytes=100)
    tokens_df = read_token_files(spark, output_dir)
    assert_rows(tokens_df.drop("start"), encoded(make_edge_case_rows(), end_id))
    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.token_ids) // 4 for row in sorted_rows[:-1]),
    ]
    assert [row.doc_id for row in sorted_rows] == sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    ) + [None] * 3


def test_only_requested_frames_are_decompressed(spark, out_dir):
    rows = [(i, generate_text(i, 200)) for i in range(20)]
    write_token_files(documents(spark, rows), out_dir, word_tokenizer(), 1)
    # Corrupt the first frame deliberately and add an orphaned file to simulate a failed task.
    first_file = min(Path(out_dir, "frames").iterdir())
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    first_file.with_name("00000000-000000-stray.zst").write_bytes(b"unfinished")
    requested_docs = documents(
        spark, [(3, ""), (3, ""), (17, ""), (99, ""), (None, "")]
    )
    assert_rows(
        read_token_files(spark, out_dir, requested_docs).drop("start"),
        encoded([rows[3], rows[17]], 1),
    )
    with pytest.raises(PySparkException, match="frame 0"):
        read_token_files(spark, out_dir).collect()


def test_round_trip_job_reports_offsets_and_checksums(spark, small_dir):
    expected, offset = [], 0
    for doc_id, token_bytes in encoded(sorted(read_sample_rows(small_dir)), 1):
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert_rows(jobs.token_file_round_trip(spark, small_dir), expected)
