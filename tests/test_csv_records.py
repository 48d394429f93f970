"""Tests for reading large CSV files with multiline values. All records, including malformed ones, are synthetic."""

import csv
import random

import pytest
from py4j.protocol import Py4JJavaError

from emberwick.sources import csv_records
from emberwick.sources.csv import read_csv
from emberwick.sources.csv_records import split_records
from tests.support import assert_rows, collect_sorted_rows, settings

SCHEMA = "id int, note string, price double"


@pytest.fixture(autouse=True)
def short_ranges(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf | {"spark.sql.files.openCostInBytes": "0"}):
        yield


@pytest.fixture
def lines_scanned(spark, monkeypatch):
    line_count = spark.sparkContext.accumulator(0)
    original_ranges = csv_records._ranges

    def count_lines(batch):
        line_count.add(len(batch))
        return batch

    monkeypatch.setattr(
        csv_records,
        "_ranges",
        lambda batches: original_ranges(map(count_lines, batches)),
    )
    return line_count


def _write_csv_file(
    path, rows, header=("id", "note", "price"), encoding="utf-8", ending="\n"
) -> str:
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([header, *rows])
    return str(path)


def _rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    fragments = ['"', ",", "\n", "\n\n", " ", "é€", "\\", "7,ok,1"]
    notes = ["x" + "".join(rng.choices(fragments, k=9)) for _ in range(num_rows)]
    notes[num_rows // 2] = 'over "several" ranges\n\n' * 250
    return [(row_id, note, row_id / 4) for row_id, note in enumerate(notes)]


@pytest.mark.parametrize(
    ("encoding", "ending"), [("utf-8", "\n"), ("windows-1252", "\r\n")]
)
def test_parallel_read_of_single_file_round_trips_rows(
    spark, tmp_path, encoding, ending
):
    path = _write_csv_file(
        tmp_path / "lines.csv", _rows(300), encoding=encoding, ending=ending
    )
    df = read_csv(spark, path, SCHEMA, encoding, whole_file_bytes=0)
    assert len(df.inputFiles()) > 8
    assert_rows(df, _rows(300))


def test_split_read_preserves_inferred_schema_and_nulls(spark, tmp_path):
    rows = [*_rows(40), (None, "NA", None), (41, "", "NA"), ()]
    for name in ("a.csv", "b.csv"):
        _write_csv_file(
            tmp_path / name, rows, ("id", "long\nnote", "unit.price"), "utf-8-sig"
        )
    _write_csv_file(tmp_path / "c.csv", [], ("id", "long\nnote", "unit.price"))
    unsplit_df = read_csv(spark, str(tmp_path))
    split_df = read_csv(spark, str(tmp_path), whole_file_bytes=0)
    assert (
        split_df.dtypes
        == unsplit_df.dtypes
        == [("id", "int"), ("long\nnote", "string"), ("unit.price", "double")]
    )
    assert len(collect_sorted_rows(unsplit_df)) == 84
    assert_rows(split_df, collect_sorted_rows(unsplit_df))


def test_header_can_span_splits(spark, tmp_path):
    path = _write_csv_file(
        tmp_path / "lines.csv", [(1, "a\nb", 2.0)], ("id", "long\n" * 700, "price")
    )
    assert_rows(read_csv(spark, path, SCHEMA, whole_file_bytes=0), [(1, "a\nb", 2.0)])


def test_stray_quotes_fall_back_to_whole_file_read(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        'id,note,price\n1,12" pizza,9\n2,"a\nb",1\n3,pipe 5",2\n'
    )
    assert split_records(spark, str(tmp_path)) is None
    expected = [(1, '12" pizza', 9.0), (2, "a\nb", 1.0), (3, 'pipe 5"', 2.0)]
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA, whole_file_bytes=0), expected)


def test_read_raises_on_malformed_record(spark, tmp_path):
    path = _write_csv_file(tmp_path / "lines.csv", [(1, "a\nb", "cheap")])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, path, SCHEMA, whole_file_bytes=0).collect()


@pytest.mark.parametrize("plain_rows", [0, 400])
def test_scans_each_line_once(spark, tmp_path, lines_scanned, plain_rows):
    edge_cases = [(1, 'a "long" note\n' * 30 + "ends", 2.0)] * 8 + [
        (None, None, None),
        (2, " a\r\nb ", None),
    ]
    rows = (edge_cases + [(3, "plain", 1.0)] * plain_rows) * 3
    path = tmp_path / "lines.csv"
    assert_rows(
        read_csv(spark, _write_csv_file(path, rows), SCHEMA, whole_file_bytes=0), rows
    )
    assert lines_scanned.value == path.read_bytes().count(b"\n")


@pytest.mark.parametrize(
    "notes",
    [["7,no record,1\n" * 300] * 2, ["\n" * 7] * 900],
    ids=["no quotes", "either way"],
)
def test_rescans_when_split_quote_state_is_mispredicted(
    spark, tmp_path, lines_scanned, notes
):
    rows = [(row_id, note, 0.5) for row_id, note in enumerate(notes)]
    path = tmp_path / "lines.csv"
    assert_rows(
        read_csv(spark, _write_csv_file(path, rows), SCHEMA, whole_file_bytes=0), rows
    )
    assert lines_scanned.value == 2 * path.read_bytes().count(b"\n")


@pytest.mark.parametrize("stray", ['pipe 5"', '"never closed', '12" pizza'])
def test_detects_stray_quote_in_later_split(spark, tmp_path, stray):
    unquoted_lines = "1,plain,2\n" * 400
    (tmp_path / "lines.csv").write_text(
        f'id,note,price\n2,"a\nb",1\n{unquoted_lines}3,{stray},2\n{unquoted_lines}'
    )
    assert split_records(spark, str(tmp_path)) is None


@pytest.mark.parametrize("text", ["", "\n\n", "id,note,price\n"])
def test_empty_or_header_only_file_returns_no_records(spark, tmp_path, text):
    (tmp_path / "lines.csv").write_text(text)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1500"}):
        assert_rows(split_records(spark, str(tmp_path)), [])
