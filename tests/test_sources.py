"""Tests for file readers and writers. The chats and the corruption in some lines and images are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberwick.plans import documents, shop
from emberwick.plans.retail import ingest_retail_export
from emberwick.sources.chat import read_chat_jsonl, write_chat_jsonl
from emberwick.sources.csv import read_csv, write_csv
from emberwick.sources.tables import read_table, write_clustered
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    create_df_from_columns,
    get_physical_plan,
    collect_sorted_rows,
    read_parquet_rows,
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("last", "is_split"),
    [('caf\xe9", 5""', True), ("caf\xe9\nau lait", False), ("\r", False)],
)
def test_small_csv_is_splittable_unless_it_has_multiline_values(
    spark, small_splits, out_dir, last, is_split
):
    df = create_df_from_columns(spark, key=range(2000), text=["plain"] * 1999 + [last])
    write_csv(df.coalesce(1), out_dir, "windows-1252")
    loaded_df = read_csv(spark, out_dir, df.schema, "windows-1252")
    assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
    assert_rows(loaded_df, collect_sorted_rows(df))


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1252"])
def test_csv_round_trip(spark, out_dir, encoding):
    texts = [*EDGE_CASE_TEXTS, "\r", "\n", "\\N", "null", "\x00", "\x81\x80"]
    df = create_df_from_columns(spark, **{"text €": texts, "key": range(len(texts))})
    write_csv(df, out_dir, encoding)
    expected = [
        (
            None
            if text in ("", "NA", None)
            else text.encode(encoding, "replace").decode(encoding)
        )
        for text in texts
    ]
    loaded_df = read_csv(spark, out_dir, encoding=encoding)
    assert loaded_df.dtypes == [("text €", "string"), ("key", "int")]
    assert_rows(loaded_df, [(text, key) for key, text in enumerate(expected)])
    assert any(
        "café € –".encode(encoding) in part_file.read_bytes()
        for part_file in Path(out_dir).glob("part*")
    )


def test_ingests_windows_1252_retail_export(spark, tmp_path, out_dir):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    (tmp_path / "export.csv").write_bytes(
        f'{header}\r\nC1,A,,-2,never,1.50,NA,"Côte, €"\r\n'.encode("cp1252")
    )
    lines_df = ingest_retail_export(spark, f"{tmp_path}/export.csv", out_dir)
    assert_rows(
        lines_df,
        [("C1", "A", "Unknown", -2, None, 1.5, None, "Côte, €", -3.0, True, False)],
    )
    assert len(read_parquet_rows(out_dir, "clean_lines")) == 1


def test_clustered_write_splits_skewed_key_across_sorted_files(
    spark, out_dir, many_partitions
):
    df = spark.range(6000, numPartitions=12).select(
        F.when(F.col("id") % 2 == 0, 3001).otherwise(F.col("id")).alias("key")
    )
    write_clustered(df, "key", out_dir)
    keys_per_file = [
        pq.read_table(part_file)["key"].to_pylist()
        for part_file in sorted(Path(out_dir).glob("part*"))
    ]
    assert [(key,) for keys in keys_per_file for key in keys] == collect_sorted_rows(df)
    assert max(map(len, keys_per_file)) < 1500


def test_clustered_tables_preserve_rows_and_push_down_lookup_filter(
    spark, awkward_dir, out_dir
):
    assert "EqualTo(customer_id,5)" in get_physical_plan(
        shop.clustered_order_lookup(spark, awkward_dir, out_dir)
    )
    for table_name in shop.LOOKUP_KEYS:
        assert_rows(
            read_table(spark, out_dir, table_name),
            read_parquet_rows(awkward_dir, f"{table_name}.parquet"),
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_chat_export_includes_all_complete_turns_in_order(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    turns = [
        turn
        for turn in read_parquet_rows(data_dir, "conversations.parquet")
        if None not in (turn["role"], turn["text"])
    ]
    turns.sort(
        key=lambda turn: (
            turn["role"] != "system",
            turn["turn"] is None,
            turn["turn"],
            turn["role"],
            turn["text"],
        )
    )
    exported_rows = (
        documents.chat_jsonl_export(spark, data_dir, out_dir).toArrow().to_pylist()
    )
    assert sum(row["message_count"] for row in exported_rows) == len(turns)
    for row in exported_rows:
        expected_messages = [
            {"role": turn["role"], "content": turn["text"]}
            for turn in turns
            if turn["conv_id"] == row["conv_id"]
        ]
        assert (
            json.loads(row["json_line"])
            == {"messages": expected_messages}
            == {"messages": row["messages"]}
        )
    written_lines = [
        line
        for part_file in Path(out_dir).glob("chats.jsonl/part*")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert sorted(written_lines) == sorted(row["json_line"] for row in exported_rows)
    loaded_df = read_chat_jsonl(spark, f"{out_dir}/chats.jsonl").turns
    assert_rows(
        loaded_df.select("role", "text"),
        [(turn["role"], turn["text"]) for turn in turns],
    )


def test_chat_export_prepends_system_message(spark, out_dir):
    turns_df = create_df_from_columns(
        spark, conv_id=[1], turn=[0], role=["user"], text=["hi"]
    )
    expected_line = '{"messages":[{"role":"system","content":"Be brief."},{"role":"user","content":"hi"}]}'
    written_df = write_chat_jsonl(turns_df, out_dir, "Be brief.")
    assert_rows(
        written_df, [(1, 2, [("system", "Be brief."), ("user", "hi")], expected_line)]
    )


def test_malformed_chat_lines_are_quarantined_verbatim(spark, tmp_path, out_dir):
    valid_line = '{"conv_id": 1, "messages": [{"role": "user", "content": "a\\nb"}, {"role": null}]}'
    malformed_lines = [
        valid_line[:-1],
        valid_line + " trailing",
        valid_line + valid_line,
        valid_line + "}",
        valid_line.replace('"', "'"),
        "[1]",
        '{"messages": 3}',
        "{}",
    ]
    (tmp_path / "chats.jsonl").write_text("\n".join([valid_line, "", *malformed_lines]))
    turns_df = documents.ingest_chat_files(spark, f"{tmp_path}/chats.jsonl", out_dir)
    assert_rows(turns_df, [(1, 0, "user", "a\nb"), (1, 1, None, None)])
    assert sorted(
        row["line"] for row in read_parquet_rows(out_dir, "rejected_lines")
    ) == sorted(malformed_lines)


def test_duplicate_chat_lines_without_ids_get_distinct_keys(spark, tmp_path):
    (tmp_path / "chats.jsonl").write_text(
        '{"messages": [{"role": "user", "content": "hi"}]}\n' * 3
    )
    turns_df = read_chat_jsonl(spark, f"{tmp_path}/chats.jsonl").turns
    assert (
        turns_df.count() == turns_df.select("conv_id", "turn").distinct().count() == 3
    )
