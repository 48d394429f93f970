"""Groups too large for a row. The pages and chat turns are made up for the tests."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberwick.operators.skew import collect_sorted_groups, max_value_bytes
from emberwick.operators.text import assemble_documents
from emberwick.sources.chat import read_chat_jsonl, write_chat_jsonl
from emberwick.workspace import create_small_df
from tests.support import assert_rows, settings, read_parquet_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def _read_sorted_lines(directory) -> list[str]:
    contents = [file.read_bytes().decode() for file in Path(directory).glob("[!._]*")]
    assert all(content.endswith("\n") for content in contents if content)
    return sorted(line for content in contents for line in content.splitlines())


def test_oversized_group_is_split_into_bounded_contiguous_chunks(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2990, 7, id) AS key", "id % 1000 AS item"
    )
    small_groups_df, chunks_df = collect_sorted_groups(
        df, "key", F.col("item"), F.lit(36), max_bytes=16_000
    )
    assert_rows(small_groups_df, [(key, [key % 1000]) for key in range(2990, 3000)])
    items = sorted(i % 1000 for i in range(2990))
    assert_rows(
        chunks_df,
        [
            (7, offset, 2990, items[offset : offset + 10])
            for offset in range(0, 2990, 10)
        ],
    )


def test_default_size_limit_is_derived_from_heap_size(spark):
    assert 2**26 < max_value_bytes(spark) < 2**28


def test_oversized_document_is_written_to_single_file(spark, out_dir, caplog):
    long_doc_rows = [
        (key, i // 3, f"pagé {i // 3}")
        for key in (None, 5)
        for i in reversed(range(90))
    ]
    pages_df = create_small_df(
        spark,
        [*long_doc_rows, (5, None, None), (1, 0, "short")],
        "key bigint, number bigint, text string",
    )
    documents_df = assemble_documents(
        pages_df, "key", "number", "text", out_dir, max_bytes=3000
    )
    assert_rows(documents_df, [(1, 1, "short"), (None, 90, None), (5, 91, None)])

    text = "\n\n".join(f"pagé {i // 3}" for i in range(90))
    manifest = read_parquet_rows(out_dir, "long_documents")
    content_by_key = {
        row["key"]: Path(row["file"].removeprefix("file:")).read_bytes()
        for row in manifest
    }
    assert content_by_key == {None: text.encode(), 5: f"{text}\n\n".encode()}
    assert (
        all(row["bytes"] == len(content_by_key[row["key"]]) for row in manifest)
        and "too large for a row" in caplog.text
    )


@pytest.mark.parametrize(
    ("system", "max_bytes"), [(None, 5000), ("Be [brief].", 5000), ("Be [brief].", 1)]
)
def test_exported_jsonl_is_independent_of_row_size_limit(
    spark, tmp_path, system, max_bytes
):
    texts = ["[x]", "]", 'a "b"\n\\', "\N{LINE SEPARATOR}\N{GRINNING FACE}", "", None]
    roles = ["user", "assistant", "system", None, "user"]
    rows = [
        (conv_id, i // 2 or None, roles[i % 5], texts[i % 6])
        for conv_id in (1, -2)
        for i in range(300)
    ]
    turns_df = create_small_df(
        spark,
        [*rows, (3, 0, "user", "hi")],
        "conv_id bigint, turn int, role string, text string",
    )
    baseline_rows = write_chat_jsonl(turns_df, f"{tmp_path}/whole", system).collect()
    streamed_df = write_chat_jsonl(
        turns_df, f"{tmp_path}/streamed chats", system, max_bytes
    )

    assert (
        _read_sorted_lines(f"{tmp_path}/streamed chats")
        == _read_sorted_lines(f"{tmp_path}/whole")
        == sorted(row.json_line for row in baseline_rows)
    )
    assert all(
        len(json.loads(row.json_line)["messages"]) == row.message_count
        for row in baseline_rows
    )
    assert_rows(
        streamed_df,
        [
            row if row.conv_id == 3 and max_bytes > 1 else (*row[:2], None, None)
            for row in baseline_rows
        ],
    )
    result = read_chat_jsonl(spark, f"{tmp_path}/streamed chats")
    assert result.rejected.isEmpty() and result.turns.count() == sum(
        row.message_count for row in baseline_rows
    )


@pytest.fixture
def small_ranges(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "509"}):
        yield


def _export_chats(spark, directory, chats: dict[int, list[str]]) -> None:
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    write_chat_jsonl(
        create_small_df(
            spark, rows, "conv_id bigint, turn int, role string, text string"
        ),
        directory,
        None,
        2000,
    )


def _group_texts_by_id(turns_df) -> dict[int, list[str]]:
    chats = {}
    for conv_id, turn, _, text in sorted(turns_df.collect()):
        assert turn == len(chats.setdefault(conv_id, []))
        chats[conv_id].append(text)
    return chats


def test_parallel_read_of_streamed_conversation_preserves_turn_order(
    spark, out_dir, small_ranges
):
    edge_cases = [
        '{"role":',
        'x"},{"role":"user","content":"y',
        "{",
        "]}\n",
        "\\",
        "é語" * 300,
        "",
        ",",
    ]
    long_chat = [
        f"{i} {edge_cases[i % 8]}" if i % 3 else edge_cases[i % 8] for i in range(80)
    ]
    _export_chats(
        spark, out_dir, {1: long_chat, 2: long_chat, 3: long_chat[::-1], 4: ["hi"]}
    )
    result = read_chat_jsonl(spark, out_dir)
    chats = _group_texts_by_id(result.turns)
    assert (
        sorted(chats.values())
        == sorted([long_chat, long_chat, long_chat[::-1], ["hi"]])
        and result.rejected.isEmpty()
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        assert _group_texts_by_id(read_chat_jsonl(spark, out_dir).turns) == chats


def test_corrupt_streamed_conversation_is_rejected_entirely(
    spark, out_dir, small_ranges
):
    corruptions = [
        lambda line: line[:-3],
        lambda line: line[: line.index(b"},") + 2],
        lambda line: line[: line.index(b"[") + 1],
        lambda line: line[1:],
        lambda line: line.replace(b'"turn 20"', b'"turn 20'),
        lambda line: line + line,
    ]
    texts = [f"turn {i}" for i in range(40)]
    _export_chats(spark, out_dir, dict.fromkeys(range(len(corruptions) + 1), texts))
    _, *corrupt_files = sorted(Path(out_dir).glob("long-*"))
    for file, corrupt in zip(corrupt_files, corruptions, strict=True):
        file.write_bytes(corrupt(file.read_bytes()))
    Path(out_dir, "long-stories.jsonl").write_text(
        '{"messages": [{"content": "once", "role": "user"}]}\n'
    )

    result = read_chat_jsonl(spark, out_dir)
    assert sorted(_group_texts_by_id(result.turns).values()) == [["once"], texts]
    assert sorted(
        (Path(file).name, line) for file, line in result.rejected.collect()
    ) == [(file.name, None) for file in corrupt_files]
