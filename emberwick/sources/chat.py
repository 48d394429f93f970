"""Read and write chat fine-tuning JSONL: one conversation per line, as a list of role/content messages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.json import parse_json_strict
from emberwick.operators.skew import explode_ranges, collect_sorted_groups, split_ranges
from emberwick.sources.long_chats import (
    LINE_END,
    LINE_START,
    MESSAGE_SCHEMA,
    read_long_chats,
)
from emberwick.sources.long_texts import is_long_file, write_long_texts
from emberwick.workspace import store

LINE_SCHEMA = f"conv_id bigint, first_turn bigint, messages array<{MESSAGE_SCHEMA}>"

# Leaves headroom to add a message position without overflowing a bigint.
_MAX_FIRST_TURN = 2**62

# Characters that JSON allows unescaped but that some readers treat as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


class ChatReadResult(NamedTuple):
    """The turns parsed from valid lines, and the ``file`` and ``line`` of each rejected line."""

    turns: DataFrame
    rejected: DataFrame


def json_line(record: Column) -> Column:
    """Serialize a struct or array to a single line of JSON, including null fields."""
    line = F.to_json(record, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return line


def _build_jsonl_fragment(messages: Column) -> Column:
    """Serialize one chunk of a conversation, adding the line prefix to the first chunk and the suffix to the last."""
    messages_json = F.btrim(json_line(messages), F.lit("[]"))
    is_first = F.col("first_item") == 0
    is_last = F.col("first_item") + F.size("items") == F.col("item_count")
    return F.concat(
        F.when(is_first, LINE_START).otherwise(","),
        messages_json,
        F.when(is_last, LINE_END).otherwise(""),
    )


def write_chat_jsonl(
    turns_df: DataFrame,
    path: str,
    system_prompt: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Write ``conv_id``, ``turn``, ``role`` and ``text`` rows as UTF-8 JSONL with one line per conversation.

    Turns with a null role or text are dropped. ``system_prompt`` comes first if given, then system turns, then the
    remaining turns ordered by ``turn``, nulls last. Returns each conversation's ``message_count``, ``messages`` and
    ``json_line``. A conversation larger than ``max_bytes`` (by default, the largest single value the executors can
    hold) is streamed to its own file, still as one line; its row has the count but null ``messages`` and ``json_line``.
    """
    role, text = F.col("role"), F.col("text")
    message = F.struct(role, text.alias("content")).alias("message")
    valid_df = turns_df.filter(role.isNotNull() & text.isNotNull())
    sortable_message = F.struct(
        role != "system", F.col("turn").isNull(), "turn", message
    )
    conversations_df, chunks_df = collect_sorted_groups(
        valid_df,
        "conv_id",
        sortable_message,
        F.octet_length(role) + F.octet_length(text),
        max_bytes,
    )

    all_messages = turn_messages = F.col("items.message")
    if system_prompt is not None:
        all_messages = F.array_prepend(
            turn_messages,
            F.struct(
                F.lit("system").alias("role"), F.lit(system_prompt).alias("content")
            ),
        )
    messages_df = conversations_df.select(
        "conv_id",
        F.size(all_messages).alias("message_count"),
        all_messages.alias("messages"),
    )
    lines_df = store(
        messages_df.withColumn("json_line", json_line(F.struct("messages")))
    )
    lines_df.select("json_line").write.text(path)
    if chunks_df is None:
        return lines_df
    fragment = _build_jsonl_fragment(
        F.when(F.col("first_item") == 0, all_messages).otherwise(turn_messages)
    )
    files_df = write_long_texts(
        chunks_df.withColumn("piece", fragment), "conv_id", path, ".txt"
    )
    message_count = (F.col("item_count") + int(system_prompt is not None)).cast("int")
    return lines_df.unionByName(
        files_df.select("conv_id", message_count.alias("message_count")),
        allowMissingColumns=True,
    )


def read_chat_jsonl(spark: SparkSession, path: str) -> ChatReadResult:
    """Read chat JSONL as ``conv_id``, zero-based ``turn``, ``role`` and ``text``. Invalid lines are rejected in full.

    A missing ``conv_id`` is generated by hashing the line's text and its index among duplicate lines.
    A long conversation may span several lines with the same ``conv_id``, each giving the turn number of its first
    message in ``first_turn``. Blank lines are skipped. Oversized conversations streamed by :func:`write_chat_jsonl`
    are read in parallel, message by message; if such a file is corrupt, it is rejected with a null ``line``.
    """
    lines_df = spark.read.text(path).filter(~is_long_file())
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    records_df = lines_df.filter(F.trim("line") != "").select(
        "*", parse_json_strict(F.col("line"), f"struct<{LINE_SCHEMA}>")
    )
    is_valid = (
        F.col("problem").isNull()
        & F.col("whole").isNotNull()
        & F.col("record.messages").isNotNull()
    )
    is_valid &= F.coalesce("record.first_turn", F.lit(0)).between(0, _MAX_FIRST_TURN)
    line_hash = F.when(
        is_valid & F.col("record.conv_id").isNull(), F.xxhash64("line")
    ).alias("line_hash")
    rejected = F.when(~is_valid, F.struct("file", "line")).alias("rejected")
    records_df = store(records_df.select("record.*", line_hash, rejected))

    line_counts_df = (
        records_df.filter("line_hash IS NOT NULL")
        .groupBy("line_hash", "messages")
        .count()
    )
    ranges_df = split_ranges(line_counts_df, F.lit(1), F.col("count")).repartition(
        "line_hash", "run_first"
    )
    turns_df = (
        records_df.filter("rejected IS NULL AND conv_id IS NOT NULL")
        .select(
            "conv_id",
            F.coalesce("first_turn", F.lit(0)).alias("first_turn"),
            "messages",
        )
        .union(
            explode_ranges(ranges_df, "copy").select(
                F.xxhash64("line_hash", "copy"), F.lit(0), "messages"
            )
        )
        .select(
            "conv_id",
            "first_turn",
            F.posexplode("messages").alias("position", "message"),
        )
        .withColumn("turn", F.col("first_turn") + F.col("position"))
        .select(
            "conv_id", "turn", "message.role", F.col("message.content").alias("text")
        )
    )
    rejected_df = records_df.filter("rejected IS NOT NULL").select("rejected.*")
    if (long_chats := read_long_chats(spark, path)) is None:
        return ChatReadResult(turns_df, rejected_df)
    long_turns_df, corrupt_files_df = long_chats
    return ChatReadResult(
        turns_df.union(long_turns_df),
        rejected_df.unionByName(corrupt_files_df, allowMissingColumns=True),
    )
