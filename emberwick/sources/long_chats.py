"""Read conversations that an export streamed to individual files, without loading a whole line into memory.

Each file is a single JSON line of arbitrary length. Quotes inside a JSON string are escaped, so the message prefix
occurs nowhere else and Spark can use it as the line separator. This lets many tasks read the file in parallel, one
message at a time. A cumulative count over the file splits maps a message's position in its split to its turn number.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwick.functions.json import parse_json_strict
from emberwick.sources.long_texts import LONG_FILE_GLOB, is_long_file
from emberwick.workspace import store

LINE_START, LINE_END = '{"messages":[', "]}\n"
MESSAGE_SCHEMA = "struct<role:string,content:string>"

_MESSAGE_PREFIX = '{"role":'


def _pieces(raw_df: DataFrame) -> DataFrame:
    """Parse each fragment into its ``file``, split ``start``, increasing ``place`` ID, ``message`` and ``kind``."""
    fragment = F.col("value")
    is_last = fragment.endswith(LINE_END)
    body = F.left(
        fragment,
        F.length(fragment) - F.when(is_last, len(LINE_END)).otherwise(len(",")),
    )
    parsed = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        fragment,
        parse_json_strict(F.concat(F.lit(_MESSAGE_PREFIX), body), MESSAGE_SCHEMA),
    )
    is_message = F.col("problem").isNull() & F.col("whole").isNotNull()
    kind = F.when(fragment == LINE_START, "start").when(is_message & is_last, "last")
    kind = kind.when(is_message & fragment.endswith(","), "inner").otherwise("damaged")
    row_id = F.monotonically_increasing_id()
    return parsed.select(
        "file",
        "start",
        row_id.alias("place"),
        F.col("record").alias("message"),
        kind.alias("kind"),
    )


def _add_turn_numbers(fragments: DataFrame) -> DataFrame:
    """Add ``turn`` (-1 for the start of the line) and the file's ``last_turn`` to already materialized fragments."""
    splits = fragments.groupBy("file", "start").agg(
        F.min("place").alias("first_place"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("file")
    preceding_count = F.sum("size").over(file_window.orderBy("start")) - F.col("size")
    offsets = splits.select(
        "file",
        "start",
        (preceding_count - F.col("first_place") - 1).alias("shift"),
        (F.sum("size").over(file_window) - 2).alias("last_turn"),
    )
    return fragments.join(store(offsets), ["file", "start"]).withColumn(
        "turn", F.col("place") + F.col("shift")
    )


def _is_expected_kind() -> Column:
    expected = (
        F.when(F.col("turn") < 0, "start")
        .when(F.col("turn") < F.col("last_turn"), "inner")
        .otherwise("last")
    )
    return (F.col("kind") == expected) & (F.col("last_turn") >= 0)


def read_long_chats(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame] | None:
    """Read the streamed conversations under ``path`` as (turns, corrupt files), or return None if there are none.

    ``conv_id`` is a hash of a conversation's numbered messages and its index among duplicate conversations, so it
    does not depend on how the file is split. A file that is truncated or corrupt anywhere yields no turns.
    """
    raw_df = spark.read.text(
        path, lineSep=_MESSAGE_PREFIX, pathGlobFilter=LONG_FILE_GLOB
    )
    if not raw_df.inputFiles():
        return None
    fragments = _add_turn_numbers(store(_pieces(raw_df.filter(is_long_file()))))
    files = store(
        fragments.groupBy("file").agg(
            F.bool_and(_is_expected_kind()).alias("is_sound"),
            F.bit_xor(F.xxhash64("turn", "message")).alias("digest"),
        )
    )
    duplicate_index = F.row_number().over(Window.partitionBy("digest").orderBy("file"))
    valid_files = files.filter("is_sound").select(
        "file", F.xxhash64("digest", duplicate_index).alias("conv_id")
    )
    messages = fragments.filter("turn >= 0").join(valid_files, "file")
    turns = messages.select(
        "conv_id", "turn", "message.role", F.col("message.content").alias("text")
    )
    return turns, files.filter("NOT is_sound").select("file")
