"""Column expressions shared by the corpus operators. All run in the JVM."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import named


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD, since tokenizers require valid UTF-8."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a non-null join key that distinguishes rows with the same ID but different content.

    Duplicate texts with different IDs get different keys, which avoids partition skew.
    """
    return F.struct(
        named(id_col).alias("id"),
        F.xxhash64(text_or_empty(content_col)).alias("content"),
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name
