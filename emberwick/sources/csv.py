"""Read and write CSV files with a header, in UTF-8 or a single-byte code page such as Windows-1252."""

import codecs
from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from emberwick.functions.columns import named
from emberwick.operators.cleaning import columns_of_kind
from emberwick.operators.ordering import with_row_index
from emberwick.sources.csv_records import split_records

# Multiline CSV is read with one task per file as long as no file exceeds this size.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark supports only a few charsets. Latin-1 maps every byte to the code point with the same value,
# so any single-byte code page can pass through it and be transcoded in the JVM.
_PASSTHROUGH_ENCODING = "ISO-8859-1"


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _build_decoding_table(encoding: str) -> dict[str, str]:
    """Map the Latin-1 character of each byte defined in ``encoding`` to its decoded character."""
    decoded = bytes(range(256)).decode(encoding, errors="replace")
    if len(decoded) != 256 or not decoded[:128].isascii():
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return {
        chr(byte): character
        for byte, character in enumerate(decoded)
        if character != "\ufffd"
    }


def _map_non_ascii(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to non-ASCII strings only. Most values are ASCII, which is the same in every code page."""

    def transform_if_non_ascii(text: Column) -> Column:
        return F.when(F.octet_length(text) == F.length(text), text).otherwise(
            transform(text)
        )

    return df.withColumns(
        {
            name: transform_if_non_ascii(named(name))
            for name in columns_of_kind(df, "text")
        }
    )


def _translate_characters(df: DataFrame, char_map: dict[str, str]) -> DataFrame:
    """Translate characters in all string values and column names. Characters not in ``char_map`` become ``?``."""
    replacements = {old: new for old, new in char_map.items() if old != new}
    unmapped_pattern = (
        r"[^\x00-\x7f"
        + "".join(character for character in char_map if not character.isascii())
        + "]"
    )

    def translate(text: Column) -> Column:
        return F.translate(
            F.regexp_replace(text, unmapped_pattern, "?"),
            "".join(replacements),
            "".join(replacements.values()),
        )

    column_names = [
        "".join(char_map.get(character, "?") for character in name)
        for name in df.columns
    ]
    return _map_non_ascii(df, translate).toDF(*column_names)


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, as the first line of a multiline value does."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _get_max_file_size(spark: SparkSession, path: str) -> int:
    return (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    )


def _infer_schema(
    records_df: DataFrame, header_schema: StructType, options: dict
) -> StructType:
    """Build a schema from the header's column names and the types that Spark infers from all records."""
    reader = records_df.sparkSession.read.options(
        **options | {"header": False, "inferSchema": True}
    )
    inferred_schema = (
        reader.csv(records_df.rdd.map(itemgetter(0))).schema or header_schema
    )
    return StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(header_schema.names, inferred_schema, strict=True)
        ]
    )


def _parse_records(
    records_df: DataFrame, schema: StructType | str, options: dict
) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    # Wrapping from_csv in a generator stops the optimizer from re-parsing the record for each referenced field.
    return records_df.select(F.inline(F.array(F.from_csv("record", ddl, options))))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "utf-8",
    missing: str = "NA",
    multiline: bool | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files with a header. Types are inferred unless a schema is given.

    Empty values and the ``missing`` token are read as null. A malformed record fails the read rather than
    producing nulls. ``multiline`` specifies whether any value contains a line break; by default a parallel scan
    detects this. If the input is multiline and a file exceeds ``whole_file_bytes``, record boundaries are first found
    by quote parity so it can still be read in parallel. Input with malformed quoting falls back to one task per file.
    """
    if multiline is None:
        multiline = _has_unbalanced_quotes(spark, path)
    options = _CSV_OPTIONS | {
        "nullValue": missing,
        "emptyValue": missing,
        "mode": "FAILFAST",
    }
    reader = spark.read.options(
        **options,
        multiLine=multiline,
        encoding="UTF-8" if _is_utf8(encoding) else _PASSTHROUGH_ENCODING,
    )
    should_split = multiline and _get_max_file_size(spark, path) > whole_file_bytes
    if should_split and (records_df := split_records(spark, path)) is not None:
        raw_record = F.col("record")
        text = (
            F.make_valid_utf8(raw_record.cast("string"))
            if _is_utf8(encoding)
            else F.decode(raw_record, _PASSTHROUGH_ENCODING)
        )
        records_df = records_df.select(text.alias("record"))
        df = _parse_records(
            records_df,
            schema or _infer_schema(records_df, reader.csv(path).schema, options),
            options,
        )
    else:
        df = reader.csv(path, schema, inferSchema=not schema)
    return (
        df
        if _is_utf8(encoding)
        else _translate_characters(df, _build_decoding_table(encoding))
    )


def write_csv(
    df: DataFrame, path: str, encoding: str = "utf-8", index_by: Sequence[str] = ()
) -> None:
    """Write CSV files with a header. Characters that the encoding cannot represent become ``?``.

    If ``index_by`` is given, prepend a zero-based ``row_index`` column ordered by those columns.
    """
    if index_by:
        df = with_row_index(df, [named(name) for name in index_by]).select(
            "row_index", *map(named, df.columns)
        )
    if _is_utf8(encoding):
        df.write.options(**_CSV_OPTIONS).csv(path)
        return
    encoding_table = {
        character: latin1_char
        for latin1_char, character in _build_decoding_table(encoding).items()
    }
    _translate_characters(df, encoding_table).write.options(**_CSV_OPTIONS).csv(
        path, encoding=_PASSTHROUGH_ENCODING
    )
