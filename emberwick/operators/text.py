"""Text operators: document assembly, chunking, term counting and subword tokenization."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.functions.text import chunks, run_length_encode, terms
from emberwick.operators.inference import batch_predict
from emberwick.operators.ordering import with_row_index
from emberwick.operators.skew import collect_sorted_groups
from emberwick.sources.long_texts import write_long_texts
from emberwick.workspace import new_workspace_path, write_output_tables, store

PAGE_BREAK = "\n\n"


def assemble_documents(
    pages: DataFrame,
    doc_col: str,
    page_col: str,
    text_col: str,
    out_dir: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Concatenate each document's pages into ``text``, in page order and separated by a blank line.

    Null text is treated as an empty page. Null page numbers sort last, and ties are broken by text.
    A document larger than ``max_bytes`` (by default, the largest single value the executors can hold) keeps its
    row with a null ``text``. Its full text is streamed to a file, which is listed in the ``long_documents`` table
    in ``out_dir``.
    """
    page = F.struct(
        named(page_col).isNull(),
        named(page_col),
        F.coalesce(named(text_col), F.lit("")).alias("text"),
    )
    grouped, oversized_parts = collect_sorted_groups(
        pages, doc_col, page, F.octet_length(named(text_col)), max_bytes
    )
    joined = F.array_join("items.text", PAGE_BREAK)
    documents = grouped.select(
        named(doc_col),
        F.size("items").cast("bigint").alias("page_count"),
        joined.alias("text"),
    )
    if oversized_parts is None:
        return documents
    output_dir = out_dir or new_workspace_path(pages.sparkSession, "reports")
    part_text = F.concat(
        F.when(F.col("first_item") > 0, PAGE_BREAK).otherwise(""), joined
    )
    files = write_long_texts(
        oversized_parts.withColumn("piece", part_text),
        doc_col,
        f"{output_dir}/long_texts",
        ".txt",
    )
    write_output_tables(
        output_dir, long_documents=files.withColumnRenamed("item_count", "page_count")
    )
    return documents.union(files.select(named(doc_col), "item_count", F.lit(None)))


def chunk_text(
    df: DataFrame, text_col: str, keep_cols: Sequence[str], max_chars: int = 800
) -> DataFrame:
    """Split text on line boundaries into one row per ``chunk``, with a zero-based ``chunk_no``. Does not shuffle."""
    return df.select(
        *map(named, keep_cols),
        F.posexplode(chunks(named(text_col), max_chars)).alias("chunk_no", "chunk"),
    )


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Assign each distinct ``term`` a sequential ``term_id`` in code point order."""
    return with_row_index(counts.select("term").distinct(), ["term"], "term_id")


def term_counts(
    df: DataFrame, key: str, text_col: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Build a sparse document-term matrix: ``occurrences`` per document and ``term``, with its ``term_id``.

    Terms are counted within each row, without a shuffle. The vocabulary stays a DataFrame, so it can be any size.
    If ``vocabulary`` is given, out-of-vocabulary terms are dropped.
    """
    sorted_terms = df.select(
        named(key), F.sort_array(terms(named(text_col))).alias("_terms")
    )
    run_lengths = sorted_terms.select(
        named(key), F.inline(run_length_encode(F.col("_terms")))
    )
    counts = store(
        run_lengths.withColumn("occurrences", F.col("occurrences").cast("bigint"))
    )
    term_ids = build_vocabulary(counts) if vocabulary is None else vocabulary
    return counts.join(term_ids, "term").select(
        named(key), "term", "term_id", "occurrences"
    )


def tokenize_padded(
    df: DataFrame,
    text_col: str,
    vocabulary_file: str,
    pad_id: int,
    keep_cols: Sequence[str],
    length: int = 512,
) -> DataFrame:
    """Tokenize text into ``input_ids`` and ``attention_mask``, padded or truncated to ``length``.

    ``token_count`` is the number of non-padding tokens. ``vocabulary_file`` is a ``tokenizers`` JSON file; it is
    read on the driver and sent to the executors. No special tokens are added, and any that appear in the input
    are treated as ordinary text. Padding is added in the JVM, so only unpadded ids are transferred from Python.
    """
    tokenizer_json = Path(vocabulary_file).read_text(encoding="utf-8")

    def load_tokenizer() -> Callable:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: [
            encoding.ids[:length] for encoding in encode(texts.tolist())
        ]

    texts = df.withColumn("_text", F.coalesce(named(text_col), F.lit("")))
    num_tokens = F.size("ids")
    return batch_predict(
        texts, ["_text"], load_tokenizer, "ids array<int>", keep_cols, batch_size=1024
    ).select(
        *map(named, keep_cols),
        F.concat("ids", F.array_repeat(F.lit(pad_id), length - num_tokens)).alias(
            "input_ids"
        ),
        F.concat(
            F.array_repeat(F.lit(1), num_tokens),
            F.array_repeat(F.lit(0), length - num_tokens),
        ).alias("attention_mask"),
        num_tokens.alias("token_count"),
    )
