"""Jobs on documents and conversations: term counts, chat files and question answering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.models import stand_ins
from emberwick.operators import retrieval, text
from emberwick.operators.inference import Loader
from emberwick.operators.skew import repartition_if_small
from emberwick.operators.stored_index import StoredIndex
from emberwick.sources.chat import read_chat_jsonl, write_chat_jsonl
from emberwick.sources.csv import read_csv
from emberwick.sources.tables import DOCUMENTS_SCHEMA, read_table
from emberwick.workspace import (
    new_workspace_path,
    write_output_tables,
    create_scratch_dir,
    store,
)

# Partitioning the index costs about as much as scoring its chunks against this many questions.
_MIN_QUESTIONS_TO_PARTITION_INDEX = 4096


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "text", "question"
    )


def ingest_document_export(
    spark: SparkSession, csv_dir: str, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Load CSV files of whole documents as the ``documents`` table. Files of any size are split across tasks.

    Nearly every record in such an export is multiline. Empty values are read as null. ``schema`` lists the columns
    of the files, which must include ``text``.
    """
    documents = read_csv(
        spark, csv_dir, schema, missing="", multiline=True, whole_file_bytes=0
    )
    return documents.withColumn("n_chars", F.length("text").cast("bigint"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse document-term count matrix, with term ids from the sorted vocabulary."""
    return text.term_counts(_documents(spark, data_dir), "doc_id", "text")


TERM_COUNTS_SQL = r"""
SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_id, count(*) AS occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM documents)
GROUP BY doc_id, term
"""


def assemble_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Concatenate conversation turns into one transcript per conversation, treating each turn as a page.

    A transcript too large for a single row is written to a file instead, listed in the ``long_documents`` table.
    """
    pages = read_table(spark, data_dir, "conversations")
    documents = text.assemble_documents(
        pages, "conv_id", "turn", "text", out_dir, max_bytes
    )
    return documents.withColumnRenamed("conv_id", "doc_id")


ASSEMBLE_PAGES_SQL = r"""
SELECT conv_id AS doc_id, count(*) AS page_count,
       string_agg(coalesce(text, ''), E'\n\n' ORDER BY turn, coalesce(text, '')) AS text
FROM conversations GROUP BY conv_id
"""


def chat_jsonl_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Export chat fine-tuning files to ``chats.jsonl``, with one line per conversation regardless of its length."""
    output_dir = out_dir or new_workspace_path(spark, "chats")
    turns = read_table(spark, data_dir, "conversations")
    return write_chat_jsonl(turns, f"{output_dir}/chats.jsonl", max_bytes=max_bytes)


def ingest_chat_files(
    spark: SparkSession, chat_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load chat fine-tuning files as one row per turn, and write malformed lines to ``rejected_lines``."""
    parsed = read_chat_jsonl(spark, chat_dir)
    write_output_tables(out_dir, rejected_lines=parsed.rejected)
    return parsed.turns


def rag_index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Loader = stand_ins.hashing_encoder,
) -> DataFrame:
    """Chunk and embed the documents, and write them as ``chunk_index``, partitioned for vector search."""
    return _write_partitioned_index(
        _documents(spark, data_dir), load_encoder, out_dir
    ).rows()


def _write_partitioned_index(
    documents: DataFrame,
    load_encoder: Loader,
    out_dir: str | None,
    precision: str = "float",
) -> StoredIndex:
    output_dir = out_dir or new_workspace_path(documents.sparkSession, "index")
    return retrieval.write_index(
        documents, load_encoder, f"{output_dir}/chunk_index", precision
    )


def _load_or_build_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None,
    load_encoder: Loader,
    keep_in: str | None = None,
) -> retrieval.ChunkIndex:
    """Load the index that ``rag_index_build`` wrote to ``index_dir``, or build one if no directory is given.

    A new index is partitioned if it is saved to ``keep_in``, or if this run has enough questions to justify the cost.
    """
    if index_dir:
        return StoredIndex.open(spark, f"{index_dir}/chunk_index")
    documents = _documents(spark, data_dir)
    if (
        keep_in
        or _read_questions(spark, data_dir).count() >= _MIN_QUESTIONS_TO_PARTITION_INDEX
    ):
        return _write_partitioned_index(
            documents,
            load_encoder,
            keep_in or create_scratch_dir(spark),
            precision="double",
        )
    return store(retrieval.build_index(documents, load_encoder, precision="double"))


def rag_question_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Loader = stand_ins.hashing_encoder,
    top_k: int = 2,
    index_dir: str | None = None,
) -> DataFrame:
    """Retrieve the ``top_k`` chunks for each question and build its prompt. Also writes the ranked ``sources``."""
    index = _load_or_build_index(spark, data_dir, index_dir, load_encoder)
    hits = store(
        retrieval.retrieve(_read_questions(spark, data_dir), index, load_encoder, top_k)
    )
    write_output_tables(out_dir, sources=hits.drop("question"))
    return retrieval.build_context(hits).selectExpr(
        "item_id",
        "sources[0].doc_id AS best_doc_id",
        "sources[0].score AS best_score",
        "context",
        "prompt",
    )


def rag_answer(
    spark: SparkSession,
    data_dir: str,
    load_encoder: Loader = stand_ins.hashing_encoder,
    load_model: Loader = stand_ins.word_chain_writer,
    index_dir: str | None = None,
) -> DataFrame:
    """Answer each question from its top two chunks with a caller-supplied language model, citing the sources."""
    index = _load_or_build_index(spark, data_dir, index_dir, load_encoder)
    return retrieval.rag_answer(
        _read_questions(spark, data_dir), index, load_encoder, load_model, top_k=2
    )


def corpus_question_answering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Loader = stand_ins.hashing_encoder,
    load_reader: Loader = stand_ins.overlap_reader,
    index_dir: str | None = None,
    questions: str | None = None,
) -> DataFrame:
    """Extract an answer span for each question from its top three chunks, and return it with its source.

    The ``chunk_index`` is loaded from ``index_dir`` if given, or else built and written. ``questions`` is the path of
    a Parquet table with ``item_id``, ``question`` and optionally ``context``; by default the benchmark texts are used.
    """
    index = _load_or_build_index(
        spark,
        data_dir,
        index_dir,
        load_encoder,
        keep_in=out_dir or new_workspace_path(spark, "index"),
    )
    questions_df = (
        spark.read.parquet(questions) if questions else _read_questions(spark, data_dir)
    )
    return retrieval.extractive_answers(questions_df, index, load_encoder, load_reader)
