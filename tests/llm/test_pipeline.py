"""Tests for the corpus pipeline with injected bad records, and for all jobs on empty or all-null tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from emberwick.cli import discover_jobs
from emberwick.llm import jobs
from emberwick.sources.tables import read_table
from emberwick.workspace import store
from tests.llm.corpus import byte_tokenizer, generate_text, split_words

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")
SUMMARY_JOBS = (jobs.shared_conversation_prefixes, jobs.phrase_collocations)


def write_tables(output_dir, schema_dir: str, **rows: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, small_dir, tmp_path
):
    # All texts and the toxic term are synthetic. The low-quality documents are deliberately corrupted prose.
    clean = {i: generate_text(i, 300) for i in range(30)} | {
        30: generate_text(30, 4000)
    }
    low_quality = {
        100 + i: generate_text(100 + i, 300).replace(" ", "### ") for i in range(12)
    }
    toxic = {
        150 + i: f"{generate_text(150 + i, 150)} Grump! {generate_text(170 + i, 150)}"
        for i in range(12)
    }
    benchmark_text = generate_text(200, 25)
    unique_text = generate_text(201, 300)
    injected = {
        300: clean[1],
        301: clean[30] + " the end",
        302: f"{unique_text} {' '.join(split_words(clean[2])[40:100])}",
        303: f"{generate_text(202, 150)} {benchmark_text} {generate_text(203, 150)}",
        304: None,
    }
    data_dir = write_tables(
        tmp_path,
        small_dir,
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in (clean | low_quality | toxic | injected).items()
        ],
        labels=[
            {
                "doc_id": doc_id,
                "quality": int(doc_id not in low_quality),
                "toxic": int(doc_id in toxic),
            }
            for doc_id in [*clean, *low_quality, *toxic]
            if doc_id % 4
        ],
        benchmark=[{"item_id": 0, "text": benchmark_text}],
    )
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    texts = {
        row.doc_id: tokenizer.decode(row.token_ids)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert texts == clean | {302: f"{unique_text} "}


def test_stages_preserve_schema_with_edge_cases_and_column_name_collisions(
    spark, corpus_dir
):
    colliding_cols = (
        "key",
        "row",
        "block",
        "kept",
        "n_words",
        "fingerprint",
        "label",
        "token_ids",
    )
    docs = read_table(spark, corpus_dir, "documents").withColumns(
        {name: F.lit("mine") for name in colliding_cols}
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == expected_dtypes
    assert docs.count() > 100 and docs.filter("n_chars != length(text)").isEmpty()
    assert (
        corpus_pipeline.encode_documents(spark, docs, corpus_dir).count()
        == docs.count()
    )


@pytest.mark.parametrize(
    "job",
    [*discover_jobs(jobs).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, small_dir, tmp_path, job):
    assert job(spark, write_tables(tmp_path, small_dir)).collect() == []


@pytest.mark.parametrize("job", SUMMARY_JOBS, ids=lambda job: job.__name__)
def test_summary_jobs_ignore_all_null_rows(spark, small_dir, tmp_path, job):
    assert (
        job(
            spark, write_tables(tmp_path, small_dir, **dict.fromkeys(TABLES, [{}, {}]))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs(jobs).values() if job not in SUMMARY_JOBS]
)
def test_row_level_jobs_return_one_result_per_all_null_row(
    spark, small_dir, tmp_path, job
):
    first, second = job(
        spark, write_tables(tmp_path, small_dir, **dict.fromkeys(TABLES, [{}, {}]))
    ).collect()
    assert first[0] is second[0] is None
