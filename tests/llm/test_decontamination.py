"""Tests for benchmark contamination detection against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.decontamination import (
    BROADCAST_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from emberwick.sources.tables import read_table
from tests.llm.corpus import (
    digest,
    documents,
    lowercase_ascii,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, get_physical_plan, read_parquet_rows


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions |= set(range(i, i + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        ), bool(hit_positions)


def test_job_matches_brute_force(spark, corpus_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(corpus_dir, "benchmark.parquet")
    ]
    expected = [
        (doc_id, n_words, len(hits), len(ids), digest(",".join(ids)), contaminated)
        for doc_id, n_words, hits, ids, contaminated in brute_force_contamination(
            read_sample_rows(corpus_dir), items
        )
    ]
    assert 3 < sum(row[-1] for row in expected) < len(expected) / 2
    assert_rows(jobs.benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_finds_items_of_any_length_at_any_offset_in_long_texts(spark, broadcast_bytes):
    rng = random.Random(5)

    def make_text(length, alphabet="abC"):
        return " ".join(rng.choices(alphabet, k=length))

    items = [(length, make_text(length)) for length in (*range(4, 13), 521, 522, 1100)]
    items += [
        (1, "x"),
        (2, "y, a"),
        (3, "z z z"),
        (None, make_text(8)),
        (5, make_text(5)),
        (0, None),
        (0, "..."),
    ]
    rows = [
        (i % 50, make_text(rng.choice([0, 3, 9, 10, 512, 521, 522, 1500])))
        for i in range(60)
    ]
    rows += [(100 + i, "q " * (500 + i) + items[6][1]) for i in range(25)] + [
        (None, make_text(300, "axyz")),
        (1, None),
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 10, broadcast_bytes
    )
    assert_rows(result_df.drop("text"), brute_force_contamination(rows, items))


def test_preserves_clean_documents_and_input_columns(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (2, generate_text(1, 9)),
        (None, None),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("key", "found", "contaminated")}
    )
    benchmark = make_benchmark_df(
        spark, [(1, generate_text(1, 10).title().replace("É", "é"))]
    )
    assert_rows(
        drop_contaminated(docs, benchmark), [(*row, 0, 0, 0) for row in rows[1:]]
    )
    result_df = find_contamination(docs, benchmark).select(
        "key", "found", "contaminated"
    )
    assert_rows(result_df, [(0, 0, True)] + [(0, 0, False)] * 4)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)


def test_search_plan_avoids_shuffles_python_udfs_and_cross_joins(spark):
    index = BenchmarkIndex(make_benchmark_df(spark, [(1, generate_text(1, 20))]))
    plan = get_physical_plan(
        index.occurrences(index.sift(documents(spark, [(1, generate_text(1, 30))])))
    )
    assert not re.search(
        "hashpartitioning|Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )


def test_prefilter_reduces_join_input_when_benchmark_is_too_large_to_broadcast(
    spark, medium_dir
):
    docs, benchmark = (
        read_table(spark, medium_dir, name) for name in ("documents", "benchmark")
    )
    candidates_df = BenchmarkIndex(benchmark, broadcast_bytes=0).sift(docs)
    assert "hashpartitioning" not in get_physical_plan(candidates_df)
    (candidate_bytes,) = candidates_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    assert candidate_bytes < 0.2 * docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert "regexp" not in get_physical_plan(find_contamination(docs, benchmark))
