"""Tests for the persisted vector index, clustered by cell. The chunks and questions are synthetic."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from emberwick.models.stand_ins import hashing_encoder, overlap_reader
from emberwick.operators import retrieval, stored_index
from emberwick.operators.stored_index import StoredIndex
from emberwick.plans import documents
from emberwick.sources.tables import DOCUMENTS_SCHEMA
from emberwick.workspace import create_small_df, store
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    create_df_from_columns,
    collect_sorted_rows,
)

_RNG = np.random.default_rng(4)
TOPIC_VECTORS = _RNG.normal(size=(24, 32))
CHUNK_VECTORS = (
    np.repeat(TOPIC_VECTORS, 100, axis=0) + 0.1 * _RNG.normal(size=(2400, 32))
) * _RNG.uniform(0.9, 1.1, (2400, 1))
CHUNK_VECTORS[[5, 2000]], CHUNK_VECTORS[700:750] = 0, CHUNK_VECTORS[750]
TEXTS = [f"topic{i % 24} " * 3 + f"word{i} item{i % 97}" for i in range(6000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("index")
    key_columns = {"doc_id": np.arange(2400) // 4, "chunk_no": np.arange(2400) % 4}
    chunks_df = create_df_from_columns(
        spark,
        **key_columns,
        chunk=[f"chunk {i}" for i in range(2400)],
        embedding=CHUNK_VECTORS,
    )
    StoredIndex.write(chunks_df, retrieval.CHUNK_KEY, f"{path}/chunks")
    return path


def _brute_force_top_k(query: np.ndarray, k: int) -> list[tuple]:
    scores = CHUNK_VECTORS @ query
    top_indices = np.argsort(-scores.round(6), kind="stable")[:k].tolist()
    return [
        (*divmod(chunk_idx, 4), scores[chunk_idx], rank)
        for rank, chunk_idx in enumerate(top_indices, 1)
    ]


def test_scores_do_not_exceed_cell_upper_bound(spark, folder):
    index = StoredIndex.open(spark, f"{folder}/chunks")
    indexed_pdf = to_sorted_pandas(index.filed, "doc_id", "chunk_no")
    queries = np.vstack([TOPIC_VECTORS, -TOPIC_VECTORS, CHUNK_VECTORS[::7]])
    np.testing.assert_array_equal(np.stack(indexed_pdf.embedding), CHUNK_VECTORS)
    assert (
        queries @ CHUNK_VECTORS.T <= index.cones.bounds(queries)[:, indexed_pdf.cell]
    ).all()


@pytest.mark.parametrize(("k", "broadcast_bytes"), [(3, 0), (3, 2**20), (400, 2**20)])
def test_search_matches_brute_force(spark, folder, k, broadcast_bytes):
    queries = np.vstack(
        [
            TOPIC_VECTORS[:5],
            -3 * TOPIC_VECTORS[5],
            CHUNK_VECTORS[750],
            np.zeros(32),
            TOPIC_VECTORS[8] + TOPIC_VECTORS[9],
        ]
    )
    queries_df = create_df_from_columns(
        spark, query=[None, *range(1, len(queries))], vector=queries
    )
    hits_df = StoredIndex.open(spark, f"{folder}/chunks").search(
        queries_df, k, 6, broadcast_bytes
    )
    expected = [
        (query_id or None, *hit)
        for query_id, query in enumerate(queries)
        for hit in _brute_force_top_k(query, k)
    ]
    assert_rows(
        hits_df.select("query", "doc_id", "chunk_no", "score", "place"), expected
    )


def test_retrieval_for_two_topics_prunes_most_files(spark, folder, tmp_path):
    """Truncate files with no chunks near the queried topics so that scanning them would fail."""
    shutil.copytree(folder, tmp_path / "copy")
    index = StoredIndex.open(spark, f"{tmp_path}/copy/chunks")
    topic_vectors = TOPIC_VECTORS
    nearest_partitions = {
        f"folder={partition_id}"
        for partition_id in index.cones.folders[
            index.cones.nearest(2, TOPIC_VECTORS[[3, 11]]).any(axis=0)
        ]
    }
    files = list(Path(tmp_path, "copy", "chunks").glob("*/*.parquet"))
    prunable_files = [
        file for file in files if file.parent.name not in nearest_partitions
    ]
    for file in prunable_files:
        file.write_bytes(b"")
    assert len(prunable_files) > 0.6 * len(files)

    questions_df = create_df_from_columns(
        spark, item_id=[3, 11, 11], question=["3", "11", "11"]
    )
    hits_df = retrieval.retrieve(
        questions_df,
        index,
        lambda: lambda texts: topic_vectors[texts.astype(int)],
        top_k=2,
    )
    expected = [
        (
            topic,
            str(topic),
            doc_id,
            chunk_no,
            f"chunk {4 * doc_id + chunk_no}",
            score,
            rank,
        )
        for topic in (3, 11)
        for doc_id, chunk_no, score, rank in _brute_force_top_k(TOPIC_VECTORS[topic], 2)
    ]
    assert_rows(hits_df, expected)


def test_stored_index_contexts_match_full_scan(spark, small_dir, out_dir):
    documents.rag_index_build(spark, small_dir, out_dir)
    full_scan_rows = collect_sorted_rows(
        documents.rag_question_context(spark, small_dir)
    )
    assert_rows(
        documents.rag_question_context(spark, small_dir, index_dir=out_dir),
        full_scan_rows,
        tolerance=1e-6,
    )


def test_index_build_stages_few_vectors_and_encodes_each_chunk_once(
    spark, tmp_path, out_dir, monkeypatch
):
    encode_log = tmp_path / "encoded"
    load_log = tmp_path / "loaded"
    scratch_tables = []

    def load_counting_encoder():
        encode = hashing_encoder(32)
        with open(load_log, "a") as file:
            file.write(f"{os.getpid()}\n")

        def encode_spy(texts):
            with open(encode_log, "a") as file:
                file.write("." * len(texts))
            return encode(texts)

        return encode_spy

    def store_spy(df):
        scratch_tables.append(store(df))
        return scratch_tables[-1]

    monkeypatch.setattr(stored_index, "store", store_spy)
    create_small_df(spark, enumerate(TEXTS), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert documents.rag_index_build(
        spark, str(tmp_path), out_dir, load_counting_encoder
    ).count() == len(TEXTS)
    assert sum(table.count() for table in scratch_tables) < len(TEXTS) / 4
    assert len(encode_log.read_text()) == len(TEXTS)
    worker_pids = load_log.read_text().split()
    assert len(worker_pids) == len(set(worker_pids))


@pytest.mark.parametrize(
    ("rows", "precision"),
    [
        pytest.param(
            [*enumerate(TEXTS[:900]), (None, "no id"), (5, "id again"), (6, TEXTS[6])],
            "float",
            id="odd ids",
        ),
        pytest.param(
            list(enumerate([None, " ", "?", "tea\n" * 300, *TEXTS[:5]] * 100)),
            "double",
            id="odd texts",
        ),
        pytest.param(
            list(enumerate([None] * 5000 + TEXTS[:3])), "float", id="mostly null texts"
        ),
        pytest.param(
            [(None, text) for text in TEXTS[:900]], "float", id="only null ids"
        ),
        pytest.param(list(enumerate([""] * 900)), "float", id="only blank texts"),
        pytest.param([], "float", id="no documents"),
    ],
)
def test_every_chunk_is_indexed_within_its_cell_bound(spark, out_dir, rows, precision):
    def load_encoder():
        encode = hashing_encoder(32)
        return lambda texts: encode(texts).tolist()

    corpus_df = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    retrieval.write_index(corpus_df, load_encoder, out_dir, precision)
    index = StoredIndex.open(spark, out_dir)
    flat_index_df = retrieval.build_index(corpus_df, load_encoder, precision=precision)
    assert index.rows().dtypes == flat_index_df.dtypes
    assert collect_sorted_rows(index.rows()) == collect_sorted_rows(flat_index_df)
    indexed_rows = index.filed.collect()
    assert index.cones.sizes.sum() == len(indexed_rows)
    for row in indexed_rows:
        vector = np.array(row.embedding)
        assert vector @ vector <= index.cones.bounds(vector[None])[0, row.cell]


def test_skewed_index_partition_is_split_across_write_tasks(
    spark, out_dir, many_partitions
):
    corpus_df = create_small_df(
        spark, enumerate(["the same text"] * 3000 + TEXTS[:300]), DOCUMENTS_SCHEMA
    ).coalesce(1)
    retrieval.write_index(corpus_df, hashing_encoder, out_dir)
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(out_dir).glob("*/*.parquet")
    ]
    assert sum(rows_per_file) == 3300
    assert max(rows_per_file) < 1500


@pytest.mark.parametrize("topics", [0, 2, 24])
def test_answers_to_edge_case_questions_match_full_scan(spark, folder, topics):
    index = StoredIndex.open(spark, f"{folder}/chunks")
    vectors = np.vstack([TOPIC_VECTORS, np.zeros(32)])

    def load_encoder():
        return lambda texts: vectors[[int(text or -1) for text in texts]]

    edge_case_rows = (
        [(None, "1"), (0, "0"), (0, "1"), (98, None), (99, "")] if topics else []
    )
    rows = [*((topic, str(topic)) for topic in range(topics)), *edge_case_rows]
    questions_df = create_small_df(spark, rows, "item_id bigint, question string")
    expected = collect_sorted_rows(
        retrieval.extractive_answers(
            questions_df, index.rows(), load_encoder, overlap_reader
        )
    )
    assert len(expected) == len(dict(rows))
    assert_rows(
        retrieval.extractive_answers(questions_df, index, load_encoder, overlap_reader),
        expected,
    )
