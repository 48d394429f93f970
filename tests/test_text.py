"""Tests for chunking, tokenization, prompts, retrieval, topic models and word vectors. All texts are synthetic."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberwick.models import stand_ins
from emberwick.models.text import fit_topic_classifier
from emberwick.operators import retrieval, text
from emberwick.plans import documents, messages
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    create_df_from_columns,
    read_parquet_rows,
)


def reference_chunks(document: str | None, max_chars: int) -> list[str]:
    chunks = []
    for line in filter(None, map(str.strip, (document or "").split("\n"))):
        if chunks and len(f"{chunks[-1]}\n{line}") <= max_chars:
            chunks[-1] += f"\n{line}"
        else:
            chunks.append(line)
    return chunks


def reference_embedding(chunk: str) -> np.ndarray:
    counts = np.zeros(384)
    for term in re.findall(r"\w\w+", chunk.lower()):
        counts[int.from_bytes(hashlib.md5(term.encode()).digest()[:4]) % 384] += 1
    return counts / (np.linalg.norm(counts) or 1)


def build_expected_chunks(data_dir: str) -> list[tuple]:
    rows = read_parquet_rows(data_dir, "documents.parquet")
    return [
        (row["doc_id"], i, chunk, reference_embedding(chunk))
        for row in rows
        for i, chunk in enumerate(reference_chunks(row["text"], 800))
    ]


@pytest.mark.parametrize("limit", [1, 5, 12])
def test_chunk_text_matches_greedy_line_packing(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab😀\n\n \t\r\xa0\x85", k=rng.randint(0, 60)))
        for _ in range(300)
    ] + [None]
    chunks_df = text.chunk_text(
        create_df_from_columns(spark, key=range(len(texts)), text=texts),
        "text",
        ["key"],
        limit,
    )
    assert_rows(
        chunks_df,
        [
            (key, *chunk)
            for key, document in enumerate(texts)
            for chunk in enumerate(reference_chunks(document, limit))
        ],
    )


def test_term_counts_ignores_out_of_vocabulary_terms(spark):
    vocabulary = text.build_vocabulary(
        create_df_from_columns(spark, term=["tea", "jam", "tea"])
    )
    counts_df = text.term_counts(
        create_df_from_columns(spark, key=[1], text=["Tea, toast, TEA"]),
        "key",
        "text",
        vocabulary,
    )
    assert_rows(counts_df, [(1, "tea", 1, 2)])


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_chunk_index_matches_reference(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        documents.rag_index_build(spark, data_dir, out_dir),
        build_expected_chunks(data_dir),
        tolerance=1e-6,
    )
    assert len(read_parquet_rows(out_dir, "chunk_index")) == len(
        build_expected_chunks(data_dir)
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_rag_contexts_match_brute_force_retrieval(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    chunks = build_expected_chunks(data_dir)
    expected = []
    for item in read_parquet_rows(data_dir, "benchmark.parquet"):
        query = reference_embedding(item["text"])
        (_, top_chunk), (_, second_chunk) = sorted(
            (-round(chunk[3] @ query, 6), chunk) for chunk in chunks
        )[:2]
        context = f"{top_chunk[2]}\n\n---\n\n{second_chunk[2]}"[-2000:]
        prompt = retrieval.QUESTION_PROMPT.format(
            context=context, question=item["text"]
        )
        expected.append(
            (item["item_id"], top_chunk[0], top_chunk[3] @ query, context, prompt)
        )
    assert_rows(
        documents.rag_question_context(spark, data_dir, out_dir),
        expected,
        tolerance=1e-6,
    )
    assert len(read_parquet_rows(out_dir, "sources")) == 2 * len(expected)


@pytest.mark.parametrize(("top_k", "hits"), [(0, 1), (9, 4), ("2", 2), ("many", 3)])
def test_retrieve_coerces_and_clamps_top_k(spark, top_k, hits):
    index_df = retrieval.build_index(
        create_df_from_columns(spark, doc_id=range(4), text=["tea"] * 4),
        stand_ins.hashing_encoder,
    )
    retrieved_df = retrieval.retrieve(
        create_df_from_columns(spark, item_id=[1], question=["tea?"]),
        index_df,
        stand_ins.hashing_encoder,
        top_k,
    )
    assert_rows(retrieved_df.select("place", "doc_id"), enumerate(range(hits), 1))


def test_rag_answers_from_stored_index_include_sources(spark, awkward_dir, out_dir):
    def load_model():
        return lambda prompts, **_: [
            f" {prompt.splitlines()[4]} " for prompt in prompts
        ]

    documents.rag_index_build(spark, awkward_dir, out_dir)
    answers_df = documents.rag_answer(
        spark, awkward_dir, load_model=load_model, index_dir=out_dir
    )
    answer = answers_df.filter("item_id = 7").first()
    assert (answer.answer, answer.error) == ("Ab second", None)
    assert [(source.place, source.doc_id) for source in answer.sources] == [
        (1, 0),
        (2, 1),
    ]


def test_extractive_answers_match_brute_force_span_search(spark, small_dir, out_dir):
    chunks = build_expected_chunks(small_dir)
    expected = []
    for item in read_parquet_rows(small_dir, "benchmark.parquet"):
        query, query_terms, spans = (
            reference_embedding(item["text"]),
            set(re.findall(r"[^\W_]+", item["text"])),
            [],
        )
        for rank, (_, chunk) in enumerate(
            sorted((-round(chunk[3] @ query, 6), chunk) for chunk in chunks)[:3]
        ):
            tokens = list(re.finditer(r"[^\W_]+", chunk[2]))
            spans += [
                (
                    -len(start_token[0]) * (start_token[0] in query_terms)
                    - len(end_token[0]),
                    rank,
                    start_token.start(),
                    end_token.end(),
                    *chunk[:3],
                )
                for i, start_token in enumerate(tokens)
                for end_token in tokens[i : i + 15]
            ]
        neg_score, _, start, end, doc_id, chunk_no, chunk = min(spans)
        expected.append(
            (item["item_id"], doc_id, chunk_no, -neg_score, chunk[start:end])
        )
    assert_rows(
        documents.corpus_question_answering(spark, small_dir, out_dir), expected
    )

    custom_questions_df = create_df_from_columns(
        spark, item_id=[1, 2], question=["a", None], context=["a longest word", "?"]
    )
    custom_questions_df.write.parquet(f"{out_dir}/questions")
    answers_df = documents.corpus_question_answering(
        spark, small_dir, index_dir=out_dir, questions=f"{out_dir}/questions"
    )
    assert_rows(
        answers_df, [(1, None, None, 8.0, "a longest"), (2, None, None, None, None)]
    )


def test_tokenization_round_trips_and_pads_to_fixed_length(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], messages.VOCABULARY_FILE)
    texts = ["Tabs\tand 😀 <|endoftext|>", "word " * 40, None]
    df = create_df_from_columns(spark, key=range(3), text=texts)
    complete_row, truncated_row, null_row = (
        text.tokenize_padded(df, "text", tokenizer_path, messages.PAD_ID, ["key"], 24)
        .orderBy("key")
        .collect()
    )
    assert (
        Tokenizer.from_file(tokenizer_path).decode(
            complete_row.input_ids[: complete_row.token_count]
        )
        == texts[0]
    )
    assert (truncated_row.token_count, null_row.token_count) == (24, 0)
    for row in (complete_row, truncated_row, null_row):
        assert row.attention_mask == [1] * row.token_count + [0] * (
            24 - row.token_count
        )
        assert row.attention_mask == [
            int(token_id != messages.PAD_ID) for token_id in row.input_ids
        ]


def test_each_complaint_is_tokenized_once(spark, awkward_dir):
    lengths_df = messages.tokenize_padded(spark, awkward_dir).select(
        "message_id", F.size("input_ids")
    )
    assert_rows(lengths_df, [(message_id, 512) for message_id in range(10, 16)])


def test_topic_classifier_accuracy_on_held_out_complaints(spark, medium_dir):
    complaints_df = (
        spark.read.parquet(f"{medium_dir}/inbox_messages.parquet")
        .filter("topic IS NOT NULL")
        .distinct()
    )
    model = fit_topic_classifier(
        complaints_df.filter("message_id % 4 > 0"), "body", "topic", messages.TOPICS
    )
    predictions_pdf = to_sorted_pandas(
        model.transform(complaints_df.filter("message_id % 4 = 0"), "body"),
        "message_id",
    )
    assert (predictions_pdf.topic == predictions_pdf.predicted).mean() >= 0.85


def test_topic_ids_are_preserved_when_a_class_has_no_examples(spark, awkward_dir):
    predictions_pdf = to_sorted_pandas(
        messages.complaint_topic_classifier(spark, awkward_dir), "message_id"
    )
    assert predictions_pdf.loc[0, ["actual", "predicted", "topic_name"]].tolist() == [
        2,
        2,
        "delivery",
    ]
    assert (
        len(predictions_pdf) == 6 and predictions_pdf.confidence.between(1 / 3, 1).all()
    )
