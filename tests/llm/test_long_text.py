"""Tests on a synthetic multi-megabyte document and a short document that duplicates its ending."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberwick.llm import bpe
from emberwick.llm.decontamination import find_contamination
from emberwick.llm.lm_scoring import score_documents
from emberwick.llm.substring_dedup import remove_repeated_passages
from emberwick.workspace import store
from tests.llm.corpus import byte_tokenizer, digest, documents, generate_text
from tests.support import assert_rows

WORDS, ENDING = 500_000, generate_text(2, 20)


@pytest.fixture(scope="module")
def text():
    return f"{generate_text(1, WORDS - 20)} {ENDING}"


@pytest.fixture(scope="module")
def docs(spark, text):
    assert len(text) > 4 * 2**20
    return store(documents(spark, [(1, text), (2, ENDING)]))


def test_long_text_encoding_matches_tokenizers_library(docs, text):
    ids = (
        Tokenizer.from_file(byte_tokenizer()).encode(text, add_special_tokens=False).ids
    )
    encoded_df = bpe.encode_with_digests(docs.filter("doc_id = 1"), byte_tokenizer())
    assert_rows(
        encoded_df.select("n_tokens", "ids_sha256"),
        [(len(ids), digest(",".join(map(str, ids))))],
    )


def test_detects_duplicates_and_contamination_at_end_of_long_text(docs):
    assert_rows(
        remove_repeated_passages(docs).select("n_words", "n_removed"),
        [(WORDS, 0), (20, 20)],
    )
    result_df = find_contamination(
        docs, docs.filter("doc_id = 2").withColumnRenamed("doc_id", "item_id")
    )
    assert_rows(
        result_df.select("hit_words"),
        [(list(range(WORDS - 20, WORDS)),), (list(range(20)),)],
    )


def test_scores_every_word_of_long_text(docs):
    scored_df = score_documents(docs, F.col("doc_id") == 1)
    assert_rows(
        scored_df.select("n_known", "train_tokens"),
        [(WORDS + 1, WORDS + 1), (21, WORDS + 1)],
    )
