"""Test token encoding, decoding and counting against the tokenizers library applied to unsplit texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from emberwick.llm import bpe, jobs, subwords
from emberwick.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_section_tokens,
    concat_fields_with_sections,
)
from emberwick.llm.token_files import read_token_files, write_token_files
from emberwick.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    digest,
    documents,
    make_edge_case_rows,
    generate_text,
    make_trailing_whitespace_rows,
    read_sample_rows,
    word_tokenizer,
)
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\t\r.,!'<|>=07aAsßÉя",
    "  ",
    "'ll",
    "the",
    "aaaa",
    "é",
    "́",
    "̸",
    "\xa0",
    " ",
    "Σ",
    "İ",
    "語",
    "😀",
]
TEXTS_STRATEGY = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from([*FRAGMENTS, "<|endoftext|>"]),
        st.sampled_from([1] * 12 + [2, 3, 150]),
    ),
    max_size=120,
).map("".join)


@cache
def tool(kind: type, path: str):
    return kind(Path(path).read_text())


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def whole(text: str | None, path: str):
    return library(path).encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("tokenizer", [byte_tokenizer, word_tokenizer])
@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS_STRATEGY | st.none(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = tool(subwords.Encoder, tokenizer())
    expected = [whole(text, tokenizer()) for text in texts]
    assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    spans = encoder.spans(pa.array(texts, pa.string()))
    text_offsets = np.repeat(spans.text_bounds[:-1], np.diff(spans.token_bounds))
    actual_spans = list(
        zip(spans.starts - text_offsets, spans.ends - text_offsets, strict=True)
    )
    assert actual_spans == [span for encoding in expected for span in encoding.offsets]


@pytest.mark.parametrize(("step", "partitions"), [(1, 1), (-1, 1), (1, 7)])
def test_tokenization_is_independent_of_adjacent_rows(spark, out_dir, step, partitions):
    rows = make_trailing_whitespace_rows()[::step]
    docs = documents(spark, rows).repartition(partitions)
    ids_by_doc = {i: whole(t, byte_tokenizer()).ids for i, t in rows}
    assert_rows(
        bpe.encode(docs, byte_tokenizer()).select("doc_id", "token_ids"),
        ids_by_doc.items(),
    )
    assert_rows(
        corpus_pipeline.encode_documents(spark, docs, "").select("doc_id", "token_ids"),
        ids_by_doc.items(),
    )

    _, single_section = concat_fields_with_sections(F.col("text"))
    counts_df = count_section_tokens(docs, single_section, byte_tokenizer())
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(i, len(ids)) for i, ids in ids_by_doc.items()],
    )

    write_token_files(docs, out_dir, byte_tokenizer(), 1)
    packed_rows = [
        (i, np.array([*ids, 1], "<u4").tobytes()) for i, ids in ids_by_doc.items()
    ]
    assert_rows(
        read_token_files(spark, out_dir).select("doc_id", "token_ids"), packed_rows
    )


def test_multi_megabyte_text_encoding_matches_reference(spark):
    text = "\n\n".join([generate_text(0, 20_000)] * 30)
    token_ids = bpe.encode(documents(spark, [(1, text)]), byte_tokenizer()).toArrow()[
        "token_ids"
    ][0]
    assert (
        len(text) > 5_000_000
        and token_ids.values.to_numpy().tolist() == whole(text, byte_tokenizer()).ids
    )


def test_encoding_is_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(subwords, "_MEMORY_BYTES", 2000)
    encoder = subwords.Encoder(Path(byte_tokenizer()).read_text())
    for seed in range(4):
        text = generate_text(seed, 500, 300)
        assert encoder.ids(pa.array([text])).to_pylist() == [
            whole(text, byte_tokenizer()).ids
        ]


def test_non_splittable_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = (
        library(byte_tokenizer())
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(EDGE_CASE_TEXTS[5], add_special_tokens=False)
        .ids
    )
    assert subwords.Encoder(tokenizer_json).ids(
        pa.array([EDGE_CASE_TEXTS[5]])
    ).to_pylist() == [expected]


@settings(deadline=None, database=None, max_examples=200)
@given(text=TEXTS_STRATEGY, leaf_bytes=st.integers(1, 400))
def test_merged_chunk_encodings_match_full_text_encoding(text, leaf_bytes):
    chunks = bpe.bisect_text(text.encode(), leaf_bytes)
    assert b"".join(chunks) == text.encode()
    encoded_chunks = [
        np.array(whole(chunk.decode(), byte_tokenizer()).ids, np.int32)
        for chunk in chunks
    ]
    assert (
        tool(bpe.Joiner, byte_tokenizer()).concatenate(encoded_chunks).tolist()
        == whole(text, byte_tokenizer()).ids
    )


@settings(deadline=None, database=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)), max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_reference(lists):
    decoded = tool(bpe.Decoder, byte_tokenizer()).texts(
        pa.array(lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library(byte_tokenizer()).decode(ids, skip_special_tokens=False)
        for ids in lists
    ]


def test_long_texts_without_word_boundaries_round_trip_in_chunks(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 5001),
        (2, "語" * 3000),
        (3, " " * 999 + "x"),
        (4, "0123456789" * 400),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows).withColumn("leaf", F.lit("x")),
        byte_tokenizer(),
        leaf_bytes=200,
    )
    expected = [
        (doc_id, whole(text, byte_tokenizer()).ids, text or "") for doc_id, text in rows
    ]
    assert_rows(bpe.decode(encoded_df, byte_tokenizer()), expected)


def test_decode_skips_null_and_invalid_ids(spark):
    df = create_small_df(
        spark, [(None, 1), ([None, -1, 64], 2)], "token_ids array<bigint>, decoded int"
    )
    assert_rows(bpe.decode(df, byte_tokenizer()).select("decoded"), [("",), ("a",)])


def test_encode_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="not byte-level"):
        bpe.encode(documents(spark, []), word_tokenizer())


def test_round_trip_job_digests_match_reference(spark, corpus_dir):
    encoded_rows = [
        (doc_id, text or "", whole(text, byte_tokenizer()).ids)
        for doc_id, text in read_sample_rows(corpus_dir)
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded_rows
    ]
    assert_rows(jobs.bpe_round_trip(spark, corpus_dir), expected)


def reference_token_allocation(
    rule: str, token_span: tuple[int, int], section: range
) -> float:
    char_offsets = range(*token_span)
    if rule == "proportional":
        return sum(offset in section for offset in char_offsets) / len(char_offsets)
    char_index = {
        "first_character": 0,
        "last_character": -1,
        "majority": (len(char_offsets) - 1) // 2,
    }[rule]
    return float(char_offsets[char_index] in section)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_match_brute_force(spark, rule):
    sections = [
        (0, 2),
        (2, 3),
        (3, 17),
        (10, 40),
        (40, 40),
        (30, 20),
        (-3, 5),
        (None, 9),
        (25, None),
    ]
    rows = [
        (doc_id, text, sections, "old") for doc_id, text in make_edge_case_rows()
    ] + [(1, "no sections", None, "old")]
    schema = "doc_id bigint, text string, parts array<struct<a:bigint, b:bigint>>, N_TOKENS string"
    counts_df = count_section_tokens(
        create_small_df(spark, rows, schema), F.col("parts"), byte_tokenizer(), rule
    )
    expected = []
    for doc_id, text, doc_sections, _ in rows:
        token_spans = whole(text, byte_tokenizer()).offsets
        ranges = [
            range(a or 0, 10**9 if b is None else max(a or 0, b))
            for a, b in doc_sections or []
        ]
        counts = [
            sum(
                (
                    reference_token_allocation(rule, span, section)
                    for span in token_spans
                ),
                0.0,
            )
            for section in ranges
        ]
        bounds = {
            bound for section in ranges for bound in (section.start, section.stop)
        }
        expected.append(
            (
                doc_id,
                len(token_spans),
                counts,
                sum(any(a < bound < b for bound in bounds) for a, b in token_spans),
            )
        )
    assert_rows(counts_df.drop("text", "parts"), expected)


def test_token_spanning_two_fields_is_counted_once(spark):
    text, sections = concat_fields_with_sections(
        F.col("title"), F.col("note"), F.col("body"), separator=""
    )
    df = create_small_df(
        spark, [("inform", None, "ation now")], "title string, note string, body string"
    )
    counts_df = count_section_tokens(
        df.withColumn("text", text), sections, byte_tokenizer()
    )
    assert_rows(
        counts_df.select("n_tokens", "section_tokens", "n_crossing"),
        [(2, [1.0, 0.0, 1.0], 1)],
    )


def test_section_counts_sum_to_document_token_count(spark, corpus_dir):
    counts_df = jobs.section_token_counts(spark, corpus_dir)
    expected_counts = [
        (doc_id, len(whole(text, byte_tokenizer())))
        for doc_id, text in read_sample_rows(corpus_dir)
    ]
    totals_df = counts_df.selectExpr(
        "doc_id", "n_tokens", "headline_tokens + lead_tokens + body_tokens"
    )
    assert_rows(
        totals_df,
        [(doc_id, n_tokens, n_tokens) for doc_id, n_tokens in expected_counts],
    )
