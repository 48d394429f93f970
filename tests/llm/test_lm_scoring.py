"""Tests for language-model scoring against reference implementations of the formulas."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.context_tree import compute_code_lengths, partition_nibbles
from emberwick.llm.lm_scoring import score_documents
from emberwick.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_sorted_pandas, assert_rows


def extract_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    ``prefix`` holds the earlier bits of the same byte, and ``context`` the previous ``depth`` bytes, most recent first.
    """
    data = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:j], data[i - depth : i][::-1], int(bits[j])) for j in range(8)
        )


def log_weighted(events, level, depth):
    """Return a context-tree node's log weighted probability, using the sequential Krichevsky-Trofimov estimator."""
    log_kt, bit_counts = 0.0, [0, 0]
    for _, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if level == depth:
        return log_kt
    children = defaultdict(list)
    for event in events:
        children[event[0][level]].append(event)
    return np.logaddexp(
        log_kt,
        sum(log_weighted(child, level + 1, depth) for child in children.values()),
    ) - math.log(2)


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_context_tree_weighting(spark, depth):
    rows = list(
        enumerate(
            [
                generate_text(0, 25, 30),
                generate_text(1, 12, 30),
                "abababab",
                None,
                "Kalo mir ab",
                "語 ?",
                "",
            ]
        )
    )
    trees = defaultdict(list)
    for _, text in rows[:4]:
        for prefix, *event in extract_bit_contexts(text, depth):
            trees[prefix].append(event)
    root_log_probs = defaultdict(
        float,
        {prefix: log_weighted(events, 0, depth) for prefix, events in trees.items()},
    )
    expected = []
    for doc_id, text in rows:
        bit_contexts = list(extract_bit_contexts(text, depth))
        log_prob = sum(
            log_weighted([*trees[prefix], event], 0, depth) - root_log_probs[prefix]
            for prefix, *event in bit_contexts
        )
        expected.append(
            (
                doc_id,
                log_prob / math.log(10),
                -log_prob / math.log(2) / (len(bit_contexts) / 8),
            )
        )
    docs = documents(spark, rows).withColumn("score", F.lit("old"))
    scored_df = score_documents(
        docs, F.when(F.col("doc_id") < 4, True), depth, block_bytes=300
    )
    assert_rows(scored_df.select("doc_id", "score", "bits_per_byte"), expected)


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    counts = {b"abcd": 40, b"abce": 3, b"xbcd": 7, b"zzzz": 10**12}
    ngrams = [
        context + bytes([byte])
        for context in (b"abc", b"xbc", b"zzz", b"qqc", b"new")
        for byte in range(256)
    ]
    rows = [(int.from_bytes(ngram, "little"), counts.get(ngram, 0)) for ngram in ngrams]
    code_lengths = compute_code_lengths(
        create_small_df(spark, rows, "key bigint, value bigint"), 3
    )
    totals = code_lengths.groupBy(F.col("key") % 2**24).agg(
        F.sum(F.pow(2, -F.col("value"))).alias("total")
    )
    assert_rows(totals.select("total"), [(1.0,)] * 5)


def test_ngrams_of_skewed_context_are_balanced_across_groups(spark):
    context = int.from_bytes(b"e ", "little") << 8
    ngrams = spark.range(2**16).selectExpr(
        f"shiftleft(id div 256, 24) + {context} + id % 256 AS key", "1 AS value"
    )
    sizes = [
        size
        for _, size in partition_nibbles(ngrams, 3, 4096)
        .groupBy("group")
        .count()
        .collect()
    ]
    assert sizes == [2**12] * 17


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert_rows(scored_df, [(1, False, 3, 0, 0, 0.0, -32 * math.log10(2), 8.0)])


def test_job_counts_unigrams_and_predicts_held_out_text(spark, corpus_dir):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*split_words(lowercase_ascii(text)), None],
        )
        for doc_id, text in read_sample_rows(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    ]
    scored_df = spark.createDataFrame(
        jobs.language_model_scores(spark, corpus_dir).toArrow()
    )
    assert_rows(scored_df.drop("score", "bits_per_byte"), expected)
    scored_pdf = to_sorted_pandas(scored_df, "doc_id")
    assert (scored_pdf.score < 0).all() and scored_pdf.bits_per_byte[
        scored_pdf.held_out
    ].median() < 2.6
