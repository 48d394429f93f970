"""Test substring deduplication against a brute-force index of all sliding windows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.substring_dedup import Anchoring, remove_repeated_passages
from tests.llm.corpus import (
    digest,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, get_physical_plan


def brute_force_duplicate_positions(rows, window):
    """Yield the document ID, words, and word positions to remove for each row."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        yield doc_id, words, {i + offset for i in starts for offset in range(window)}


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
def test_any_two_positions_share_an_anchor_offset_within_window(window):
    anchoring = Anchoring.for_window(window)
    for a in range(anchoring.period):
        for b in range(anchoring.period):
            offsets = range(window - anchoring.anchor + 1)
            assert any(
                {(a + offset) % anchoring.period, (b + offset) % anchoring.period}
                <= set(anchoring.cover)
                for offset in offsets
            )


def test_repeated_passages_job_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            digest(" ".join(word for i, word in enumerate(words) if i not in removed)),
        )
        for doc_id, words, removed in brute_force_duplicate_positions(
            read_sample_rows(corpus_dir), 13
        )
    ]
    assert sum(row[2] for row in expected) > 1000
    assert_rows(jobs.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize("window, alphabet", [(13, "ab"), (4, "abcdef")])
def test_finds_minimum_length_matches_at_every_alignment(spark, window, alphabet):
    rng = random.Random(window)
    passage = " ".join(split_words(generate_text(0, window)))
    rows = [
        (rng.randrange(150), " ".join(rng.choices(alphabet, k=rng.randrange(40))))
        for _ in range(200)
    ]
    rows += [
        (
            500 + i,
            f"{generate_text(500 + i, i)} {passage} {generate_text(900 + i, i % 3)}",
        )
        for i in range(100)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=8000
    )
    positions = F.flatten(
        F.transform("removed", lambda span: F.sequence(span.start, span.end - 1))
    )
    expected = [
        (doc_id, sorted(removed))
        for doc_id, _, removed in brute_force_duplicate_positions(rows, window)
    ]
    assert_rows(deduplicated_df.select("doc_id", positions), expected)


def test_preserves_whitespace_and_other_columns_and_shuffles_text_once(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny,  z a b c"), (3, None)]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("block", "row", "a.b", "N_Words")}
    )
    deduplicated_df = remove_repeated_passages(docs, 3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "block",
        "row",
        "a.b",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_rows(
        deduplicated_df,
        [
            (1, "a b c", "block", "row", "a.b", 3, 0, []),
            (2, " x\n\ny,  z ", "block", "row", "a.b", 9, 6, [(1, 4), (6, 9)]),
            (3, None, "block", "row", "a.b", 0, 0, []),
        ],
    )
    assert (
        get_physical_plan(deduplicated_df)
        .split("== Initial Plan ==")[0]
        .count("LocalTableScan")
        == 1
    )
