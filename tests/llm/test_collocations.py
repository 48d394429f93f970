"""Tests for phrase counts and collocations against a brute-force n-gram count. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberwick.llm import collocations as module
from emberwick.llm import jobs
from emberwick.llm.collocations import (
    PhraseCounter,
    find_collocations,
    rank_collocations,
)
from emberwick.llm.hat_trie import HatTrie
from emberwick.llm.sorted_runs import Run
from emberwick.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, lowercase_ascii, generate_text
from tests.support import assert_matches_sql, assert_rows, read_parquet_rows

DOCS_SCHEMA = "lang string, text string"


def count_phrases(rows, max_words=4) -> Counter:
    """Count n-grams, keyed by ``(lang, *words)``. The key ``(lang,)`` holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = [
                (i, i + size)
                for i in range(len(words))
                for size in range(max_words + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, *words[a:b])
                for a, b in spans
                if b <= len(words)
            )
    return counts


def brute_force_collocations(rows, min_count=30, top=2000) -> list[tuple]:
    freq = count_phrases(rows)
    candidates = {
        key: count for key, count in freq.items() if len(key) > 2 and count >= min_count
    }
    subsumed, scored_by_lang = set(), {}
    for (lang, *words), count in candidates.items():
        subphrases = {
            (lang, *words[i:j]) for i in range(4) for j in range(i + 2, 5)
        } - {(lang, *words)}
        subsumed |= {key for key in subphrases if 100 * count >= 80 * freq[key]}
    for lang, *words in candidates.keys() - subsumed:
        count, splits = freq[lang, *words], [
            (freq[lang, *words[:k]], freq[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(splits, key=lambda pair: 2_000_000 * count // sum(pair))
        row = (
            " ".join(words),
            count,
            left,
            right,
            freq[lang,],
            2_000_000 * count // (left + right),
        )
        scored_by_lang.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, scored in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda row: (-row[-1], -row[1], row[0].encode()))[:top],
            1,
        )
    ]


def make_mixed_rows() -> list[tuple]:
    rows = [
        (["en", "de", None, "und", ""][i % 5], generate_text(i, 300, 12))
        for i in range(40)
    ]
    rows += [("en", " ".join(f"One Of the w{i}" for i in range(400))), ("tiny", "x")]
    return rows + [
        ("odd", text)
        for text in [*EDGE_CASE_TEXTS, "a\tb;c d:e f?g h\x0bi é ü 😀 ￿ z"] * 6
    ]


def test_hat_trie_preserves_counts_when_containers_burst():
    ids = np.minimum(np.random.default_rng(0).zipf(1.6, (5, 30_000)) - 1, 2**21 - 1)
    trie = HatTrie(5, container_keys=64)
    for batch in np.array_split(ids, 7, axis=1):
        trie.add(batch)
    keys, counts = trie.entries()
    assert len(counts) == len(trie) and dict(
        zip(map(tuple, keys.T), counts, strict=True)
    ) == Counter(map(tuple, ids.T))
    depths, sizes = zip(*trie.shape(), strict=True)
    assert max(sizes) <= 64 and min(depths) == 0 and max(depths) >= 3


def test_sorted_runs_round_trip_through_split_serialize_and_merge():
    rng = np.random.default_rng(1)
    words = pa.array([b"", *[str(i).encode() for i in rng.permutation(70_000)]])
    run = Run.of(
        words,
        np.minimum(rng.zipf(1.1, (5, 50_000)) - 1, 70_000),
        rng.integers(1, 2**40, 50_000),
    )
    decoded_keys = [tuple(run.words.take(column).to_pylist()) for column in run.ids.T]
    assert decoded_keys == sorted(set(decoded_keys))
    parts = [
        Run.from_bytes(part.to_bytes())
        for _, part in run.split(rng.integers(0, 9, len(run.counts)))
    ]
    merged = Run.merged([*parts, run])
    assert np.array_equal(merged.ids, run.ids) and np.array_equal(
        merged.counts, 2 * run.counts
    )


@pytest.mark.parametrize(
    "counter",
    [
        PhraseCounter(),
        PhraseCounter(partition_bytes=4000, spill_keys=100, container_keys=32),
        PhraseCounter(max_words=6, partition_bytes=3000, fan_out=3),
    ],
)
def test_counts_do_not_depend_on_spills_partitions_or_rounds(spark, counter):
    rows = make_mixed_rows()
    counts = count_phrases(rows, counter.max_words).items()
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, *words), n in counts
        if n >= 3 or not words
    ]
    assert_rows(
        counter.frequent_phrases(
            create_small_df(spark, rows, DOCS_SCHEMA).repartition(5), 3
        ),
        expected,
    )


def test_skewed_prefix_is_balanced_across_partitions(spark):
    docs = create_small_df(
        spark,
        [("en", " ".join(f"one of the w{i}." for i in range(20_000)))],
        DOCS_SCHEMA,
    )
    (run,) = PhraseCounter().runs(docs.toArrow().to_batches())
    partition_sizes = np.bincount(
        module._routing_hashes(run, PhraseCounter()._crowded_prefixes(docs, 1, 50)) % 50
    )
    assert partition_sizes.max() < 1.2 * partition_sizes.mean()


def test_collocations_handle_edge_cases_and_column_name_collisions(spark):
    rows = make_mixed_rows()
    docs = create_small_df(spark, rows, DOCS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("phrase", "a", "task", "rank")}
    )
    assert_rows(find_collocations(docs, min_count=4), brute_force_collocations(rows, 4))
    assert_rows(
        find_collocations(docs, min_count=2, top=3),
        brute_force_collocations(rows, 2, 3),
    )


def test_multi_megabyte_segment_is_fully_counted(spark):
    rows = [("en", " ".join(f"word{i * i % 11}" for i in range(900_000)))]
    assert_rows(
        find_collocations(create_small_df(spark, rows, DOCS_SCHEMA)),
        brute_force_collocations(rows),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 5 * 10**18
    left = 2**63 - 1
    right = 2**63 - 2
    rows = [
        ("", 0, left),
        ("x", 1, left),
        ("y", 1, right),
        ("z", 1, count),
        ("x y", 2, count),
        ("y z", 2, 4 * 10**18),
    ]
    rows.append(("x y z", 3, trigram_count := 4 * 10**18 - 1))
    counts = create_small_df(
        spark, rows, "phrase string, size int, occurrences bigint"
    ).withColumn("lang", F.lit("en"))
    expected = [
        ("x y", 2_000_000 * count // (left + right)),
        ("x y z", 2_000_000 * trigram_count // (left + 4 * 10**18)),
    ]
    assert_rows(rank_collocations(counts).select("phrase", "score"), expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "... !")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert_rows(
        find_collocations(create_small_df(spark, rows, DOCS_SCHEMA), min_count=1), []
    )


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = [
        (row["lang"], row["text"])
        for row in read_parquet_rows(medium_dir, "documents.parquet")
    ]
    assert_rows(
        jobs.phrase_collocations(spark, medium_dir), brute_force_collocations(rows)
    )


@pytest.mark.parametrize("folder", ["corpus_dir", "medium_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        jobs.phrase_collocations(spark, data_dir),
        data_dir,
        jobs.PHRASE_COLLOCATIONS_SQL,
    )
