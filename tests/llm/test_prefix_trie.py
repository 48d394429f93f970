"""Tests for the conversation prefix trie against a pure-Python reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.perfect_hash import NOT_FOUND, PerfectHash
from emberwick.llm.prefix_trie import (
    _build_shard_nodes,
    build_prefix_trie,
    with_end_digests,
)
from emberwick.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, digest, generate_text, split_words
from tests.support import assert_rows, settings, read_parquet_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_trie(rows, empty_conv_ids=()) -> list[tuple]:
    chats = {conv_id: () for conv_id in empty_conv_ids}
    ids_by_prefix = defaultdict(list)
    filled = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, *message in sorted(
        filled,
        key=lambda row: (row[1] is not None, row[1] or 0, row[2], digest(row[3])),
    ):
        chats[conv_id] = (*chats.get(conv_id, ()), tuple(message))
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[chat[:depth]].append(conv_id)

    parents = [path[:-1] for path in ids_by_prefix if path]
    nodes = []
    for path, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(path)] == path]
        terminal_ids = [conv_id for conv_id in ids if chats[conv_id] == path]
        num_leaves = len(set(subtree) - set(parents))
        saved_words = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        parent = ids_by_prefix[path[:-1]][0] if path else None
        counts = (
            len(ids),
            len(terminal_ids),
            parents.count(path),
            num_leaves,
            saved_words,
        )
        nodes.append(
            (
                ids[0],
                len(path),
                parent,
                *counts,
                digest(",".join(map(str, terminal_ids))),
            )
        )
    return nodes


def make_branching_chats(num_chats: int, max_turns: int) -> list[tuple]:
    """Generate chats with mostly identical turns and occasional branches. IDs sort differently as strings and ints."""
    rng = random.Random(num_chats)
    roles = ["user"] * 15 + ["tool"]
    texts = ["go on"] * 7 + ["no", "a b c"]
    return [
        (37 * chat_index - 200, 3 * turn, rng.choice(roles), rng.choice(texts))
        for chat_index in range(num_chats)
        for turn in range(rng.randint(1, max_turns))
    ]


def test_perfect_hash_is_minimal_and_rejects_unknown_keys():
    digests = np.random.default_rng(0).integers(-(2**63), 2**63, (6000, 2))
    digests[:500, 0] = digests[500:1000, 1] = 7
    table = PerfectHash(np.vstack([digests[:5000], digests[:99]]))
    assert sorted(table.slots(digests[:5000])) == list(range(5000))
    assert (table.slots(digests[5000:]) == NOT_FOUND).all()
    assert (PerfectHash(digests[:0]).slots(digests) == NOT_FOUND).all()


@pytest.mark.parametrize(
    ("shard_turns", "band_turns"), [(10**6, 4096), (60, 4096), (90, 3), (10**6, 1)]
)
def test_trie_does_not_depend_on_shard_or_band_size(
    spark, many_partitions, shard_turns, band_turns
):
    rows = make_branching_chats(70, 12)
    trie = build_prefix_trie(
        create_small_df(spark, rows, TURNS_SCHEMA),
        shard_turns=shard_turns,
        band_turns=band_turns,
    )
    assert_rows(with_end_digests(trie).drop("node"), brute_force_trie(rows))


def test_handles_nulls_ties_duplicates_long_texts_column_collisions_and_empty_conversations(
    spark,
):
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 0, "", ""),
        (3, None, "user", "first"),
        (3, None, "tool", "first"),
        (3, None, "user", "also first"),
    ]
    rows += [(4, 5, "user", "again")] * 3 + [
        (5, 9, "user", "again"),
        (None, 0, "user", "again"),
        (6, None, None, None),
    ]
    rows += [
        (7, 0, "ab", "c"),
        (8, 0, "a", "bc"),
        *[(2**63 - i, 0, "user", generate_text(1, 2000) * 200) for i in (1, 2)],
    ]
    colliding_cols = {
        name: F.lit("mine")
        for name in ("depth", "words", "high", "shard", "content", "_range", "node")
    }
    conv_ids_df = create_small_df(
        spark, [(0,), (4,), (99,), (99,), (None,)], "conv_id bigint"
    )
    trie = build_prefix_trie(
        create_small_df(spark, rows, TURNS_SCHEMA).withColumns(colliding_cols),
        conv_ids_df,
    )
    assert_rows(with_end_digests(trie).drop("node"), brute_force_trie(rows, [0, 99]))
    assert_rows(
        trie.ends.filter("conv_id = 4").join(trie.nodes, "node").select("depth"), [(3,)]
    )


def test_end_digest_of_heavily_duplicated_conversation_spans_tasks_and_batches(
    spark, many_partitions
):
    rows = [
        (conv_id, turn, "user", f"hello {turn}")
        for conv_id in range(-50, 900)
        for turn in range(2)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        trie = build_prefix_trie(
            create_small_df(spark, rows, TURNS_SCHEMA), shard_turns=200
        )
        assert_rows(with_end_digests(trie).drop("node"), brute_force_trie(rows))


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    empty_df = create_small_df(spark, [], TURNS_SCHEMA)
    assert_rows(with_end_digests(build_prefix_trie(empty_df)), [])
    trie = build_prefix_trie(empty_df, spark.range(2).toDF("conv_id"))
    assert_rows(
        with_end_digests(trie).drop("node"),
        [(0, 0, None, 2, 2, 0, 1, 0, digest("0,1"))],
    )


def test_prefix_digest_collision_raises_error():
    prefix_cols = {
        "conv_id": [1, 1, 1, 2, 2, 2],
        "depth": [0, 1, 2] * 2,
        "high": [0, 1, 6, 0, 2, 5],
    }
    constants = {"shard": 0, "band": 0, "length": 2, "words": 0, "low": 0}
    with pytest.raises(ValueError, match="same digest"):
        _build_shard_nodes(
            8,
            pa.table(
                prefix_cols | {name: [value] * 6 for name, value in constants.items()}
            ),
        )


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in read_parquet_rows(medium_dir, "conversations.parquet")
    ]
    assert_rows(
        jobs.shared_conversation_prefixes(spark, medium_dir), brute_force_trie(rows)
    )
