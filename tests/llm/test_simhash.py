"""Test SimHash grouping and Hamming distance search against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.components import NODE_ROOT_SCHEMA, merge_components
from emberwick.llm.simhash import drop_near_duplicates
from emberwick.llm.vantage_trees import (
    ShardTree,
    find_close_pairs,
    find_hamming_components,
    find_hamming_pairs,
    build_slice_metrics,
)
from emberwick.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, create_df_from_columns


def fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(points, max_distance):
    signed = points.view(np.int64)
    a, b = np.nonzero(
        (np.bitwise_count(points[:, None] ^ points) <= max_distance)
        & (signed[:, None] < signed)
    )
    return list(zip(signed[a].tolist(), signed[b].tolist(), strict=True))


def find_connected_components(pairs):
    component_by_node = {}
    for a, b in pairs:
        larger, smaller = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def assert_groups(components_df, node_col, pairs):
    expected = {
        id(component): sorted(component)
        for component in find_connected_components(pairs).values()
    }
    members_df = (
        components_df.groupBy("label")
        .agg(F.sort_array(F.collect_list(node_col)))
        .drop("label")
    )
    assert_rows(members_df, [(component,) for component in expected.values()])


def make_clustered_fingerprints():
    """Generate random fingerprints plus near neighbours, a dense cluster sharing most bits, and a long chain."""
    rng = np.random.default_rng(6)

    def random_masks(count, n_flips, width=64):
        return np.bitwise_xor.reduce(
            np.uint64(1) << rng.integers(0, width, (count, n_flips)).astype(np.uint64),
            axis=1,
        )

    uniform = rng.integers(0, 2**64, 1000, np.uint64)
    neighbours = [
        uniform[i * 100 : i * 100 + 100] ^ random_masks(100, i) for i in range(1, 9)
    ]
    dense_cluster = uniform[0] ^ random_masks(900, 6, 20)
    chain = np.bitwise_xor.accumulate(random_masks(300, 4))
    return np.unique(np.concatenate([uniform, *neighbours, dense_cluster, chain]))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_union_of_tree_searches_matches_brute_force(max_distance):
    points = make_clustered_fingerprints()
    actual = set()
    for metric in build_slice_metrics(max_distance):
        for pair_arrays in find_close_pairs(points, points[:0], metric, max_distance):
            actual |= {
                tuple(sorted(pair))
                for pair in np.column_stack(pair_arrays).view(np.int64).tolist()
            }
    assert actual == set(brute_force_pairs(points, max_distance))


def test_sharded_pairs_and_components_match_brute_force(spark):
    points = make_clustered_fingerprints()
    fingerprints_df = create_df_from_columns(spark, fingerprint=points.view(np.int64))
    pairs = brute_force_pairs(points, 4)
    assert_rows(find_hamming_pairs(fingerprints_df, 4, shard_size=150), pairs)
    assert_groups(
        find_hamming_components(fingerprints_df, 4, shard_size=150),
        "fingerprint",
        pairs,
    )


def test_task_size_is_at_most_four_times_mean_shard_size():
    points = np.random.default_rng(7).integers(0, 2**64, 2**20, np.uint64)
    n_shards = 1024
    tree = ShardTree(points[: 64 * n_shards], n_shards, build_slice_metrics(4)[0], 4)
    task_sizes = [
        (len(shard_points), len(queries))
        for *_, shard_points, queries in tree.tasks(points)
    ]
    queries_per_shard = [len(queries) for *_, queries in tree.route(points)]
    assert sum(n_queries for _, n_queries in task_sizes) == sum(queries_per_shard)
    assert (
        max(map(sum, task_sizes))
        <= 4 * len(points) / n_shards
        < max(queries_per_shard) / 5
    )


def test_merge_components_contracts_path_and_star_graphs_in_small_batches(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(300)]
        + [(-1, -2)]
    )
    node_roots_df = create_small_df(
        spark, [(node, b) for a, b in edges for node in (a, b)], NODE_ROOT_SCHEMA
    )
    assert_groups(
        merge_components(node_roots_df, fewest_links=60, most_links=60), "node", edges
    )


def test_near_duplicate_groups_job_matches_brute_force(spark, corpus_dir):
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in read_sample_rows(corpus_dir)
    ]
    components = find_connected_components(
        (a, b)
        for _, a in fingerprints
        for _, b in fingerprints
        if (a ^ b).bit_count() <= 4
    )
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[simhash] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, simhash in fingerprints
    ]
    assert_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 80)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (3, short_text),
        (3, short_text),
        (9, None),
        (10, ""),
        (None, "alone"),
    ]
    docs = documents(spark, rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.create_map(F.lit(1), F.lit(2))}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.drop("fingerprint"),
        [
            (3, long_text + " more", 1),
            (3, short_text, 1),
            (9, None, 1),
            (None, "alone", 1),
        ],
    )
