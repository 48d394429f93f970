"""Exact Hamming-distance similarity self-join on 64-bit fingerprints, using vantage-point trees (VP-trees).

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality, two close
fingerprints have similar distances to that point, so only those near the boundary need to probe the other side. The
top levels of a tree partition the fingerprints into shards, and each shard builds its own subtree. A fingerprint is
indexed in one shard (the ``residents`` column) and probes the later shards that its search radius overlaps (the
``visitors`` column). To handle skew, a hot shard's probes are split across several tasks, and its indexed points are
replicated to each.

Pruning on all 64 bits is ineffective because almost every point is near every boundary. Instead, there is one tree
per bit slice, which measures distance on that slice only: a close pair differs by at most one bit in some slice, and
a radius of one prunes well. Fingerprints that a slice cannot separate are split on all bits with the full radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from emberwick.functions.arrays import group_indices_by_value
from emberwick.functions.columns import keyed_uniform
from emberwick.llm.components import (
    NODE_ROOT_SCHEMA,
    find_local_roots,
    merge_components,
)
from emberwick.llm.texts import splitmix64

SHARD_SIZE = 2**18
# Per-shard sample size and overall cap for building the top levels of each tree. All fingerprints are then routed.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 2**22

_ALL_BITS_MASK = 2**64 - 1
_SAMPLE_SEED = 6
_LEAF_SIZE = 128
# Approximate number of probes per task, as a multiple of the shard size.
_VISITORS_PER_TASK = 2
_VANTAGE_TRIALS, _TRIAL_SIZE = 8, 512
_COMPARISON_BATCH_SIZE = 2**19
_MAX_PENDING_EDGES = 2**20
_EMPTY_FINGERPRINTS = np.empty(0, np.uint64)
_ROUTED_SCHEMA = (
    "task int, tree int, slice int, residents array<bigint>, visitors array<bigint>"
)


@dataclass(frozen=True)
class HammingMetric:
    """Hamming distance on the bits in ``mask``, with the search ``radius`` within which a tree must find all pairs."""

    mask: int
    radius: int

    def between(self, a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
        return np.bitwise_count((a ^ b) & np.uint64(self.mask))


def build_slice_metrics(max_distance: int) -> list[HammingMetric]:
    """Build one metric per bit slice, so that any pair within ``max_distance`` is within the radius of at least one."""
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bounds = [64 * i // len(radii) for i in range(len(radii) + 1)]
    return [
        HammingMetric(2**end - 2**start, radius)
        for (start, end), radius in zip(pairwise(bounds), radii, strict=True)
    ]


@dataclass(frozen=True)
class Ball:
    """A VP-tree split: fingerprints within ``limit`` of the ``vantage`` point are inside, and the rest are outside."""

    metric: HammingMetric
    vantage: int
    limit: int

    @classmethod
    def halving(
        cls, points: np.ndarray, preferred: HammingMetric, fallback: HammingMetric
    ) -> "Ball":
        """Pick the most balanced split from a few vantage points. Requires two or more distinct, shuffled points."""
        sample = points[:_TRIAL_SIZE]
        for metric in (preferred, fallback):
            distances = metric.between(sample[:_VANTAGE_TRIALS, None], sample)
            inside_counts = np.cumsum(
                [np.bincount(row, minlength=65) for row in distances], axis=1
            )
            smaller_side = np.minimum(inside_counts, len(sample) - inside_counts)
            if smaller_side.max() * 10 >= len(sample):
                break
        vantage_idx, limit = np.unravel_index(smaller_side.argmax(), smaller_side.shape)
        return cls(metric, int(sample[vantage_idx]), int(limit))

    def divide(
        self, indexed: np.ndarray, probes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(indexed, probes)`` for the inside and the outside. Cross-boundary pairs are compared outside."""
        indexed_dist, probe_dist = (
            self.metric.between(points, np.uint64(self.vantage))
            for points in (indexed, probes)
        )
        is_inside = indexed_dist <= self.limit
        lower = self.limit - self.metric.radius
        upper = self.limit + self.metric.radius
        outside_probes = np.concatenate(
            [probes[probe_dist > lower], indexed[is_inside & (indexed_dist > lower)]]
        )
        return [
            (indexed[is_inside], probes[probe_dist <= upper]),
            (indexed[~is_inside], outside_probes),
        ]


def find_close_pairs(
    indexed: np.ndarray,
    probes: np.ndarray,
    metric: HammingMetric,
    max_distance: int,
    visits_only: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indexed-indexed and probe-indexed pairs within ``max_distance``, in batches of bounded size.

    Every such pair that is also within the radius of ``metric`` is found. ``visits_only`` skips the indexed-indexed
    comparisons within each leaf.
    """
    full_metric = HammingMetric(_ALL_BITS_MASK, max_distance)
    stack = [(indexed[np.argsort(splitmix64(indexed))], probes)]
    while stack:
        indexed, probes = stack.pop()
        if len(indexed) > _LEAF_SIZE:
            stack += Ball.halving(indexed, metric, full_metric).divide(indexed, probes)
            continue
        queries = np.concatenate([indexed, probes])
        batch_size = _COMPARISON_BATCH_SIZE // max(len(indexed), 1)
        for offset in range(visits_only * len(indexed), len(queries), batch_size):
            distances = np.bitwise_count(
                queries[offset : offset + batch_size, None] ^ indexed
            )
            query_idx, match_idx = np.divmod(
                np.flatnonzero(distances <= max_distance), max(len(indexed), 1)
            )
            dedup_mask = query_idx + offset > match_idx
            yield queries[query_idx[dedup_mask] + offset], indexed[
                match_idx[dedup_mask]
            ]


class ShardTree:
    """The top levels of a VP-tree, with nodes numbered from the root. Each leaf is a shard.

    The sample is also used to estimate each shard's probe count. The task IDs of shard i start at ``first_tasks[i]``.
    """

    def __init__(
        self,
        sample: np.ndarray,
        num_shards: int,
        metric: HammingMetric,
        max_distance: int,
    ):
        self._splits: dict[int, tuple[Ball, int]] = {}
        self.shard_of: dict[int, int] = {}
        node_points = [sample]
        for node, points in enumerate(node_points):
            if len(points) <= max(len(sample) / num_shards, 1):
                self.shard_of[node] = len(self.shard_of)
                continue
            ball = Ball.halving(
                points, metric, HammingMetric(_ALL_BITS_MASK, max_distance)
            )
            self._splits[node] = ball, len(node_points)
            node_points[node] = _EMPTY_FINGERPRINTS
            node_points += [
                indexed for indexed, _ in ball.divide(points, _EMPTY_FINGERPRINTS)
            ]
        probe_counts = {shard: len(probes) for shard, _, probes in self.route(sample)}
        task_capacity = _VISITORS_PER_TASK * max(len(sample) / num_shards, 1)
        task_counts = [
            max(math.ceil(probe_counts.get(shard, 0) / task_capacity), 1)
            for shard in range(len(self.shard_of))
        ]
        self.first_tasks = list(accumulate(task_counts, initial=0))

    def tasks(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the task ID, zero-based slice within its shard, indexed points and probes of each non-empty task."""
        for shard, indexed, probes in self.route(fingerprints):
            start, end = self.first_tasks[shard : shard + 2]
            slices = dict(
                group_indices_by_value(splitmix64(probes) % np.uint64(end - start))
            )
            for slice_id in range(end - start):
                if slice_id in slices or len(indexed):
                    yield start + slice_id, slice_id, indexed, probes[
                        slices.get(slice_id, [])
                    ]

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route fingerprints down the tree, yielding the ID, indexed points and probes of each non-empty shard."""
        stack = [(0, fingerprints, _EMPTY_FINGERPRINTS)]
        while stack:
            node, indexed, probes = stack.pop()
            if not len(indexed) + len(probes):
                continue
            if node in self.shard_of:
                yield self.shard_of[node], indexed, probes
            else:
                ball, first_child = self._splits[node]
                stack += [
                    (first_child + side, *child)
                    for side, child in enumerate(ball.divide(indexed, probes))
                ]


def _shards(fingerprints: DataFrame, max_distance: int, shard_size: int) -> GroupedData:
    """Route fingerprints through all trees into ``tree``, ``slice``, ``residents``, ``visitors`` rows, grouped by task."""
    sc = fingerprints.sparkSession.sparkContext
    fingerprints = fingerprints.select("fingerprint")
    num_rows = fingerprints.count()
    sample_key = keyed_uniform(_SAMPLE_SEED, "fingerprint")
    num_shards = max(sc.defaultParallelism, math.ceil(num_rows / shard_size))
    sample_size = min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample_df = (
        fingerprints.filter(sample_key * num_rows < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    trees = [
        ShardTree(sample, num_shards, metric, max_distance)
        for metric in build_slice_metrics(max_distance)
    ]
    task_offsets = list(accumulate((tree.first_tasks[-1] for tree in trees), initial=0))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.concatenate(
            [
                _EMPTY_FINGERPRINTS,
                *[batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches],
            ]
        )
        for tree_id, tree in enumerate(trees):
            for task_id, slice_id, *point_sets in tree.tasks(points):
                key_arrays = [
                    pa.array([value], pa.int32())
                    for value in (task_offsets[tree_id] + task_id, tree_id, slice_id)
                ]
                list_arrays = [
                    pa.ListArray.from_arrays([0, len(values)], values.view(np.int64))
                    for values in point_sets
                ]
                yield pa.record_batch(
                    [*key_arrays, *list_arrays],
                    ["task", "tree", "slice", "residents", "visitors"],
                )

    return (
        fingerprints.mapInArrow(route_partition, _ROUTED_SCHEMA)
        .repartitionById(task_offsets[-1], "task")
        .groupBy("task")
    )


def _find_shard_pairs(
    shard: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    point_sets = [
        shard[name].combine_chunks().flatten().to_numpy().view(np.uint64)
        for name in ("residents", "visitors")
    ]
    metric = build_slice_metrics(max_distance)[shard["tree"][0].as_py()]
    return find_close_pairs(
        *point_sets, metric, max_distance, visits_only=shard["slice"][0].as_py() > 0
    )


def _concat_pairs(pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    return [
        np.concatenate([_EMPTY_FINGERPRINTS, *[pair[side] for pair in pairs]])
        for side in (0, 1)
    ]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` within ``max_distance`` bits, given materialized, distinct ``fingerprint`` rows."""

    def find_pairs(shard: pa.Table) -> pa.Table:
        a, b = (
            side.view(np.int64)
            for side in _concat_pairs(list(_find_shard_pairs(shard, max_distance)))
        )
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (
        _shards(fingerprints, max_distance, shard_size)
        .applyInArrow(find_pairs, "a bigint, b bigint")
        .distinct()
    )


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return a connected-component ``label`` for each ``fingerprint`` that appears in :func:`find_hamming_pairs`.

    Each shard incrementally reduces its edges to one root per fingerprint, so a dense cluster's full edge list is
    never materialized.
    """

    def find_local_components(shard: pa.Table) -> pa.Table:
        edges, num_pending = [], 0
        for pairs in _find_shard_pairs(shard, max_distance):
            edges.append(pairs)
            num_pending += len(pairs[0])
            if num_pending > _MAX_PENDING_EDGES:
                edges = [find_local_roots(*_concat_pairs(edges))]
                num_pending = 0
        nodes, roots = find_local_roots(*_concat_pairs(edges))
        return pa.table({"node": nodes.view(np.int64), "root": roots.view(np.int64)})

    local_roots = _shards(fingerprints, max_distance, shard_size).applyInArrow(
        find_local_components, NODE_ROOT_SCHEMA
    )
    return merge_components(local_roots).withColumnRenamed("node", "fingerprint")
