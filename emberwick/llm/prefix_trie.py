"""Prefix trie over conversations: finds shared prefixes and the tokens that deduplicating them would save.

Each prefix is identified by a 128-bit digest, the XOR of one hash per turn computed from the turn and its depth. Text
is therefore never shuffled, and digests for arbitrarily long conversations can be computed in bands (depth ranges).

Conversations, and the bands of long ones, are hash-partitioned into shards by id, never by content. This avoids skew:
a first turn or whole conversation shared by a third of the data is just one node per shard. Each shard maps its
distinct digests to slots with a minimal perfect hash, scatters its counts into flat arrays, and aggregates them
bottom-up through the array of parent slots. This runs twice: first to count each node's members, and then, after those
counts are aggregated across shards, to compute subtree sums, where a node counts in the shard of its smallest member.
"""

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from emberwick.functions.arrays import group_indices_by_value
from emberwick.llm.columns import text_or_empty
from emberwick.llm.perfect_hash import NOT_FOUND, PerfectHash
from emberwick.llm.texts import python_values
from emberwick.operators.ordering import with_running_totals
from emberwick.workspace import store

SHARD_TURNS = 2**19
BAND_TURNS = 2**12

_DIGEST_COLUMNS = ["high", "low"]
_SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_COLLISION_MESSAGE = (
    "two different prefixes have the same digest; build the trie with another seed"
)
_MIN_SHARD_TURNS = 2**10
_DIGEST_BATCH_SIZE = 10_000

_SHARD_NODES_SCHEMA = (
    "shard int, slot bigint, parent_slot bigint, high bigint, low bigint, parent_low bigint, depth bigint, "
    "words bigint, members bigint, ends bigint, first_member bigint"
)
_NODE_PARTIALS_SCHEMA = (
    "high bigint, low bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_ends bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint"
)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and its ``ends``, which map each ``conv_id`` to the ``node`` where the conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class _NodeTable:
    """A shard's nodes as flat arrays indexed by slot. The top node of a band has no parent slot."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray, band_turns: int):
        self.parents = parents
        self.has_parent = parents != NOT_FOUND
        child_slots = np.flatnonzero(self.has_parent)
        self._levels = [
            child_slots[indices]
            for _, indices in group_indices_by_value(
                (depths[child_slots] - 1) % band_turns
            )
        ]

    def scattered(
        self, slots: np.ndarray, values, reduce_op: np.ufunc = np.add, initial: int = 0
    ) -> np.ndarray:
        """Scatter ``values`` into ``slots``, reducing values that share a slot with ``reduce_op``."""
        result = np.full(len(self.parents), initial, np.int64)
        reduce_op.at(result, slots, values)
        return result

    def accumulated(
        self, values: np.ndarray, reduce_op: np.ufunc = np.add
    ) -> np.ndarray:
        """Reduce ``values`` over the subtree of each slot, bottom-up."""
        values = values.copy()
        for level in reversed(self._levels):
            reduce_op.at(values, self.parents[level], values[level])
        return values


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _digests(table: pa.Table) -> np.ndarray:
    return np.column_stack(_columns_to_numpy(table, *_DIGEST_COLUMNS))


def _unique_value_per_slot(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each slot's single value. Conflicting values, such as parents or depths, raise a collision error."""
    slot_values = np.empty(slots.max() + 1, values.dtype)
    slot_values[slots] = values
    if not np.array_equal(slot_values[slots], values):
        raise ValueError(_COLLISION_MESSAGE)
    return slot_values


def _build_shard_nodes(band_turns: int, steps: pa.Table) -> pa.Table:
    """Build the trie nodes of one shard, with shard-local member counts."""
    steps = steps.sort_by(
        [(name, "ascending") for name in ("conv_id", "band", "depth")]
    )
    conv_id, band, depth, length, word_counts = _columns_to_numpy(
        steps, "conv_id", "band", "depth", "length", "words"
    )
    is_band_start = depth == band * band_turns
    band_starts = np.flatnonzero(is_band_start)
    band_ends = np.append(band_starts[1:], len(steps)) - 1

    hashes = _digests(steps)
    digests = np.bitwise_xor.accumulate(hashes)
    digests ^= np.repeat(
        digests[band_starts] ^ hashes[band_starts], band_ends - band_starts + 1, axis=0
    )
    # A boundary node has a slot in both bands: keyed by its digest in the first, and by its inverted digest in the next.
    keys = np.where(is_band_start[:, None], ~digests, digests)
    slots = PerfectHash(keys).slots(keys)
    parents = _unique_value_per_slot(
        slots, np.where(is_band_start, NOT_FOUND, np.roll(slots, 1))
    )
    depths = _unique_value_per_slot(slots, depth)
    high, low = (_unique_value_per_slot(slots, half) for half in digests.T)

    table = _NodeTable(parents, depths, band_turns)
    member_counts = table.accumulated(table.scattered(slots[band_ends], 1))
    min_conv_ids = table.scattered(
        slots[band_ends], conv_id[band_ends], np.minimum, np.iinfo(np.int64).max
    )
    return pa.table(
        {
            "shard": steps["shard"][: len(parents)],
            "slot": np.arange(len(parents)),
            "parent_slot": parents,
            "high": high,
            "low": low,
            "parent_low": pa.array(low[parents], mask=~table.has_parent),
            "depth": depths,
            "words": _unique_value_per_slot(slots, word_counts),
            "members": np.where(table.has_parent | (depths == 0), member_counts, 0),
            "ends": table.scattered(slots[depth == length], 1),
            "first_member": table.accumulated(min_conv_ids, np.minimum),
        }
    )


def _aggregate_across_shards(shard_nodes: DataFrame) -> DataFrame:
    """Add cross-shard totals to each shard's copy of a node. ``owns`` flags the copy with the smallest member."""
    node_window = Window.partitionBy(*_DIGEST_COLUMNS)
    conv_id = F.min("first_member")
    n_convs = F.sum("members")
    n_ends = F.sum("ends")
    has_collision = F.min("parent_low").over(node_window) != F.max("parent_low").over(
        node_window
    )
    is_owner = (F.col("first_member") == F.col("conv_id")) & (F.col("members") > 0)
    return (
        shard_nodes.withColumns(
            {
                "conv_id": F.when(
                    has_collision, F.raise_error(_COLLISION_MESSAGE)
                ).otherwise(conv_id.over(node_window)),
                "n_convs": n_convs.over(node_window),
                "n_ends": n_ends.over(node_window),
            }
        )
        .withColumns(
            {
                "owns": is_owner,
                "n_leaves": (is_owner & (F.col("n_ends") == F.col("n_convs"))).cast(
                    "bigint"
                ),
                "saved_tokens": F.when(
                    is_owner, (F.col("n_convs") - 1) * F.col("words")
                ).otherwise(0),
            }
        )
        .drop("parent_low", "words", "members", "ends", "first_member")
    )


def _compute_node_partials(
    band_turns: int, nodes: pa.Table, deeper_sums: pa.Table
) -> pa.Table:
    """Compute one shard's partial child counts and subtree sums for each of its nodes."""
    nodes = nodes.sort_by("slot")
    parents, depths, conv_id, is_owner = _columns_to_numpy(
        nodes, "parent_slot", "depth", "conv_id", "owns"
    )
    table = _NodeTable(parents, depths, band_turns)
    partials = {
        name: nodes[name]
        for name in (*_DIGEST_COLUMNS, "conv_id", "depth", "n_convs", "n_ends")
    }
    partials["parent_conv_id"] = pa.array(conv_id[parents], mask=~table.has_parent)
    partials["n_children"] = table.scattered(parents[is_owner & table.has_parent], 1)

    band_end_slots = np.empty(0, int)
    if len(deeper_sums):
        digests = _digests(nodes)
        band_end_slots = PerfectHash(
            np.where(table.has_parent[:, None], digests, ~digests)
        ).slots(_digests(deeper_sums))
    for name in _SUBTREE_SUM_COLUMNS:
        values = nodes[name].to_numpy() + table.scattered(
            band_end_slots, deeper_sums[name].to_numpy()
        )
        partials[name] = np.where(
            table.has_parent | (depths == 0), table.accumulated(values), 0
        )
    return pa.table(partials)


def _build_turn_steps(turns: DataFrame, band_turns: int, seed: int) -> DataFrame:
    """Return one step per turn, with its ``depth``, ``band``, ``words``, conversation ``length`` and 128-bit hash."""
    text = text_or_empty()
    hashed_turns = store(
        turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            "turn",
            text_or_empty("role").alias("role"),
            F.unhex(F.sha2(text, 256)).alias("content"),
            F.regexp_count(text, F.lit(r"\S+")).cast("bigint").alias("words"),
        )
    )
    numbered_turns = with_running_totals(
        hashed_turns, ["conv_id"], ["turn", "role", "content"], turns=F.lit(1)
    )
    depth = F.col("running_turns")
    return numbered_turns.select(
        "conv_id",
        _band_index(depth, band_turns),
        depth.alias("depth"),
        F.col("total_turns").alias("length"),
        "words",
        *[
            F.xxhash64(F.lit(f"{half} {seed}"), depth, "role", "content").alias(half)
            for half in _DIGEST_COLUMNS
        ],
    )


def _band_index(depth: Column, band_turns: int) -> Column:
    return F.call_function("div", depth - 1, F.lit(band_turns)).alias("band")


def _build_root_steps(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the root step (depth 0) of every conversation."""
    lengths = steps.filter("depth = 1").select("conv_id", "length")
    if conversations is not None:
        default_lengths = conversations.select(
            F.col("conv_id").cast("bigint"), F.lit(0)
        ).dropna()
        lengths = (
            lengths.union(default_lengths)
            .groupBy("conv_id")
            .agg(F.max("length").alias("length"))
        )
    return lengths.withColumns(
        dict.fromkeys(["band", "depth", "words", *_DIGEST_COLUMNS], F.lit(0))
    )


def _build_band_prefix_steps(steps: DataFrame, band_turns: int) -> DataFrame:
    """Return one step for each band after a conversation's first, holding the digest of all preceding turns."""
    bands = steps.filter(F.col("length") > band_turns).groupBy(
        "conv_id", "band", "length"
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bands.agg(*[F.bit_xor(half).alias(half) for half in _DIGEST_COLUMNS])
        .withColumns(
            {half: F.bit_xor(half).over(preceding_window) for half in _DIGEST_COLUMNS}
        )
        .withColumns({"depth": F.col("band") * band_turns, "words": F.lit(0)})
        .filter("band > 0")
    )


def _sum_deeper_bands(
    global_nodes: DataFrame, prefix_steps: DataFrame, band_turns: int
) -> DataFrame:
    """For the last node of each non-final band, sum the metrics of the deeper nodes that the conversation owns."""
    deep_nodes = global_nodes.filter(F.col("owns") & (F.col("depth") > band_turns))
    by_band = deep_nodes.groupBy("conv_id", _band_index(F.col("depth"), band_turns))
    band_sums = prefix_steps.join(
        by_band.agg(*[F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS]),
        ["conv_id", "band"],
        "left",
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    suffix_sums = [
        F.sum(F.zeroifnull(name)).over(suffix_window).alias(name)
        for name in _SUBTREE_SUM_COLUMNS
    ]
    return band_sums.select(
        "conv_id", (F.col("band") - 1).alias("band"), *_DIGEST_COLUMNS, *suffix_sums
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    band_turns: int = BAND_TURNS,
    seed: int = 0,
) -> PrefixTrie:
    """Build the conversation prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node is a distinct prefix of (role, text) turns, and its members are the conversations that start with it. The
    root is the empty prefix. Each row of ``nodes`` has the digest ``node``, the smallest member ``conv_id``, ``depth``,
    ``parent_conv_id`` (null at the root), the member count ``n_convs``, the count of members ending there ``n_ends``,
    the child count ``n_children``, and two subtree sums that include the node itself: ``n_leaves``, and
    ``saved_tokens``, the words (split on ASCII whitespace) saved by storing each node's last turn only once.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by the SHA-256 of the text. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and texts are never truncated. Rows with a
    null ``conv_id`` are dropped. The ids in ``conversations`` are members of the root even if they have no turns. Other
    columns are ignored, and input with no conversations yields no nodes. The job fails on a digest collision.
    """
    steps = _build_turn_steps(turns, band_turns, seed)
    n_rows, max_length = steps.agg(F.count("*"), F.max("length")).first()
    n_rows += 0 if conversations is None else conversations.count()
    parallelism = turns.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows / shard_turns), min(parallelism, n_rows // _MIN_SHARD_TURNS), 1
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shard", F.pmod(F.xxhash64("conv_id", "band"), F.lit(n_shards)).cast("int")
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_shards, "shard").groupBy("shard")

    has_multiple_bands = (max_length or 0) > band_turns
    steps_with_roots = steps.unionByName(_build_root_steps(steps, conversations))
    prefix_steps = _build_band_prefix_steps(
        steps.filter(F.lit(has_multiple_bands)), band_turns
    )
    sharded_steps = group_by_shard(
        assign_shards(steps_with_roots.unionByName(prefix_steps))
    )
    global_nodes = _aggregate_across_shards(
        sharded_steps.applyInArrow(
            lambda shard: _build_shard_nodes(band_turns, shard), _SHARD_NODES_SCHEMA
        )
    )
    global_nodes = store(global_nodes) if has_multiple_bands else global_nodes
    cogrouped = group_by_shard(global_nodes).cogroup(
        group_by_shard(
            assign_shards(_sum_deeper_bands(global_nodes, prefix_steps, band_turns))
        )
    )
    partials = cogrouped.applyInArrow(
        lambda nodes, deeper_sums: _compute_node_partials(
            band_turns, nodes, deeper_sums
        ),
        _NODE_PARTIALS_SCHEMA,
    )

    attribute_aggs = [
        F.max(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_ends")
    ]
    nodes = partials.groupBy(*_DIGEST_COLUMNS).agg(
        *attribute_aggs,
        *[F.sum(name).alias(name) for name in ("n_children", *_SUBTREE_SUM_COLUMNS)],
    )
    conversation_digest = F.struct(
        *[F.bit_xor(half).alias(half) for half in _DIGEST_COLUMNS]
    )
    return PrefixTrie(
        nodes.select(
            F.struct(*_DIGEST_COLUMNS).alias("node"),
            *nodes.columns[len(_DIGEST_COLUMNS) :],
        ),
        steps_with_roots.groupBy("conv_id").agg(conversation_digest.alias("node")),
    )


def _concat_ids_per_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse sorted ``ends`` rows into one row per node and batch, with the first id and the comma-separated ids."""
    for batch in batches:
        digests = _digests(batch)
        group_starts = np.flatnonzero(
            np.append(True, (digests[1:] != digests[:-1]).any(axis=1))
        )
        id_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(batch)), batch["conv_id"].cast(pa.string())
        )
        yield batch.take(group_starts).append_column(
            "ids", pc.binary_join(id_lists, ",").cast(pa.binary())
        )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 per node incrementally from its streamed id lists."""

    def iter_node_hashes() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(python_values, batch.columns), strict=True)
        )
        for node, node_rows in groupby(rows, itemgetter(0, 1)):
            hasher = sha256(next(node_rows)[-1])
            for *_, ids in node_rows:
                hasher.update(b"," + ids)
            yield *node, hasher.hexdigest()

    for rows in batched(iter_node_hashes(), _DIGEST_BATCH_SIZE):
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))),
            names=[*_DIGEST_COLUMNS, "ends_sha256"],
        )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids of conversations ending there.

    Sorting and concatenating a node's ids is distributed across tasks. Only the hashing, which cannot be parallelized,
    runs in a single task per node, and that task holds one batch of ids in memory at a time.
    """
    sort_columns = [*_DIGEST_COLUMNS, "conv_id"]
    sorted_ends = (
        trie.ends.select("node.*", "conv_id")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    id_lists = sorted_ends.mapInArrow(
        _concat_ids_per_node, "high bigint, low bigint, conv_id bigint, ids binary"
    )
    sorted_id_lists = id_lists.repartition(*_DIGEST_COLUMNS).sortWithinPartitions(
        *sort_columns
    )
    node_hashes = sorted_id_lists.mapInArrow(
        _hash_id_lists, "high bigint, low bigint, ends_sha256 string"
    )
    digests = node_hashes.select(
        F.struct(*_DIGEST_COLUMNS).alias("node"), "ends_sha256"
    )
    return trie.nodes.join(digests.hint("merge"), "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )
