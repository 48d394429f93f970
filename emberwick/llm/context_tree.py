"""Byte-level context-tree weighting (CTW), fitted and evaluated per subtree on the executors.

A byte is modelled as eight binary decisions. Each decision, identified by the preceding bits, has a tree of contexts:
the previous 0, 1, ... ``depth`` bytes. Every node has a Krichevsky-Trofimov (KT) estimate from its counts of zeros and
ones. Its weighted probability is the mean of its KT probability and the product of its children's weighted
probabilities, which mixes over all prunings of the tree (Willems, Shtarkov and Tjalkens, 1995). The probability of
the next bit is the factor by which it would change the root's weighted probability.

An n-gram is a byte and its context, packed little-endian into one integer: the predicted byte is the most significant,
and dropping the least significant byte shortens the context.

The first four decisions depend only on a byte's high nibble, and bytes with different high nibbles share none of the
last four. The nibbles are therefore scored separately, which reduces skew by spreading the n-grams of a hot context
over 17 groups.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwick.llm.texts import flatten_to_bytes, factorize, lengths_to_offsets
from emberwick.workspace import store

# This byte never occurs in UTF-8. It pads the context at the start of a text and is predicted as the end-of-text symbol.
BOUNDARY = b"\xff"

# Contexts of at least this many bytes are partitioned across tasks. Shorter ones have at most 2**16 + 2**8 nodes.
_SUBTREE_ROOT_DEPTH = 2
_TOP_LEVEL_NODES = 2**16
_GRAMS_PER_TASK = 2**19
_NIBBLE_BITS = 4
_LN2 = math.log(2)


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of every byte and end-of-text symbol, and the offsets at which each text's n-grams start."""
    padded = pc.binary_join_element_wise(
        BOUNDARY * depth, texts.cast(pa.binary()).fill_null(b""), BOUNDARY, b""
    )
    data, offsets = flatten_to_bytes(padded)
    buffer = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_windows = np.ndarray(len(data), "<i8", buffer, strides=1)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = int64_windows[within_text]
    ngrams &= 2 ** (8 * depth + 8) - 1
    return ngrams, lengths_to_offsets(np.diff(offsets) - depth)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = factorize(values)
    return np.fromiter(map(math.lgamma, distinct.tolist()), np.float64, len(distinct))[
        inverse
    ]


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth: bit counts, log weighted probability, and the KT estimate's mixing weight (``trust``)."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
    ) -> "_Level":
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(zeros, ones, log_kt, np.ones(len(log_kt)))
        kt_weight = np.exp(-np.logaddexp(0, log_children - log_kt))
        return cls(zeros, ones, np.logaddexp(log_kt, log_children) - _LN2, kt_weight)

    def totals(self, parent_indices: np.ndarray, num_parents: int) -> list[np.ndarray]:
        """Sum the bit counts and log weighted probabilities by parent node."""
        return [
            np.bincount(parent_indices, values, num_parents)
            for values in (self.zeros, self.ones, self.log_weighted)
        ]

    def chance_of_one(
        self, node_indices: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of a 1 bit, mixing each node's KT estimate with its child's prediction."""
        estimate = (self.ones[node_indices] + 0.5) / (
            self.zeros[node_indices] + self.ones[node_indices] + 1
        )
        return child_prob + self.trust[node_indices] * (estimate - child_prob)


@dataclass(frozen=True)
class _BitDecision:
    """One of the eight binary decisions of each n-gram, evaluated up to the subtree roots."""

    bits: np.ndarray
    chance_of_one: np.ndarray
    root_of: np.ndarray
    roots: _Level
    crown_of_root: np.ndarray


def _parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent. A node is encoded as its context followed by one byte identifying the decision."""
    return (nodes >> 16 << 8) | (nodes & 0xFF)


def _iter_bit_decisions(ngrams: pa.Table, depth: int) -> Iterator[_BitDecision]:
    """Yield the four binary decisions for a group of either high or low nibbles."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["value"].to_numpy().astype(np.float64)
    symbols, contexts = np.divmod(keys, 2 ** (8 * depth))
    lowest_bit = _NIBBLE_BITS * ngrams["is_upper"][0].as_py()
    for bit_index in reversed(range(lowest_bit, lowest_bit + _NIBBLE_BITS)):
        bits = (symbols >> bit_index) & 1
        nodes, node_indices = factorize(
            contexts << 8 | (symbols | 0x100) >> (bit_index + 1)
        )
        level = _Level.of(
            np.bincount(node_indices, counts * (1 - bits)),
            np.bincount(node_indices, counts * bits),
            None,
        )
        prob_one = level.chance_of_one(node_indices, 0.5)
        for _ in range(depth - _SUBTREE_ROOT_DEPTH):
            nodes, parent_indices = factorize(_parent_nodes(nodes))
            level = _Level.of(*level.totals(parent_indices, len(nodes)))
            node_indices = parent_indices[node_indices]
            prob_one = level.chance_of_one(node_indices, prob_one)
        yield _BitDecision(bits, prob_one, node_indices, level, _parent_nodes(nodes))


def _build_top_levels(subtree_totals: pa.Table) -> tuple[_Level, _Level]:
    """Build the order-1 (one byte of context) and order-0 (no context) levels."""
    nodes = subtree_totals["node"].to_numpy()
    totals = [
        np.bincount(nodes, subtree_totals[name].to_numpy(), _TOP_LEVEL_NODES)
        for name in ("zeros", "ones", "log_weighted")
    ]
    order1 = _Level.of(*totals)
    return order1, _Level.of(*order1.totals(np.arange(_TOP_LEVEL_NODES) & 0xFF, 2**8))


def _high_nibble_gram(depth: int) -> Column:
    """Return the n-gram with the low nibble of its predicted byte masked out."""
    return F.col("key").bitwiseAND(~((2**_NIBBLE_BITS - 1) << 8 * depth))


def partition_nibbles(ngrams: DataFrame, depth: int, num_tasks: int) -> DataFrame:
    """Split the n-grams into high-nibble (``is_upper``) and low-nibble rows, and hash each row to a ``group``.

    Low-nibble groups are numbered below ``num_tasks``, and high-nibble groups start at ``num_tasks``.
    """
    context = F.shiftright("key", 8 * (depth - _SUBTREE_ROOT_DEPTH)).bitwiseAND(
        2 ** (8 * _SUBTREE_ROOT_DEPTH) - 1
    )

    def assign_groups(
        nibbles: DataFrame, is_upper: bool, *subtree_keys: Column
    ) -> DataFrame:
        group = (
            F.pmod(F.xxhash64(*subtree_keys), F.lit(num_tasks)) + num_tasks * is_upper
        ).cast("int")
        return nibbles.select(
            "key", "value", F.lit(is_upper).alias("is_upper"), group.alias("group")
        )

    high_nibbles = ngrams.groupBy(_high_nibble_gram(depth).alias("key")).agg(
        F.sum("value").alias("value")
    )
    return assign_groups(high_nibbles, True, context).union(
        assign_groups(
            ngrams, False, context, F.shiftright("key", 8 * depth + _NIBBLE_BITS)
        )
    )


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Fit the tree to materialized counts and return the code length in bits (``value``) of each n-gram (``key``).

    The input has one row per distinct n-gram, with its count in the training texts as ``value``. Use a count of 0 to
    score an n-gram without training on it. Each task holds complete subtrees, each with at most
    16 * 256 ** (depth - 2) nibble rows.
    """
    if not _SUBTREE_ROOT_DEPTH <= depth <= 6:
        raise ValueError("the depth must be from 2 to 6 bytes")
    num_tasks = max(
        ngrams.sparkSession.sparkContext.defaultParallelism,
        math.ceil(ngrams.count() / _GRAMS_PER_TASK),
    )
    subtrees = (
        partition_nibbles(ngrams, depth, num_tasks)
        .repartitionById(num_tasks, "group")
        .groupBy("group")
    )
    stat_cols = ["zeros", "ones", "log_weighted"]

    def aggregate_subtrees(table: pa.Table) -> pa.Table:
        totals = sum(
            np.array(decision.roots.totals(decision.crown_of_root, _TOP_LEVEL_NODES))
            for decision in _iter_bit_decisions(table, depth)
        )
        observed_nodes = np.flatnonzero(totals[0] + totals[1])
        return pa.table(
            {
                "node": observed_nodes,
                **dict(zip(stat_cols, totals[:, observed_nodes], strict=True)),
            }
        )

    partial_totals = subtrees.applyInArrow(
        aggregate_subtrees,
        "node bigint, zeros double, ones double, log_weighted double",
    )
    order1, order0 = _build_top_levels(
        partial_totals.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in stat_cols])
        .toArrow()
    )

    def score_nibbles(table: pa.Table) -> pa.Table:
        code_lengths = np.zeros(table.num_rows)
        for decision in _iter_bit_decisions(table, depth):
            nodes = decision.crown_of_root[decision.root_of]
            prob_one = order0.chance_of_one(
                nodes & 0xFF, order1.chance_of_one(nodes, decision.chance_of_one)
            )
            code_lengths -= np.log2(np.where(decision.bits, prob_one, 1 - prob_one))
        return pa.table(
            {"key": table["key"], "is_upper": table["is_upper"], "value": code_lengths}
        )

    scored = store(
        subtrees.applyInArrow(
            score_nibbles, "key bigint, is_upper boolean, value double"
        )
    )
    high_nibble_length = F.max(F.when(F.col("is_upper"), F.col("value"))).over(
        Window.partitionBy(_high_nibble_gram(depth))
    )
    return (
        scored.withColumn("value", F.col("value") + high_nibble_length)
        .filter("NOT is_upper")
        .drop("is_upper")
    )
