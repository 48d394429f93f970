"""Random forests and bagging of unpruned trees.

An unpruned tree grows with its data, so neither its sample nor the forest can be required to fit in
one process, as MLlib's forest is. Following PLANET (Panda et al., 2009), the upper levels of each tree
(the top trees, or ``crowns``) are grown from histograms aggregated by Spark, until no leaf holds more
cells (distinct feature vectors) than one task can handle. Each leaf's cells are then shuffled to one
task, which grows that subtree on the raw values, so any two distinct rows can be separated. The
subtrees are kept in a DataFrame.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import (
    from_binary_chunks,
    serialize_arrays,
    group_indices_by_value,
    to_arrow,
    to_binary_chunks,
    unpack,
)
from emberwick.functions.columns import finite_or_null, named
from emberwick.models.storage import load_model, save_model
from emberwick.models.trees.binning import DEFAULT_BINS, Binning, predicted
from emberwick.models.trees.tree import Tree, trees_to_arrays, trees_from_arrays
from emberwick.models.trees.unpruned import (
    CELLS,
    find_best_splits,
    to_probability_tree,
    grow,
    is_impure,
    midpoint_threshold,
    sparse_histogram,
)
from emberwick.operators.shards import Shard, Shards, shard_count
from emberwick.workspace import store

# All top trees are sent to every task, so their total size is capped.
MAX_TOP_TREE_NODES = 4_000_000

_SUM_COLUMNS = ["rows", "positives", "cells"]
_HISTOGRAM_SCHEMA = "tree bigint, leaf bigint, slot bigint, low double, high double, rows double, positives double, cells double"
_LEAF_BLOCK_SCHEMA = "tree bigint, leaf bigint, shard bigint, arrays binary"
_ROUTED_SCHEMA = (
    "tree bigint, leaf bigint, shard bigint, size bigint, cells binary, values binary"
)
_VOTE_SCHEMA = "tree bigint, shard bigint, cells binary, values binary, votes binary"
_LEAF_ROW_SCHEMA = "tree bigint, leaf bigint, arrays binary"
_SUBTREE_SCHEMA = "tree bigint, leaf bigint, subtree binary"


def _cell(features: Sequence[str]) -> Column:
    """Assemble the features into an array column, encoding missing values as -inf so they sort first."""
    return F.array(
        *[
            F.coalesce(finite_or_null(named(name).cast("double")), F.lit(-math.inf))
            for name in features
        ]
    )


def _assign_top_tree_leaves(top_tree: Tree, values: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in the smallest possible dtype, so a stable sort runs in linear time."""
    return top_tree.leaf_of(values).astype(np.min_scalar_type(len(top_tree)))


def _pack_leaf_block(tree: int, leaf: int, shard: int, *arrays: np.ndarray) -> dict:
    return {
        "tree": tree,
        "leaf": leaf,
        "shard": shard,
        "arrays": serialize_arrays(arrays),
    }


def _pack_leaf_row(tree: int, leaf: int, arrays: tuple) -> pa.Table:
    return pa.table(
        {"tree": [tree], "leaf": [leaf], "arrays": [serialize_arrays(arrays)]}
    )


def _concat_leaf_blocks(blocks: pa.Table, sort_key: str) -> list[np.ndarray]:
    """Deserialise the blocks and concatenate their arrays, ordered by ``sort_key`` for determinism."""
    return [
        np.concatenate(parts)
        for parts in zip(*map(unpack, blocks.sort_by(sort_key)["arrays"]), strict=True)
    ]


@dataclass(frozen=True)
class _ForestSampler:
    """Row and feature sampling for a forest. Draws are seeded by tree and shard or leaf, so retries are deterministic."""

    seed: int
    features: Sequence[np.ndarray]
    per_split: int

    def sample(
        self, tree: int, number: int, shard: Shard
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell indices and counts of a tree's bootstrap sample, resampling each class count n as Poisson(n)."""
        rng = np.random.default_rng([self.seed, 0, tree, number])
        positives = rng.poisson(shard["positives"])
        rows = positives + rng.poisson(shard["rows"] - shard["positives"])
        sampled = np.flatnonzero(rows > 0)
        return sampled, np.stack([rows[sampled], positives[sampled]], axis=1).astype(
            np.min_scalar_type(rows.max())
        )

    def histograms(
        self,
        binning: Binning,
        crowns: Sequence[Tree],
        leaves_to_split: dict,
        number: int,
        shard: Shard,
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's partial histograms for ``leaves_to_split``, including each bin's minimum and maximum."""
        columns = shard["cell"].T.copy()
        names = ["tree", "leaf", "slot", "low", "high", *_SUM_COLUMNS]
        bins = [
            np.digitize(*feature)
            for feature in zip(columns, binning.lower_edges.values(), strict=True)
        ]
        for tree, leaves in leaves_to_split.items():
            sampled, counts = self.sample(tree, number, shard)
            leaf_lookup = np.full(len(crowns[tree]), -1)
            leaf_lookup[leaves] = np.arange(len(leaves))
            leaf_idx = leaf_lookup[
                crowns[tree].leaf_of(shard["cell"].take(sampled, axis=0))
            ]
            active = np.flatnonzero(leaf_idx >= 0)
            leaf_idx = leaf_idx[active]
            sampled = sampled[active]
            counts = counts.T.take(active, axis=1).astype(float)
            for i, feature in enumerate(self.features[tree]):
                leaf, *entries = sparse_histogram(
                    i,
                    leaf_idx,
                    bins[feature][sampled],
                    columns[feature][sampled],
                    counts,
                )
                yield pa.record_batch(
                    [np.full(len(leaf), tree), leaves[leaf], *entries], names=names
                )

    def split_leaf(self, key: tuple[pa.Scalar, ...], histogram: pa.Table) -> pa.Table:
        """Compute a leaf's totals and best split from its aggregated histogram.

        A leaf that occupies a single bin of every feature is split at the midpoint of a random non-constant
        feature. Its children inherit its totals as placeholders until the next pass computes their own.
        """
        tree, leaf = (part.as_py() for part in key)
        features, histogram = self.features[tree], histogram.sort_by("slot")
        slots, low, high = (
            histogram[name].to_numpy() for name in ("slot", "low", "high")
        )
        sums = np.stack([histogram[name].to_numpy() for name in _SUM_COLUMNS], axis=1)
        total = sums.sum(axis=0, keepdims=True) / len(features)
        rng = np.random.default_rng([self.seed, 1, tree, leaf])
        split_leaves, *split = find_best_splits(
            slots, sums, (low, high), features, self.per_split, rng
        )
        if not len(split_leaves) and (low < high).any():
            feature_idx = rng.choice(np.flatnonzero(low < high), 1)
            split_leaves = np.zeros(1, int)
            split = [
                features[feature_idx],
                midpoint_threshold(low[feature_idx], high[feature_idx]),
                [False],
                total,
                total,
            ]
        return _pack_leaf_row(tree, leaf, ([leaf], total, split_leaves + leaf, *split))

    def parcels(
        self, flagged_trees: Sequence[Tree], number: int, shard: Shard
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's sampled cells, serialised into one block per tree and leaf that needs a subtree."""
        for tree, top_tree in enumerate(flagged_trees):
            sampled, counts = self.sample(tree, number, shard)
            values = shard["cell"].take(sampled, axis=0)
            blocks = [
                _pack_leaf_block(
                    tree,
                    leaf,
                    number,
                    values.take(indices, axis=0),
                    counts.take(indices, axis=0),
                )
                for leaf, indices in group_indices_by_value(
                    _assign_top_tree_leaves(top_tree, values)
                )
                if top_tree.values[leaf]
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    def finish_leaf(self, key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        """Grow and serialise the subtree of one leaf from all of its cells."""
        tree, leaf = (part.as_py() for part in key)
        rng = np.random.default_rng([self.seed, 2, tree, leaf])
        subtree = grow(
            *_concat_leaf_blocks(blocks, "shard"),
            self.features[tree],
            self.per_split,
            rng,
        )
        return pa.table(
            {"tree": [tree], "leaf": [leaf], "subtree": [subtree.to_bytes()]}
        )


def _grow_top_trees(
    cells: Shards,
    sampler: _ForestSampler,
    binning: Binning,
    root: Tree,
    cells_per_task: int,
) -> list[Tree]:
    """Split every impure leaf with more than ``cells_per_task`` cells, using one pass per level for all trees."""
    top_trees = [root] * len(sampler.features)
    level_starts = dict.fromkeys(range(len(top_trees)), 0)
    while True:
        leaves_to_split = {}
        for tree, start in level_starts.items():
            needs_split = is_impure(top_trees[tree]) & (
                top_trees[tree].values[:, CELLS] > cells_per_task
            )
            if needs_split[start:].any():
                leaves_to_split[tree] = start + np.flatnonzero(needs_split[start:])
        if not leaves_to_split:
            return top_trees
        if (
            sum(map(len, top_trees)) + 2 * sum(map(len, leaves_to_split.values()))
            > MAX_TOP_TREE_NODES
        ):
            raise ValueError(
                "the tops of the trees are too large to share; raise cells_per_task"
            )
        splits = (
            cells.flat_map(
                partial(sampler.histograms, binning, top_trees, leaves_to_split),
                _HISTOGRAM_SCHEMA,
            )
            .groupBy("tree", "leaf", "slot")
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            )
            .groupBy("tree", "leaf")
            .applyInArrow(
                lambda key, histogram: sampler.split_leaf(key, histogram),
                _LEAF_ROW_SCHEMA,
            )
            .toArrow()
        )
        level_starts = {tree: len(top_trees[tree]) for tree in leaves_to_split}
        for tree, indices in group_indices_by_value(splits["tree"].to_numpy()):
            leaves, sums, *split_args = _concat_leaf_blocks(
                splits.take(indices), "leaf"
            )
            top_trees[tree] = top_trees[tree].split(*split_args)
            top_trees[tree].values[leaves] = sums


def _flag_leaves_needing_subtrees(top_tree: Tree, cells_per_task: int) -> Tree:
    """Return the top tree with its values replaced by flags marking the nodes that need a subtree.

    A leaf still larger than ``cells_per_task`` needs none, because the tree's features cannot separate its cells.
    """
    return top_tree.with_values(
        is_impure(top_tree) & (top_tree.values[:, CELLS] <= cells_per_task)
    )


def _group_rows_by_leaf(
    crowns: Sequence[Tree], values: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(tree, leaf, row indices)`` for each top-tree leaf that the rows reach."""
    for tree, top_tree in enumerate(crowns):
        for leaf, indices in group_indices_by_value(
            _assign_top_tree_leaves(top_tree, values)
        ):
            yield tree, leaf, indices


def _route_shard_to_leaves(
    crowns: Sequence[Tree], number: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    """Yield the indices and feature values of a shard's cells, in one row per tree and top-tree leaf."""
    values = shard["_cell"]
    for tree, top_tree in enumerate(crowns):
        leaf = _assign_top_tree_leaves(top_tree, values)
        indices, sizes = np.argsort(leaf, kind="stable"), np.bincount(leaf)
        leaves, sizes = np.flatnonzero(sizes), sizes[sizes > 0]
        keys = {
            "tree": np.full_like(leaves, tree),
            "leaf": leaves,
            "shard": np.full_like(leaves, number),
        }
        arrays = {
            "cells": indices.astype(np.int32),
            "values": values.take(indices, axis=0),
        }
        yield pa.record_batch(
            keys
            | {"size": sizes}
            | {name: to_binary_chunks(rows, sizes) for name, rows in arrays.items()}
        )


def _compute_leaf_votes(
    crowns: Sequence[Tree], blocks: pa.Table, subtrees: pa.Table
) -> pa.Table:
    """Score all cells routed to one top-tree leaf. Feature values are included in the output only for the first tree."""
    keys = blocks.select(["tree", "shard", "cells"])
    if not len(blocks):
        return keys.append_column("values", blocks["values"]).append_column(
            "votes", blocks["values"]
        )
    tree = blocks["tree"][0].as_py()
    leaf = blocks["leaf"][0].as_py()
    sizes = blocks["size"].to_numpy()
    subtree = (
        Tree.from_bytes(subtrees["subtree"][0].as_py())
        if len(subtrees)
        else Tree.root(crowns[tree].values[leaf])
    )
    values = from_binary_chunks(blocks["values"], np.float64).reshape(sizes.sum(), -1)
    output_values = to_binary_chunks(values[:, : 0 if tree else None], sizes)
    votes = to_binary_chunks(subtree.predict(values), sizes)
    return keys.append_column("values", output_values).append_column("votes", votes)


@dataclass(frozen=True)
class Forest:
    """The top trees (``crowns``) and a DataFrame of the subtrees below their leaves. A leaf without one is terminal."""

    features: Sequence[str]
    crowns: Sequence[Tree]
    subtrees: DataFrame
    fitted_cells: int
    train_rows: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and its feature names to a new directory."""
        metadata = {
            "features": list(self.features),
            "fitted_cells": self.fitted_cells,
            "train_rows": self.train_rows,
        }
        save_model(spark, f"{path}/crowns", trees_to_arrays(self.crowns), **metadata)
        self.subtrees.write.parquet(f"{path}/subtrees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by :meth:`save`."""
        arrays, metadata = load_model(spark, f"{path}/crowns")
        return cls(
            crowns=trees_from_arrays(arrays),
            subtrees=spark.read.parquet(f"{path}/subtrees"),
            **metadata,
        )

    def transform(self, df: DataFrame, broadcast_bytes: int = 32 * 2**20) -> DataFrame:
        """Add ``probability``, the class 1 probability averaged over all trees.

        A forest of up to ``broadcast_bytes`` is broadcast. For a larger one, the distinct feature vectors
        are shuffled to the subtrees and their scores are joined back.
        """
        size_bytes = self.subtrees.agg(F.sum(F.octet_length("subtree"))).first()[0] or 0
        return (
            self._score_in_place(df)
            if size_bytes <= broadcast_bytes
            else self._score_by_shuffle(df)
        )

    def _score_in_place(self, df: DataFrame) -> DataFrame:
        top_trees = self.crowns
        rows = self.subtrees.toArrow().to_pylist()
        subtrees_bc = df.sparkSession.sparkContext.broadcast(
            {(row["tree"], row["leaf"]): row["subtree"] for row in rows}
        )

        def predict(values: np.ndarray) -> np.ndarray:
            votes = np.zeros(len(values))
            for tree, leaf, indices in _group_rows_by_leaf(top_trees, values):
                subtree = subtrees_bc.value.get((tree, leaf))
                votes[indices] += (
                    Tree.from_bytes(subtree).predict(values[indices])
                    if subtree
                    else top_trees[tree].values[leaf]
                )
            return votes / len(top_trees)

        return df.withColumn("probability", predicted(predict, _cell(self.features)))

    def _score_by_shuffle(self, df: DataFrame) -> DataFrame:
        top_trees = self.crowns
        keyed_df = df.withColumn("_cell", _cell(self.features))

        def average_votes(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by("tree")
            indices = from_binary_chunks(blocks["cells"], np.int32)
            votes = from_binary_chunks(blocks["votes"], np.float64)
            values = from_binary_chunks(blocks["values"], np.float64).reshape(
                len(indices) // len(top_trees), -1
            )
            mean_vote = np.bincount(indices, votes)[indices[: len(values)]] / len(
                top_trees
            )
            return pa.table(
                {
                    "_cell": to_arrow(values, pa.list_(pa.float64())),
                    "probability": mean_vote,
                }
            )

        cells_df = store(keyed_df.select("_cell").distinct())
        cell_count = cells_df.count()
        # Scoring far more cells than were fitted would overload each subtree's task, so salt the key and replicate.
        num_replicas = max(1, round(cell_count / max(self.fitted_cells, 1)))
        subtrees_df = self.subtrees.withColumn(
            "copy",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_replicas - 1))),
        )
        vote_bytes = len(top_trees) * (12 + 8 * len(self.features))
        with Shards(
            cells_df, ["_cell"], ["_cell"], shard_count(cell_count, vote_bytes)
        ) as cells:
            blocks_df = cells.flat_map(
                partial(_route_shard_to_leaves, top_trees), _ROUTED_SCHEMA
            ).withColumn("copy", F.col("shard") % num_replicas)
            group_keys = ["tree", "leaf", "copy"]
            cogrouped = blocks_df.groupBy(*group_keys).cogroup(
                subtrees_df.groupBy(*group_keys)
            )
            votes_df = cogrouped.applyInArrow(
                lambda blocks, subtrees: _compute_leaf_votes(
                    top_trees, blocks, subtrees
                ),
                _VOTE_SCHEMA,
            )
            scores_df = store(
                votes_df.groupBy("shard").applyInArrow(
                    average_votes, "_cell array<double>, probability double"
                )
            )
        return keyed_df.join(scores_df, "_cell").drop("_cell")


def _fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    sampler: _ForestSampler,
    max_bins: int,
    cells_per_task: int,
) -> Forest:
    agg_exprs = F.count("*").alias("rows"), F.count_if(named(label) == 1).alias(
        "positives"
    )
    cells_df = store(df.groupBy(_cell(features).alias("cell")).agg(*agg_exprs))
    rows, positives, cell_count = cells_df.agg(
        F.sum("rows"), F.sum("positives"), F.count("*")
    ).first()
    # With no training rows, the forest predicts a probability of 0.5.
    root = Tree.root([rows, positives, cell_count] if cell_count else [2, 1, 0])
    with Shards(
        cells_df,
        ["cell"],
        cells_df.columns,
        shard_count(cell_count, 64 + 8 * len(features)),
    ) as cells:
        top_trees = [root] * len(sampler.features)
        if cell_count > cells_per_task:
            top_trees = _grow_top_trees(
                cells,
                sampler,
                Binning.fit(df, features, max_bins),
                root,
                cells_per_task,
            )
        flagged_trees = [
            _flag_leaves_needing_subtrees(top_tree, cells_per_task)
            for top_tree in top_trees
        ]
        # Size the partitions so each task grows up to about eight full-size subtrees sequentially.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(len(top_trees) * cell_count / (8 * cells_per_task))
        )
        subtrees_df = store(
            cells.flat_map(partial(sampler.parcels, flagged_trees), _LEAF_BLOCK_SCHEMA)
            .repartition(num_partitions, "tree", "leaf")
            .groupBy("tree", "leaf")
            .applyInArrow(
                lambda key, blocks: sampler.finish_leaf(key, blocks), _SUBTREE_SCHEMA
            )
        )
    return Forest(
        features,
        [to_probability_tree(top_tree) for top_tree in top_trees],
        subtrees_df,
        cell_count,
        rows or 0,
    )


def random_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    features_per_split: int | None = None,
    seed: int = 42,
    max_bins: int = DEFAULT_BINS,
    cells_per_task: int = 2**18,
) -> Forest:
    """Fit unpruned trees on bootstrap samples, choosing each split from a random subset of the features.

    ``features_per_split`` defaults to the square root of the number of features, rounded down.
    """
    sampler = _ForestSampler(
        seed,
        [np.arange(len(features))] * trees,
        features_per_split or math.isqrt(len(features)),
    )
    return _fit(df, features, label, sampler, max_bins, cells_per_task)


def bagging(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    bootstrap_features: bool = True,
    seed: int = 42,
    max_bins: int = DEFAULT_BINS,
    cells_per_task: int = 2**18,
) -> Forest:
    """Fit unpruned trees on bootstrap samples of the rows and, optionally, of the features."""
    rng = np.random.default_rng(seed)
    num_features = len(features)
    samples = (
        rng.integers(num_features, size=(trees, num_features))
        if bootstrap_features
        else [range(num_features)] * trees
    )
    feature_subsets = [np.unique(sample) for sample in samples]
    return _fit(
        df,
        features,
        label,
        _ForestSampler(seed, feature_subsets, num_features),
        max_bins,
        cells_per_task,
    )
