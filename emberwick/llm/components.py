"""Connected components of a graph with 64-bit node IDs, computed by contracting each partition on the executors."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.llm.texts import factorize, splitmix64
from emberwick.workspace import store

NODE_ROOT_SCHEMA = "node bigint, root bigint"

# Edges contracted per task: the minimum (when there are enough edges) and the approximate maximum.
_FEWEST_LINKS, _MOST_LINKS = 2**12, 2**20


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and each node's component root, which is the member with the smallest hash."""
    nodes, node_indices = factorize(np.concatenate([src, dst]))
    hash_order = np.argsort(splitmix64(splitmix64(nodes) + np.uint64(seed)))
    rank = np.empty_like(hash_order)
    rank[hash_order] = np.arange(len(nodes))
    a, b = np.split(rank[node_indices], 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a][roots_differ]
        b = parent[b][roots_differ]
    return nodes[hash_order], nodes[hash_order[parent]]


def _contract_edges(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    def contract(partition: pa.Table) -> pa.Table:
        nodes, roots = find_local_roots(
            partition["label"].to_numpy(), partition["other"].to_numpy(), seed
        )
        return pa.table({"node": nodes, "root": roots})

    bucketed = edges.withColumn(
        "task",
        F.pmod(F.xxhash64("label", F.lit(seed), "part"), F.lit(num_tasks)).cast("int"),
    )
    return (
        bucketed.drop("part")
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(contract, NODE_ROOT_SCHEMA)
    )


def merge_components(
    local_roots: DataFrame,
    fewest_links: int = _FEWEST_LINKS,
    most_links: int = _MOST_LINKS,
) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component.

    ``local_roots`` holds the output of :func:`find_local_roots` for each partition of the graph. A node with different
    roots in different partitions creates edges between those roots. These edges form a smaller graph, which is
    contracted repeatedly until no edges remain. A node has at most one root per partition, and the edges of a
    high-degree node are salted across several tasks.
    """
    parallelism = local_roots.sparkSession.sparkContext.defaultParallelism
    levels = []
    for seed in itertools.count(1):
        level = store(
            local_roots.groupBy("node").agg(
                F.min("root").alias("label"), F.collect_set("root").alias("roots")
            )
        )
        levels.append(level.select("node", "label"))
        edges = level.select("label", F.explode("roots").alias("other")).filter(
            "label != other"
        )
        num_edges, max_degree = (
            edges.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
        )
        if not num_edges:
            break
        num_tasks = max(
            math.ceil(num_edges / most_links),
            min(parallelism, math.ceil(num_edges / fewest_links)),
        )
        salt = F.pmod(F.xxhash64("other"), F.lit(math.ceil(max_degree / most_links)))
        local_roots = _contract_edges(edges.withColumn("part", salt), num_tasks, seed)

    labels = levels.pop()
    for level in reversed(levels):
        relabelled = level.join(labels.toDF("label", "merged"), "label", "left")
        labels = relabelled.select("node", F.coalesce("merged", "label").alias("label"))
    return labels
