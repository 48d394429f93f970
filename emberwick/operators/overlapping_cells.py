"""Approximate all-nearest-neighbours search using locality-sensitive filters (Becker et al., 2016).

Each vector is assigned to its few nearest cells out of many, and is compared only with vectors that share a cell.
Unlike in an inverted file index, two neighbours need not have the same nearest cell: any shared cell is enough. The
number of cells per vector is therefore roughly independent of corpus size. With O(sqrt(n)) cells for n vectors, the
shuffle size is O(n) and the number of comparisons is O(n^1.5).

Cells are grouped into buckets (the ``shelf`` column), each processed by one task. Oversized buckets are tiled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy, l2_normalize_rows
from emberwick.operators.cell_index import (
    TRIAL_QUERIES,
    by_shelf,
    rows_by_cell,
    some_rows,
)
from emberwick.operators.inference import batch_predict
from emberwick.operators.search import Search, tile_side
from emberwick.operators.skew import TILE_KEY, repartition_if_small, tile_join
from emberwick.workspace import store

# All centroids are sent to every task, so their size is capped. Past the cap, cells get larger; no vector is dropped.
MAX_CENTRE_BYTES = 128 * 2**20

# With this many cells per sqrt(n) vectors, cell assignment costs about as much as searching the cells.
_CELLS_PER_ROOT = 16
_MIN_VECTORS_PER_CELL = 8
_MAX_SCORES_PER_BLOCK = 2**21


def _top_k_in_tile(queries: pa.Table, corpus: pa.Table, search: Search) -> pa.Table:
    """Return each query's top-k ``matches`` among corpus rows sharing a cell. ``cost`` is the negated cosine."""
    k = search.k
    query_vectors, corpus_vectors = (
        l2_normalize_rows(to_numpy(table["vector"])) for table in (queries, corpus)
    )
    top_scores = np.full((len(queries), k), -np.inf)
    matches = np.full((len(queries), k), -1)
    query_rows, corpus_rows = (
        rows_by_cell(table["cells"]) for table in (queries, corpus)
    )
    for cell in sorted(query_rows.keys() & corpus_rows.keys()):
        candidates = corpus_rows[cell]
        block = corpus_vectors[candidates].T
        batch_size = max(1, _MAX_SCORES_PER_BLOCK // len(candidates))
        for rows in np.split(
            query_rows[cell], range(batch_size, len(query_rows[cell]), batch_size)
        ):
            # Mask existing matches that are also in this cell, so that they cannot appear in the top k twice.
            prev_scores = np.where(
                np.isin(matches[rows], candidates), -np.inf, top_scores[rows]
            )
            scores = np.hstack([prev_scores, query_vectors[rows] @ block])
            top_idx = scores.argpartition(-k, axis=1)[:, -k:]
            prev_matches = np.take_along_axis(
                matches[rows], top_idx.clip(max=k - 1), axis=1
            )
            matches[rows] = np.where(
                top_idx < k, prev_matches, candidates[(top_idx - k).clip(min=0)]
            )
            top_scores[rows] = np.take_along_axis(scores, top_idx, axis=1)

    is_valid = np.isfinite(top_scores)
    costs = -top_scores[is_valid].round(search.decimals)
    ids = corpus["id"].combine_chunks().take(matches[is_valid])
    offsets = pa.array(np.append(0, is_valid.sum(axis=1).cumsum()), pa.int32())
    entries = pa.StructArray.from_arrays([costs, ids], ["cost", "id"])
    return pa.table(
        {"id": queries["id"], "matches": pa.ListArray.from_arrays(offsets, entries)}
    )


def _merge_top_k(tile_matches: DataFrame, k: int) -> DataFrame:
    """Merge per-tile results into the top ``k`` distinct matches for each ``id``."""
    merged = tile_matches.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    )
    top_ids = F.slice(F.array_distinct("matches.id"), 1, k)
    top_matches = F.transform(
        top_ids,
        lambda match_id: F.col("matches")[F.array_position("matches.id", match_id) - 1],
    )
    ranked = merged.select("id", F.posexplode(top_matches).alias("position", "match"))
    return ranked.selectExpr(
        "id", "position + 1 AS place", "match.id AS neighbor_id", "-match.cost AS score"
    )


@dataclass(frozen=True)
class OverlappingCells:
    """Cell centroids (``centres``), stored as unit directions from ``origin``, the mean of the normalized vectors.

    Without mean-centring, anisotropic embeddings would all be assigned to the same few cells. Input DataFrames must
    have a unique ``id`` and a ``vector`` column.
    """

    origin: np.ndarray
    centres: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls, corpus: DataFrame, seed: int = 42, cells_per_root: int = _CELLS_PER_ROOT
    ) -> "OverlappingCells":
        """Sample centroids from a materialized, non-empty corpus, so that dense regions get more cells."""
        num_rows, dim = corpus.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_cells = min(
            cells_per_root * math.isqrt(num_rows),
            math.ceil(num_rows / _MIN_VECTORS_PER_CELL),
        )
        sample_df = some_rows(
            corpus, "id", min(num_cells, MAX_CENTRE_BYTES // (8 * dim)), seed
        )
        sample = l2_normalize_rows(to_numpy(sample_df.toArrow()["vector"]))
        origin = sample.mean(axis=0)
        return cls(origin, l2_normalize_rows(sample - origin), seed)

    def _remoteness(self, vectors: np.ndarray) -> np.ndarray:
        return (self.origin - l2_normalize_rows(vectors)) @ self.centres.T

    def _with(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        predict_fn: Callable,
        schema: str,
    ) -> DataFrame:
        batch_size = math.ceil(_MAX_SCORES_PER_BLOCK / len(self.centres))
        return batch_predict(
            df, input_cols, lambda: predict_fn, schema, ["id", "vector"], batch_size
        )

    def overlap_for(self, search: Search, corpus: DataFrame, recall: float) -> int:
        """Estimate the number of cells per vector needed to reach ``recall``, using an exact search on a sample."""

        def min_overlap(*pair: np.ndarray) -> np.ndarray:
            ranks = [
                self._remoteness(vectors).argsort(axis=1).argsort(axis=1)
                for vectors in pair
            ]
            return np.maximum(*ranks).min(axis=1) + 1

        queries = store(some_rows(corpus, "id", TRIAL_QUERIES, self.seed + 1))
        exact = store(
            search.run(queries, corpus.withColumnRenamed("id", "neighbor_id")).filter(
                "id <> neighbor_id"
            )
        )
        neighbor_vectors = corpus.withColumnsRenamed(
            {"id": "neighbor_id", "vector": "neighbor"}
        )
        pairs = exact.join(queries, "id").join(neighbor_vectors, "neighbor_id")
        overlaps = self._with(pairs, ["vector", "neighbor"], min_overlap, "cells int")
        return math.ceil(overlaps.agg(F.percentile("cells", recall)).first()[0] or 1)

    def nearest(self, vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Return a boolean (vector, cell) mask of each vector's ``overlap`` nearest cells."""
        distances = self._remoteness(vectors)
        return (
            distances <= np.partition(distances, overlap - 1, axis=1)[:, [overlap - 1]]
        )

    def neighbors(
        self, search: Search, vectors: DataFrame, corpus: DataFrame, overlap: int
    ) -> DataFrame:
        """Return each vector's top matches in ``corpus``, a subset of ``vectors``, with ``score`` and ``place``."""
        num_assignments = vectors.count() * overlap
        bucket_size = tile_side(corpus, num_assignments**2) // 2
        num_buckets = min(math.ceil(num_assignments / bucket_size), len(self.centres))

        def assign_cells(batch: np.ndarray) -> pa.Array:
            return by_shelf(self.nearest(batch, overlap), num_buckets)

        def explode_buckets(df: DataFrame) -> DataFrame:
            exploded = df.select("id", "vector", F.explode("visits").alias("cells"))
            return exploded.withColumn("shelf", F.col("cells")[0] % num_buckets)

        indexed = store(
            self._with(
                repartition_if_small(vectors),
                ["vector"],
                assign_cells,
                "visits array<array<int>>",
            )
        )
        tiled = tile_join(
            explode_buckets(indexed),
            explode_buckets(store(indexed.join(corpus, "id", "left_semi"))),
            ["shelf"],
            2 * bucket_size,
        )
        query_groups, corpus_groups = (df.groupBy("shelf", *TILE_KEY) for df in tiled)
        id_type = vectors.schema["id"].dataType.simpleString()
        tile_matches = query_groups.cogroup(corpus_groups).applyInArrow(
            lambda queries, candidates: _top_k_in_tile(
                queries.sort_by("id"), candidates.sort_by("id"), search
            ),
            f"id {id_type}, matches array<struct<cost: double, id: {id_type}>>",
        )
        return _merge_top_k(tile_matches, search.k)
