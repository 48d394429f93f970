"""A persisted embedding index, clustered by cell, for exact inner product search with file pruning.

Each cell is bounded by a cone: a centroid, the maximum angle between a member and that centroid, and the minimum and
maximum member norm. This gives an upper bound on the dot product of any query with any vector in the cell (Ram and
Gray, 2012). Nearby cells share a partition (``folder``), which is sorted by cell. A search first probes each query's
nearest cells to get a score threshold, then probes the cells whose upper bound meets that threshold. If the vectors
do not form clusters, no cells are pruned.
The first pass is skipped if there are few queries and their nearest cells already contain most rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy, l2_normalize_rows
from emberwick.functions.columns import constant, named
from emberwick.models.storage import load_model, save_model
from emberwick.operators.cell_index import (
    MAX_CELLS,
    by_shelf,
    home_cells,
    probed_blocks,
    some_rows,
    with_outputs,
)
from emberwick.operators.search import BROADCAST_BYTES, Search, tile_side
from emberwick.operators.skew import TILE_KEY, tile_join
from emberwick.workspace import store

SAMPLE_BYTES = 64 * 2**20
PLACEMENT = "cell int, _angle double, _length double"

_FEWEST_SAMPLED_PER_CELL = 4
_MOST_SAMPLED_PER_CELL = 16
_REFINEMENTS = 3
_FOLDER_BYTES, _FEWEST_FOLDERS = 2**28, 16
_SCOUTED_CELLS = 3
# Reading a stored vector into a Python worker costs about as much as comparing it with this many queries.
_COMPARISONS_PER_READ = 1024
# Cones are widened by this many radians, so that floating-point error cannot prune a tied match.
_ANGLE_SLACK = 1e-5


def _directions(sample: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``count`` centroids to unit vectors using spherical k-means with k-means++ initialization."""
    distances = np.ones(len(sample))
    seed_indices = []
    sample_f32 = sample.astype(np.float32)
    while len(seed_indices) < count and distances.max() > 1e-6:
        seed_indices.append(rng.choice(len(sample), p=distances / distances.sum()))
        distances = np.minimum(
            distances, 1 - sample_f32 @ sample_f32[seed_indices[-1]]
        ).clip(min=0)
    centres = sample[seed_indices]
    for _ in range(_REFINEMENTS):
        sums = 1e-9 * centres
        np.add.at(sums, home_cells(centres, sample)[0], sample)
        centres = l2_normalize_rows(sums)
    return centres


def _assign_to_cells(
    centres: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's cell, angle to the centroid and L2 norm. Zero vectors get angle 0, so they widen no cone."""
    cells, cosines = home_cells(centres, vectors)
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return cells, np.where(norms > 0, np.arccos(cosines.clip(-1, 1)), 0), norms


def training_sample_fraction(rows: int) -> float:
    """Return the sampling fraction needed to fit the centroids for a table of ``rows`` rows."""
    return min(_MOST_SAMPLED_PER_CELL * (math.isqrt(rows) + 1) / max(rows, 1), 1.0)


@dataclass(frozen=True)
class CellBounds:
    """Per-cell statistics: unit centroid, partition, row count, maximum angle, and minimum and maximum norm."""

    centres: np.ndarray
    folders: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query and cell."""
        angles = np.arccos((l2_normalize_rows(queries) @ self.centres.T).clip(-1, 1))
        cosines = np.cos((angles - self.radii - _ANGLE_SLACK).clip(min=0)) + 1e-12
        norms = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return norms * np.maximum(cosines * self.longest, cosines * self.shortest)

    def nearest(self, members: int, queries: np.ndarray) -> np.ndarray:
        """Return a mask of each query's few nearest cells, extended as needed to cover ``members`` rows."""
        order = np.argsort(-queries @ self.centres.T, axis=1)
        sizes = self.sizes[order]
        mask = np.zeros(order.shape, bool)
        selected = (sizes.cumsum(axis=1) - sizes < members) | (
            np.arange(len(self.sizes)) < _SCOUTED_CELLS
        )
        np.put_along_axis(mask, order, selected, axis=1)
        return mask

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the non-empty cells whose upper bound is at least each query's score threshold."""
        return (self.bounds(queries) >= thresholds[:, None]) & (self.sizes > 0)


@dataclass(frozen=True)
class _ProbePlan:
    """Materialized queries with the cells to probe (``visits``), grouped into ``shelves`` buckets.

    ``cells`` lists all probed cells, ``asking`` is the query count, and ``size`` is the queries' size in bytes.
    """

    planned: DataFrame
    shelves: int
    cells: np.ndarray
    asking: int
    size: int


def _collect_distinct_cells(cells: DataFrame) -> np.ndarray:
    return to_numpy(cells.distinct().toArrow().column(0))


def _with_probes(planned: DataFrame) -> DataFrame:
    return planned.withColumn("probes", F.flatten("visits")).drop("visits")


def _plan_probes(
    queries: DataFrame, input_cols: Sequence[str], mask_fn: Callable, num_buckets: int
) -> _ProbePlan:
    """Plan which cells each query probes, using the mask that ``mask_fn`` computes from ``input_cols``."""

    def bucket_probes(*columns: np.ndarray) -> pa.Array:
        return by_shelf(mask_fn(*columns), num_buckets)

    planned = store(
        with_outputs(
            queries, input_cols, bucket_probes, "visits array<array<int>>"
        ).drop("floor")
    )
    probes = _with_probes(planned)
    return _ProbePlan(
        planned,
        num_buckets,
        _collect_distinct_cells(probes.select(F.explode("probes"))),
        *Search.size_of(probes),
    )


@dataclass(frozen=True)
class StoredIndex:
    """The indexed rows (``filed``), with their ``cell`` and ``folder`` columns, and the per-cell bounds (``cones``).

    The ``key`` columns uniquely identify rows and break ties. The vectors are in the ``embedding`` column.
    """

    key: Sequence[str]
    cones: CellBounds
    filed: DataFrame

    @classmethod
    def write(
        cls,
        df: DataFrame,
        key: Sequence[str],
        path: str,
        sample_bytes: int = SAMPLE_BYTES,
        seed: int = 42,
        share: float = 1.0,
        rest: Callable[[Callable | None], DataFrame] | None = None,
    ) -> "StoredIndex":
        """Write all rows, clustered by cell, to the new directory ``path``, and the cell bounds to ``<path>_cells``.

        Only the centroids are fitted on a sample, of up to ``sample_bytes``; the bounds cover every row.

        ``df`` is read twice, so it is materialized in a scratch table. To keep that small, ``df`` may be a random
        sample, with ``share`` as its sampling fraction. ``rest`` then produces the remaining rows once the centroids
        are known: it receives a function that maps vectors to the ``PLACEMENT`` columns and must add those columns.
        If ``df`` is too small to fit the centroids, ``rest`` receives None and must not add them.
        """
        spark = df.sparkSession
        observation = Observation()
        rng = np.random.default_rng(seed)
        rows = store(
            df.observe(
                observation,
                F.count("*").alias("rows"),
                F.max(F.size("embedding")).alias("width"),
            )
        )
        stored_count = observation.get["rows"]
        dim = observation.get["width"] or 1
        estimated_count = round(stored_count / share)
        max_samples = max(sample_bytes // (8 * dim), _FEWEST_SAMPLED_PER_CELL)
        num_cells = min(
            math.isqrt(estimated_count) + 1,
            max_samples // _FEWEST_SAMPLED_PER_CELL,
            MAX_CELLS,
        )
        if rest and stored_count < num_cells * _FEWEST_SAMPLED_PER_CELL:
            return cls.write(
                rows.unionByName(rest(None)), key, path, sample_bytes, seed
            )
        key_hash = F.xxhash64(*map(named, key))
        keyed = rows.select(key_hash.alias("key"), "embedding")
        sample_table = some_rows(
            keyed,
            "key",
            min(num_cells * _MOST_SAMPLED_PER_CELL, max_samples),
            seed,
            stored_count,
        ).toArrow()
        sample = l2_normalize_rows(to_numpy(sample_table["embedding"]))
        sample = sample if sample.any() else np.eye(1, dim)
        centres = _directions(sample[sample.any(axis=1)], num_cells, rng)
        num_folders = max(estimated_count * dim * 8 // _FOLDER_BYTES, _FEWEST_FOLDERS)
        folders, _ = home_cells(_directions(centres, num_folders, rng), centres)

        assign_cells = partial(_assign_to_cells, centres)
        assigned = with_outputs(rows, ["embedding"], assign_cells, PLACEMENT)
        if rest:
            assigned = rest(assign_cells).unionByName(assigned)
        indexed = assigned.withColumn(
            "folder", constant(folders.tolist(), "array<int>")[F.col("cell")]
        )
        # AQE cannot split the shuffle block that one task sends to one partition, so salt skewed folders by key hash.
        salt_counts = (
            np.bincount(folders[home_cells(centres, sample)[0]], minlength=num_folders)
            * num_folders
            // len(sample)
        )
        salt = F.pmod(
            key_hash,
            constant(salt_counts.clip(min=1).tolist(), "array<int>")[F.col("folder")],
        )
        rebalanced = (
            indexed.withColumn("_part", salt)
            .hint("rebalance", "folder", "_part")
            .drop("_part")
        )
        rebalanced.sortWithinPartitions("folder", "cell").write.partitionBy(
            "folder"
        ).parquet(path)

        cell_stats = np.zeros((len(centres), 4))
        by_cell = spark.read.schema(indexed.schema).parquet(path).groupBy("cell")
        for cell, *stats in by_cell.agg(
            F.count("*"), F.max("_angle"), F.min("_length"), F.max("_length")
        ).collect():
            cell_stats[cell] = stats
        schema = indexed.drop("_angle", "_length").schema.toDDL()
        save_model(
            spark,
            f"{path}_cells",
            [centres, folders, *cell_stats.T],
            key=list(key),
            schema=schema,
        )
        return cls(
            key,
            CellBounds(centres, folders, *cell_stats.T),
            spark.read.schema(schema).parquet(path),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredIndex":
        """Load an index saved by :meth:`write` in this session or an earlier one."""
        arrays, metadata = load_model(spark, f"{path}_cells")
        return cls(
            metadata["key"],
            CellBounds(*arrays),
            spark.read.schema(metadata["schema"]).parquet(path),
        )

    def rows(self) -> DataFrame:
        """Return all rows with their original columns."""
        return self.filed.drop("cell", "folder")

    def in_cells(self, cells: DataFrame | np.ndarray) -> DataFrame:
        """Return the rows in ``cells``, an array or single-column DataFrame. Unrelated partitions are pruned."""
        cell_ids = (
            _collect_distinct_cells(cells) if isinstance(cells, DataFrame) else cells
        )
        folders = np.unique(self.cones.folders[cell_ids])
        in_lists = [", ".join(map(str, [-1, *ids])) for ids in (folders, cell_ids)]
        return self.filed.filter("folder IN ({}) AND cell IN ({})".format(*in_lists))

    def _probe(
        self, search: Search, plan: _ProbePlan, tile_size: int, broadcast_bytes: int
    ) -> DataFrame:
        """Score each query against the vectors in the cells that it probes."""
        corpus = self.in_cells(plan.cells).select(
            *map(named, self.key),
            F.col("cell").alias("home_cell"),
            "cell",
            F.col("embedding").alias("vector"),
        )
        if plan.size <= broadcast_bytes:
            return search.by_broadcast(
                _with_probes(plan.planned), corpus, probed_blocks
            )
        exploded = plan.planned.withColumn("probes", F.explode("visits")).drop("visits")
        queries = exploded.withColumn("shelf", F.col("probes")[0] % plan.shelves)
        tiled = tile_join(
            queries,
            corpus.withColumn("shelf", F.col("cell") % plan.shelves),
            ["shelf"],
            2 * tile_size,
        )
        return search.in_tiles(*tiled, ["shelf", *TILE_KEY], probed_blocks)

    def search(
        self,
        queries: DataFrame,
        k: int,
        decimals: int,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Run a top-``k`` dot product :class:`Search` for distinct queries, adding each match's ``home_cell``."""
        search = Search(k, cosine=False, decimals=decimals)
        query_key = F.struct(*queries.drop("vector").columns)
        num_rows = max(int(self.cones.sizes.sum()), 1)
        tile_size = tile_side(queries, num_rows * num_rows)
        num_buckets = math.ceil(num_rows / tile_size)

        initial_plan = _plan_probes(
            queries, ["vector"], partial(self.cones.nearest, k), num_buckets
        )
        # Two passes read the nearest cells twice. A single pass reads all cells once and scores them for every query.
        if 2 * self.cones.sizes[initial_plan.cells].sum() < num_rows * (
            1 + initial_plan.asking / _COMPARISONS_PER_READ
        ):
            initial_matches = self._probe(
                search, initial_plan, tile_size, broadcast_bytes
            )
            threshold = (F.col("score") - 2 * 10.0**-decimals).alias("floor")
            thresholds = initial_matches.filter(F.col("place") == k).select(
                query_key.alias("_query"), threshold
            )
            with_thresholds = (
                queries.withColumn("_query", query_key)
                .join(thresholds, "_query", "left")
                .drop("_query")
            )
            with_thresholds = with_thresholds.withColumn(
                "floor", F.coalesce("floor", F.lit(-math.inf))
            )
        else:
            with_thresholds = queries.withColumn("floor", F.lit(-math.inf))
        final_plan = _plan_probes(
            with_thresholds, ["vector", "floor"], self.cones.reaching, num_buckets
        )
        return self._probe(search, final_plan, tile_size, broadcast_bytes)
