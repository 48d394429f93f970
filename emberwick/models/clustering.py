"""k-means clustering with user-supplied or k-means++ initial centres.

MLlib's estimator does not accept initial centres, and its initialization depends on how the input is
partitioned. Here each iteration of Lloyd's algorithm is a single pass that returns k sums.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import keyed_uniform, named
from emberwick.models.storage import load_model, save_model
from emberwick.operators.scaling import log1p_features, standardize
from emberwick.operators.shards import Shard, Shards, Sums, shard_count
from emberwick.workspace import store

log = logging.getLogger(__name__)


def _squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [
            named(name).cast("double") - float(value)
            for name, value in zip(features, centre, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centres)).cast("array<double>")


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Each cluster's ID is its index in ``centres``."""

    features: Sequence[str]
    centres: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centre. Ties go to the lowest index."""
        distances = _squared_distances(self.features, self.centres)
        return df.withColumn(
            "cluster",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres, in order, and the feature names to a new directory."""
        save_model(spark, path, [self.centres], features=list(self.features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clusters":
        """Load a model written by :meth:`save`."""
        (centres,), metadata = load_model(spark, path)
        return cls(metadata["features"], centres)


def _sample_next_centre(
    points: DataFrame, features: Sequence[str], centres: Sequence, seed: int
) -> list[float] | None:
    """Sample a point with probability proportional to its squared distance from the nearest centre (k-means++)."""
    weight = (
        F.array_min(_squared_distances(features, centres))
        if len(centres)
        else F.lit(1.0)
    )
    sample_key = -F.log1p(-keyed_uniform(seed, "_key")) / weight
    sampled_row = (
        points.filter(weight > 0)
        .orderBy(sample_key, "_key")
        .select(*map(named, features))
        .first()
    )
    return list(sampled_row) if sampled_row else None


def _init_centres(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[list[float]]:
    centres = []
    while len(centres) < k and (
        centre := _sample_next_centre(points, features, centres, seed + len(centres))
    ):
        centres.append(centre)
    return centres


def _assign_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=0
    )


def _cluster_sums(centres: np.ndarray, _: int, shard: Shard) -> Sums:
    """Return the point count and coordinate sums of each cluster."""
    points = shard["point"]
    assignments = _assign_nearest_centre(points, centres)
    sums = np.stack(
        [np.bincount(assignments, coords, len(centres)) for coords in points.T], axis=1
    )
    return np.bincount(assignments, minlength=len(centres)), sums


def fit_kmeans(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int = 4,
    seed: int = 42,
    start: Sequence[Sequence[float]] | None = None,
    max_iterations: int = 300,
) -> Clusters:
    """Run Lloyd's algorithm until the centres stop changing, logging a warning if ``max_iterations`` is reached first.

    If ``start`` provides the initial centres, an empty cluster keeps its centre. Otherwise the centres are initialized
    with k-means++ and empty clusters are reinitialized, so k distinct points always yield k non-empty clusters.
    """
    points = store(
        df.select(
            named(key).alias("_key"),
            *[named(name).cast("double").alias(name) for name in features],
        )
    )
    num_rows = points.count()
    centres = np.array(
        _init_centres(points, features, k, seed) if start is None else start,
        dtype=float,
    )
    if not num_rows:
        return Clusters(features, centres)

    vectors = points.select("_key", F.array(*map(named, features)).alias("point"))
    with Shards(
        vectors,
        ["_key"],
        ["point"],
        shard_count(num_rows, 8 * (len(features) + len(centres))),
    ) as shards:
        for iteration in range(max_iterations):
            sizes, sums = shards.total(partial(_cluster_sums, centres))
            prev_centres, centres = centres, centres.copy()
            centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
            if start is None and not sizes.all():
                centres[np.argmin(sizes)] = _sample_next_centre(
                    points, features, centres[sizes > 0], seed + k + iteration
                )
            if np.array_equal(centres, prev_centres):
                return Clusters(features, centres)
    log.warning("k-means had not settled after %d iterations", max_iterations)
    return Clusters(features, centres)


def kmeans_segments(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int = 4,
    seed: int = 42,
    scale: bool = False,
    start: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Fit k-means and add each row's ``cluster``. With ``scale``, distances are computed on z-scores of ln(1 + x)."""
    if not scale:
        return fit_kmeans(df, key, features, k, seed, start).transform(df)
    scaled_cols = [f"_scaled_{name}" for name in features]
    scaled_df = standardize(log1p_features(df, features, "_scaled_"), scaled_cols)
    return (
        fit_kmeans(scaled_df, key, scaled_cols, k, seed, start)
        .transform(scaled_df)
        .drop(*scaled_cols)
    )
