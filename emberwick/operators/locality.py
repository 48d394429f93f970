"""Locality-preserving ID assignment, which gives similar vectors nearby IDs.

Range partitioning on these IDs co-locates most of a vector's neighbours in a few partitions.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from emberwick.functions.arrays import l2_normalize_rows
from emberwick.operators.inference import batch_predict
from emberwick.operators.ordering import with_row_index
from emberwick.operators.overlapping_cells import OverlappingCells
from emberwick.operators.skew import repartition_if_small
from emberwick.workspace import store

_QUANTIZATION_STEP = 2.0**-23
_MAX_SCORES_PER_BLOCK = 2**20
_POWER_STEPS, _LEAF_POINTS = 4, 4


def quantize_vectors(values: np.ndarray) -> np.ndarray:
    """Quantize unit vectors so that their dot products are exact regardless of summation order."""
    return (values / _QUANTIZATION_STEP).round() * _QUANTIZATION_STEP


def order_by_locality(points: np.ndarray) -> np.ndarray:
    """Return indices that order the points so that nearby points stay together.

    Points are projected onto their first principal component and split recursively at the largest gap near the median.
    """
    centred = points - points.mean(axis=0)
    projections = centred @ centred[np.vecdot(centred, centred).argmax()]
    for _ in range(_POWER_STEPS):
        projections = centred @ l2_normalize_rows(projections[None] @ centred)[0]
    order = np.argsort(projections, kind="stable")
    if len(points) <= _LEAF_POINTS:
        return order
    margin = len(points) // 4
    split_index = margin + 1 + np.diff(projections[order])[margin:-margin].argmax()
    return np.concatenate(
        [
            indices[order_by_locality(points[indices])]
            for indices in np.split(order, [split_index])
        ]
    )


def _find_nearest_cells(
    origin: np.ndarray, centres: np.ndarray, count: int, vectors: np.ndarray
) -> np.ndarray:
    distances = (origin - quantize_vectors(l2_normalize_rows(vectors))) @ centres.T
    nearest = np.argpartition(distances, min(count, len(centres)) - 1)[:, :count]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(kind="stable"), 1
    )


def assign_node_ids_by_locality(
    corpus: DataFrame, cells: OverlappingCells, overlap: int
) -> DataFrame:
    """Assign each ``id`` and ``vector`` a zero-based ``node`` ID and its ``overlap`` nearest ``cells``, nearest first.

    Cells are numbered using :func:`order_by_locality`, and vectors are then ordered by their cells. The result
    does not depend on the input's partitioning or row order.
    """
    centres = quantize_vectors(cells.centres[order_by_locality(cells.centres)])
    find_nearest = partial(
        _find_nearest_cells, quantize_vectors(cells.origin), centres, overlap
    )
    batch_size = math.ceil(_MAX_SCORES_PER_BLOCK / len(centres))
    assignments = batch_predict(
        repartition_if_small(corpus),
        ["vector"],
        lambda: find_nearest,
        "cells array<int>",
        ["id", "vector"],
        batch_size,
    )
    return with_row_index(store(assignments), ["cells", "id"], "node")
