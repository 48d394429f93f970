import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from emberwick.functions.arrays import l2_normalize_rows
from emberwick.operators.locality import order_by_locality
from emberwick.workspace import store
from tests.support import to_sorted_pandas


def _recall(vectors: np.ndarray, edges_df, k: int) -> float:
    """Validate all k-NN edges, then return recall@k against brute-force search for every 20th vector."""
    edges_pdf = to_sorted_pandas(edges_df, "id", "place")
    vectors = l2_normalize_rows(vectors)
    assert (
        len(edges_pdf) == k * len(vectors)
        and (edges_pdf.place == np.tile(np.arange(1, k + 1), len(vectors))).all()
    )
    assert (
        not edges_pdf.duplicated(["id", "neighbor_id"]).any()
        and (edges_pdf.id != edges_pdf.neighbor_id).all()
    )
    assert edges_pdf.sort_values(
        ["id", "similarity", "neighbor_id"], ascending=[True, False, True]
    ).equals(edges_pdf)
    np.testing.assert_allclose(
        edges_pdf.similarity,
        np.vecdot(vectors[edges_pdf.id], vectors[edges_pdf.neighbor_id]),
        atol=1e-6,
    )
    kth_similarity = np.partition(vectors[::20] @ vectors.T, -k - 1, axis=1)[
        :, [-k - 1]
    ]
    return (
        edges_pdf.similarity.to_numpy().reshape(-1, k)[::20] >= kth_similarity - 1e-6
    ).mean()


def test_locality_order_is_permutation_with_few_cluster_transitions():
    rng = np.random.default_rng(4)
    clusters = rng.integers(30, size=900)
    order = order_by_locality(
        rng.normal(size=(30, 16))[clusters] + 0.05 * rng.normal(size=(900, 16))
    )
    assert (
        sorted(order) == list(range(900))
        and np.count_nonzero(np.diff(clusters[order])) < 45
    )
    assert sorted(order_by_locality(np.ones((50, 3)))) == list(
        range(50)
    ) and order_by_locality(np.zeros((1, 3))).tolist() == [0]


def _measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
