"""Persist fitted models as small Parquet tables on any file system that Spark supports.

Metadata is stored as JSON and arrays in NumPy's ``.npy`` format, so loading a model never executes stored code.
"""

import io
import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import SparkSession

from emberwick.workspace import create_small_df


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def save_model(
    spark: SparkSession, path: str, arrays: Iterable[np.ndarray], **metadata
) -> None:
    """Write arrays and JSON-serialisable metadata to a new directory."""
    blobs = [json.dumps(metadata).encode(), *map(_serialize_array, arrays)]
    create_small_df(spark, enumerate(blobs), "position int, content binary").coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[list[np.ndarray], dict]:
    """Load the arrays and metadata written by :func:`save_model`."""
    metadata, *arrays = (
        spark.read.parquet(path).toArrow().sort_by("position")["content"].to_pylist()
    )
    return [np.load(io.BytesIO(array)) for array in arrays], json.loads(metadata)
