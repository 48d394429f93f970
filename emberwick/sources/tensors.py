"""Read and write tables of tensors, each packed into one binary value of little-endian 32-bit floats.

As an array column, a tensor is 150,000 values that Spark and Parquet both process individually. A packed tensor is
copied as one block, and a training job can get a zero-copy view of it with ``numpy.frombuffer``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TENSOR_DTYPE = "<f4"

# Pixel data does not benefit from compression or dictionary encoding. Check sizes after every row to keep row groups
# small, because a reader loads a whole row group into memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#tensor": False,
    "parquet.column.statistics.enabled#tensor": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 * 2**20,
}


def pack_tensor(tensor: np.ndarray) -> bytes:
    """Serialize a tensor to bytes in row-major order."""
    return tensor.astype(_TENSOR_DTYPE, order="C").tobytes()


def write_tensors(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a packed ``tensor`` column as Parquet."""
    df.write.options(**_WRITE_OPTIONS).parquet(path)


def unpack_tensors(df: DataFrame) -> DataFrame:
    """Decode the packed ``tensor`` column into flat float arrays."""

    @F.arrow_udf("array<float>")
    def decode_tensors(tensors: pa.Array) -> pa.Array:
        values = [
            (
                np.frombuffer(tensor.as_buffer(), _TENSOR_DTYPE)
                if tensor.is_valid
                else None
            )
            for tensor in tensors
        ]
        return pa.array(values, pa.list_(pa.float32()))

    return df.withColumn("tensor", decode_tensors("tensor"))


def read_tensors(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_tensors`, unpacking each ``tensor`` into a flat array."""
    return unpack_tensors(spark.read.parquet(path))
