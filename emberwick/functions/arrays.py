"""NumPy helpers for use inside tasks, and conversions to and from Arrow columns."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with one row per value. Equal-length nested lists become extra axes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    widths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(widths) > 1:
        raise ValueError(
            f"the arrays of a column must have one length, found {widths.tolist()}"
        )
    values = to_numpy(column.flatten())
    return values.reshape(
        len(column), widths[0] if len(widths) else 0, *values.shape[1:]
    )


def to_arrow(values, data_type: pa.DataType) -> pa.Array:
    """Convert a sequence to an Arrow array of the given type. Matrix rows become lists."""
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if isinstance(values, np.ndarray) and values.ndim > 1:
        num_rows, width, *inner_shape = values.shape
        offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
        flat_values = to_arrow(
            values.reshape(num_rows * width, *inner_shape), data_type.value_type
        )
        return pa.ListArray.from_arrays(offsets, flat_values, data_type)
    return pa.array(values, data_type)


def serialize_arrays(arrays) -> bytes:
    """Serialize a tuple or dict of arrays to one binary value, so that Spark transfers it as a single row."""
    return pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)


def unpack(value: pa.Scalar):
    """Deserialize a binary value produced by :func:`serialize_arrays`."""
    return pickle.loads(value.as_buffer())


def to_binary_chunks(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array's raw bytes into binary chunks, with the row count of each given by ``sizes``.

    Unlike :func:`serialize_arrays`, this has no per-value serialization overhead.
    """
    offsets = pa.array(np.append(0, np.cumsum(sizes)) * rows[:1].nbytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets.buffers()[1], pa.py_buffer(rows.tobytes())],
    )


def from_binary_chunks(chunks: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Concatenate chunks produced by :func:`to_binary_chunks` into a flat array."""
    return np.frombuffer(b"".join(chunk.as_buffer() for chunk in chunks), dtype)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices at which it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield int(values[indices[0]]), indices


def lookup_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index in ``keys`` of each integer in ``query_keys``, or -1 if not found."""
    return pc.index_in(query_keys, pa.array(keys, pa.int64())).fill_null(-1).to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision. All-zero rows are unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
