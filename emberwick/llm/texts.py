"""Utilities for processing batches of texts as flat NumPy arrays inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from emberwick.functions.arrays import to_arrow
from emberwick.llm.columns import columns_except

# Bytes of text converted to arrays at a time. The arrays can use up to about 30x as much memory.
SLICE_BYTES = 4 * 2**20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 128


def _slices(values: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of consecutive slices of texts or lists, each about ``limit`` bytes or items."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1).tolist(),
        len(values),
    ]
    for start, end in pairwise(boundaries):
        if end > start:
            yield start, end - start
            pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for offset, length in _slices(batch["text"], limit):
            yield batch.slice(offset, length)


def with_arrow_columns(
    df: DataFrame,
    compute_columns: Callable[..., Mapping],
    schema: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to the ``inputs`` as Arrow arrays.

    ``compute_columns`` returns a mapping from column name to values. Only the inputs are sent to the Python
    workers, where they are processed in slices of about ``limit`` bytes or items, measured on the first input.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for offset, length in _slices(columns[0], limit):
                results = compute_columns(
                    *[column.slice(offset, length) for column in columns]
                )
                yield pa.StructArray.from_arrays(
                    [to_arrow(results[f.name], f.type) for f in fields], fields=fields
                )

    result_col = F.arrow_udf(process_batches, output_schema)(
        F.struct(*[col.alias(f"input_{i}") for i, col in enumerate(inputs)])
    )
    # Wrap the UDF in a generator (inline) so a downstream filter on an output column cannot evaluate it twice.
    return df.select(
        *columns_except(df, output_schema.names), F.inline(F.array(result_col))
    )


def cache_per_worker[Value](
    namespace: str, load: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a function that calls ``load`` once per Python worker and reuses the result across its tasks.

    Each worker caches one value per ``namespace``, so loading a new value evicts that of an earlier job.
    """
    job_id = uuid.uuid4()
    cache_key = uuid.uuid5(uuid.NAMESPACE_OID, namespace)

    def get_or_load() -> Value:
        cache = ModelCache.get(cache_key)
        if cache is None:
            ModelCache.add(cache_key, cache := {})
        if job_id not in cache:
            cache.clear()
            cache[job_id] = load()
        return cache[job_id]

    return get_or_load


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their zero-based start offsets plus the final end offset."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the segments between consecutive offsets as a binary array that shares memory with ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, 10x faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in order of first appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to pseudorandom unsigned integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the windows of ``width`` at ``starts``, which must be distinct."""
    deltas = np.zeros(size + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the whole batch.

    ``starts`` and ``ends`` are the words' byte offsets into ``data``. Text ``i`` covers the bytes from
    ``offsets[i]`` to ``offsets[i + 1]`` and the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = flatten_to_bytes(texts)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[:-1] & self._solid[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        return to_binary_array(
            self.data[self._solid], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.strings().dictionary_encode()

    def distinct(self) -> pa.Array:
        """Return the distinct words as a binary array."""
        return self._coded.dictionary

    def vocabulary(self) -> list[bytes]:
        """Return the distinct words as a list."""
        return python_values(self.distinct())

    def ids(self) -> np.ndarray:
        """Return each word's index in the vocabulary."""
        return self._coded.indices.to_numpy()

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, including the word itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
