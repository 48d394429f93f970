"""Sorted runs of word sequences and their counts: the unit of data that is spilled from a trie, shuffled and merged.

Each run has its own vocabulary, sorted in byte order. Ids therefore sort consistently across runs, no corpus-wide
dictionary is needed, and words are compared by their bytes rather than by a hash.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from emberwick.functions.arrays import serialize_arrays, group_indices_by_value
from emberwick.llm.texts import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    python_values,
    splitmix64,
)


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _lexsort_columns(
    ids: np.ndarray, id_bits: int, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of the columns and the start of each group of equal columns in that order.

    Each pass packs as many rows as fit into a 64-bit sort key.
    """
    order = np.arange(ids.shape[1])
    key = np.zeros(ids.shape[1], np.uint64)
    used_bits = 0
    for depth, row in enumerate(ids, 1):
        key = key << id_bits | row[order]
        used_bits = used_bits + id_bits
        if used_bits + id_bits > 64 or depth == len(ids):
            permutation = np.argsort(key, kind=sort_kind)
            order = order[permutation]
            is_group_start = _change_mask(key[permutation])
            key = np.cumsum(is_group_start, dtype=np.uint64)
            used_bits = len(order).bit_length()
    return order, np.flatnonzero(is_group_start)


def _compress_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split non-negative integers into byte planes, least significant first, and compress each plane."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return [zstandard.compress(plane.tobytes(), 1) for plane in planes]


def _decompress_byte_planes(planes: Sequence[bytes]) -> np.ndarray:
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.column_stack(columns).view(f"<u{len(planes)}").ravel()


@dataclass(frozen=True)
class Run:
    """Distinct sequences in ascending order, stored as the columns of ``ids``, with their ``counts``.

    Each id is an index into ``words``. Id 0 is the empty word, used to pad shorter sequences.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        ids: np.ndarray,
        counts: np.ndarray,
        sort_kind: str = "quicksort",
    ) -> "Run":
        """Build a run by sorting the sequences and summing the counts of duplicates.

        ``words`` may be in any order, but must be distinct and include the empty word.
        """
        word_order = pc.sort_indices(words).to_numpy()
        ranks = np.empty(len(words), np.uint32)
        ranks[word_order] = np.arange(len(words))
        ids = ranks[ids]
        order, group_starts = _lexsort_columns(ids, len(words).bit_length(), sort_kind)
        return cls(
            words.take(word_order),
            ids.take(order[group_starts], axis=1),
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def merged(cls, runs: Sequence["Run"]) -> "Run":
        """Merge runs into one. Each stays sorted under the combined vocabulary, so merge sort only interleaves them."""
        encoded = pa.concat_arrays([run.words for run in runs]).dictionary_encode()
        id_mappings = np.split(
            encoded.indices.to_numpy(),
            np.cumsum([len(run.words) for run in runs[:-1]], dtype=int),
        )
        ids = np.hstack(
            [mapping[run.ids] for mapping, run in zip(id_mappings, runs, strict=True)]
        )
        return cls.of(
            encoded.dictionary,
            ids,
            np.concatenate([run.counts for run in runs]),
            "mergesort",
        )

    def split(self, partition_ids: np.ndarray) -> Iterator[tuple[int, "Run"]]:
        """Yield each partition id with a run of its sequences, pruning the vocabulary to the words they use."""
        local_ids = np.zeros(len(self.words), np.uint32)
        for partition_id, columns in group_indices_by_value(partition_ids):
            ids = self.ids.take(columns, axis=1)
            used_ids = np.sort(np.append(ids, np.uint32(0)))
            used_ids = used_ids[_change_mask(used_ids)]
            local_ids[used_ids] = np.arange(len(used_ids))
            yield partition_id, Run(
                self.words.take(used_ids), local_ids[ids], self.counts[columns]
            )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """For each prefix length from 1, yield the hash of every sequence's prefix. Hashes are stable across runs."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, python_values(self.words)),
            np.uint64,
            len(self.words),
        )
        hashes = np.zeros(len(self.counts), np.uint64)
        for row in self.ids:
            hashes = splitmix64(hashes) ^ word_hashes[row]
            yield hashes.view(np.int64)

    def subtrees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length from 1, yield the first sequence index and total count of every unpadded prefix."""
        is_group_start = np.zeros(len(self.counts), bool)
        for row in self.ids:
            is_group_start |= _change_mask(row)
            group_starts = np.flatnonzero(is_group_start)
            is_unpadded = row[group_starts] > 0
            yield group_starts[is_unpadded], np.add.reduceat(self.counts, group_starts)[
                is_unpadded
            ]

    def to_bytes(self) -> bytes:
        """Serialize and compress the run. Ids are delta-encoded across consecutive sequences with the same prefix."""
        data, offsets = flatten_to_bytes(self.words)
        deltas = []
        is_group_start = np.arange(len(self.counts)) == 0
        for row in self.ids:
            deltas.append(np.where(is_group_start, row, row - np.roll(row, 1)))
            is_group_start |= _change_mask(row)
        return serialize_arrays(
            [
                _compress_byte_planes(values)
                for values in (data, np.diff(offsets), self.counts, *deltas)
            ]
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Run":
        """Deserialize a run written by :meth:`to_bytes`."""
        data, lengths, counts, *deltas = map(
            _decompress_byte_planes, pickle.loads(payload)
        )
        rows = []
        is_group_start = np.arange(len(counts)) == 0
        for delta in deltas:
            cumulative = np.cumsum(delta, dtype=np.uint32)
            group_starts = np.flatnonzero(is_group_start)
            rows.append(
                cumulative
                - np.repeat(
                    cumulative[group_starts] - delta[group_starts],
                    np.diff(group_starts, append=len(delta)),
                )
            )
            is_group_start |= delta > 0
        return cls(
            to_binary_array(data, lengths_to_offsets(lengths)),
            np.stack(rows),
            counts.astype(np.int64),
        )
