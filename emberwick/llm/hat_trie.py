"""A vectorized HAT-trie (Askitis and Sinha, 2007) that counts short sequences of word ids in batches.

Keys are stored in hash containers small enough to fit in the CPU cache. Above them is a shallow trie whose nodes
range-partition keys across containers by their next id. A container that exceeds its limit bursts: its range is split
into smaller ones, and any id that would fill over half a container by itself gets a dedicated node one level down.
"""

from collections.abc import Iterator

import numpy as np

from emberwick.functions.arrays import group_indices_by_value
from emberwick.llm.texts import splitmix64

# Three ids of this many bits are packed into each 64-bit lane of a key.
ID_BITS, _IDS_PER_LANE = 21, 3
MAX_CONTAINER_KEYS = 2**15


def _pack_ids(ids: np.ndarray) -> np.ndarray:
    lanes = np.zeros((-(-len(ids) // _IDS_PER_LANE), ids.shape[1]), np.uint64)
    for depth, row in enumerate(ids):
        lane, offset = divmod(depth, _IDS_PER_LANE)
        lanes[lane] |= row.astype(np.uint64) << (offset * ID_BITS)
    return lanes


def _unpack_ids_at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    lane, offset = divmod(depth, _IDS_PER_LANE)
    return (keys[lane] >> (offset * ID_BITS)).astype(np.uint32) & (2**ID_BITS - 1)


class _Container:
    """An open-addressing hash table of packed keys with a maximum load factor of 0.5. A count of 0 marks an empty slot."""

    def __init__(self, num_lanes: int):
        self.size = 0
        self._keys = np.zeros((num_lanes, 1), np.uint64)
        self._counts = np.zeros(1, np.int64)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        occupied = np.flatnonzero(self._counts)
        return self._keys.take(occupied, axis=1), self._counts[occupied]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if (min_capacity := 2 * (self.size + len(counts))) > len(self._counts):
            old_entries = self.entries()
            capacity = 1 << (min_capacity - 1).bit_length()
            self._keys, self._counts = np.empty(
                (len(keys), capacity), np.uint64
            ), np.zeros(capacity, np.int64)
            self._probe(*old_entries)
        self._probe(keys, counts)
        self.size = int(np.count_nonzero(self._counts))

    def _probe(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Insert keys and accumulate their counts using vectorized quadratic probing.

        When several keys hit the same empty slot, one claims it and those that differ from it probe again.
        """
        hashes = np.zeros(len(counts), np.uint64)
        mask = len(self._counts) - 1
        stride = 0
        for lane in keys:
            hashes = splitmix64(hashes ^ lane)
        slots = hashes.view(np.int64) & mask
        while len(slots):
            empty = np.flatnonzero(self._counts[slots] == 0)
            is_match = np.ones(len(slots), bool)
            for stored_lane, lane in zip(self._keys, keys, strict=True):
                stored_lane[slots[empty]] = lane[empty]
                is_match &= stored_lane[slots] == lane
            np.add.at(self._counts, slots, counts * is_match)
            collided = np.flatnonzero(~is_match)
            stride = stride + 1
            keys = keys.take(collided, axis=1)
            counts = counts[collided]
            slots = (slots[collided] + stride) & mask


class _Node:
    """A trie node for keys sharing a prefix of ``depth`` ids.

    Child i holds the keys whose next id is in the range ``[_firsts[i], _firsts[i + 1])``.
    """

    def __init__(self, depth: int, num_lanes: int, limit: int):
        self.depth = depth
        self._lanes = num_lanes
        self._limit = limit
        self._firsts: list[int] = [0, 2**ID_BITS]
        self._children: list[_Node | _Container] = [_Container(num_lanes)]

    def containers(self) -> Iterator[tuple[int, _Container]]:
        for child in self._children:
            yield from (
                child.containers()
                if isinstance(child, _Node)
                else [(self.depth, child)]
            )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        child_indices = (
            np.searchsorted(
                self._firsts, _unpack_ids_at_depth(keys, self.depth), "right"
            )
            - 1
        )
        # Iterate in reverse so that a burst does not shift the indices of children not yet processed.
        for index, rows in reversed(
            list(
                group_indices_by_value(
                    child_indices.astype(np.min_scalar_type(len(self._children)))
                )
            )
        ):
            child = self._children[index]
            child.add(keys.take(rows, axis=1), counts[rows])
            if isinstance(child, _Container) and child.size > self._limit:
                self._burst(index)

    def _burst(self, index: int) -> None:
        keys, counts = self._children[index].entries()
        ids, keys_per_id = np.unique(
            _unpack_ids_at_depth(keys, self.depth), return_counts=True
        )
        half_limit = self._limit // 2
        heavy_ids = set(ids[keys_per_id > half_limit].tolist())
        split_points = ids[1:][
            np.diff(np.cumsum(keys_per_id) // half_limit) > 0
        ].tolist()
        start, end = self._firsts[index : index + 2]
        lower_bounds = sorted(
            {
                start,
                *split_points,
                *heavy_ids,
                *[heavy_id + 1 for heavy_id in heavy_ids],
            }
            - {end}
        )
        self._firsts[index : index + 1] = lower_bounds
        self._children[index : index + 1] = [
            (
                _Node(self.depth + 1, self._lanes, self._limit)
                if lower_bound in heavy_ids
                else _Container(self._lanes)
            )
            for lower_bound in lower_bounds
        ]
        self.add(keys, counts)


class HatTrie:
    """Counts keys made of ``width`` ids, each below 2 ** ``ID_BITS``. Keys are passed as the columns of a matrix."""

    def __init__(self, width: int, container_keys: int = MAX_CONTAINER_KEYS):
        self._width = width
        self._container_keys = max(container_keys, 2)
        self._root = _Node(0, -(-width // _IDS_PER_LANE), self._container_keys)

    def __len__(self) -> int:
        return sum(size for _, size in self.shape())

    def shape(self) -> list[tuple[int, int]]:
        """Return the depth and key count of each container."""
        return [(depth, container.size) for depth, container in self._root.containers()]

    def add(self, ids: np.ndarray) -> None:
        """Increment the count of each key. The chunk size grows with the trie so that containers burst while small."""
        keys = _pack_ids(ids)
        while keys.size:
            chunk, keys = np.hsplit(keys, [max(self._container_keys, len(self))])
            self._root.add(chunk, np.ones(chunk.shape[1], np.int64))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys, in container order, and their counts."""
        keys, counts = map(
            np.hstack,
            zip(
                *[container.entries() for _, container in self._root.containers()],
                strict=True,
            ),
        )
        return (
            np.stack(
                [_unpack_ids_at_depth(keys, depth) for depth in range(self._width)]
            ),
            counts,
        )
