"""A decision tree over raw or binned feature values, stored as flat arrays."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np

from emberwick.models.trees.binning import MISSING_BIN

# A node routes values <= ``threshold`` to the child at index ``left`` and all others to ``left + 1``.
# The missing-value bin goes left unless ``missing_right`` is set. Leaves have ``left == 0``.
_NODE_DTYPE = np.dtype(
    [("feature", "i2"), ("threshold", "f8"), ("missing_right", "?"), ("left", "i4")]
)

_ROWS_AT_ONCE, _LEVELS_AT_ONCE = 2**14, 4


@dataclass(frozen=True)
class Tree:
    """Nodes in top-down order, with one value per node. During training, each value is a row of summed statistics."""

    nodes: np.ndarray
    values: np.ndarray

    @classmethod
    def root(cls, value) -> "Tree":
        """Create a single-leaf tree."""
        return cls.roots([value])

    @classmethod
    def roots(cls, values) -> "Tree":
        """Create one single-leaf tree per value, all sharing the same arrays."""
        return cls(np.zeros(len(values), _NODE_DTYPE), np.array(values, dtype=float))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Tree":
        """Deserialise a fitted tree written by :meth:`to_bytes`."""
        nodes = np.frombuffer(
            data, _NODE_DTYPE, len(data) // (_NODE_DTYPE.itemsize + 8)
        )
        return cls(nodes, np.frombuffer(data, np.float64, offset=nodes.nbytes))

    def to_bytes(self) -> bytes:
        """Serialise a fitted tree, which must have one scalar value per node."""
        return self.nodes.tobytes() + self.values.tobytes()

    def __len__(self) -> int:
        return len(self.nodes)

    def split(
        self, leaves, feature, threshold, missing_right, left_values, right_values
    ) -> "Tree":
        """Return a new tree with two children appended for each of ``leaves``, in the given order."""
        nodes = np.frombuffer(
            bytearray(self.nodes.tobytes())
            + bytes(2 * len(leaves) * _NODE_DTYPE.itemsize),
            _NODE_DTYPE,
        )
        nodes["feature"][leaves] = feature
        nodes["threshold"][leaves] = threshold
        nodes["missing_right"][leaves] = missing_right
        nodes["left"][leaves] = np.arange(len(self), len(nodes), 2)
        children = np.stack([left_values, right_values], axis=1).reshape(
            -1, *self.values.shape[1:]
        )
        return Tree(nodes, np.concatenate([self.values, children]))

    def with_values(self, values: np.ndarray) -> "Tree":
        """Return a tree with the same splits and the given node values."""
        return Tree(self.nodes, values)

    def leaf_of(self, bins: np.ndarray, root: np.ndarray | int = 0) -> np.ndarray:
        """Return the index of the leaf each row reaches, starting from its ``root``."""
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        is_internal = self.nodes["left"] > 0
        left = np.where(is_internal, self.nodes["left"], np.arange(len(self)))
        threshold = np.where(is_internal, self.nodes["threshold"], np.inf)
        feature = self.nodes["feature"].astype(np.intp)
        missing_right = self.nodes["missing_right"] & is_internal
        levels = min(int(is_internal.sum()).bit_length(), _LEVELS_AT_ONCE)
        has_missing_right = missing_right.any()
        node_ids = np.full(len(bins), root, dtype=np.intp)
        flat_bins = bins.ravel()
        for start in range(0, len(bins), _ROWS_AT_ONCE):
            active_rows = start + np.flatnonzero(
                is_internal.take(node_ids[start : start + _ROWS_AT_ONCE])
            )
            while len(active_rows):
                node = node_ids.take(active_rows)
                row_offsets = active_rows * bins.shape[1]
                for _ in range(levels):
                    value = flat_bins[row_offsets + feature[node]]
                    goes_right = value > threshold[node]
                    if has_missing_right:
                        goes_right |= (value == MISSING_BIN) & missing_right[node]
                    node = left[node] + goes_right
                node_ids[active_rows] = node
                active_rows = active_rows.compress(is_internal[node])
        return node_ids

    def predict(self, bins: np.ndarray, root: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.values[self.leaf_of(bins, root)]


def trees_to_arrays(trees: Iterable[Tree]) -> list[np.ndarray]:
    """Flatten the trees into a list of alternating node and value arrays."""
    return [array for tree in trees for array in (tree.nodes, tree.values)]


def trees_from_arrays(arrays: Iterable[np.ndarray]) -> list[Tree]:
    """Rebuild trees from the output of :func:`trees_to_arrays`."""
    return [Tree(*pair) for pair in batched(arrays, 2)]
