"""Gini split finding for trees that grow until their leaves are pure.

The upper levels of a tree are split using sparse histograms, with one entry per observed leaf, feature and bin, keyed
by a single sorted ``slot`` index. Histogram entries and top-tree nodes under training hold counts of rows, positives
and cells (distinct feature vectors). Deep levels have many leaves with few cells each, so they sort the cells directly.
"""

import numpy as np

from emberwick.models.trees.tree import Tree

ROWS, POSITIVES, CELLS = range(3)
_WIDTH = 2**28


def is_impure(tree: Tree) -> np.ndarray:
    """Return a mask of the nodes that contain both classes."""
    return (tree.values[:, POSITIVES] > 0) & (
        tree.values[:, POSITIVES] < tree.values[:, ROWS]
    )


def to_probability_tree(tree: Tree) -> Tree:
    """Return the tree with each node's counts converted to the probability of class 1."""
    return tree.with_values(tree.values[:, POSITIVES] / tree.values[:, ROWS])


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values as a split threshold, or ``lower`` if the midpoint would not separate them."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def sparse_histogram(
    feature: int,
    leaf: np.ndarray,
    bins: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
) -> tuple:
    """Return the leaf, slot, value range and sums for each non-empty (leaf, bin) pair of one feature."""
    num_bins = int(bins.max(initial=0)) + 1
    entry_idx = leaf * num_bins + bins
    cell_counts = np.bincount(entry_idx)
    low = np.full(len(cell_counts), np.inf)
    high = np.full(len(cell_counts), -np.inf)
    non_empty = np.flatnonzero(cell_counts)
    # Unpickled arrays carry a copy of their dtype, which disables the ``ufunc.at`` fast path; a view avoids this.
    np.minimum.at(low, entry_idx, values.view(np.float64))
    np.maximum.at(high, entry_idx, values.view(np.float64))
    stats = low, high, *(np.bincount(entry_idx, count) for count in counts), cell_counts
    return (
        non_empty // num_bins,
        feature * _WIDTH + non_empty % num_bins,
        *(stat[non_empty].astype(float) for stat in stats),
    )


def _select_purest_splits(
    leaf: np.ndarray, purity: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves with candidate splits and the index of each one's purest candidate, breaking ties randomly."""
    max_purity = np.zeros(leaf.max(initial=0) + 1)
    np.maximum.at(max_purity, leaf, purity)
    tied = np.flatnonzero(purity == max_purity[leaf])
    tied = rng.permutation(tied[np.argsort(leaf[tied], kind="stable")])
    leaves, first = np.unique(leaf[tied], return_index=True)
    return leaves, tied[first]


def find_best_splits(
    slots: np.ndarray,
    sums: np.ndarray,
    ranges: tuple,
    features: np.ndarray,
    features_per_split: int,
    rng: np.random.Generator,
) -> tuple:
    """Find the purest split of each splittable leaf among ``features_per_split`` random features that vary in it.

    ``ranges`` holds the minimum and maximum value of each histogram entry. Returns the arguments for :meth:`Tree.split`.
    """
    group_keys = slots // _WIDTH
    starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
    lengths = np.diff(starts, append=len(slots))
    random_keys = np.where(lengths > 1, rng.random(len(starts)), np.inf).reshape(
        -1, len(features)
    )
    is_sampled = (
        random_keys
        <= np.sort(random_keys, axis=1)[:, [min(features_per_split, len(features)) - 1]]
    )
    is_candidate = np.repeat(is_sampled.ravel(), lengths)
    is_candidate[starts + lengths - 1] = False

    candidates = np.flatnonzero(is_candidate)
    group_idx = np.repeat(np.arange(len(starts)), lengths)[candidates]
    cumulative = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
    left = cumulative[candidates + 1] - cumulative[starts[group_idx]]
    right = (
        cumulative[starts[group_idx] + lengths[group_idx]] - cumulative[candidates + 1]
    )
    purity = (
        left[:, POSITIVES] ** 2 / left[:, ROWS]
        + right[:, POSITIVES] ** 2 / right[:, ROWS]
    )

    leaf, feature = np.divmod(group_keys[candidates], len(features))
    leaves, best = _select_purest_splits(leaf, purity, rng)
    threshold = midpoint_threshold(
        ranges[1][candidates[best]], ranges[0][candidates[best] + 1]
    )
    return (
        leaves,
        features[feature[best]],
        threshold,
        np.zeros(len(leaves), bool),
        left[best],
        right[best],
    )


def _sort_with_indices(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row sorted and its sort indices. Packing the indices into spare bits is far faster than ``argsort``."""
    index_bits = slots.shape[1].bit_length()
    if int(slots.max()).bit_length() + index_bits > 63:
        return np.sort(slots), np.argsort(slots)
    keys = slots << index_bits
    keys |= np.arange(slots.shape[1])
    keys.sort()
    return keys >> index_bits, keys & 2**index_bits - 1


def _sample_features(
    ranks: np.ndarray,
    starts: np.ndarray,
    features_per_split: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return one sorted column of ``features_per_split`` random features per leaf, preferring non-constant ones."""
    differs = np.empty(ranks.shape, bool)
    np.not_equal(ranks[:, 1:], ranks[:, :-1], out=differs[:, 1:])
    differs[:, starts] = False
    varies = np.logical_or.reduceat(differs, starts, axis=1).T
    random_keys = np.where(varies, rng.random(varies.shape), np.inf)
    return np.sort(
        np.argsort(random_keys, kind="stable")[:, :features_per_split], kind="stable"
    ).T


def grow(
    cells: np.ndarray,
    counts: np.ndarray,
    features: np.ndarray,
    features_per_split: int,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level by level with exact splits, until each leaf is pure or constant in all ``features``.

    Each leaf's cells are contiguous and are sorted only by the features sampled for that leaf. Row and positive
    counts are packed into one complex number, so both are reordered and summed in a single pass.
    """
    values, ranks = np.unique(cells[:, features].T.ravel(), return_inverse=True)
    ranks = ranks.reshape(len(features), -1).astype(np.min_scalar_type(len(values)))
    rank_bits = len(values).bit_length()
    weights = counts[:, ROWS] + np.complex128(1j) * counts[:, POSITIVES]
    nodes = np.zeros(1, int)
    sizes = np.array([len(cells)])
    totals = weights.sum(keepdims=True)
    tree = Tree.roots(totals.imag / totals.real)
    while cell_count := len(weights):
        starts = sizes.cumsum() - sizes
        positions = np.arange(cell_count)
        sampled_features = _sample_features(ranks, starts, features_per_split, rng)
        sampled_ranks = ranks.take(
            np.repeat(sampled_features * cell_count, sizes, axis=1) + positions
        )
        slots, order = _sort_with_indices(
            np.repeat(np.arange(len(sizes)) << rank_bits, sizes) + sampled_ranks
        )
        is_candidate = np.empty(slots.shape, bool)
        np.not_equal(slots[:, 1:], slots[:, :-1], out=is_candidate[:, :-1])
        is_candidate[:, starts + sizes - 1] = False

        candidates = np.flatnonzero(is_candidate)
        leaf = slots.take(candidates) >> rank_bits
        left = weights.take(order).cumsum(axis=1).take(candidates) - (
            totals.cumsum() - totals
        ).take(leaf)
        right = totals.take(leaf) - left
        leaves, best = _select_purest_splits(
            leaf, left.imag**2 / left.real + right.imag**2 / right.real, rng
        )
        feature_idx, last_left = np.divmod(candidates[best], cell_count)
        threshold = midpoint_threshold(
            *(
                values[slots.take(candidates[best] + side) & 2**rank_bits - 1]
                for side in (0, 1)
            )
        )
        children = np.stack([left[best], right[best]], axis=1)
        first_child = len(tree)
        probs = children.imag / children.real
        tree = tree.split(
            nodes[leaves],
            features[sampled_features[feature_idx, leaves]],
            threshold,
            False,
            *probs.T,
        )

        impure = np.flatnonzero((probs > 0) & (probs < 1))
        bounds = (
            np.stack(
                [starts[leaves], last_left + 1, starts[leaves] + sizes[leaves]], axis=1
            )
            + cell_count * feature_idx[:, None]
        )
        nodes = first_child + impure
        sizes = np.diff(bounds).take(impure)
        totals = children.take(impure)
        offsets = np.repeat(
            bounds[:, :2].take(impure) - (sizes.cumsum() - sizes), sizes
        )
        active_cells = order.take(offsets + positions[: len(offsets)])
        ranks = ranks.take(active_cells, axis=1)
        weights = weights.take(active_cells)
    return tree
