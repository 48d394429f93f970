"""A minimal perfect hash of 128-bit digests (Limasset and others, 2017), for use inside tasks."""

import numpy as np

from emberwick.llm.texts import lengths_to_offsets, splitmix64

NOT_FOUND = -1

_WORD_BITS = 64
# Bits of a level for each digest that still needs a place. With two, six in ten find one on each level.
_BITS_PER_DIGEST = 2


def deduplicate_digests(digests: np.ndarray) -> np.ndarray:
    """The distinct rows of a matrix with the two 64-bit halves of a digest in each row."""
    ordered = digests[np.lexsort(digests.T)]
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    return ordered[is_new]


def _bit_positions(digests: np.ndarray, level: int, words: int) -> np.ndarray:
    high, low = np.ascontiguousarray(digests.T).view(np.uint64)
    return splitmix64(splitmix64(high + np.uint64(level)) ^ low) % np.uint64(
        words * _WORD_BITS
    )


class PerfectHash:
    """Gives the n distinct ones among ``digests`` the slots 0 to n - 1.

    Each level is a bitmap. A digest sets its bit on the first level where no other digest hashes to it, and its slot
    is the number of set bits before that one. Every slot keeps its whole digest in ``digests``, against which all
    lookups are verified, so a stranger that hits a set bit is never taken for the slot's owner.
    """

    def __init__(self, digests: np.ndarray):
        waiting = distinct = deduplicate_digests(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(waiting):
            words = len(waiting) * _BITS_PER_DIGEST // _WORD_BITS + 1
            positions = _bit_positions(waiting, len(self._levels), words).astype(
                np.intp
            )
            is_alone = np.bincount(positions, minlength=words * _WORD_BITS) == 1
            bitmap = np.packbits(is_alone, bitorder="little").view("<u8")
            self._levels.append(
                (
                    bitmap,
                    len(distinct)
                    - len(waiting)
                    + lengths_to_offsets(np.bitwise_count(bitmap)),
                )
            )
            waiting = waiting[~is_alone[positions]]
        self.digests = np.empty_like(distinct)
        self.digests[self._candidates(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), NOT_FOUND)
        open_rows = np.arange(len(digests))
        for level, (bitmap, set_before) in enumerate(self._levels):
            word, bit = np.divmod(
                _bit_positions(digests[open_rows], level, len(bitmap)),
                np.uint64(_WORD_BITS),
            )
            mask = np.uint64(1) << bit
            is_set = (bitmap[word] & mask) > 0
            slots[open_rows[is_set]] = (
                set_before[word] + np.bitwise_count(bitmap[word] & (mask - 1))
            )[is_set]
            open_rows = open_rows[~is_set]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or ``ABSENT`` for one that the table was not built from."""
        slots = self._candidates(digests)
        found = np.flatnonzero(slots != NOT_FOUND)
        slots[found[(self.digests[slots[found]] != digests[found]).any(axis=1)]] = (
            NOT_FOUND
        )
        return slots
