"""Exact substring deduplication across documents, using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. For any two
occurrences of a passage, there is therefore an offset smaller than the period at which both land on a sampled
position. Short n-grams (anchors) are hashed only at those positions, and any full window shared by two documents
contains an anchor sampled in both. Shared anchors are then extended to the surrounding full windows, which are
compared by hash. No occurrence pairs are generated: each occurrence is only checked for an earlier match.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwick.functions.columns import named
from emberwick.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    DocumentBlocks,
    LookupRequests,
    assign_key_owners,
)
from emberwick.llm.columns import columns_except, text_or_empty
from emberwick.llm.texts import (
    Words,
    to_binary_array,
    window_coverage_mask,
    factorize,
    lengths_to_offsets,
    segment_sums,
    splitmix64,
)

_ADDED_COLUMNS_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start:bigint, end:bigint>>"
)
_MAX_PERIOD = 21


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover all residues modulo ``period``."""
    for size in range(period):
        for nonzero_residues in combinations(range(1, period), size):
            cover = (0, *nonzero_residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    raise ValueError("the period must be positive")


@dataclass(frozen=True)
class Anchoring:
    """Anchor positions and length, chosen so that every shared window of ``window`` words contains a shared anchor."""

    window: int
    period: int
    cover: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Choose anchors at least half a window long, e.g. 7 words at 3 of every 7 positions for a 13-word window."""
        period = min(math.ceil(window / 2), _MAX_PERIOD)
        return cls(window, period, difference_cover(period))

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(1, width + 1)) | 1):
        hashes += word_hashes[offset:][starts] * multiplier
    return splitmix64(hashes).view(np.int64)


def _min_doc_id_per_window(
    tags: np.ndarray, check_hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by window hash. Return each entry's window index and each window's minimum document id."""
    windows, window_indices = factorize(
        factorize(check_hashes)[1].astype(np.int64) << 32 | tags.view(np.uint32)
    )
    min_doc_ids = np.full(len(windows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_indices, doc_ids)
    return window_indices, min_doc_ids


class _BlockSearch:
    """Per-block duplicate search: sample anchors, extend shared anchors to windows, then flag duplicate words."""

    def __init__(self, docs: pa.Table, anchoring: Anchoring, num_owners: int):
        self.words = words = Words(docs["text"])
        self._anchoring = anchoring
        self._owners = num_owners
        self._doc_ids = (
            docs["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, words.vocabulary()))
        self._digests = np.frombuffer(digests, "<u8").reshape(-1, 2)

        in_cover = np.isin(np.arange(anchoring.period), anchoring.cover)[
            words.places() % anchoring.period
        ]
        self._anchor_starts = np.flatnonzero(
            in_cover & (words.remaining() >= anchoring.anchor)
        )
        anchor_hashes, self._anchor_of = factorize(
            self._hashes(0, self._anchor_starts, anchoring.anchor)
        )
        # Key owners compare anchors by a 32-bit tag. A collision only causes an unnecessary extension.
        self.anchors = LookupRequests(
            assign_key_owners(anchor_hashes, num_owners),
            {"tag": anchor_hashes.astype(np.int32)},
        )

    def _hashes(self, lane: int, starts: np.ndarray, width: int) -> np.ndarray:
        return _hash_windows(self._digests[:, lane][self.words.ids()], starts, width)

    def extend(self, anchor_responses: np.ndarray) -> LookupRequests:
        """Build lookup requests for the distinct windows that contain an anchor repeated within or across blocks."""
        window = self._anchoring.window
        is_shared = self.anchors.matched(anchor_responses, bool) | (
            np.bincount(self._anchor_of) > 1
        )
        max_offset = window - self._anchoring.anchor
        candidate_mask = window_coverage_mask(
            self._anchor_starts[is_shared[self._anchor_of]],
            max_offset + 1,
            len(self.words) + max_offset,
        )
        self._starts = np.flatnonzero(
            candidate_mask[max_offset:] & (self.words.remaining() >= window)
        )

        routing_hashes, check_hashes = (
            self._hashes(lane, self._starts, window) for lane in (0, 1)
        )
        window_doc_ids = self._doc_ids[
            np.searchsorted(self.words.bounds, self._starts, "right") - 1
        ]
        self._window_of, min_doc_ids = _min_doc_id_per_window(
            routing_hashes.astype(np.int32), check_hashes, window_doc_ids
        )
        self._beaten_here = window_doc_ids > min_doc_ids[self._window_of]
        representatives = np.empty(len(min_doc_ids), np.int64)
        representatives[self._window_of] = np.arange(len(self._starts))
        columns = {
            "tag": routing_hashes[representatives].astype(np.int32),
            "check": check_hashes[representatives],
            "doc_id": min_doc_ids,
        }
        return LookupRequests(
            assign_key_owners(routing_hashes[representatives], self._owners), columns
        )

    def repeated_words(
        self, anchor_responses: np.ndarray, window_responses: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words covered by a window that also occurs in a document with a smaller id."""
        is_duplicate = (
            self.extend(anchor_responses).matched(window_responses, bool)[
                self._window_of
            ]
            | self._beaten_here
        )
        return window_coverage_mask(
            self._starts[is_duplicate], self._anchoring.window, len(self.words)
        )


def _is_in_multiple_blocks(anchors: Arrays) -> np.ndarray:
    _, anchor_indices = factorize(anchors["tag"])
    return np.bincount(anchor_indices)[anchor_indices] > 1


def _occurs_in_earlier_document(windows: Arrays) -> np.ndarray:
    window_indices, min_doc_ids = _min_doc_id_per_window(
        windows["tag"], windows["check"], windows["doc_id"]
    )
    return windows["doc_id"] > min_doc_ids[window_indices]


def _remove_words(docs: pa.Table, words: Words, remove_mask: np.ndarray) -> pa.Table:
    """Remove the masked words from the documents, along with the whitespace after each removed run."""
    continues_run = np.zeros(len(remove_mask) + 1, bool)
    continues_run[1:-1] = remove_mask[:-1] & remove_mask[1:]
    continues_run[words.bounds] = False
    run_starts = np.flatnonzero(remove_mask & ~continues_run[:-1])
    run_ends = np.flatnonzero(remove_mask & ~continues_run[1:]) + 1
    doc_indices = np.searchsorted(words.bounds, run_starts, "right") - 1
    run_offsets = np.searchsorted(run_starts, words.bounds)

    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends],
        words.offsets[doc_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cleaned_texts = to_binary_array(
        words.data[keep_mask],
        words.offsets - lengths_to_offsets(byte_ends - byte_starts)[run_offsets],
    )

    spans = pa.StructArray.from_arrays(
        [run_starts - words.bounds[doc_indices], run_ends - words.bounds[doc_indices]],
        ["start", "end"],
    )
    return (
        docs.set_column(
            docs.column_names.index("text"), "text", cleaned_texts.view(pa.string())
        )
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed", pa.array(segment_sums(run_ends - run_starts, run_offsets))
        )
        .append_column(
            "removed",
            pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), spans),
        )
    )


def _deduplicate_passages(
    docs: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, list[Column]]:
    """Return the deduplicated DataFrame with its added columns, and expressions restoring the columns of ``docs``."""
    anchoring = Anchoring.for_window(window)
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    packed_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.col("text").isNotNull().alias("has_text"),
        F.struct(*map(named, passthrough_columns)).alias("row"),
    )
    blocks = DocumentBlocks(packed_df, block_bytes)
    num_owners = blocks.count

    def build_search(block: pa.Table) -> _BlockSearch:
        return _BlockSearch(block, anchoring, num_owners)

    def deduplicate_block(block: pa.Table, *responses: np.ndarray) -> pa.Table:
        search = build_search(block)
        return _remove_words(block, search.words, search.repeated_words(*responses))

    anchor_responses = blocks.answer(
        blocks.ask(lambda block: build_search(block).anchors, "tag int"),
        _is_in_multiple_blocks,
    )
    window_requests = blocks.ask(
        lambda block, responses: build_search(block).extend(responses),
        "tag int, check bigint, doc_id bigint",
        anchor_responses,
    )
    window_responses = blocks.answer(window_requests, _occurs_in_earlier_document)
    cleaned_df = blocks.map(
        deduplicate_block,
        StructType([*packed_df.schema, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]),
        anchor_responses,
        window_responses,
    )
    text = F.when(F.col("has_text"), F.col("text"))
    return cleaned_df, [
        (F.col("row")[name] if name in passthrough_columns else text).alias(name)
        for name in docs.columns
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a row with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``removed``, which lists the removed spans as zero-based, end-exclusive word
    positions. Words are split on ASCII whitespace and compared without normalisation, using hashes of at least 96 bits.
    All windows are matched against the original input, and the remaining text keeps its formatting.

    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last. Texts that are null
    or shorter than the window are unchanged, and long texts are never truncated. Empty input returns no rows.
    Existing columns with the same name as an added column are replaced.
    """
    added_columns = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA).names
    cleaned_df, columns = _deduplicate_passages(
        docs.select(*columns_except(docs, added_columns)), window, block_bytes
    )
    return cleaned_df.select(*columns, *added_columns)


def deduplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply :func:`remove_repeated_passages`, keep only the input columns, and drop rows with every word removed."""
    cleaned_df, columns = _deduplicate_passages(docs, window, BLOCK_BYTES)
    return cleaned_df.filter("n_removed = 0 OR n_removed < n_words").select(*columns)
