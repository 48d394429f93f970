"""Document scoring with language models trained on the corpus: a byte-level context tree and a unigram baseline.

Both models are tables that grow with the corpus, so they stay distributed across executors and are never broadcast.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwick.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    LookupRequests,
    assign_key_owners,
)
from emberwick.llm.columns import text_or_empty
from emberwick.llm.context_tree import compute_code_lengths, extract_byte_ngrams
from emberwick.llm.texts import (
    SLICE_BYTES,
    Words,
    factorize,
    segment_sums,
    rebatch_by_text_size,
)
from emberwick.workspace import store

_SCORES_SCHEMA = (
    "trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, "
    "bits_per_byte double"
)


class _PredictionEvents:
    """The tokens or n-grams a model predicts, dictionary-encoded as distinct ``keys`` plus per-slice key indices."""

    def __init__(
        self,
        docs: pa.Table,
        extract: Callable[[pa.Array], tuple[np.ndarray, ...]],
        slice_bytes: int,
    ):
        slices = [
            extract(pc.ascii_lower(batch["text"]))
            for batch in rebatch_by_text_size(docs.to_batches(), slice_bytes)
        ]
        slice_keys, self._key_of, self._bounds = zip(*slices, strict=True)
        self.keys, positions = factorize(np.concatenate(slice_keys))
        self._positions = np.split(
            positions, np.cumsum([len(keys) for keys in slice_keys])[:-1]
        )
        self.sizes = np.concatenate([np.diff(bounds) for bounds in self._bounds])

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return zip(self._positions, self._key_of, self._bounds, strict=True)

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.keys), np.int64)
        for positions, key_ids, bounds in self._slices():
            slice_mask, text_mask = np.split(text_mask, [len(bounds) - 1])
            counts[positions] += np.bincount(
                key_ids[np.repeat(slice_mask, np.diff(bounds))],
                minlength=len(positions),
            )
        return counts

    def questions(self, num_owners: int) -> LookupRequests:
        return LookupRequests(
            assign_key_owners(self.keys, num_owners), {"key": self.keys}
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                segment_sums(values[positions][key_ids], bounds)
                for positions, key_ids, bounds in self._slices()
            ]
        )


def _tokens(docs: pa.Table) -> _PredictionEvents:
    """Tokenize each text into words followed by an end-of-text token, represented by the empty word."""

    def extract_tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = Words(texts)
        vocabulary = [*words.vocabulary(), b""]
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)
        token_ids = np.insert(words.ids(), words.bounds[1:], len(vocabulary) - 1)
        return keys, token_ids, words.bounds + np.arange(len(words.bounds))

    return _PredictionEvents(docs, extract_tokens, SLICE_BYTES)


def _build_ngram_events(docs: pa.Table, depth: int) -> _PredictionEvents:
    def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
        ngrams, bounds = extract_byte_ngrams(texts, depth)
        return *factorize(ngrams), bounds

    return _PredictionEvents(docs, extract_ngrams, SLICE_BYTES // 4)


def _count_training_events(docs: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Return training-set token and n-gram counts as ``key``/``value`` rows. Held-out-only n-grams get a count of 0."""

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            table = pa.Table.from_batches([batch])
            trained_on = batch["trained_on"].to_numpy(zero_copy_only=False)
            for is_ngram in (False, True):
                events = (
                    _build_ngram_events(table, depth) if is_ngram else _tokens(table)
                )
                ngram_flags = np.full(len(events.keys), is_ngram)
                yield pa.record_batch(
                    {
                        "is_gram": ngram_flags,
                        "key": events.keys,
                        "value": events.counts(trained_on),
                    }
                )

    partial_counts = docs.select("text", "trained_on").mapInArrow(
        count_events, "is_gram boolean, key bigint, value bigint"
    )
    filtered_counts = partial_counts.filter(F.col("is_gram") | (F.col("value") > 0))
    counts = store(
        filtered_counts.groupBy("is_gram", "key").agg(F.sum("value").alias("value"))
    )
    return counts.filter(~F.col("is_gram")), counts.filter("is_gram")


def score_documents(
    docs: DataFrame, is_train: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score all documents. ASCII letters are lowercased.

    Returns ``doc_id``, ``trained_on`` and:

    * ``score``, the log10 probability of the text's bytes and end-of-text marker under context-tree weighting with up
      to ``depth`` bytes of context, and ``bits_per_byte``, the equivalent code length with the marker counted as a
      byte. The tree is not updated during scoring, so scores are independent of document order.
    * ``base_score``, the log10 probability under a unigram model with add-one smoothing, along with ``n_tokens``,
      ``n_known`` and ``train_tokens``. Tokens are words split on ASCII whitespace and identified by 64-bit hashes,
      plus one end-of-text token.

    A null or empty text consists of only the end-of-text marker. Duplicate rows are each counted and scored, a null
    ``is_train`` is treated as false, and other columns are ignored. With no training rows, each byte costs 8 bits and
    each token 0 bits. Texts are never truncated, and empty input gives an empty result.
    """
    docs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce(is_train, F.lit(False)).alias("trained_on"),
    )
    token_counts, ngram_counts = _count_training_events(docs, depth)
    total_tokens, vocab_size = token_counts.agg(
        F.coalesce(F.sum("value"), F.lit(0)), F.count("*")
    ).first()
    blocks = DocumentBlocks(docs, block_bytes)
    num_owners = blocks.count

    def score_unigrams(block: pa.Table, responses: np.ndarray) -> dict[str, np.ndarray]:
        tokens = _tokens(block)
        counts = tokens.questions(num_owners).matched(responses, np.int64)
        return {
            "n_tokens": tokens.sizes,
            "n_known": tokens.sums(counts > 0),
            "train_tokens": np.full(block.num_rows, total_tokens),
            "base_score": tokens.sums(
                np.log10((counts + 1) / (total_tokens + vocab_size + 1))
            ),
        }

    def score_context_tree(
        block: pa.Table, responses: np.ndarray
    ) -> dict[str, np.ndarray]:
        ngrams = _build_ngram_events(block, depth)
        bits = ngrams.sums(ngrams.questions(num_owners).matched(responses, np.float64))
        return {"score": -bits * math.log10(2), "bits_per_byte": bits / ngrams.sizes}

    def score_block(
        block: pa.Table, counts: np.ndarray, code_lengths: np.ndarray
    ) -> pa.Table:
        scores = score_unigrams(block, counts) | score_context_tree(block, code_lengths)
        return pa.table(
            {"doc_id": block["doc_id"], "trained_on": block["trained_on"], **scores}
        )

    token_requests = blocks.ask(
        lambda block: _tokens(block).questions(num_owners), "key bigint"
    )
    ngram_requests = blocks.ask(
        lambda block: _build_ngram_events(block, depth).questions(num_owners),
        "key bigint",
    )
    return blocks.map(
        score_block,
        StructType([docs.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]),
        blocks.look_up(token_requests, token_counts),
        blocks.look_up(ngram_requests, compute_code_lengths(ngram_counts, depth)),
    )
