"""Learn words that indicate toxicity from labelled documents in any language, and count them as a text statistic."""

import logging
from collections.abc import Sequence
from itertools import count
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.llm.columns import text_or_empty
from emberwick.llm.texts import Words, factorize, segment_sums, with_arrow_columns
from emberwick.workspace import store

log = logging.getLogger(__name__)

# The flagged words are sent to every task, so their size is capped. Each Python string adds some memory overhead.
MAX_FLAGGED_BYTES, _BYTES_PER_WORD = 2**26, 64

_SLICE_BYTES = 2**20


def _normalize_words(words: Words) -> pa.Array:
    """Return the vocabulary with ASCII letters lowercased and surrounding ASCII punctuation stripped."""
    return pc.ascii_trim(
        pc.ascii_lower(words.distinct().view(pa.string())), punctuation
    )


def count_flagged_words(words: Words, flagged_words: Sequence[str]) -> np.ndarray:
    """Count the words in each text whose normalized form is in ``flagged_words``."""
    is_flagged = pc.is_in(
        _normalize_words(words), pa.array(flagged_words, pa.string())
    ).to_numpy(zero_copy_only=False)
    return segment_sums(is_flagged[words.ids()], words.bounds)


def _distinct_words(texts: pa.Array) -> dict[str, pa.Array]:
    words = Words(texts)
    normalized = _normalize_words(words).dictionary_encode()
    text_word_keys, _ = factorize(
        words.text_numbers() << 32 | normalized.indices.to_numpy()[words.ids()]
    )
    offsets = np.searchsorted(text_word_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return {
        "words": pa.ListArray.from_arrays(
            offsets, normalized.dictionary.take(text_word_keys & 0xFFFFFFFF)
        )
    }


def _build_postings(examples_df: DataFrame) -> DataFrame:
    words_df = with_arrow_columns(
        examples_df,
        _distinct_words,
        "words array<string>",
        text_or_empty(),
        limit=_SLICE_BYTES,
    )
    return words_df.select(
        "doc_id", "toxic", "copies", F.explode("words").alias("word")
    )


def _select_flagged_words(
    labelled_df: DataFrame, min_documents: int, min_precision: float
) -> DataFrame:
    labelled_df = labelled_df.join(
        F.broadcast(
            store(labelled_df.groupBy("content").agg(F.count("*").alias("copies")))
        ),
        "content",
    )
    toxic_count = F.sum("toxic")
    doc_count = F.count("*")
    weight = 1 / F.col("copies")

    def is_candidate(toxic: Column, total: Column) -> Column:
        return (toxic >= min_documents) & (toxic >= min_precision * total)

    # Round to absorb floating-point error: the weights of a text's duplicates sum to only approximately 1.
    is_deduped_candidate = is_candidate(
        F.round(F.sum(weight * F.col("toxic")), 6), F.round(F.sum(weight), 6)
    )
    score = F.when(
        is_candidate(toxic_count, doc_count), toxic_count / (doc_count + min_documents)
    )
    word_stats_df = (
        _build_postings(labelled_df)
        .groupBy("word")
        .agg(is_deduped_candidate.alias("by_texts"), score.alias("suspicion"))
    )
    candidates_df = store(word_stats_df.filter("by_texts OR suspicion IS NOT NULL"))
    toxic_postings_df = _build_postings(labelled_df.filter(F.col("toxic") > 0.5)).join(
        candidates_df.dropna(subset="suspicion"), "word"
    )
    top_words_df = toxic_postings_df.groupBy("doc_id").agg(
        F.max(F.struct("suspicion", "word"))["word"].alias("word")
    )
    return store(
        candidates_df.filter("by_texts")
        .select("word")
        .union(top_words_df.select("word"))
        .distinct()
    )


def learn_flagged_words(
    examples_df: DataFrame,
    min_documents: int = 5,
    min_precision: float = 0.9,
    max_bytes: int = MAX_FLAGGED_BYTES,
) -> tuple[str, ...]:
    """Learn flagged words from a bounded, materialized sample with ``doc_id``, ``text`` and ``toxic`` (0 to 1).

    A word is a candidate if it occurs in at least ``min_documents`` toxic documents, and these make up at least
    ``min_precision`` of all documents containing it. Every word that is a candidate after deduplicating texts is
    flagged, so benign words in a heavily duplicated toxic text are not. The highest-scoring candidate of each toxic
    ``doc_id``, with duplicates counted, is also flagged. Rows with a null ``toxic`` are ignored.

    The size of the result is checked before it is collected to the driver. While it exceeds ``max_bytes``, which can
    happen with very long near-duplicates, a warning is logged and the sample is halved by text hash.
    """
    labelled_df = examples_df.filter(F.col("toxic").isNotNull())
    labelled_df = labelled_df.select(
        "doc_id", "text", "toxic", F.xxhash64(text_or_empty()).alias("content")
    )
    for halvings in count():
        flagged_df = _select_flagged_words(
            labelled_df.filter(F.col("content") % 2**halvings == 0),
            min_documents,
            min_precision,
        )
        (size_bytes,) = flagged_df.agg(
            F.zeroifnull(F.sum(F.octet_length("word") + _BYTES_PER_WORD))
        ).first()
        if size_bytes <= max_bytes:
            return tuple(sorted(row.word for row in flagged_df.collect()))
        log.warning(
            "the flagged words take %d bytes; learning them again from half of the texts",
            size_bytes,
        )
