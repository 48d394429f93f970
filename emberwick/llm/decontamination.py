"""Benchmark contamination detection in training documents by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and keeps the minimum of every w
consecutive hashes as a fingerprint. Two texts that share k + w - 1 consecutive words (the guarantee threshold)
therefore share a fingerprint. Documents are joined to the benchmark on these fingerprints, and each hit is verified
by comparing the text of the surrounding windows.

Documents are tokenized once. A size-bounded Bloom filter discards nearly all their fingerprints in the same pass, so
very little of the corpus is shuffled even when the benchmark is too large to broadcast.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import map_lookup
from emberwick.llm.columns import (
    ascii_lower,
    columns_except,
    row_key,
    unique_column_name,
    text_or_empty,
)
from emberwick.workspace import store

# Matches a word in lowercased text: a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Benchmark tables up to this size are broadcast; larger ones use a sort-merge join.
BROADCAST_BYTES = 32 * 2**20

# Texts are split into overlapping segments so that downstream row sizes do not grow with document length.
_SEGMENT_WORDS = 512
# A fingerprint's low bits store its position in the segment, so taking the minimum hash also yields its position.
_POSITION_MASK = 2**12 - 1
_ROW_BYTES = 64
# The Bloom filter is a broadcast table of at most this many 64-bit words. Each fingerprint sets four bits in one word.
_MOST_SIEVE_WORDS, _SIEVE_BITS = 2**20, 4
# Longer windows are winnowed as if they had this many words, which keeps the expression trees small.
_MAX_GUARANTEE_THRESHOLD = 12


def _with(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _map_sliding_windows(
    values: Column,
    width: Column | int,
    func: Callable[[Column, Column], Column],
    step: int = 1,
) -> Column:
    """Apply ``func(window, start)`` to each sliding window of ``width`` values, or to the whole array if it is shorter."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(values) - width + (step - 1), F.lit(0)), F.lit(step)
    )
    return F.transform(
        starts, lambda start: func(F.slice(values, start + 1, width), start)
    )


def _split_into_segments(words: Column, window: int) -> Column:
    """Explode into segments that overlap enough for every window to fit within one.

    Each row has the segment's ``words`` and ``offset``, and the full text's ``n_words``.
    """

    def build_segments(all_words: Column) -> Column:
        def build_segment(segment_words: Column, start: Column) -> Column:
            return F.struct(
                segment_words.alias("words"),
                start.alias("offset"),
                F.size(all_words).alias("n_words"),
            )

        return _map_sliding_windows(
            all_words, _SEGMENT_WORDS + window - 1, build_segment, _SEGMENT_WORDS
        )

    return F.inline(_with(words, build_segments))


def _ngram_size(guarantee: int) -> int:
    return guarantee // 2 + 1


def winnow(word_hashes: Column, start: Column, guarantee: int) -> Column:
    """Return the minimum n-gram hash in the ``guarantee`` words from ``start``, with its position in the low bits.

    The result is null if too few words remain, or if the previous window already selected the same n-gram.
    """
    ngram_size = _ngram_size(guarantee)
    words = [F.get(word_hashes, start + offset) for offset in range(-1, guarantee)]

    def hash_ngram(index: int) -> Column:
        shifted = [
            F.shiftleft(word, i)
            for i, word in enumerate(words[index : index + ngram_size])
        ]
        combined = reduce(lambda left, right: left.bitwiseXOR(right), shifted)
        return combined.bitwiseAND(~_POSITION_MASK).bitwiseOR(start + (index - 1))

    previous_hash, *ngram_hashes = map(hash_ngram, range(guarantee - ngram_size + 2))
    current_min, previous_min = (
        F.least(F.lit(None), *hashes)
        for hashes in (ngram_hashes, [previous_hash, *ngram_hashes[:-1]])
    )
    return F.when(
        ~current_min.eqNullSafe(F.when(start > 0, previous_min))
        & words[-1].isNotNull(),
        current_min,
    )


def _fingerprints(
    segments: DataFrame, guarantee_conditions: Mapping[int, Column]
) -> DataFrame:
    """Return a row per segment and selected ``fingerprint``, for each guarantee threshold whose condition holds.

    ``place`` is the fingerprint's position in the segment. Rows for the first position of a text are flagged by
    ``opens`` and kept even without a fingerprint. Iterating with ``explode`` keeps the work in generated code, which
    higher-order array functions do not support.
    """
    hashes = F.col("hashes")
    start = F.col("start")
    packed_hash = F.col("mark")
    packed_hashes = [
        F.when(condition, winnow(hashes, start, guarantee))
        for guarantee, condition in guarantee_conditions.items()
    ]
    is_text_start = F.col("offset") + F.zeroifnull(start) == 0
    return (
        segments.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .select("*", F.posexplode_outer(hashes).alias("start", "first_hash"))
        .select(
            *segments.columns,
            is_text_start.alias("opens"),
            F.array(*packed_hashes).alias("marks"),
        )
        .select(*segments.columns, "opens", F.explode_outer("marks").alias("mark"))
        .filter(packed_hash.isNotNull() | F.col("opens"))
        .withColumns(
            {
                "fingerprint": packed_hash.bitwiseAND(~_POSITION_MASK),
                "place": packed_hash.bitwiseAND(_POSITION_MASK).cast("int"),
            }
        )
    )


def _bloom_word_and_mask(num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a row's ``fingerprint``."""
    hashed = F.xxhash64("fingerprint")
    bit_positions = [
        F.shiftright(hashed, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_SIEVE_BITS)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return hashed.bitwiseAND(num_words - 1), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )


def _sieve(fingerprints: DataFrame, num_words: int) -> DataFrame:
    """Build the Bloom filter as a table with the ``bits`` of every ``word``."""
    empty_filter = fingerprints.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    word_masks = empty_filter.union(
        fingerprints.select(*_bloom_word_and_mask(num_words))
    )
    return store(word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")))


def _with_join_hint(
    df: DataFrame, row_bytes: Column, broadcast_bytes: int
) -> DataFrame:
    materialized = store(df)
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized)
        if total_bytes <= broadcast_bytes
        else materialized.hint("merge")
    )


class BenchmarkIndex:
    """An index of the windows and fingerprints of a benchmark with ``item_id`` and ``text`` columns.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. For short items, the
    guarantee threshold is halved until it fits. Documents are winnowed with every threshold in use.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window: int = 10,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if not 0 < window <= _POSITION_MASK - _SEGMENT_WORDS:
            raise ValueError(
                f"the window must be from 1 to {_POSITION_MASK - _SEGMENT_WORDS} words"
            )
        self.window = window
        items = benchmark.select(
            F.col("item_id").cast("string"), _words(text_or_empty()).alias("all_words")
        )
        length = F.least(F.size("all_words"), F.lit(window)).alias("length")
        segments = store(
            items.select(
                "item_id", length, _split_into_segments(F.col("all_words"), window)
            ).filter("length > 0")
        )

        thresholds = [
            min(window, _MAX_GUARANTEE_THRESHOLD) >> shift
            for shift in range(window.bit_length())
        ]
        lengths = [
            row.length for row in segments.select("length").distinct().collect()
        ] or [window]
        guarantee_by_length = {
            length: next(threshold for threshold in thresholds if threshold <= length)
            for length in lengths
        }
        self.guarantees = sorted(set(guarantee_by_length.values()))

        guarantee = map_lookup(F.col("length"), guarantee_by_length)
        fingerprinted = _fingerprints(
            segments,
            {threshold: guarantee == threshold for threshold in self.guarantees},
        )
        max_lookback = map_lookup(
            F.col("length"),
            {
                length: length - _ngram_size(threshold)
                for length, threshold in guarantee_by_length.items()
            },
        )
        fingerprints = fingerprinted.filter("mark IS NOT NULL").select(
            "fingerprint", "length", max_lookback.alias("slack")
        )
        self._fingerprints = _with_join_hint(
            fingerprints.distinct(), F.lit(_ROW_BYTES), broadcast_bytes
        )
        self._sieve_words = min(
            2 ** self._fingerprints.count().bit_length(), _MOST_SIEVE_WORDS
        )
        self._sieve = F.broadcast(_sieve(self._fingerprints, self._sieve_words))

        passages = _map_sliding_windows(
            F.col("words"), F.col("length"), lambda words, _: F.array_join(words, " ")
        )
        windows = segments.select(
            "item_id", "length", F.explode(passages).alias("passage")
        )
        row_bytes = F.octet_length(F.concat_ws("", "item_id", "passage")) + _ROW_BYTES
        self._windows = _with_join_hint(windows.distinct(), row_bytes, broadcast_bytes)

    def sift(self, docs: DataFrame) -> DataFrame:
        """Return each document ``fingerprint`` that passes the Bloom filter, with its surrounding words.

        This is the only pass that tokenizes the documents. Every document gets at least one row, with a null
        fingerprint if necessary, to carry its ``key`` and ``n_words``.
        """
        segments = docs.select(
            row_key().alias("key"),
            _split_into_segments(_words(text_or_empty()), self.window),
        )
        word_index, mask = _bloom_word_and_mask(self._sieve_words)
        fingerprinted = _fingerprints(
            segments, dict.fromkeys(self.guarantees, F.lit(True))
        ).withColumn("word", word_index)
        might_match = F.col("bits").bitwiseAND(mask) == mask
        words_before = F.least("place", F.lit(self.window - 1))
        context = F.slice(
            "words", F.col("place") - words_before + 1, words_before + self.window
        )
        filtered = fingerprinted.join(self._sieve, "word").filter(
            might_match | F.col("opens")
        )
        return filtered.select(
            "key",
            "n_words",
            F.when(might_match, F.col("fingerprint")).alias("fingerprint"),
            (F.col("offset") + F.col("place")).alias("position"),
            words_before.alias("lead"),
            F.when(might_match, context).alias("context"),
        )

    def occurrences(self, hits: DataFrame) -> DataFrame:
        """Verify the hits from :meth:`sift` and return the windows that match the benchmark.

        Each row has the document's ``key``, the ``item_id``, and the window's ``start`` and ``length``. A match is
        repeated for each fingerprint that leads to it.
        """
        extended = hits.join(self._fingerprints, "fingerprint").withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.least("lead", "slack")))
        )
        candidates = extended.select(
            "key",
            (F.col("position") - F.col("back")).alias("start"),
            F.array_join(
                F.slice("context", F.col("lead") - F.col("back") + 1, F.col("length")),
                " ",
            ).alias("passage"),
        )
        return candidates.join(self._windows, "passage").select(
            "key", "item_id", "start", "length"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark, ignoring ASCII case and punctuation.

    The new columns are ``n_words``, ``hit_words`` (the sorted, zero-based positions of the words inside any matched
    benchmark window), ``item_ids`` (the IDs of the matched items, as sorted strings) and ``contaminated``. Existing
    columns with these names are replaced.

    Null and empty texts have no words, in either input. Rows with the same ``item_id`` count as one item; an item
    with a null ID produces hits but is not listed. Duplicate documents are preserved, long texts are not truncated,
    and empty ``docs`` produces no rows.
    """
    index = BenchmarkIndex(benchmark, window, broadcast_bytes)
    hits = store(index.sift(docs))
    occurrences = index.occurrences(hits).unionByName(
        hits.select("key", "n_words"), allowMissingColumns=True
    )
    spans = F.collect_set(
        F.when(F.col("start").isNotNull(), F.struct("start", "length"))
    )
    positions = F.flatten(
        F.transform(
            spans, lambda span: F.sequence(span.start, span.start + span.length - 1)
        )
    )
    key_col = unique_column_name(docs, "key")
    overlap_col = unique_column_name(docs, "found")
    overlaps = occurrences.groupBy(F.col("key").alias(key_col)).agg(
        F.struct(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.sort_array(F.array_distinct(positions)).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        ).alias(overlap_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(
        overlaps.hint("merge"), key_col, "left"
    )
    return joined.select(
        *columns_except(docs, ["n_words", "hit_words", "item_ids", "contaminated"]),
        f"{overlap_col}.*",
        (F.size(F.col(overlap_col)["hit_words"]) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, and return the rest unchanged."""
    key_col = unique_column_name(docs, "key")
    index = BenchmarkIndex(benchmark, window)
    contaminated_keys = store(
        index.occurrences(index.sift(docs))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
