"""Collocation extraction from exact counts of all short phrases (n-grams) in a corpus.

Each task counts one key per word in a HAT-trie: the language, the word and the next few words. A phrase's count is
then the sum of its subtree. A full trie is spilled as one sorted run per prefix partition, so each subtree is merged
by a single task and only frequent phrases are materialized as rows. To handle skew, hot prefixes that are too large
for one task, such as a language or its most common word, are split: their children are partitioned individually.

A task writes at most ``fan_out`` runs at a time. If there are more partitions than that, runs are merged and spilled
again in additional shuffle rounds, each of which determines one more digit of the partition ID.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.llm.columns import text_or_empty
from emberwick.llm.hat_trie import MAX_CONTAINER_KEYS, ID_BITS, HatTrie
from emberwick.llm.language import UNDETERMINED
from emberwick.llm.sorted_runs import Run
from emberwick.llm.texts import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from emberwick.operators.ordering import with_running_totals
from emberwick.workspace import store

# PIECE_BREAKS delimit clauses, which phrases never cross. WORD_BREAKS only delimit words.
PIECE_BREAKS = b".,;:!?\n\v\f\r"
WORD_BREAKS = b" \t"
# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000

_RUNS_SCHEMA = "task int, run binary"
_TOTALS_SCHEMA = "lang string, phrase string, size int, occurrences bigint"
# Prepended to the language so that an empty one cannot collide with the empty word that pads short keys.
_LANGUAGE_MARKER = " "
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 2**20, 2**17
# Use all cores as long as each partition still gets at least this many bytes.
_MIN_PARTITION_BYTES = 2**16
# A prefix is hot if it would exceed this fraction of a partition. The hottest are broadcast, up to 8 MB.
_CROWDED_SHARE, _MOST_CROWDED = 1 / 8, 2**20
# Sample size for hot prefix detection: approximate bytes per partition, and minimum total bytes.
_SAMPLE_BYTES_PER_PARTITION = 2**14
_LEAST_SAMPLE_BYTES = 2**20


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the ASCII-lowercased words, with each word's clause ID and text index."""
    data, offsets = flatten_to_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_BREAKS)], class_lookup[list(PIECE_BREAKS)] = 1, 2
    byte_classes = class_lookup[data]
    is_word_byte = byte_classes == 0
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    lowercased = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)

    def count_preceding(boundaries: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.bincount(np.searchsorted(starts, boundaries), minlength=len(starts) + 1)[
                :-1
            ]
        )

    text_indices = count_preceding(offsets[1:])
    clause_ids = count_preceding(np.flatnonzero(byte_classes == 2)) + text_indices
    return (
        to_binary_array(lowercased, lengths_to_offsets(ends - starts)),
        clause_ids,
        text_indices,
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )


def _routing_hashes(run: Run, hot_prefixes: np.ndarray) -> np.ndarray:
    """Return the hash of each key's shortest prefix that is not hot."""
    routing_hashes = np.zeros(len(run.counts), np.int64)
    is_pending = np.ones(len(run.counts), bool)
    for hashes in run.prefix_hashes():
        routing_hashes[is_pending] = hashes[is_pending]
        is_pending[is_pending] = _is_in(routing_hashes[is_pending], hot_prefixes)
        if not is_pending.any():
            break
    return routing_hashes


def _partition_run(
    run: Run, hot_prefixes: np.ndarray, task_id: int, place_value: int, radix: int
) -> pa.RecordBatch:
    """Split a run by the routing hash digit at ``place_value``, substituting that digit into each part's task ID."""
    digits = (_routing_hashes(run, hot_prefixes) // place_value % radix).astype(
        np.min_scalar_type(radix)
    )
    parts = {
        task_id
        + (digit - task_id // place_value % radix) * place_value: part.to_bytes()
        for digit, part in run.split(digits)
    }
    return pa.record_batch(
        {
            "task": pa.array(list(parts), pa.int32()),
            "run": pa.array(parts.values(), pa.binary()),
        }
    )


def _merge_runs(runs: pa.Table) -> Run:
    return Run.merged(
        [Run.from_bytes(serialized.as_buffer()) for serialized in runs["run"]]
    )


def _totals(run: Run, hot_prefixes: np.ndarray, min_count: int) -> pa.Table:
    """Return a partition's frequent phrases, plus its partial counts for languages and hot prefixes."""
    tables = []
    for size, (hashes, (starts, counts)) in enumerate(
        zip(run.prefix_hashes(), run.subtrees(), strict=True)
    ):
        keep_mask = (
            (counts >= min_count) | (size == 0) | _is_in(hashes[starts], hot_prefixes)
        )
        lang, *words = (
            run.words.take(row[starts[keep_mask]]).view(pa.string())
            for row in run.ids[: size + 1]
        )
        phrase = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(lang))
        )
        sizes = np.full(len(lang), size, np.int32)
        tables.append(
            pa.table(
                {
                    "lang": lang,
                    "phrase": phrase,
                    "size": sizes,
                    "occurrences": counts[keep_mask],
                }
            )
        )
    return pa.concat_tables(tables)


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases of up to ``max_words`` words. The other settings limit task memory and do not affect counts."""

    max_words: int = 4
    partition_bytes: int = 8 * 2**20
    spill_keys: int = 2**19
    container_keys: int = MAX_CONTAINER_KEYS
    fan_out: int = 1024

    def _keys(
        self, lang_ids: np.ndarray, word_ids: np.ndarray, clause_ids: np.ndarray
    ) -> np.ndarray:
        """Build a trie key per entry of ``lang_ids``: the language, the word there, and the next words in its clause."""
        word_ids, clause_ids = np.pad(word_ids, (0, self.max_words)), np.pad(
            clause_ids, (0, self.max_words)
        )
        shifts = [
            slice(offset, offset + len(lang_ids)) for offset in range(self.max_words)
        ]
        return np.stack(
            [
                lang_ids,
                *[
                    word_ids[shift] * (clause_ids[shift] == clause_ids[shifts[0]])
                    for shift in shifts
                ],
            ]
        )

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
        """Count the keys of all texts in a trie, spilling a sorted run whenever the trie or its vocabulary is full."""
        empty_vocabulary = pa.array([b""])
        vocabulary = empty_vocabulary
        trie = HatTrie(1 + self.max_words, self.container_keys)
        for batch in rebatch_by_text_size(batches, _BYTES_AT_ONCE):
            (words, clause_ids, text_indices), langs = _words(batch["text"]), batch[
                "lang"
            ].cast(pa.binary())
            for start in range(0, len(words), _WORDS_AT_ONCE):
                chunk = slice(start, start + _WORDS_AT_ONCE + self.max_words - 1)
                encoded = pa.concat_arrays(
                    [vocabulary, langs, words[chunk]]
                ).dictionary_encode()
                lang_ids, word_ids = np.split(
                    encoded.indices.to_numpy()[len(vocabulary) :], [len(batch)]
                )
                vocabulary = encoded.dictionary
                trie.add(
                    self._keys(
                        lang_ids[text_indices[chunk][:_WORDS_AT_ONCE]],
                        word_ids,
                        clause_ids[chunk],
                    )
                )
                if (
                    len(trie) >= self.spill_keys
                    or len(vocabulary) >= 2 ** (ID_BITS - 1)
                    or vocabulary.nbytes >= 2**25
                ):
                    yield Run.of(vocabulary, *trie.entries())
                    vocabulary = empty_vocabulary
                    trie = HatTrie(1 + self.max_words, self.container_keys)
        if len(trie):
            yield Run.of(vocabulary, *trie.entries())

    def _crowded_prefixes(
        self, texts: DataFrame, total_bytes: int, num_partitions: int
    ) -> np.ndarray:
        """Return the hashes of the hot prefixes to split. A sample is enough, since they only affect partitioning."""

        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in self.runs(batches):
                levels = zip(
                    range(self.max_words),
                    run.prefix_hashes(),
                    run.subtrees(),
                    strict=False,
                )
                for num_words, hashes, (starts, counts) in levels:
                    columns = {
                        "prefix": hashes[starts],
                        "keys": counts,
                        "is_top": np.full(len(counts), num_words == 0),
                    }
                    yield pa.record_batch(columns).filter(
                        (counts > 1) | (num_words == 0)
                    )

        fraction = min(
            1.0,
            max(_LEAST_SAMPLE_BYTES, num_partitions * _SAMPLE_BYTES_PER_PARTITION)
            / total_bytes,
        )
        partial_counts = texts.sample(fraction, seed=0).mapInArrow(
            count_prefixes, "prefix bigint, keys bigint, is_top boolean"
        )
        counts = store(
            partial_counts.groupBy("prefix", "is_top").agg(F.sum("keys").alias("keys"))
        )
        total_keys = counts.filter("is_top").agg(F.sum("keys")).first()[0] or 0
        hot_prefixes = counts.filter(
            F.col("keys") > total_keys * _CROWDED_SHARE / num_partitions
        )
        return (
            hot_prefixes.orderBy(F.desc("keys"), "prefix")
            .limit(_MOST_CROWDED)
            .toArrow()["prefix"]
            .to_numpy()
        )

    def _merge_rounds(
        self,
        texts: DataFrame,
        hot_prefixes: Broadcast,
        radix: int,
        num_rounds: int,
        min_count: int,
    ) -> DataFrame:
        num_tasks = radix**num_rounds

        def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in self.runs(batches):
                yield _partition_run(run, hot_prefixes.value, 0, 1, radix)

        def shuffle_and_merge(runs: DataFrame, place_value: int) -> DataFrame:
            def merge_and_spill(
                group_key: tuple[pa.Scalar, ...], group: pa.Table
            ) -> pa.Table:
                return pa.table(
                    _partition_run(
                        _merge_runs(group),
                        hot_prefixes.value,
                        group_key[0].as_py(),
                        place_value,
                        radix,
                    )
                )

            def merge_and_count(group: pa.Table) -> pa.Table:
                return _totals(_merge_runs(group), hot_prefixes.value, min_count)

            groups = runs.repartitionById(num_tasks, "task").groupBy("task")
            return (
                groups.applyInArrow(merge_and_count, _TOTALS_SCHEMA)
                if place_value == num_tasks
                else groups.applyInArrow(merge_and_spill, _RUNS_SCHEMA)
            )

        # Take the undetermined digits from the input partition ID, so a retried task routes each key the same way.
        high_digits = F.spark_partition_id() % (num_tasks // radix) * radix
        result = texts.mapInArrow(spill, _RUNS_SCHEMA).withColumn(
            "task", F.col("task") + high_digits
        )
        for round_number in range(1, num_rounds + 1):
            result = shuffle_and_merge(result, radix**round_number)
        return result

    def frequent_phrases(self, docs: DataFrame, min_count: int) -> DataFrame:
        """Return a materialized DataFrame of the phrases that occur at least ``min_count`` times in a language.

        The columns are ``lang``, ``phrase``, ``size`` (in words) and ``occurrences``. The empty phrase, of size 0,
        is always included and holds the total word count of its language.
        """
        lang = F.concat(
            F.lit(_LANGUAGE_MARKER),
            F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)),
        )
        texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
        sc = docs.sparkSession.sparkContext
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        target_partitions = max(
            total_bytes / self.partition_bytes,
            min(sc.defaultParallelism, total_bytes / _MIN_PARTITION_BYTES),
            1,
        )
        num_rounds = max(1, math.ceil(math.log(target_partitions, self.fan_out)))
        radix = math.ceil(target_partitions ** (1 / num_rounds))

        hot_prefixes = sc.broadcast(
            self._crowded_prefixes(texts, total_bytes, radix**num_rounds)
        )
        partial_counts = self._merge_rounds(
            texts, hot_prefixes, radix, num_rounds, min_count
        )
        stripped_lang = F.substr("lang", F.lit(len(_LANGUAGE_MARKER) + 1)).alias("lang")
        totals = partial_counts.groupBy(stripped_lang, "phrase", "size").agg(
            F.sum("occurrences").alias("occurrences")
        )
        return store(
            totals.filter((F.col("occurrences") >= min_count) | (F.col("size") == 0))
        )


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _drop_subsumed_phrases(candidates: DataFrame, subsumed_share: float) -> DataFrame:
    """Drop candidates contained in a longer candidate that has at least ``subsumed_share`` of their count.

    A phrase is never more frequent than its subphrases, so only candidates one word longer need to be checked.
    """
    threshold = Fraction(str(subsumed_share))
    subphrase_size = F.col("size") - 1
    subphrase = F.explode(
        F.array(_slice_phrase(1, subphrase_size), _slice_phrase(2, subphrase_size))
    ).alias("phrase")
    subphrases = candidates.filter("size > 2").select("lang", subphrase, "a")
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("host")
    )
    is_subsumed = (
        _as_decimal("host") * threshold.denominator
        >= _as_decimal("a") * threshold.numerator
    )
    return (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("host")
    )


def _with_min_split_score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``score``, ``l`` and ``r`` of each candidate's lowest-scoring split. Ties go to the leftmost split."""
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    parts = F.posexplode(
        F.array(
            _slice_phrase(1, split_pos),
            _slice_phrase(split_pos + 1, F.col("size") - split_pos),
        )
    ).alias("side", "part")
    part_counts = splits.select("*", parts).join(
        counts.selectExpr("lang", "phrase AS part", "occurrences"), ["lang", "part"]
    )
    aggregated = part_counts.groupBy("lang", "phrase", "size", "a").agg(
        F.sort_array(F.collect_list(F.struct("cut", "side", "occurrences")))[
            "occurrences"
        ].alias("sides")
    )

    def score_split(k: Column) -> Column:
        left = F.col("sides")[2 * k - 2]
        right = F.col("sides")[2 * k - 1]
        score = F.call_function(
            "div",
            _as_decimal("a") * (2 * SCORE_SCALE),
            left.cast("decimal(19,0)") + right,
        )
        return F.struct(
            score.alias("score"), k.alias("cut"), left.alias("l"), right.alias("r")
        )

    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("size") - 1), score_split)
    )
    return aggregated.select("lang", "phrase", "a", F.inline(F.array(min_split)))


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, without sorting a whole language in one task."""
    ranked = with_running_totals(
        store(scored),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        phrases=F.lit(1),
    )
    return ranked.withColumnRenamed("running_phrases", "rank").filter(
        F.col("rank") <= top
    )


def rank_collocations(
    counts: DataFrame, subsumed_share: float = 0.8, top: int = 2000
) -> DataFrame:
    """Score and rank the output of :meth:`PhraseCounter.frequent_phrases`, as described in :func:`find_collocations`."""
    candidates = counts.filter("size > 1").withColumnRenamed("occurrences", "a")
    scored = _with_min_split_score(
        _drop_subsumed_phrases(candidates, subsumed_share), counts
    )
    word_totals = counts.filter("size = 0").selectExpr("lang", "occurrences AS n")
    ranked = _top_k_per_language(scored, top).join(word_totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    subsumed_share: float = 0.8,
    top: int = 2000,
    counter: PhraseCounter = PhraseCounter(),
) -> DataFrame:
    """Return the ``top`` collocations per language, by Dice coefficient, from a DataFrame of ``lang`` and ``text``.

    Texts are ASCII-lowercased and split into clauses at punctuation and line breaks, then into words at spaces and
    tabs. A candidate is a ``phrase`` of two or more words that occurs ``a`` >= ``min_count`` times within clauses,
    including overlaps. Each two-way split has the Dice coefficient 2a / (l + r), in millionths and rounded down, where
    ``l`` and ``r`` are the counts of the two parts. The ``score`` is the minimum over all splits, with ties going to
    the leftmost. A candidate is dropped if a longer one containing it has at least ``subsumed_share`` of its count.
    ``rank`` orders by score descending, count descending and then the phrase's bytes. ``n`` is the language's total
    word count. All counts are exact.

    A null language is treated as ``und``. Null and empty texts have no words, long texts are not truncated, and
    duplicate rows are all counted. Other columns are ignored. Input with no candidates, including empty input,
    produces no rows.
    """
    return rank_collocations(
        counter.frequent_phrases(docs, min_count), subsumed_share, top
    )
