"""Document quality filtering with two fixed rules and boosted trees trained on full-text statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy
from emberwick.functions.columns import keyed_hash
from emberwick.llm.columns import text_or_empty
from emberwick.llm.flagged_words import count_flagged_words, learn_flagged_words
from emberwick.llm.monotone_trees import BoostingParams, FlatForest, fit_forest
from emberwick.llm.texts import (
    Words,
    window_coverage_mask,
    factorize,
    segment_sums,
    with_arrow_columns,
)
from emberwick.models.storage import load_model, save_model
from emberwick.workspace import store

MAX_TRAINING_ROWS = 50_000
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each feature is (numerator, denominator, monotone constraint). With -1, a higher value never raises the quality score.
FEATURES = {
    "length": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "variety": ("n_distinct_words", "n_words", 0),
    "stop_rate": ("n_stops", "n_words", 0),
    "digit_share": ("n_digits", "word_chars", 0),
    "symbol_rate": ("n_symbols", "n_words", -1),
    "exclamation_rate": ("n_exclamations", "n_words", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
    "stutter_share": ("n_stutters", "n_words", -1),
    "flagged_words": ("n_flagged", None, -1),
    "flagged_share": ("n_flagged", "n_words", -1),
}

_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".?",
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_SAMPLE_SEED = 7
_SLICE_BYTES = 2**20

Statistics = dict[str, np.ndarray]


def _count_byte_classes(words: Words) -> Statistics:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[words.data]
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(classes == class_id), words.offsets)
        )
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _count_lines(texts: pa.Array) -> Statistics:
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    distinct_keys, _ = factorize(text_indices << 32 | line_ids)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }


def _count_repeats(words: Words) -> Statistics:
    distinct_keys, word_ids = factorize(words.text_numbers() << 32 | words.ids())
    trigram_starts = np.flatnonzero(words.remaining() >= 3)
    ngram_ids = word_ids[trigram_starts]
    for offset in (1, 2):
        _, ngram_ids = factorize(
            ngram_ids.astype(np.int64) << 32 | word_ids[trigram_starts + offset]
        )
    repeated_starts = trigram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return {
        "n_distinct_words": np.bincount(
            distinct_keys >> 32, minlength=len(words.counts)
        ),
        "n_stutters": segment_sums(np.diff(word_ids, prepend=-1) == 0, words.bounds),
        "n_repeat_words": segment_sums(
            window_coverage_mask(repeated_starts, 3, len(words)), words.bounds
        ),
    }


def compute_text_statistics(
    texts: pa.Array, flagged_words: Sequence[str] = ()
) -> Statistics:
    """Compute exact counts for each text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs at least twice in the
    text, ``n_stutters`` counts words equal to the previous word, and ``n_flagged`` counts words in ``flagged_words``.
    """
    words = Words(texts)
    counts = _count_byte_classes(words) | _count_lines(texts) | _count_repeats(words)
    counts["n_flagged"] = count_flagged_words(words, flagged_words)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return counts | {
        "n_words": words.counts,
        "word_chars": word_bytes - counts["n_continuation_bytes"],
    }


def build_feature_matrix(counts: Statistics) -> np.ndarray:
    """Build a matrix of ``FEATURES`` with one row per text. A feature is 0 where its denominator is 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _aggregate_labels_by_document(labels: DataFrame) -> DataFrame:
    """Return each labelled document's mean ``toxic`` and ``label``, the fraction of its rows rated good and non-toxic."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None).cast("int")
    target = F.when(toxic == 1, 0).otherwise(F.col("quality"))
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(target).alias("label"), F.avg(toxic).alias("toxic")
    )
    return mean_labels.dropna(subset=["doc_id", "label"])


@dataclass(frozen=True)
class QualityFilter:
    """A document filter that combines a fitted forest, its flagged words, two fixed rules and a score threshold."""

    forest: FlatForest
    flagged: Sequence[str] = ()
    min_words: int = 50
    max_repeat_percent: int = 50
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        params: BoostingParams = BoostingParams(),
    ) -> "QualityFilter":
        """Train on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). If it also has ``toxic``, a 1 there marks the
        document as bad regardless of quality, and words indicative of such documents are counted as a feature. Null
        labels are ignored, and multiple labels per document are averaged. With no labels, only the fixed rules apply.
        """
        sample_key = keyed_hash(_SAMPLE_SEED, "doc_id")
        sampled_labels = (
            _aggregate_labels_by_document(labels).orderBy(sample_key).limit(max_rows)
        )
        training_docs = store(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        flagged_words = learn_flagged_words(training_docs)
        features_df = with_arrow_columns(
            training_docs,
            lambda texts: {
                "features": build_feature_matrix(
                    compute_text_statistics(texts, flagged_words)
                )
            },
            "features array<double>",
            text_or_empty(),
            limit=_SLICE_BYTES,
        )
        sample = (
            features_df.select(sample_key.alias("draw"), "features", "label")
            .orderBy("draw", "features")
            .limit(max_rows)
        )
        training_table = sample.toArrow()
        features = to_numpy(training_table["features"]).reshape(
            training_table.num_rows, len(FEATURES)
        )
        monotone_constraints = [constraint for _, _, constraint in FEATURES.values()]
        return cls(
            fit_forest(
                features,
                to_numpy(training_table["label"]),
                monotone_constraints,
                params,
            ),
            flagged_words,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filter to a new directory so that documents can be scored later without labels."""
        *arrays, depth, prior = vars(self.forest).values()
        rules = {name: value for name, value in vars(self).items() if name != "forest"}
        save_model(spark, path, arrays, depth=depth, prior=prior, rules=rules)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityFilter":
        """Load a filter written by :meth:`save`."""
        arrays, metadata = load_model(spark, path)
        return cls(
            FlatForest(*arrays, metadata["depth"], metadata["prior"]),
            **metadata["rules"],
        )

    def _verdicts(self, texts: pa.Array) -> Statistics:
        counts = compute_text_statistics(texts, self.flagged)
        too_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < self.min_words) | too_repetitive
        scores = self.forest.probabilities(build_feature_matrix(counts))
        return counts | {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (scores >= self.threshold),
            "quality_score": scores,
        }

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``BASE_STATISTICS``, ``base_failed``, ``kept`` and the forest's ``quality_score``, without a shuffle.

        A document is kept if it passes both rules and its score is at least the threshold. A null or empty text has
        zero counts and fails the minimum length rule. Duplicate rows are each scored, and texts are never truncated.
        Empty input yields no rows, and existing columns with the same names as the new ones are overwritten.
        """
        count_fields = ", ".join(f"{name} bigint" for name in BASE_STATISTICS)
        schema = (
            f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
        )
        return with_arrow_columns(
            docs, self._verdicts, schema, text_or_empty(), limit=_SLICE_BYTES
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the input rows, unchanged, that :meth:`judge` marks as ``kept``."""
        return (
            self.judge(docs.select("text", F.struct("*").alias("row")))
            .filter("kept")
            .select("row.*")
        )
