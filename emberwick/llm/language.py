"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Texts are clustered within each
language so that different styles, scripts and lengths can have separate centroids. A text is assigned the language
of the centroid with the highest cosine similarity, unless the distance to that centroid exceeds a threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_numpy, l2_normalize_rows
from emberwick.functions.columns import constant, keyed_uniform
from emberwick.llm.columns import text_or_empty
from emberwick.llm.texts import (
    flatten_to_bytes,
    lengths_to_offsets,
    segment_sums,
    rebatch_by_text_size,
    with_arrow_columns,
)
from emberwick.models.storage import load_model, save_model
from emberwick.workspace import collect_if_small

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)
NUM_HASH_BUCKETS = 2**16
# Caps the size of the model broadcast to the executors, at 256 KB per centroid.
MAX_CENTROIDS = 1024

_SLICE_BYTES = 2**20
_SAMPLE_SEED = 8
# Extra texts to sample so that even a small sample reaches its target size.
_OVERSAMPLE_MARGIN = 64


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix over hash buckets. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``slots`` and ``values``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalized TF-IDF vectors, using sublinear term frequency (1 + ln count)."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.slots]
        norms = np.sqrt(segment_sums(values * values, self.bounds)).astype(np.float32)
        return SparseRows(
            self.bounds, self.slots, values / np.repeat(norms, np.diff(self.bounds))
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per hash bucket."""
        rows = [
            self.values[a:b] @ matrix.take(self.slots[a:b], axis=0)
            for a, b in pairwise(self.bounds.tolist())
        ]
        return np.array(rows, np.float64).reshape(len(self.bounds) - 1, matrix.shape[1])


def count_hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Count byte n-grams per hash bucket for each of up to 65,536 texts. ASCII non-letters are treated as spaces."""
    byte_map = np.arange(256, dtype=np.uint32)
    byte_map[:0x80] = [
        ord(c.lower() if c in ascii_letters else " ") for c in map(chr, range(0x80))
    ]
    padded = pc.binary_join_element_wise(
        b" ", texts.cast(pa.binary()), b" " * max(NGRAM_LENGTHS), b""
    )
    data, offsets = flatten_to_bytes(padded)
    data = byte_map[data]
    # Trailing padding stops n-grams from crossing into the next text. N-grams that start in it are discarded.
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << 16, np.diff(offsets)
    )
    row_prefixes[offsets[1:, None] - np.arange(1, max(NGRAM_LENGTHS) + 1)] = 2**32 - 1
    ngrams, keys = data, []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        ngrams = ngrams[:-1] << 8 | data[length - 1 :]
        if length in NGRAM_LENGTHS:
            keys.append(
                row_prefixes[: len(ngrams)] | (ngrams * np.uint32(0x9E3779B1)) >> 16
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[: np.searchsorted(keys, np.uint32(2**32 - 1))]
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    unique_keys = keys[run_starts]
    bounds = np.searchsorted(
        unique_keys >> 16, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return SparseRows(
        bounds,
        (unique_keys & 0xFFFF).astype(np.intp),
        np.diff(run_starts, append=len(keys)),
    )


def fit_spherical_kmeans(vectors: SparseRows, clusters: int) -> np.ndarray:
    """Fit up to ``clusters`` unit centroids with spherical k-means, initialized by grouping texts of similar length.

    Stops when a cluster assignment repeats, which means it has converged or is cycling due to rounding error.
    """
    row_nnz, seen = np.diff(vectors.bounds), set()
    cluster_ids = (
        np.argsort(np.argsort(row_nnz, kind="stable")) * clusters // len(row_nnz)
    )
    while (assignment := cluster_ids.tobytes()) not in seen:
        seen.add(assignment)
        sums = np.bincount(
            np.repeat(cluster_ids, row_nnz) * NUM_HASH_BUCKETS + vectors.slots,
            vectors.values,
            clusters * NUM_HASH_BUCKETS,
        )
        centroids = l2_normalize_rows(sums.reshape(clusters, NUM_HASH_BUCKETS)).astype(
            np.float32
        )
        cluster_ids = vectors.times(np.ascontiguousarray(centroids.T)).argmax(axis=1)
    return centroids[centroids.any(axis=1)]


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hash bucket over all ``num_docs`` texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_HASH_BUCKETS, np.int64)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            doc_freqs += np.bincount(
                count_hashed_ngrams(batch["text"]).slots, minlength=NUM_HASH_BUCKETS
            )
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"slot": nonzero_buckets, "texts": doc_freqs[nonzero_buckets]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "slot bigint, texts bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.bincount(
        totals["slot"].to_numpy(), totals["texts"].to_numpy(), NUM_HASH_BUCKETS
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, distinct_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to ``per_language`` distinct texts per language, filtering out most other rows before the shuffle.

    ``distinct_counts`` gives the number of distinct texts in each language. Duplicates share one sampling key,
    so they never displace other texts from the sample.
    """
    fractions = {
        lang: min(1.0, (2 * per_language + _OVERSAMPLE_MARGIN) / n)
        for lang, n in distinct_counts.items()
    }
    sample_key = keyed_uniform(_SAMPLE_SEED, "text")
    sampled = labelled.filter(
        sample_key < constant(fractions, "map<string,double>")[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return (
        sampled.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= per_language)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier holding IDF weights, unit centroids (one per column) and each centroid's language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, clusters: int = 4, per_language: int = 1000
    ) -> "LanguageIdentifier":
        """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

        IDF weights are computed over all such documents. Each language's centroids are fitted in a single task on at
        most ``per_language`` distinct texts, so duplicate rows affect only the IDF weights. Raises ValueError if
        the model would exceed ``MAX_CENTROIDS``.
        """
        is_valid = F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
        labelled = docs.filter(is_valid).select(F.col("lang").cast("string"), "text")
        text_counts = labelled.groupBy("lang", F.xxhash64("text")).count()
        lang_stats = text_counts.groupBy("lang").agg(
            F.count("*").alias("distinct"), F.sum("count").alias("rows")
        )
        lang_rows = collect_if_small(lang_stats, MAX_CENTROIDS // clusters)
        if lang_rows is None:
            raise ValueError(
                f"over {MAX_CENTROIDS // clusters} languages; lower the number of clusters"
            )
        if not (distinct_counts := {row.lang: row.distinct for row in lang_rows}):
            return cls(
                np.ones(NUM_HASH_BUCKETS, np.float32),
                np.zeros((NUM_HASH_BUCKETS, 1), np.float32),
                (UNDETERMINED,),
            )
        idf = _compute_idf(labelled, sum(row.rows for row in lang_rows))

        def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
            vectors = count_hashed_ngrams(texts).weighted(idf)
            bounds = pa.array(vectors.bounds, pa.int32())
            return {
                name: pa.ListArray.from_arrays(bounds, getattr(vectors, name))
                for name in ("slots", "values")
            }

        def fit_centroids(group: pa.Table) -> pa.Table:
            group = group.sort_by("rank")
            slots, values = (
                group[name].combine_chunks().flatten().to_numpy()
                for name in ("slots", "values")
            )
            bounds = lengths_to_offsets(pc.list_value_length(group["slots"]).to_numpy())
            centroids = fit_spherical_kmeans(
                SparseRows(bounds, slots, values), clusters
            )
            languages = [group["lang"][0].as_py()] * len(centroids)
            return pa.table(
                {
                    "lang": languages,
                    "number": range(len(centroids)),
                    "centroid": list(centroids),
                }
            )

        sample = _sample_per_language(labelled, distinct_counts, per_language)
        schema = "slots array<int>, values array<float>"
        vectors = with_arrow_columns(
            sample, vectorize, schema, F.col("text"), limit=_SLICE_BYTES
        ).drop("text")
        fitted = vectors.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, number bigint, centroid array<float>"
        )
        collected = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("number", "ascending")]
        )
        return cls(
            idf,
            np.ascontiguousarray(to_numpy(collected["centroid"]).T),
            tuple(collected["lang"].to_pylist()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the IDF weights and centroids to a new directory, for later inference on unlabelled documents."""
        save_model(spark, path, [self.idf, *self.centroids.T], languages=self.languages)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a model written by :meth:`save`."""
        (idf, *centroids), metadata = load_model(spark, path)
        return cls(idf, np.column_stack(centroids), tuple(metadata["languages"]))

    def _verdicts(self, texts: pa.Array, max_distance: float) -> dict[str, np.ndarray]:
        cosines = count_hashed_ngrams(texts).weighted(self.idf).times(self.centroids)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(
            has_letter,
            np.array(self.languages, object)[cosines.argmax(axis=1)],
            UNDETERMINED,
        )
        similarity = np.where(has_letter, cosines.max(axis=1).clip(0, 1), 0.0)
        predicted = np.where(1 - similarity <= max_distance, nearest, UNDETERMINED)
        return {
            "nearest_language": nearest,
            "similarity": similarity,
            "language": predicted,
        }

    def identify(self, docs: DataFrame, max_distance: float = 0.8) -> DataFrame:
        """Add ``nearest_language``, the cosine ``similarity`` to its centroid, and ``language``, using only the text.

        ``language`` is the nearest language, or ``und`` if 1 - similarity exceeds ``max_distance``, as is typical for
        unseen languages and one- or two-word texts. Null texts and texts without letters get ``und`` in both columns
        and a similarity of 0, as do all texts if the model had no training data. Ties are broken alphabetically.
        Texts are never truncated. Duplicate rows are preserved, empty input gives an empty result, and existing
        columns with the same names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.centroids, self.languages)
        )
        return with_arrow_columns(
            docs,
            lambda texts: LanguageIdentifier(*broadcast_model.value)._verdicts(
                texts, max_distance
            ),
            "nearest_language string, similarity double, language string",
            text_or_empty(),
            limit=_SLICE_BYTES,
        )
