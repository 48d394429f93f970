"""Tests for language identification, including held-out accuracy and rejection of unknown languages."""

import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.language import (
    NUM_HASH_BUCKETS,
    LanguageIdentifier,
    count_hashed_ngrams,
    fit_spherical_kmeans,
)
from emberwick.sources.tables import read_table
from emberwick.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    collect_sorted_rows,
    read_parquet_rows,
)


def test_ngram_counts_do_not_depend_on_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_counts = count_hashed_ngrams(pa.array(texts))
    for text, start, end in zip(
        texts, batch_counts.bounds, batch_counts.bounds[1:], strict=False
    ):
        single_counts = count_hashed_ngrams(pa.array([text]))
        assert np.array_equal(single_counts.slots, batch_counts.slots[start:end])
        assert np.array_equal(single_counts.values, batch_counts.values[start:end])
        assert single_counts.values.sum() == 3 * (len(text.encode()) + 1)


def test_two_scripts_of_one_language_get_separate_centroids():
    cyrillic = str.maketrans("kalomirtesunpvdé", "каломиртесунпвдэ")
    texts = [
        generate_text(i, 40 + i).translate(cyrillic if i % 2 else {}) for i in range(20)
    ]
    vectors = count_hashed_ngrams(pa.array(texts)).weighted(
        np.ones(NUM_HASH_BUCKETS, np.float32)
    )
    nearest = vectors.times(fit_spherical_kmeans(vectors, 2).T).argmax(axis=1)
    assert (
        len(set(nearest[::2])) == len(set(nearest[1::2])) == 1
        and nearest[0] != nearest[1]
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = to_sorted_pandas(
        jobs.language_predictions(spark, medium_dir), "doc_id"
    )
    labels = predictions.doc_id.map(
        {
            row["doc_id"]: row["lang"]
            for row in read_parquet_rows(medium_dir, "documents.parquet")
        }
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == labels)[predictions.held_out].mean() >= 0.97
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.05


def test_unknown_languages_are_rejected_and_non_alphabetic_texts_are_undetermined(
    spark, corpus_dir
):
    model = LanguageIdentifier.fit(
        read_table(spark, corpus_dir, "documents"), per_language=20
    )
    rows = list(
        enumerate(
            [
                None,
                "",
                "12 - 34 😀",
                "日本語のテキストです。" * 20,
                "это совсем другой язык " * 20,
            ]
        )
    )
    predictions = to_sorted_pandas(
        model.identify(documents(spark, rows).withColumn("language", F.lit(0))),
        "doc_id",
    )
    assert (predictions.language == "und").all()
    assert (predictions.nearest_language == "und").tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert predictions.similarity[:3].eq(0).all()


def test_all_predictions_are_undetermined_without_training_labels(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions = (
        LanguageIdentifier.fit(docs)
        .identify(docs)
        .select("doc_id", "nearest_language", "similarity")
    )
    assert_rows(
        predictions, [(doc_id, "und", 0.0) for doc_id, _ in make_edge_case_rows()]
    )


def test_save_and_load_preserves_predictions(spark, small_dir, out_dir):
    docs = read_table(spark, small_dir, "documents")
    model = LanguageIdentifier.fit(docs)
    texts = docs.select("doc_id", "text")
    model.save(spark, out_dir)
    assert collect_sorted_rows(
        LanguageIdentifier.load(spark, out_dir).identify(texts)
    ) == collect_sorted_rows(model.identify(texts))


def _reference_vector(text: str, idf: np.ndarray | None = None) -> np.ndarray:
    """Hash n-grams one at a time and return the bucket counts, or the L2-normalized TF-IDF vector given ``idf``."""
    data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.encode().lower()) + b"    "
    counts = np.zeros(NUM_HASH_BUCKETS)
    for start, length in product(range(len(data) - 4), (2, 3, 4)):
        counts[
            int.from_bytes(data[start : start + length]) * 0x9E3779B1 % 2**32 >> 16
        ] += 1
    if idf is None:
        return counts
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    return weights / np.linalg.norm(weights)


def _make_labelled_df(spark, rows):
    return create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, lang string, text string",
    )


def test_predictions_match_reference_tf_idf_cosine_similarity(spark):
    # Three synthetic languages that share most of their letters.
    char_maps = {
        "aa": {},
        "bb": str.maketrans("km", "gn"),
        "cc": str.maketrans("ao", "üy"),
    }
    rows = [
        (lang, generate_text(i, 30).translate(char_map))
        for i in range(8)
        for lang, char_map in char_maps.items()
    ]
    idf = 1 + np.log(
        (1 + len(rows)) / (1 + sum(_reference_vector(text) > 0 for _, text in rows))
    )
    sums = np.array(
        [
            sum(_reference_vector(text, idf) for label, text in rows if label == lang)
            for lang in char_maps
        ]
    )
    centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)

    test_texts = [
        generate_text(50 + n, n).translate(char_map)
        for n in (1, 9, 30_000)
        for char_map in char_maps.values()
    ]
    similarities = [centroids @ _reference_vector(text, idf) for text in test_texts]
    model = LanguageIdentifier.fit(_make_labelled_df(spark, rows), clusters=1)
    predictions = model.identify(documents(spark, list(enumerate(test_texts))))
    expected = [
        (i, list(char_maps)[row.argmax()], row.max())
        for i, row in enumerate(similarities)
    ]
    assert_rows(
        predictions.select("doc_id", "nearest_language", "similarity"), expected, 1e-5
    )


def test_similarity_ties_are_broken_alphabetically(spark):
    docs = _make_labelled_df(
        spark,
        [(lang, generate_text(i, 30)) for i in range(5) for lang in ("zz", "mm", "tt")],
    )
    assert_rows(
        LanguageIdentifier.fit(docs)
        .identify(docs)
        .select("nearest_language")
        .distinct(),
        [("mm",)],
    )


def test_duplicates_do_not_displace_distinct_texts_from_training_sample(spark):
    texts = [generate_text(i, 8) for i in range(40)]
    duplicates_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("aa"), F.lit(texts[0])
    )
    docs = _make_labelled_df(spark, [("aa", text) for text in texts])
    model = LanguageIdentifier.fit(
        docs.union(duplicates_df), clusters=40, per_language=40
    )
    assert to_sorted_pandas(model.identify(docs), "doc_id").similarity.min() > 0.9999
