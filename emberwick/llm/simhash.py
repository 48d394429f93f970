"""Near-duplicate detection using SimHash fingerprints of word shingles, clustered by Hamming distance."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.llm.columns import row_key, unique_column_name, text_or_empty
from emberwick.llm.texts import Words, lengths_to_offsets, with_arrow_columns
from emberwick.llm.vantage_trees import SHARD_SIZE, find_hamming_components
from emberwick.workspace import store

HASH_SEED = 42

_SLICE_BYTES = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _hash_shingles(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 of each space-joined shingle and the index of the text it belongs to."""
    remaining = words.remaining()
    shingle_starts = np.flatnonzero((remaining >= shingle) | (words.places() == 0))
    joined_words = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.strings()), b" "
    )[0].as_py()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    starts = offsets[shingle_starts]
    ends = offsets[shingle_starts + np.minimum(remaining[shingle_starts], shingle)] - 1
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(joined_words[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.array(hashes, "<u8"), words.text_numbers()[shingle_starts]


def compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute each text's SimHash as a signed integer. A bit is set if more than half of the shingle hashes set it."""
    hashes, text_indices = _hash_shingles(Words(pc.ascii_lower(texts)), shingle)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _grouped(
    docs: DataFrame, shingle: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's component ``label`` and ``first`` row."""
    row_fingerprints = store(
        with_arrow_columns(
            docs.select(row_key().alias("key"), "text"),
            lambda texts: {"fingerprint": compute_fingerprints(texts, shingle)},
            "fingerprint bigint",
            text_or_empty(),
            limit=_SLICE_BYTES,
        ).drop("text")
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("has_no_id"), "key")
    distinct_fingerprints = store(
        row_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labelled = distinct_fingerprints.join(
        find_hamming_components(distinct_fingerprints, max_distance, shard_size),
        "fingerprint",
        "left",
    )
    return row_fingerprints, labelled.withColumn(
        "label", F.coalesce("label", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    Shingles are n-grams of ``shingle`` words after ASCII lowercasing; a shorter text is a single shingle. Fingerprints
    within Hamming distance ``max_distance`` are linked, and near-duplicates are the resulting connected components.
    Identical fingerprints are deduplicated before the search. A null or blank text has fingerprint 0 and is linked like
    any other. A component whose ids are all null has a null ``component_id``. Other columns are ignored, texts are
    never truncated, and empty input yields no rows.
    """
    row_fingerprints, labelled = _grouped(docs, shingle, max_distance, shard_size)
    labelled = store(labelled)
    component_ids = labelled.groupBy("label").agg(
        F.min("first.key.id").alias("component_id")
    )
    components = labelled.join(store(component_ids), "label").select(
        "fingerprint", "component_id"
    )
    return row_fingerprints.join(components, "fingerprint").select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each :func:`find_near_duplicates` component, unchanged.

    Exact duplicates are reduced to one row, and ties between different texts are broken by their hashes.
    """
    key_column = unique_column_name(docs, "key")
    row_fingerprints, labelled = _grouped(docs, shingle, max_distance, SHARD_SIZE)
    representatives = labelled.groupBy("label").agg(
        F.min("first")["key"].alias("key"), F.lit(True).alias("is_first")
    )
    key_counts = (
        row_fingerprints.groupBy("key").count().join(representatives, "key", "left")
    )
    duplicate_keys = store(
        key_counts.filter("is_first IS NULL OR count > 1").select(
            F.col("key").alias(key_column), "is_first"
        )
    )

    keyed_docs = docs.withColumn(key_column, row_key())
    duplicated_representatives = duplicate_keys.filter("is_first")
    deduplicated = keyed_docs.join(duplicate_keys, key_column, "left_anti")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicated_representatives, key_column, "left_semi"
            ).dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)
