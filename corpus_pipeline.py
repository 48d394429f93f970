"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage processes full
texts of any length and returns no rows for empty input. All but the last preserve the input columns, regardless of
their names; the last reads only ``doc_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.llm import bpe
from emberwick.llm.decontamination import drop_contaminated
from emberwick.llm.jobs import BYTE_TOKENIZER
from emberwick.llm.quality import QualityFilter
from emberwick.llm.simhash import drop_near_duplicates
from emberwick.llm.substring_dedup import deduplicate_substrings
from emberwick.llm.subwords import resolve_tokenizer_path
from emberwick.operators.skew import repartition_if_small
from emberwick.sources.tables import read_table
from emberwick.workspace import RollingTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic, null and empty texts using quality rules and tree models trained on ``labels``."""
    return QualityFilter.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Duplicate rows and wordless texts also form clusters."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, drop documents that lose every word, and update ``n_chars``.

    Null and empty texts are unchanged. So are duplicate rows, since neither copy precedes the other.
    """
    deduped_df = deduplicate_substrings(docs, window=13)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-gram of a ``benchmark`` item, or all of a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and byte-level BPE ``token_ids``, with digests of the ids and the decoded text.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    return bpe.encode_with_digests(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    stage_output = RollingTable()
    for _, stage in STAGES:
        docs = stage_output.store(stage(spark, docs, sf_dir))
    return docs
