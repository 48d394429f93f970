"""Corpus-processing jobs over the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` tables.

Each job processes its full input table and returns digests in place of large outputs such as texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.llm import bpe
from emberwick.llm.collocations import find_collocations
from emberwick.llm.columns import text_or_empty
from emberwick.llm.decontamination import find_contamination
from emberwick.llm.html_extraction import MainTextExtractor
from emberwick.llm.language import LanguageIdentifier
from emberwick.llm.lm_scoring import score_documents
from emberwick.llm.prefix_trie import build_prefix_trie, with_end_digests
from emberwick.llm.quality import QualityFilter
from emberwick.llm.simhash import find_near_duplicates
from emberwick.llm.substring_dedup import remove_repeated_passages
from emberwick.llm.subwords import resolve_tokenizer_path
from emberwick.llm.token_counts import count_section_tokens, sections_from_boundaries
from emberwick.llm.token_files import read_token_files, write_token_files
from emberwick.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    url_path,
)
from emberwick.operators.skew import repartition_if_small
from emberwick.sources.tables import read_table
from emberwick.workspace import create_scratch_dir, store

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
LISTED_RULES = (
    ListedRule("net", "/", BLOCK),
    ListedRule("example.net", "/en/", ALLOW),
    ListedRule("example.com", "/de/", BLOCK),
    ListedRule("org", "/fr/", ALLOW),
)


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``columns``, repartitioning if the table has too few splits to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    selected = docs.select("doc_id", "text", *columns)
    if (
        2 * len(docs.inputFiles()) <= num_cores
        and 2 * docs.select(F.spark_partition_id()).distinct().count() <= num_cores
    ):
        return selected.repartition(num_cores)
    return selected


def _is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the document to holdout fold 2. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's headline (first sentence), lead (rest of the first line) and body.

    A token that spans a section boundary is assigned to the section containing most of its characters.
    """
    text = text_or_empty()
    headline_end = F.length(F.regexp_extract(text, r"\A[^\n]*?(?:[.!?] +|\n|\z)", 0))
    lead_end = F.length(F.regexp_extract(text, r"\A[^\n]*\n?", 0))
    sections = sections_from_boundaries(
        F.lit(0), headline_end, lead_end, F.length(text)
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_counts = count_section_tokens(
        _documents(spark, data_dir), sections, tokenizer_path, "majority"
    )
    section_cols = [
        F.col("section_tokens")[i].cast("bigint").alias(f"{section}_tokens")
        for i, section in enumerate(["headline", "lead", "body"])
    ]
    return token_counts.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read back each document's location, length and checksum."""
    tokens_dir = f"{out_dir or create_scratch_dir(spark)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        tokens_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    token_ids = F.col("token_ids")
    summary_cols = {
        "n_tokens": (F.octet_length(token_ids) / 4).cast("bigint"),
        "ids_crc32": F.crc32(token_ids),
    }
    return (
        read_token_files(spark, tokens_dir).withColumns(summary_cols).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            text_or_empty(), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree and unigram language models trained on six of seven folds."""
    scored = score_documents(_documents(spark, data_dir), ~_is_held_out(7))
    return scored.withColumn("trained_on", ~F.col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), 10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the first document in its near-duplicate group."""
    groups = find_near_duplicates(
        _documents(spark, data_dir), shingle=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the trees trained on the labels."""
    docs = _documents(spark, data_dir)
    return (
        QualityFilter.fit(docs, read_table(spark, data_dir, "labels"))
        .judge(docs)
        .drop("text")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds, and flag low-confidence results."""
    docs = _documents(spark, data_dir, "lang")
    predictions = LanguageIdentifier.fit(docs.filter(~_is_held_out(4))).identify(docs)
    return predictions.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode_with_digests(_documents(spark, data_dir), tokenizer_path).drop(
        "token_ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from document labels.

    The last number in a page's URL path is its ``doc_id``. For rule mining, a page is a block example if that
    document is labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d+)\D*\z", 1).try_cast(
        "bigint"
    )
    should_block = F.col("quality").eqNullSafe(0) | F.col("toxic").eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").dropna(
        "all", subset=["quality", "toxic"]
    )
    verdicts = labels.groupBy("doc_id").agg(
        F.when(F.bool_or(should_block), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    mined_rules = mine_rules(
        pages.withColumn("doc_id", doc_id).join(store(verdicts), "doc_id")
    )
    return classify_urls(pages, LISTED_RULES, mined_rules).drop("url")


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count and the words saved by sharing it."""
    return with_end_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    ).drop("node")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases occurring at least 30 times."""
    return find_collocations(
        _documents(spark, data_dir, "lang"), min_count=30, subsumed_share=0.8, top=2000
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS (
    SELECT lang, words, count(*) AS a
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND a >= 30
), hosts AS (
    SELECT lang, words[i:j] AS words, max(a) AS host
    FROM candidates, range(1, 4) firsts(i), range(2, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY 1, 2
), cuts AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, rest.a AS r,
           (2000000::HUGEINT * c.a // (head.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM candidates LEFT JOIN hosts USING (lang, words) WHERE 100 * coalesce(host, 0) < 80 * a) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using trees trained on pages with clear markup and on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = MainTextExtractor.fit(pages).extract(repartition_if_small(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
