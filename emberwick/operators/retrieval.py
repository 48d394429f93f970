"""Question answering over documents: chunk indexing, retrieval, prompt construction and answer generation."""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_arrow, to_numpy
from emberwick.functions.columns import keyed_uniform
from emberwick.functions.text import strip
from emberwick.operators.generation import generate_text, render_prompts
from emberwick.operators.inference import (
    Loader,
    batch_predict,
    extract_answers,
    shared_loader,
)
from emberwick.operators.search import Search
from emberwick.operators.stored_index import (
    PLACEMENT,
    StoredIndex,
    training_sample_fraction,
)
from emberwick.operators.text import chunk_text
from emberwick.workspace import store

# Separator between retrieved chunks, and the prompt template they are inserted into.
CHUNK_SEPARATOR = "\n\n---\n\n"
QUESTION_PROMPT = (
    "You are an AI assistant.\nAnswer the question using ONLY the context below.\n\n"
    "Context:\n{context}\n\nQuestion:\n{question}\n\nAnswer:"
)

DEFAULT_TOP_K = 3
CHUNK_KEY = ["doc_id", "chunk_no"]

# Embedded chunks, either as a plain materialized table or as an index partitioned by cell.
ChunkIndex = DataFrame | StoredIndex

_TIE_DECIMALS = 6


def _load_encoder_with_cell_assignment(
    load_encoder: Loader, precision: str, place: Callable
) -> Callable:
    encode = load_encoder()

    def encode_and_assign(texts: Sequence[str]) -> tuple:
        # Cast to the storage precision first, because each cell's bounding cone must cover the vectors as stored.
        vectors = to_arrow(encode(texts), pa.list_(pa.type_for_alias(precision)))
        return vectors, *place(to_numpy(vectors))

    return encode_and_assign


def embed_text(
    df: DataFrame,
    text_col: str,
    load_encoder: Loader,
    keep_cols: Sequence[str],
    precision: str = "float",
    batch_size: int = 256,
    place: Callable | None = None,
) -> DataFrame:
    """Compute each text's ``embedding`` as 'float' or 'double', using an encoder that returns one vector per text.

    ``place``, supplied by :meth:`StoredIndex.write`, assigns each vector to a cell within the same Python worker.
    """
    schema = f"embedding array<{precision}>"
    if place:
        load_encoder = partial(
            _load_encoder_with_cell_assignment, load_encoder, precision, place
        )
        schema = f"{schema}, {PLACEMENT}"
    return batch_predict(df, [text_col], load_encoder, schema, keep_cols, batch_size)


def build_index(
    documents: DataFrame,
    load_encoder: Loader,
    max_chars: int = 800,
    precision: str = "float",
    place: Callable | None = None,
) -> DataFrame:
    """Chunk and embed documents (``doc_id``, ``text``), producing ``chunk_no``, ``chunk`` and ``embedding``."""
    chunks = chunk_text(documents, "text", ["doc_id"], max_chars)
    return embed_text(
        chunks, "chunk", load_encoder, chunks.columns, precision, place=place
    )


def write_index(
    documents: DataFrame,
    load_encoder: Loader,
    path: str,
    precision: str = "float",
    seed: int = 42,
) -> StoredIndex:
    """Write the output of :func:`build_index` to the new directory ``path``, partitioned by cell.

    Each chunk is encoded once. A seeded sample of the documents is encoded first to fit the cell centroids. The
    remaining chunks are then written directly from the encoder to their partitions. A retried task re-encodes its
    chunks, so the encoder must be deterministic for a given batch.
    """
    fraction = training_sample_fraction(documents.count())
    load_shared_encoder = shared_loader(load_encoder)
    in_sample = keyed_uniform(seed, "doc_id") < fraction

    def embed_documents(df: DataFrame, place: Callable | None = None) -> DataFrame:
        return build_index(df, load_shared_encoder, precision=precision, place=place)

    sample_chunks = embed_documents(documents.filter(in_sample))
    embed_remaining = (
        partial(embed_documents, documents.filter(~in_sample)) if fraction < 1 else None
    )
    return StoredIndex.write(
        sample_chunks, CHUNK_KEY, path, seed=seed, share=fraction, rest=embed_remaining
    )


def _parse_top_k(top_k) -> int:
    try:
        return max(1, int(top_k))
    except (TypeError, ValueError):
        return DEFAULT_TOP_K


def retrieve(
    questions: DataFrame, index: ChunkIndex, load_encoder: Loader, top_k=DEFAULT_TOP_K
) -> DataFrame:
    """Return the top chunks by dot product for each ``item_id`` and ``question``, with ``score`` and ``place``.

    ``top_k`` may be raw user input: it is clamped to at least 1 and defaults to 3 if it is not a number. Stored
    embeddings are single precision, so scores are compared at 6 decimals. Ties are broken by ascending ``doc_id``,
    then ``chunk_no``.

    The search reads only ids and vectors; the text of the matching chunks is joined afterwards. If the index is
    partitioned by cell, both steps read only the partitions they need.
    """
    deduped = questions.select(
        "item_id", F.coalesce("question", F.lit("")).alias("question")
    ).distinct()
    embedded = embed_text(deduped, "question", load_encoder, deduped.columns, "double")
    queries = store(embedded.withColumnRenamed("embedding", "vector"))
    if isinstance(index, StoredIndex):
        hits = store(index.search(queries, _parse_top_k(top_k), _TIE_DECIMALS))
        chunks = index.in_cells(hits.select("home_cell"))
    else:
        corpus = index.select(*CHUNK_KEY, F.col("embedding").alias("vector"))
        chunks = index
        hits = store(
            Search(_parse_top_k(top_k), cosine=False, decimals=_TIE_DECIMALS).run(
                queries, corpus
            )
        )
    hits_with_text = hits.join(chunks.select(*CHUNK_KEY, "chunk"), CHUNK_KEY)
    return hits_with_text.select(
        "item_id", "question", "doc_id", "chunk_no", "chunk", "score", "place"
    )


def build_context(hits: DataFrame, max_chars: int = 2000) -> DataFrame:
    """Return one row per question with its ``sources`` in rank order, their joined ``context`` and the ``prompt``.

    A context longer than ``max_chars`` is truncated from the left to fit the model.
    """
    sources = F.sort_array(
        F.collect_list(F.struct("place", "doc_id", "chunk_no", "score", "chunk"))
    )
    context = F.right(F.array_join("sources.chunk", CHUNK_SEPARATOR), F.lit(max_chars))
    grouped = hits.groupBy("item_id", "question").agg(sources.alias("sources"))
    return render_prompts(grouped.withColumn("context", context), QUESTION_PROMPT)


def rag_answer(
    questions: DataFrame,
    index: ChunkIndex,
    load_encoder: Loader,
    load_model: Loader,
    top_k: int = 2,
    **gen_kwargs,
) -> DataFrame:
    """Generate an ``answer`` to each question with a language model, along with any ``error`` and its ``sources``."""
    prompts = build_context(retrieve(questions, index, load_encoder, top_k))
    completions = generate_text(
        prompts.drop("context"), "prompt", load_model, **gen_kwargs
    )
    return completions.select(
        "item_id",
        "question",
        strip(F.col("completion")).alias("answer"),
        "error",
        "sources",
    )


def extractive_answers(
    questions: DataFrame,
    index: ChunkIndex,
    load_encoder: Loader,
    load_reader: Loader,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the best ``answer`` span for each ``item_id``, with its ``score``, ``doc_id`` and ``chunk_no``.

    The reader model runs on each question's ``top_k`` chunks, and ties go to the higher-ranked chunk. A question
    that provides its own ``context`` skips retrieval and has no source. Questions with no span are kept, with nulls.
    """
    context = (
        F.col("context")
        if "context" in questions.columns
        else F.lit(None).cast("string")
    )
    queries = questions.select(
        "item_id",
        F.coalesce("question", F.lit("")).alias("question"),
        context.alias("chunk"),
    )
    hits = retrieve(
        queries.filter(F.col("chunk").isNull()), index, load_encoder, top_k
    ).drop("score")
    passages = hits.unionByName(
        queries.filter(F.col("chunk").isNotNull()), allowMissingColumns=True
    )
    spans = extract_answers(
        passages,
        "question",
        "chunk",
        load_reader,
        ["item_id", "place", "doc_id", "chunk_no"],
    )
    sort_key = F.struct(
        (-F.col("score")).alias("rank"),
        "place",
        "doc_id",
        "chunk_no",
        "score",
        "answer",
    )
    best_spans = spans.groupBy("item_id").agg(
        F.min(sort_key).dropFields("rank", "place").alias("best")
    )
    return (
        queries.select("item_id")
        .distinct()
        .join(best_spans, "item_id", "left")
        .select("item_id", "best.*")
    )
