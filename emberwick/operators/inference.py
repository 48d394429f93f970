"""Batch inference with user-supplied models.

A model is passed as a loader: a zero-argument function that returns the model. The loader is serialized
to the executors and runs once per Python worker, so weights are never embedded in the query plan.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwick.functions.arrays import to_arrow, to_numpy
from emberwick.functions.columns import element_at_index, named
from emberwick.functions.vectors import array_sum, max_softmax_probability
from emberwick.operators.metrics import scores_to_labels

Loader = Callable[[], Callable]


def _get_or_load_model(cache_key: uuid.UUID, load_model: Loader) -> Callable:
    model = ModelCache.get(cache_key)
    if model is None:
        model = load_model()
        ModelCache.add(cache_key, model)
    return model


def shared_loader(load_model: Loader) -> Loader:
    """Wrap a loader so that multiple operators share one cached model instance per Python worker."""
    return partial(_get_or_load_model, uuid.uuid4(), load_model)


def _predict_non_null(
    model: Callable, inputs: pa.RecordBatch, output_schema: pa.Schema
) -> list[pa.Array]:
    """Run the model and return its output columns, with nulls for rows that have any null input."""
    valid_mask = np.logical_and.reduce(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in inputs.columns]
    )
    if not valid_mask.any():
        return [pa.nulls(len(valid_mask), field.type) for field in output_schema]
    results = model(*map(to_numpy, inputs.filter(valid_mask).columns))
    results = [results] if len(output_schema) == 1 else results
    columns = [
        to_arrow(values, field.type)
        for values, field in zip(results, output_schema, strict=True)
    ]
    if any(len(column) != valid_mask.sum() for column in columns):
        raise ValueError(
            "the model must return one value per row for each output column"
        )
    if valid_mask.all():
        return columns
    indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
    return [column.take(indices) for column in columns]


def batch_predict(
    df: DataFrame,
    input_cols: Sequence[str],
    load_model: Loader,
    schema: str,
    keep: Sequence[str],
    batch_size: int = 32,
) -> DataFrame:
    """Run batch inference and return the ``keep`` columns followed by the outputs declared in the DDL ``schema``.

    The model receives one NumPy array of at most ``batch_size`` rows per input column; array columns are
    passed as matrices. It returns a sequence of values, or a tuple of sequences for multiple outputs. Rows
    with a null input skip the model and get null outputs.
    """
    keep, input_cols, cache_key = list(keep), list(input_cols), uuid.uuid4()
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = _get_or_load_model(cache_key, load_model)
            for start in range(0, batch.num_rows, batch_size):
                rows = batch.slice(start, batch_size)
                columns = [
                    *rows.select(keep).columns,
                    *_predict_non_null(model, rows.select(input_cols), arrow_schema),
                ]
                yield pa.record_batch(columns, names=[*keep, *arrow_schema.names])

    projected = df.select(*map(named, dict.fromkeys(keep + input_cols)))
    return projected.mapInArrow(
        predict_partition,
        StructType([*[df.schema[name] for name in keep], *output_schema]).toNullable(),
    )


def classify(
    df: DataFrame,
    column: str,
    load_model: Loader,
    labels: Sequence[str],
    keep: Sequence[str],
    batch_size: int = 32,
) -> DataFrame:
    """Predict ``class_id``, ``class_name`` and softmax ``confidence`` with a model that returns per-class logits."""
    scored = batch_predict(
        df, [column], load_model, "scores array<double>", keep, batch_size
    )
    return scores_to_labels(scored, "scores", "class_id").select(
        *map(named, keep),
        "class_id",
        element_at_index(labels, F.col("class_id")).alias("class_name"),
        max_softmax_probability(F.col("scores")).alias("confidence"),
    )


def predict_sentiment(
    df: DataFrame,
    text_col: str,
    load_model: Loader,
    keep: Sequence[str],
    batch_size: int = 256,
) -> DataFrame:
    """Predict a sentiment ``label`` and ``confidence`` with a model that returns (negative, positive) logits."""
    classified = classify(
        df, text_col, load_model, ["NEGATIVE", "POSITIVE"], keep, batch_size
    )
    return classified.withColumnRenamed("class_name", "label").drop("class_id")


def extract_entities(
    df: DataFrame,
    text_col: str,
    load_model: Loader,
    keep: Sequence[str],
    batch_size: int = 256,
) -> DataFrame:
    """Return one row per named entity: zero-based ``entity_no``, ``word``, ``entity_group`` and mean ``score``.

    For a batch of texts, the model returns tokens, BIO tags (such as 'O', 'B-PER' and 'I-PER') and tag scores.
    An entity extends over the subsequent 'I-' tags of the same type. Tags are merged within each row's
    arrays, so no shuffle is needed.
    """
    schema = "tokens array<string>, tags array<string>, scores array<double>"
    tagged = batch_predict(df, [text_col], load_model, schema, keep, batch_size)

    def get_entity_type(index: Column) -> Column:
        return F.substr(F.get("tags", index), F.lit(3))

    def is_continuation(index: Column) -> Column:
        return F.coalesce(
            F.get("tags", index) == F.concat(F.lit("I-"), get_entity_type(index - 1)),
            F.lit(False),
        )

    def find_boundaries(offset: int) -> Column:
        return F.array_compact(
            F.transform(
                "tags",
                lambda tag, i: F.when((tag != "O") & ~is_continuation(i + offset), i),
            )
        )

    def build_entity(start: Column, end: Column) -> Column:
        length = end - start + 1
        return F.struct(
            F.array_join(F.slice("tokens", start + 1, length), " ").alias("word"),
            get_entity_type(start).alias("entity_group"),
            (array_sum(F.slice("scores", start + 1, length)) / length).alias("score"),
        )

    entities = F.posexplode(
        F.zip_with(find_boundaries(0), find_boundaries(1), build_entity)
    ).alias("entity_no", "entity")
    return tagged.select(*map(named, keep), entities).select(
        *map(named, keep), "entity_no", "entity.*"
    )


def _find_best_span(
    context: str, offsets, start_scores, end_scores, max_tokens: int
) -> dict | None:
    if not len(offsets):
        return None
    end_windows = sliding_window_view(
        np.append(end_scores, [-np.inf] * (max_tokens - 1)), max_tokens
    )
    span_scores = np.asarray(start_scores) + end_windows.max(axis=1)
    start = int(span_scores.argmax())
    end = start + int(end_windows[start].argmax())
    answer = context[offsets[start][0] : offsets[end][1]]
    return {
        "first_token": start,
        "last_token": end,
        "score": span_scores[start],
        "answer": answer,
    }


def extract_answers(
    df: DataFrame,
    question_col: str,
    context_col: str,
    load_model: Loader,
    keep: Sequence[str],
    max_tokens: int = 15,
    batch_size: int = 32,
) -> DataFrame:
    """Extract the span with the highest start plus end score from each full context. Ties go to the earliest span.

    The model takes questions and contexts. For each pair it returns the character offsets (start, end)
    of the context's tokens, their start scores and their end scores. The span is selected in the Python
    worker, so per-token scores are never sent back to the JVM. Rows whose context has no tokens are dropped.
    """

    def load_span_extractor() -> Callable:
        model = load_model()
        return lambda questions, contexts: [
            _find_best_span(context, *outputs, max_tokens)
            for context, outputs in zip(
                contexts, model(questions, contexts), strict=True
            )
        ]

    schema = "span struct<first_token:int, last_token:int, score:double, answer:string>"
    spans = batch_predict(
        df, [question_col, context_col], load_span_extractor, schema, keep, batch_size
    )
    return spans.filter(F.col("span").isNotNull()).select(*map(named, keep), "span.*")
