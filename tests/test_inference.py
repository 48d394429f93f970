"""Tests for batch inference with user-supplied models, using stub models and synthetic text."""

import os
import uuid

import numpy as np
import pytest
from pyspark.errors import PythonException

from emberwick.operators import generation, inference
from emberwick.plans import prompts
from tests.support import assert_rows, create_df_from_columns, collect_sorted_rows


def test_batch_predict_loads_model_once_per_worker_and_limits_batch_size(spark):
    def load_model():
        instance_id = uuid.uuid4().hex
        return lambda batch: (
            [os.getpid()] * len(batch),
            [instance_id] * len(batch),
            [len(batch)] * len(batch),
        )

    df = spark.range(2000, numPartitions=20)
    results = collect_sorted_rows(
        inference.batch_predict(
            df, ["id"], load_model, "worker int, instance string, rows int", []
        )
    )
    assert len(results) == 2000
    assert len({row[:2] for row in results}) == len({row[0] for row in results})
    assert {row[2] for row in results} == {32, 4}


def test_batch_predict_skips_null_inputs(spark):
    df = create_df_from_columns(
        spark, key=range(5), x=[None, None, [1.0, 2.0], None, [3.0, 4.0]]
    ).coalesce(1)
    doubled_df = inference.batch_predict(
        df, ["x"], lambda: lambda x: 2 * x, "y array<double>", ["key"], batch_size=2
    )
    assert_rows(doubled_df, enumerate([None, None, [2.0, 4.0], None, [6.0, 8.0]]))


def test_batch_predict_raises_on_output_length_mismatch(spark):
    with pytest.raises(PythonException, match="one value per row"):
        inference.batch_predict(
            spark.range(9), ["id"], lambda: lambda x: x[1:], "y bigint", ["id"]
        ).collect()


def test_merges_bio_tags_into_entities(spark):
    def load_model():
        def predict(texts):
            batch_tags = [text.split() for text in texts]
            return (
                [[f"t{i}" for i in range(len(tags))] for tags in batch_tags],
                batch_tags,
                [list(range(len(tags))) for tags in batch_tags],
            )

        return predict

    df = create_df_from_columns(
        spark, key=[1, 2, 3], text=["I-PER I-PER B-PER I-PER I-LOC O I-LOC", "O", ""]
    )
    expected = [
        (0, "t0 t1", "PER", 0.5),
        (1, "t2 t3", "PER", 2.5),
        (2, "t4", "LOC", 4.0),
        (3, "t6", "LOC", 6.0),
    ]
    assert_rows(
        inference.extract_entities(df, "text", load_model, ["key"]),
        [(1, *row) for row in expected],
    )


def test_best_answer_span_matches_brute_force(spark):
    def score_tokens(context):
        start_logits, end_logits = np.random.default_rng(len(context)).integers(
            0, 9, (2, len(context))
        )
        return [(i, i + 1) for i in range(len(context))], start_logits, end_logits

    contexts = [
        "".join(chr(0x1F600 + i) for i in range(length)) for length in range(60)
    ]
    expected = []
    for context in contexts[1:]:
        _, start_logits, end_logits = score_tokens(context)
        spans = [
            (i, j)
            for i in range(len(context))
            for j in range(i, min(i + 4, len(context)))
        ]
        neg_score, i, j = min(
            (-start_logits[i] - end_logits[j], i, j) for i, j in spans
        )
        expected.append((len(context), i, j, -neg_score, context[i : j + 1]))
    df = create_df_from_columns(
        spark, key=range(61), question=["?"] * 61, context=[*contexts, None]
    )
    answers_df = inference.extract_answers(
        df,
        "question",
        "context",
        lambda: lambda _, texts: map(score_tokens, texts),
        ["key"],
        4,
    )
    assert_rows(answers_df, expected)


def test_render_prompts_does_not_expand_placeholders_in_values(spark):
    df = create_df_from_columns(spark, topic=["{count} $1 \\n %s", None])
    rendered_df = generation.render_prompts(
        df, "{{{count}}} on {topic}, {count}%", count=3
    ).select("prompt")
    assert_rows(rendered_df, [("{3} on {count} $1 \\n %s, 3%",), (None,)])


@pytest.mark.parametrize("template", ["{missing}", "{}", "{id:>5}", "{id"])
def test_render_prompts_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError):
        generation.render_prompts(spark.range(1), template)


def test_clean_completion_extracts_text_before_stop_marker_and_after_last_colon(spark):
    cases = [
        ("\ta <END> b <END>", "a", "a <END> b <END>"),
        (" Name: X Example: Y\r", " Name: X Example: Y\r", "Y"),
        ("<END>:", "", ""),
        (" <end> ", " <end> ", "<end>"),
    ]
    assert_rows(
        generation.clean_completion(
            create_df_from_columns(spark, raw=[case[0] for case in cases]), "raw"
        ),
        cases,
    )


@pytest.fixture
def load_fussy_model():
    def generate(texts, max_new_tokens, temperature):
        if any("bad" in text for text in texts):
            raise RuntimeError("refused")
        return [f"{max_new_tokens} at {temperature}: {text.upper()} " for text in texts]

    return lambda: generate


def test_failed_prompt_does_not_fail_batch(spark, load_fussy_model):
    df = create_df_from_columns(spark, prompt=["a", "bad", "c", None]).coalesce(1)
    completions_df = generation.generate_text(
        df, "prompt", load_fussy_model, echo_prompt=True
    )
    successful_rows = [("a", "a150 at 0.7: A ", None), ("c", "c150 at 0.7: C ", None)]
    assert_rows(
        completions_df,
        [*successful_rows, ("bad", None, "RuntimeError: refused"), (None, None, None)],
    )


def test_prompt_chain_passes_output_to_next_step(spark, load_fussy_model):
    steps = {"name": "name a {dish} bar", "menu": "menu of {name}"}
    result_df = generation.run_prompt_chain(
        create_df_from_columns(spark, dish=["soup", "bad"]), steps, load_fussy_model
    )
    expected = [
        ("soup", "NAME A SOUP BAR", "MENU OF NAME A SOUP BAR", None),
        ("bad", None, None, "RuntimeError: refused"),
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("job", [prompts.quiz_generation, prompts.prompt_chain])
def test_generates_deterministic_text_for_every_product(spark, awkward_dir, job):
    rows = collect_sorted_rows(job(spark, awkward_dir))
    assert [(row[0], row[-1]) for row in rows] == [
        (product_id, None) for product_id in range(1, 6)
    ]
    assert all(row[2] for row in rows)
    assert rows == collect_sorted_rows(job(spark, awkward_dir))


def test_empty_quiz_is_recorded_as_error(spark, awkward_dir):
    quizzes_df = prompts.quiz_generation(
        spark, awkward_dir, lambda: lambda texts, **_: [" <END> more"] * len(texts)
    )
    assert_rows(
        quizzes_df.select("quiz", "error").distinct(),
        [(None, "EmptyCompletion: the model wrote no quiz")],
    )
