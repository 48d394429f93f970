"""Prompts, completions from a caller's language model, and chains of the two."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.functions.text import after_last_colon, before_stop, fill_template
from emberwick.operators.inference import Loader, batch_predict


def render_prompts(
    df: DataFrame, template: str, into: str = "prompt", **constants
) -> DataFrame:
    """Fill a template's ``{name}`` slots from the columns of that name, or else from ``constants``.

    Raises ValueError before anything runs if a slot has no value.
    """
    values = {name: F.lit(value) for name, value in constants.items()} | {
        name: named(name) for name in df.columns
    }
    return df.withColumn(into, fill_template(template, values))


def clean_completion(df: DataFrame, column: str, stop: str = "<END>") -> DataFrame:
    """Add two trimmed forms of a raw completion: ``before_stop`` and ``after_colon``."""
    text = named(column)
    return df.withColumns(
        {"before_stop": before_stop(text, stop), "after_colon": after_last_colon(text)}
    )


def _attempt(
    complete: Callable, prompts: list[str]
) -> list[tuple[str | None, str | None]]:
    """A completion or an error per prompt. A failed batch is halved until the prompts at fault stand alone."""
    try:
        return [
            (text, None) for text, _ in zip(complete(prompts), prompts, strict=True)
        ]
    except Exception as error:
        if len(prompts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
    half = len(prompts) // 2
    return _attempt(complete, prompts[:half]) + _attempt(complete, prompts[half:])


def generate_text(
    df: DataFrame,
    prompt: str,
    load_model: Loader,
    max_new_tokens: int = 150,
    temperature: float = 0.7,
    echo_prompt: bool = False,
    batch_size: int = 32,
) -> DataFrame:
    """Add each prompt's ``completion``, or the ``error`` that the model raised for it.

    The model is called as ``model(prompts, max_new_tokens=..., temperature=...)`` and returns the new
    text for each. One bad prompt does not fail the job. Write the result out before using it twice, or
    the model runs again.
    """

    def load_guarded() -> Callable:
        model = load_model()

        def complete(prompts: list[str]):
            return model(
                prompts, max_new_tokens=max_new_tokens, temperature=temperature
            )

        return lambda prompts: tuple(
            zip(*_attempt(complete, list(prompts)), strict=True)
        )

    completed = batch_predict(
        df,
        [prompt],
        load_guarded,
        "completion string, error string",
        df.columns,
        batch_size,
    )
    return (
        completed.withColumn("completion", F.concat(named(prompt), "completion"))
        if echo_prompt
        else completed
    )


def run_prompt_chain(
    df: DataFrame, steps: Mapping[str, str], load_model: Loader, **generation
) -> DataFrame:
    """Run ``{column: template}`` steps in order. Each answer becomes a column that later templates can use.

    An answer is the text after the completion's last colon. A row whose step fails keeps that first
    ``error``, and the steps that depend on it are null.
    """
    df = df.withColumn("_first_error", F.lit(None).cast("string"))
    for name, template in steps.items():
        completed = generate_text(
            render_prompts(df, template, "_prompt"), "_prompt", load_model, **generation
        )
        df = completed.withColumns(
            {
                name: after_last_colon(F.col("completion")),
                "_first_error": F.coalesce("_first_error", "error"),
            }
        ).drop("_prompt", "completion", "error")
    return df.withColumn("error", F.col("_first_error")).drop("_first_error")
