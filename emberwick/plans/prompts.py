"""Jobs that prompt a language model about every product in the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.text import before_stop, strip
from emberwick.models import stand_ins
from emberwick.operators import generation
from emberwick.operators.inference import Loader
from emberwick.operators.skew import repartition_if_small
from emberwick.sources.tables import read_table

# Quiz prompt template and output format instructions.
QUIZ_REQUEST = "You are an expert educator. Create a {num_questions} question multiple-choice quiz about {topic}."
QUIZ_FORMAT_INSTRUCTIONS = "\nGive each question four options, A) to D), and then its correct letter. Finish with <END>"

# The first step's completion is substituted into the second step's template.
BUNDLE_STEPS = {
    "bundle_name": "Suggest a catchy name for a gift bundle built around {topic}. Reply with the name only.",
    "bundle_items": "List 10 items, one per line, for a gift bundle called '{bundle_name}'. Reply with the items only.",
}


def _read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").select(
        "product_id", F.col("product_name").alias("topic")
    )


def render_prompts(
    spark: SparkSession, data_dir: str, template: str = QUIZ_REQUEST
) -> DataFrame:
    """Render a prompt template for each product, with ``topic`` set to the product name and ``num_questions`` to 3."""
    return generation.render_prompts(
        _read_topics(spark, data_dir), template, num_questions=3
    ).drop("topic")


RENDER_PROMPTS_SQL = """
SELECT product_id,
       'You are an expert educator. Create a 3 question multiple-choice quiz about ' || product_name || '.' AS prompt
FROM products
"""


def quiz_generation(
    spark: SparkSession, data_dir: str, load_model: Loader = stand_ins.word_chain_writer
) -> DataFrame:
    """Generate a three-question ``quiz`` per product with the given language model, recording failures in ``error``."""
    prompts = generation.render_prompts(
        repartition_if_small(_read_topics(spark, data_dir)),
        QUIZ_REQUEST + QUIZ_FORMAT_INSTRUCTIONS,
        num_questions=3,
    )
    completions = generation.generate_text(
        prompts, "prompt", load_model, max_new_tokens=150, temperature=0.7
    )
    quiz = before_stop(F.col("completion"), "<END>")
    is_empty = strip(quiz) == ""
    error = F.coalesce(
        "error", F.when(is_empty, "EmptyCompletion: the model wrote no quiz")
    )
    return completions.select(
        "product_id",
        "topic",
        F.when(~is_empty, quiz).alias("quiz"),
        error.alias("error"),
    )


def prompt_chain(
    spark: SparkSession, data_dir: str, load_model: Loader = stand_ins.word_chain_writer
) -> DataFrame:
    """Generate a gift bundle name for each product with the given language model, then list items for that bundle."""
    return generation.run_prompt_chain(
        repartition_if_small(_read_topics(spark, data_dir)), BUNDLE_STEPS, load_model
    )
