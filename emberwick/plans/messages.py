"""NLP jobs on inbox messages: spam and topic classification, tokenization, sentiment and named entity recognition."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.models import stand_ins
from emberwick.models.term_regression import fit_term_regression
from emberwick.models.text import predict_spam, fit_topic_classifier
from emberwick.models.topic_head import TopicHead
from emberwick.operators import metrics, text
from emberwick.operators.inference import Loader, extract_entities, predict_sentiment
from emberwick.operators.sampling import filter_test_rows, train_rows, with_split
from emberwick.sources.tables import read_messages
from emberwick.workspace import new_workspace_path, write_output_tables, store

TOPICS = ["connection", "billing", "delivery"]

# Default subword vocabulary file (relative to TOKENIZER_DIR) and its padding token ID.
VOCABULARY_FILE = "byte_bpe_50k.json"
PAD_ID = 50256


def spam_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a bag-of-words spam classifier, evaluate it on a holdout set, and score all emails, labelled or not."""
    emails = with_split(
        store(read_messages(spark, data_dir, "email", "spam")), "message_id", 0.25
    ).select(
        "message_id",
        F.when(F.col("spam").isin(0, 1), F.col("split"))
        .otherwise("new")
        .alias("split"),
        F.col("spam").alias("actual"),
        "body",
    )
    classifier = fit_term_regression(train_rows(emails), "message_id", "body", "actual")
    predictions = store(predict_spam(classifier, emails, "body").drop("body"))
    test = metrics.scores_to_labels(filter_test_rows(predictions), "probability")
    write_output_tables(
        out_dir,
        test_metrics=metrics.binary_metrics(test),
        test_report=metrics.classification_report(test),
    )
    return predictions


def train_spam_filter(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train on all labelled emails, save the ``spam_filter`` model for streaming, and return the training log loss."""
    labelled = read_messages(spark, data_dir, "email", "spam").filter(
        F.col("spam").isin(0, 1)
    )
    classifier = fit_term_regression(labelled, "message_id", "body", "spam")
    classifier.save(f"{out_dir}/spam_filter")
    return metrics.log_loss(
        classifier.transform(labelled, "body"), "spam", "probability"
    )


def complaint_topic_classifier(
    spark: SparkSession, data_dir: str, num_features: int = 2**16
) -> DataFrame:
    """Train a three-class topic classifier on the labelled complaints and predict a topic for every complaint.

    Terms are hashed into ``num_features`` buckets, each with one weight per topic. Increase it for larger vocabularies.
    """
    complaints = store(
        read_messages(spark, data_dir, "complaint", "topic")
    ).withColumnRenamed("topic", "actual")
    labelled = complaints.filter(F.col("actual").isin(*range(len(TOPICS))))
    return (
        fit_topic_classifier(labelled, "body", "actual", TOPICS, num_features)
        .transform(complaints, "body")
        .drop("body")
    )


def label_complaints(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    load_encoder: Loader = stand_ins.hashing_encoder,
) -> DataFrame:
    """Predict each complaint's topic with a saved classification head, without retraining.

    ``load_encoder`` must load the encoder that the head was trained with.
    """
    complaints = read_messages(spark, data_dir, "complaint", "topic").withColumnRenamed(
        "topic", "actual"
    )
    return TopicHead.load(spark, model_dir).label(
        complaints, "body", load_encoder, ["message_id", "actual"]
    )


def complaint_topic_labelling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Loader = stand_ins.hashing_encoder,
    topics: Sequence[str] = tuple(TOPICS),
) -> DataFrame:
    """Train and save a ``topic_head`` on the given text encoder, then label all complaints with the saved model."""
    model_dir = f"{out_dir or new_workspace_path(spark, 'topics')}/topic_head"
    complaints = read_messages(spark, data_dir, "complaint", "topic")
    TopicHead.fit(complaints, "body", "topic", topics, load_encoder).save(
        spark, model_dir
    )
    return label_complaints(spark, data_dir, model_dir, load_encoder)


def tokenize_padded(
    spark: SparkSession,
    data_dir: str,
    vocabulary_file: str | None = None,
    pad_id: int = PAD_ID,
    max_length: int = 512,
) -> DataFrame:
    """Tokenize each complaint into a fixed-length sequence of subword token IDs with an attention mask."""
    if not vocabulary_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass vocabulary_file, or name the folder that holds {VOCABULARY_FILE} in TOKENIZER_DIR"
        )
    vocabulary_file = vocabulary_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    complaints = read_messages(spark, data_dir, "complaint")
    return text.tokenize_padded(
        complaints, "body", vocabulary_file, pad_id, ["message_id"], max_length
    )


def _read_messages_with_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir).filter(F.col("body").isNotNull())


def message_sentiment(
    spark: SparkSession,
    data_dir: str,
    load_model: Loader = stand_ins.word_list_sentiment,
) -> DataFrame:
    """Classify each message as positive or negative with the given model, including a confidence score."""
    return predict_sentiment(
        _read_messages_with_body(spark, data_dir), "body", load_model, ["message_id"]
    )


MESSAGE_SENTIMENT_SQL = r"""
SELECT message_id, if(lead > 0, 'POSITIVE', 'NEGATIVE') AS label, 1 / (1 + exp(-abs(lead))) AS confidence
FROM (SELECT DISTINCT message_id, regexp_extract_all(lower(body), '\pL+') AS words,
             len([w FOR w IN words IF w IN ('great', 'helpful', 'lovely', 'splendid')])
             - len([w FOR w IN words IF w IN ('awful', 'useless', 'dreadful', 'tiresome')]) AS lead
      FROM inbox_messages WHERE body IS NOT NULL)
"""


def message_entities(
    spark: SparkSession, data_dir: str, load_model: Loader = stand_ins.capitals_tagger
) -> DataFrame:
    """Extract named entities from each message by merging the token-level tags from the given model."""
    return extract_entities(
        _read_messages_with_body(spark, data_dir), "body", load_model, ["message_id"]
    )


MESSAGE_ENTITIES_SQL = r"""
WITH tokens AS (
    SELECT message_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT message_id, regexp_extract_all(body, '\pL+') AS words FROM inbox_messages)
), tagged AS (
    SELECT *, if(length(token) >= 7, 'ORG', 'PER') AS kind FROM tokens WHERE regexp_matches(token, '^[A-Z]')
), marked AS (
    SELECT *, regexp_full_match(token, '[A-Z]+') OR lag(kind) OVER own IS DISTINCT FROM kind
              OR lag(place) OVER own <> place - 1 AS opens
    FROM tagged WINDOW own AS (PARTITION BY message_id ORDER BY place)
)
SELECT message_id, entity_no, string_agg(token, ' ' ORDER BY place) AS word, kind AS entity_group,
       avg(length(token) / (length(token) + 1)) AS score
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY message_id ORDER BY place) - 1)::INT AS entity_no FROM marked)
GROUP BY message_id, entity_no, kind
"""
