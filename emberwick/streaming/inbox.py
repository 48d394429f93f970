"""Streaming jobs for incoming messages: installation request routing and spam filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.dates import parse_iso_date
from emberwick.functions.text import strip
from emberwick.models.term_regression import TermRegression
from emberwick.models.text import predict_spam
from emberwick.operators.generation import render_prompts
from emberwick.sources.tables import INBOX_MESSAGES_SCHEMA
from emberwick.streaming.feeds import (
    FILES_PER_BATCH,
    drop_repeats,
    for_each_batch,
    stream_ingest,
    stream_source,
)
from emberwick.streaming.sinks import VersionedTable
from emberwick.workspace import store

# Notification sent for an installation request that is due.
INSTALL_NOTICE_TEMPLATE = (
    "your installation will be scheduled on the preferred installation date\n"
    "Contact: {email_address}\n"
    "preferred installation date:{preferred_install_date}"
)


def get_due_install_requests(
    messages: DataFrame, days: int = 7, now: Column | None = None
) -> DataFrame:
    """Return installation forms with an email address and a valid date at most ``days`` ahead, adding a ``message``.

    Past dates count as due. ``now`` defaults to the time a form was received, so replays are deterministic.
    """
    today = (F.col("received_at") if now is None else now).cast("date")
    forms = (
        messages.filter(
            (F.col("channel") == "install_form") & (strip(F.col("email_address")) != "")
        )
        .withColumn("install_date", parse_iso_date(F.col("preferred_install_date")))
        .filter(F.col("install_date") <= F.date_add(today, days))
    )
    notices = render_prompts(forms, INSTALL_NOTICE_TEMPLATE, into="message")
    return notices.select("message_id", "email_address", "install_date", "message")


def route_install_requests(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate valid installation requests that are due within a week and append them to the ``outbox`` table."""
    due_df = get_due_install_requests(
        stream_source(spark, landing_dir, INBOX_MESSAGES_SCHEMA, files_per_batch)
    )
    return stream_ingest(
        drop_repeats(due_df, "message_id"),
        f"{out_dir}/outbox",
        f"{out_dir}/checkpoints/outbox",
    )


def score_new_mail(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate unlabelled emails and append a spam prediction for each to the ``verdicts`` table.

    Uses the classifier that the ``train_spam_filter`` job saved in the same ``out_dir``.
    """
    classifier = TermRegression.load(spark, f"{out_dir}/spam_filter")
    messages = stream_source(spark, landing_dir, INBOX_MESSAGES_SCHEMA, files_per_batch)
    unlabelled = messages.filter("channel = 'email' AND spam IS NULL").select(
        "message_id", "body"
    )
    predictions = VersionedTable(
        spark,
        f"{out_dir}/verdicts",
        "message_id bigint, probability double, verdict string",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.write(
            predict_spam(classifier, store(batch_df), "body").drop("body"), batch_id
        )

    for_each_batch(
        drop_repeats(unlabelled, "message_id"),
        "append",
        score_batch,
        f"{out_dir}/checkpoints/verdicts",
    )
    return predictions.since()
