"""Tests for persisted customer segments and topic classification heads. Complaints in small tables are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from emberwick.models import stand_ins
from emberwick.models.clustering import Clusters
from emberwick.models.topic_head import TopicHead
from emberwick.operators import sales
from emberwick.plans import messages, retail
from emberwick.sources.tables import read_table
from tests.support import (
    to_sorted_pandas,
    assert_matches_sql,
    assert_rows,
    create_df_from_columns,
    collect_sorted_rows,
    read_parquet_rows,
)


def _assign_clusters(points, centroids):
    return np.linalg.norm(
        np.asarray(points, float)[:, None] - centroids, axis=2
    ).argmin(axis=1)


def test_segmentation_fits_on_prior_months_and_assigns_all_customers(
    spark, medium_dir, small_dir, out_dir
):
    segments_df = retail.customer_segment_assignment(spark, medium_dir, out_dir)
    assert_matches_sql(
        segments_df.drop("cluster", "centres"), medium_dir, retail.CUSTOMER_RFM_SQL
    )
    centroids = Clusters.load(spark, f"{out_dir}/segments").centres
    segments_pdf = to_sorted_pandas(segments_df, "customer_id")
    assert_rows(segments_df.select("centres").distinct(), [(centroids,)], tolerance=0)
    assert (
        segments_pdf.cluster
        == _assign_clusters(segments_pdf[sales.RFM_COLUMNS], centroids)
    ).all()
    assert sum(
        row["customers"] for row in read_parquet_rows(out_dir, "profile")
    ) == len(segments_pdf)

    lines_df = sales.prepare_lines(read_table(spark, medium_dir, "retail_lines"))
    month = F.date_format("invoice_time", "yyyy-MM")
    history_pdf = to_sorted_pandas(
        sales.compute_rfm(
            lines_df.filter(month < lines_df.agg(F.max(month)).first()[0])
        ),
        "customer_id",
    )
    points = history_pdf[sales.RFM_COLUMNS].to_numpy(float)
    np.testing.assert_allclose(
        [
            points[_assign_clusters(points, centroids) == k].mean(axis=0)
            for k in range(4)
        ],
        centroids,
    )

    unseen_pdf = to_sorted_pandas(
        retail.assign_customer_segments(
            spark.newSession(), small_dir, f"{out_dir}/segments"
        ),
        "cluster",
    )
    assert (
        len(unseen_pdf)
        and (
            unseen_pdf.cluster
            == _assign_clusters(unseen_pdf[sales.RFM_COLUMNS], centroids)
        ).all()
    )


def test_segmentation_is_empty_without_prior_months(spark, small_dir, tmp_path):
    lines_df = read_table(spark, small_dir, "retail_lines").withColumn(
        "invoice_date", F.lit("3/7/2024 9:05")
    )
    lines_df.write.parquet(f"{tmp_path}/retail_lines.parquet")
    assert retail.customer_segment_assignment(spark, str(tmp_path)).collect() == []


def test_complaint_labels_match_saved_topic_head_weights(spark, medium_dir, out_dir):
    predictions_pdf = to_sorted_pandas(
        messages.complaint_topic_labelling(spark, medium_dir, out_dir), "message_id"
    )
    inbox_rows = read_parquet_rows(medium_dir, "inbox_messages.parquet")
    bodies_by_id = dict(
        sorted(
            (row["message_id"], row["body"] or "")
            for row in inbox_rows
            if row["channel"] == "complaint"
        )
    )
    head = TopicHead.load(spark, f"{out_dir}/topic_head")
    exp_logits = np.exp(
        stand_ins.hashing_encoder()(bodies_by_id.values()) @ head.kernel + head.bias
    )
    assert predictions_pdf.message_id.tolist() == list(bodies_by_id)
    np.testing.assert_allclose(
        np.stack(predictions_pdf.probabilities),
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
    )
    assert predictions_pdf.topic_name.tolist() == [
        messages.TOPICS[topic] for topic in exp_logits.argmax(axis=1)
    ]
    labelled_pdf = predictions_pdf[predictions_pdf.actual.isin([0, 1, 2])]
    assert (
        len(labelled_pdf) >= 500
        and (labelled_pdf.actual == labelled_pdf.predicted).mean() >= 0.88
    )


def _load_letter_counter():
    return lambda texts: [[text.count(letter) for letter in "abc"] for text in texts]


@pytest.mark.parametrize("labels", [[0, 1, 3], [0, 1, 1], [2, 2, 2], [0, 0, 0]])
def test_topic_head_supports_custom_encoder_and_missing_classes(spark, out_dir, labels):
    texts_df = create_df_from_columns(
        spark,
        key=range(5),
        text=["aa", "bb", "cc", None, "aa"],
        topic=[*labels, 9, None],
    )
    head = TopicHead.fit(
        texts_df, "text", "topic", ["w", "x", "y", "z"], _load_letter_counter
    )
    head.save(spark, out_dir)
    heads = head, TopicHead.load(spark, out_dir)
    fitted_rows, loaded_rows = (
        collect_sorted_rows(
            model.label(texts_df, "text", _load_letter_counter, ["key"])
        )
        for model in heads
    )
    assert fitted_rows == loaded_rows and fitted_rows[0][1:] == fitted_rows[4][1:]
    assert [row[2] for row in fitted_rows[:3]] == labels and all(
        sum(row[1]) == pytest.approx(1) for row in fitted_rows
    )


def test_topic_head_rejects_dimension_mismatch_and_returns_nulls_when_untrained(spark):
    texts_df = create_df_from_columns(spark, key=[0], text=["aa"], topic=[7])
    with pytest.raises(PythonException, match="width 5"):
        TopicHead(["x", "y"], np.zeros((5, 2)), np.zeros(2)).label(
            texts_df, "text", _load_letter_counter, []
        ).collect()
    untrained_head = TopicHead.fit(
        texts_df, "text", "topic", ["x", "y"], _load_letter_counter
    )
    assert_rows(
        untrained_head.label(texts_df, "text", _load_letter_counter, ["key"]),
        [(0, None, None, None)],
    )
