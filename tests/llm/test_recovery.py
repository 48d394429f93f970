"""Test that jobs return the same rows when shuffle output is lost and recomputed, as after an executor failure."""

import pytest

from emberwick.llm import jobs
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.language_model_scores,
        jobs.bpe_round_trip,
        jobs.token_file_round_trip,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, job):
    scala_context = spark.sparkContext._jsc.sc()
    tracker = scala_context.env().mapOutputTracker()
    first_shuffle_id = scala_context.newShuffleId()
    result_df = job(spark, corpus_dir)
    expected = collect_sorted_rows(result_df)
    shuffle_ids = [
        i
        for i in range(first_shuffle_id, scala_context.newShuffleId())
        if tracker.containsShuffle(i)
    ]

    recomputed_outputs = 0
    for shuffle_id in shuffle_ids:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined():
            status.get().removeOutputsOnExecutor("driver")
            tracker.incrementEpoch()
            assert collect_sorted_rows(result_df) == expected
            recomputed_outputs += tracker.getNumAvailableOutputs(shuffle_id)
    assert recomputed_outputs
