import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext, TaskContext

from emberwick.functions.arrays import sigmoid
from emberwick.models.holdout import cross_validate
from emberwick.models.term_regression import fit_term_regression
from emberwick.models.trees.boosting import (
    NewtonStep,
    adaboost,
    gradient_boosting,
    newton_boosting,
)
from emberwick.models.trees.validation import cross_validate_boosting
from emberwick.operators import shards as shards_module
from emberwick.operators.lockstep import available_tasks, run_barrier_stage
from emberwick.operators.sampling import stratified_folds
from emberwick.operators.shards import Shards
from emberwick.plans import churn
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    create_df_from_columns,
    collect_sorted_rows,
)

FEATURES = ["a", "b"]


@pytest.fixture
def examples(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 1500))
    labels = (rng.random(1500) < sigmoid(2 * a * b + a)).astype(int)
    return create_df_from_columns(
        spark,
        key=range(1500),
        actual=labels,
        a=a,
        b=np.where(rng.random(1500) < 0.1, np.nan, b),
    )


def _count_spark_jobs(spark, job_group, action):
    spark.sparkContext.setJobGroup(job_group, job_group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_barrier_tasks_exchange_values_at_every_step(spark):
    num_tasks = min(available_tasks(spark), 3)

    def exchange_sums(batches, peers):
        local_sum = sum(sum(batch["id"].to_pylist()) for batch in batches)
        return [peers.exchange(local_sum + step) for step in range(50)], len(
            set(peers.exchange(os.getpid()))
        )

    gathered_sums, num_processes = run_barrier_stage(
        spark.range(30).selectExpr("int(id)"), "id", num_tasks, exchange_sums
    )
    assert gathered_sums == [
        [sum(range(rank, 30, num_tasks)) + step for rank in range(num_tasks)]
        for step in range(50)
    ]
    assert num_processes == num_tasks


def test_fit_falls_back_to_job_per_pass_on_barrier_task_failure(spark, caplog):
    def fit(dataset):
        for step in range(12):
            dataset.update(lambda shard: {"id": shard["id"] + 1})
            (total,) = dataset.total(lambda _, shard: (shard["id"].sum(),))
            if step == 3 and TaskContext.get() and TaskContext.get().partitionId() == 0:
                raise OSError("this failure is staged")
        return total

    with Shards(spark.range(100), ["id"], ["id"], count=3) as shards:
        assert shards.run(fit) == 4950 + 1200
    assert "a job per pass" in caplog.text


@pytest.mark.parametrize("learner", [newton_boosting, gradient_boosting, adaboost])
def test_barrier_and_job_per_pass_modes_produce_identical_trees(
    examples, learner, monkeypatch
):
    barrier_model = learner(examples, FEATURES, "actual", trees=11)
    monkeypatch.setattr(shards_module, "available_tasks", lambda _: 0)
    job_per_pass_model = learner(examples, FEATURES, "actual", trees=11)
    assert [tree.to_bytes() for tree in barrier_model.trees] == [
        tree.to_bytes() for tree in job_per_pass_model.trees
    ]


def test_job_count_does_not_grow_with_trees_or_folds(spark, examples):
    baseline_job_count = _count_spark_jobs(
        spark,
        "few",
        lambda: cross_validate_boosting(examples, "key", FEATURES, k=2, trees=1),
    )
    scaled_job_count = _count_spark_jobs(
        spark,
        "many",
        lambda: cross_validate_boosting(examples, "key", FEATURES, k=5, trees=40),
    )
    assert scaled_job_count <= baseline_job_count < 40


def test_jointly_trained_folds_match_independently_trained_folds(examples):
    cv_result = cross_validate_boosting(
        examples, "key", FEATURES, 3, 6, NewtonStep(depth=3), max_bins=16
    )

    def fit_model(train_df, features, label):
        return newton_boosting(train_df, features, label, trees=6, depth=3, max_bins=16)

    assert_rows(
        cv_result.folds,
        collect_sorted_rows(cross_validate(examples, "key", FEATURES, fit_model, k=3)),
    )
    folds_df = stratified_folds(examples, "actual", "key", 3)
    scored_pdf = to_sorted_pandas(
        fit_model(folds_df.filter("fold <> 1"), FEATURES, "actual").transform(folds_df),
        "key",
    )
    loss = -np.log(
        np.where(scored_pdf.actual, scored_pdf.probability, 1 - scored_pdf.probability)
    )
    final_loss_df = cv_result.curve.filter("trees = 6 AND fold = 1").select(
        "train_log_loss", "test_log_loss"
    )
    assert_rows(
        final_loss_df,
        [(loss[scored_pdf.fold != 1].mean(), loss[scored_pdf.fold == 1].mean())],
    )


@pytest.mark.parametrize("labels", [[], [1], [0, 1], [1, 1, 0]])
def test_cross_validation_handles_empty_folds_and_training_sets(spark, labels):
    df = spark.createDataFrame(
        [(i, label, None) for i, label in enumerate(labels)],
        "key int, actual int, a double",
    )
    cv_result = cross_validate_boosting(df, "key", ["a"], trees=2)
    folds = cv_result.folds.collect()
    assert sum(fold.test_rows for fold in folds) == len(labels)
    assert cv_result.curve.filter("NOT isnan(test_log_loss)").count() == 3 * len(folds)


def test_learning_curve_selects_tree_count_with_lowest_test_loss(spark, medium_dir):
    curve_pdf = to_sorted_pandas(
        churn.churn_learning_curve(spark, medium_dir), "trees", "fold"
    )
    mean_curve_pdf = curve_pdf.groupby("trees").mean()
    assert (
        len(curve_pdf) == 101 * 4
        and mean_curve_pdf.train_log_loss.is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        mean_curve_pdf.mean_test_log_loss, mean_curve_pdf.test_log_loss
    )
    assert curve_pdf[curve_pdf.is_best].trees.unique().tolist() == [
        mean_curve_pdf.test_log_loss.idxmin()
    ]
    assert 0 < mean_curve_pdf.test_log_loss.idxmin() < 100


def test_job_per_pass_reduces_large_sums_before_collect(spark, monkeypatch):
    def collect_spy(rdd):
        collected_results.append(original_collect(rdd))
        return collected_results[-1]

    original_collect = RDD.collect
    collected_results = []
    monkeypatch.setattr(RDD, "collect", collect_spy)
    with Shards(spark.range(1000), ["id"], ["id"], count=12) as shards:
        for _ in range(2):
            (total,) = shards.total(
                lambda _, shard: (np.full(10_000, len(shard["id"])),)
            )
    assert (total == 1000).all() and len(collected_results[-1]) == 1


def test_tasks_send_large_sums_per_reduction_level_instead_of_per_shard():
    class FakePeers:
        carried = {}

        def relay(self, _, extend):
            self.carried = extend(self.carried)
            return {0: next(iter(self.carried.values()))}

    peers = FakePeers()
    reduction_order = shards_module._reduction_order(85)
    for task_shard_ids in np.array_split(list(reduction_order), 6):
        packed_shards = [
            shards_module._pack_shard(int(shard_id), {}) for shard_id in task_shard_ids
        ]
        (total,) = shards_module._InMemoryShards(
            packed_shards, peers, reduction_order
        ).total(lambda shard_id, _: (np.eye(85)[shard_id],))
        assert len(peers.carried) <= 3
    assert (total == 1).all()


@pytest.mark.parametrize(("count", "most_sums"), [(32, 4), (37, 11)])
def test_job_per_pass_preaggregates_large_sums_before_shuffle(
    spark, monkeypatch, count, most_sums
):
    def group_by_spy(rdd, *args):
        shuffle_record_counts.append(rdd.count())
        return original_group_by(rdd, *args)

    def make_random_mapper(size):
        return lambda _, shard: (
            np.random.default_rng(shard["id"]).random(size, np.float32),
        )

    def fit(dataset):
        totals = []
        for size in (1000, 4, 1000):
            totals += dataset.total(make_random_mapper(size))
            dataset.update(lambda shard: {"id": shard["id"] + 1})
        return totals

    original_group_by = RDD.groupBy
    shuffle_record_counts = []
    with Shards(spark.range(1000), ["id"], ["id"], count) as shards:
        monkeypatch.setattr(shards_module, "SHARD_BYTES", 10_000)
        monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
        packed_shards = shards.flat_map(
            lambda *shard_args: [shards_module._pack_shard(*shard_args)],
            shards_module._PACKED,
        ).toArrow()
        single_task_peers = SimpleNamespace(
            exchange=lambda value: [value],
            relay=lambda initial, extend: extend(initial),
        )
        expected = fit(
            shards_module._InMemoryShards(
                packed_shards.to_batches(),
                single_task_peers,
                shards_module._reduction_order(count),
            )
        )
        totals = fit(shards)
        monkeypatch.setattr(RDD, "groupBy", group_by_spy)
        shards.total(make_random_mapper(1000))
    assert shuffle_record_counts[0] <= most_sums
    assert all(np.array_equal(a, b) for a, b in zip(totals, expected, strict=True))


def test_shards_are_coalesced_only_when_cores_stay_utilized():
    task_counts = [
        len(set(shards_module._assign_shards_to_tasks(num_shards, 12)))
        for num_shards in (8, 32, 85, 104, 960)
    ]
    assert task_counts == [8, 32, 11, 20, 120]
    assert shards_module._sum_task_partials([]) == []


def test_boosting_on_many_small_shards_does_not_collect_histograms(
    spark, examples, monkeypatch
):
    monkeypatch.setattr("emberwick.models.trees.boosting.shard_count", lambda *_: 12)
    monkeypatch.setattr(
        shards_module, "available_tasks", lambda _: min(available_tasks(spark), 2)
    )
    monkeypatch.setattr(Shards, "total", lambda *_: pytest.fail("a pass ran as a job"))
    assert len(adaboost(examples, FEATURES, "actual", trees=5).trees) == 5


def test_term_regression_does_not_shuffle_or_collect_hessian(spark, monkeypatch):
    monkeypatch.setattr(Shards, "total", lambda *_: pytest.fail("a pass ran as a job"))
    # These emails are synthetic test data.
    emails_df = create_df_from_columns(
        spark,
        key=range(40),
        body=["win a prize now", "see the notes now"] * 20,
        spam=[1, 0] * 20,
    )
    weights = dict(
        fit_term_regression(emails_df, "key", "body", "spam").table.collect()
    )
    assert weights["prize"] > 1 and weights["notes"] < -1
