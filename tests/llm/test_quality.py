"""Test text statistics against a reference implementation, monotonic constraints, and accuracy on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.flagged_words import learn_flagged_words
from emberwick.llm.monotone_trees import fit_forest
from emberwick.llm.quality import QualityFilter, compute_text_statistics
from emberwick.sources.tables import read_table
from emberwick.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_job_matches_reference_statistics_and_rejects_failed_documents(
    spark, corpus_dir
):
    verdicts_df = jobs.quality_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_sample_rows(corpus_dir)
    ]
    assert_rows(verdicts_df.drop("kept", "quality_score"), expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(7)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + 0.4 * np.sin(12 * features).sum(axis=1)
    labels = (signal + rng.normal(0, 0.2, len(signal)) > 0).astype(float)

    def deltas(forest, feature):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probabilities(grid).reshape(50, 100))

    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    assert (
        deltas(constrained, 0).min() >= -1e-12 and deltas(constrained, 0).max() > 0.01
    )
    assert (
        deltas(constrained, 1).max() <= 1e-12 and deltas(constrained, 1).min() < -0.01
    )
    assert deltas(constrained, 2).min() < -0.01 < 0.01 < deltas(constrained, 2).max()
    assert (
        deltas(unconstrained, 0).min() < -0.01
        and ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.88
    )


def test_flattened_forest_predictions_match_tree_traversal():
    rng = np.random.default_rng(7)
    features = rng.integers(0, 9, (300, 3)).astype(float)
    forest = fit_forest(
        features,
        (features @ [1, -1, 0.3] > rng.normal(size=300)).astype(float),
        [1, -1, 0],
    )

    def leaf_value(row, node):
        while forest.child[node] != node:
            node = forest.child[node] + int(
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    rows = np.vstack([features[:40], features[:40] + 0.5])
    odds = np.exp(
        [
            forest.prior + sum(leaf_value(row, root) for root in forest.roots)
            for row in rows
        ]
    )
    np.testing.assert_allclose(forest.probabilities(rows), odds / (1 + odds))


def test_judge_overwrites_conflicting_input_columns(spark):
    docs = documents(spark, [(1, generate_text(1, 80)), (2, None)])
    judge = QualityFilter.fit(
        docs, create_small_df(spark, [], "doc_id bigint, quality int")
    ).judge
    expected_df = judge(docs)
    actual_df = judge(
        docs.withColumns({name: F.lit("mine") for name in ("kept", "N_WORDS")})
    )
    assert_rows(
        actual_df.select(*expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_predictions_match_held_out_quality_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = QualityFilter.fit(
        docs, labels.filter("doc_id % 3 != 0").drop("toxic"), max_rows=250
    ).judge(docs)
    held_out = to_sorted_pandas(
        verdicts_df.filter("NOT base_failed").join(
            labels.filter("doc_id % 3 = 0"), "doc_id"
        ),
        "doc_id",
    )
    assert held_out.kept[held_out.quality == 1].mean() >= 0.98
    assert held_out.kept[held_out.quality == 0].mean() <= 0.2


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = QualityFilter.fit(docs, labels.filter("doc_id % 3 != 0")).judge(docs)
    held_out = to_sorted_pandas(
        verdicts_df.filter("NOT base_failed").join(
            labels.filter("doc_id % 3 = 0"), "doc_id"
        ),
        "doc_id",
    )
    assert held_out.kept[(held_out.quality == 1) & (held_out.toxic == 0)].mean() >= 0.98
    assert held_out.kept[held_out.toxic == 1].mean() <= 0.1
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1


def test_duplicate_toxic_texts_do_not_flag_harmless_words(spark):
    # The texts and the insult are synthetic.
    clean = [(i, generate_text(i, 60), 0) for i in range(20)]
    toxic = [
        (100 + i, f"{generate_text(100 + i, 60)} {variant}", 1)
        for i, variant in enumerate(["Grump!", "(grump)", "GRUMP"])
    ]
    duplicates = [(200 + i, f"grump {generate_text(200, 60)}", 1) for i in range(40)]
    edge_cases = [(None, None, 1), (300, "", 1), *[(301, "grump", None)] * 9]
    examples = create_small_df(
        spark,
        clean + toxic + duplicates + edge_cases,
        "doc_id bigint, text string, toxic int",
    )
    assert learn_flagged_words(examples) == ("grump",)


def test_halves_sample_when_flagged_words_exceed_max_bytes(spark, caplog):
    # The texts and the insult are synthetic.
    extra_words = " ".join(f"rant{i}" for i in range(3000))
    clean = [(i, generate_text(i, 60), 0) for i in range(60)]
    toxic = [
        (100 + i, f"{generate_text(i, 60)} grump {extra_words * (i < 5)}", 1)
        for i in range(60)
    ]
    examples = create_small_df(
        spark, clean + toxic, "doc_id bigint, text string, toxic int"
    )
    flagged = learn_flagged_words(examples, max_bytes=2**14)
    assert (
        "grump" in flagged
        and len(flagged) < 2**14 / 64
        and "half of the texts" in caplog.text
    )


def test_flags_toxic_word_that_always_co_occurs_with_another(spark):
    # The texts and the insults are synthetic.
    clean = [(i, generate_text(i, 80), 1, 0) for i in range(40)]
    toxic = [
        (100 + i, f"{generate_text(i, 80)} grump{' oaf' * (i < 5)}", 1, 1)
        for i in range(40)
    ]
    duplicates = [(200 + i, *toxic[i % 5][1:]) for i in range(45)]
    examples = create_small_df(
        spark,
        clean + toxic + duplicates,
        "doc_id bigint, text string, quality int, toxic int",
    )
    model = QualityFilter.fit(examples, examples.drop("text"))
    assert model.flagged == ("grump", "oaf")
    test_docs = documents(
        spark, [(1, generate_text(20, 80)), (2, f"{generate_text(20, 80)} oaf")]
    )
    assert_rows(model.keep(test_docs).select("doc_id"), [(1,)])


def test_drops_sample_documents_with_only_rare_toxic_words(spark, medium_dir):
    verdicts_df = jobs.quality_verdicts(spark, medium_dir).filter(
        "doc_id IN (128, 411, 478, 519, 681)"
    )
    assert_rows(verdicts_df.select("base_failed", "kept"), [(False, False)] * 5)


def test_flagged_word_matching_is_whole_word_and_case_insensitive():
    texts = pa.array(["Grump, you grump!", "grumpy", "", "é\t'GRUMP'\n"])
    assert compute_text_statistics(texts, ["grump"])["n_flagged"].tolist() == [
        2,
        0,
        0,
        1,
    ]


def test_save_and_load_preserve_predictions(spark, medium_dir, out_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = QualityFilter.fit(docs, labels)
    model.save(spark, out_dir)
    assert model.flagged and collect_sorted_rows(
        QualityFilter.load(spark, out_dir).judge(docs)
    ) == collect_sorted_rows(model.judge(docs))


def test_filter_without_labels_uses_base_rules_and_preserves_other_columns(spark):
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"kept": F.lit("mine"), "row": F.lit(1)}
    )
    filtered_df = QualityFilter.fit(
        docs, create_small_df(spark, [], "doc_id bigint, quality int")
    ).keep(docs)
    assert_rows(
        filtered_df,
        [
            (*row, "mine", 1)
            for row in make_edge_case_rows()
            if not reference_statistics(row[1])[-1]
        ],
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
