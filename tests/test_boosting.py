from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from riskframe.models import blocks, boosting, importance
from riskframe.models.binning import Bins
from riskframe.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    fit_boosted_trees,
    fit_models_jointly,
)
from riskframe.models.importance import compute_permutation_importance
from riskframe.models.trees import find_internal_nodes, softmax
from tests.support import (
    collected_sizes,
    collect_in_id_order,
    make_synthetic_dataset,
    mock_cluster_cores,
    collect_sorted_rows,
    make_vector_table,
)

FEATURES, LABELS = make_synthetic_dataset(3_000)
SMALL_BOOSTING_SETTINGS = BoostingSettings(n_trees=4, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    return make_vector_table(spark, FEATURES, LABELS)


def reference_tree(features, g, h, settings):
    """Return one tree's margin updates using the exact greedy algorithm, which tries every threshold at every node."""

    def soft_threshold(node):
        return np.sign(g[node].sum()) * max(abs(g[node].sum()) - settings.l1, 0)

    def score(node):
        return soft_threshold(node) ** 2 / (h[node].sum() + settings.l2)

    def grow(node, depth):
        splits = [
            (node & (x <= t), node & (x > t)) for x in features.T for t in np.unique(x)
        ]
        splits = [
            split
            for split in splits
            if min(h[child].sum() for child in split) >= settings.min_child_weight
        ]
        best_split = max(splits, key=lambda split: sum(map(score, split)), default=None)
        if (
            depth < settings.max_depth
            and best_split
            and sum(map(score, best_split)) > score(node) + 1e-6
        ):
            return sum(grow(child, depth + 1) for child in best_split)
        return (
            node
            * -settings.learning_rate
            * soft_threshold(node)
            / (h[node].sum() + settings.l2)
        )

    return grow(np.ones(len(g), bool), 0)


def reference_margins(features, labels, settings):
    weights = np.where(labels == 1, settings.positive_weight, 1.0)
    margins = np.full(
        len(labels),
        np.log((weights[labels == 1].sum() + 0.5) / ((labels == 0).sum() + 0.5)),
    )
    for _ in range(settings.n_trees):
        p = 1 / (1 + np.exp(-margins))
        margins = margins + reference_tree(
            features, weights * (p - labels), weights * p * (1 - p), settings
        )
    return margins


def same_trees(a: BoostedTrees, b: BoostedTrees) -> bool:
    return all(
        np.array_equal(tree_a, tree_b)
        for tree_a, tree_b in zip(a.trees, b.trees, strict=True)
    )


@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(n_trees=5),
        replace(
            SMALL_BOOSTING_SETTINGS,
            l1=3,
            l2=20,
            min_child_weight=60,
            positive_weight=2.5,
        ),
    ],
)
def test_binary_model_matches_reference(rows, settings):
    model = fit_boosted_trees(rows, "id", settings)
    actual = collect_in_id_order(model.transform(rows), "margin")
    np.testing.assert_allclose(
        actual, reference_margins(FEATURES, LABELS, settings), atol=1e-5
    )
    for tree in model.trees:
        parents = tree[find_internal_nodes(tree)]
        assert parents["weight"] == pytest.approx(
            tree["weight"][parents["left"]] + tree["weight"][parents["left"] + 1]
        )


def test_multiclass_model_matches_reference(spark):
    labels = LABELS + (FEATURES[:, 2] > 1)
    classes = np.arange(4)[:, None]
    margins = np.log(np.bincount(labels, minlength=4) + 0.5)[:, None] + np.zeros(
        len(labels)
    )
    for _ in range(SMALL_BOOSTING_SETTINGS.n_trees):
        p = softmax(margins)
        grad_hess_pairs = zip(p - (labels == classes), 2 * p * (1 - p), strict=True)
        margins = margins + [
            reference_tree(FEATURES, g, h, SMALL_BOOSTING_SETTINGS)
            for g, h in grad_hess_pairs
        ]

    df = make_vector_table(spark, FEATURES, labels)
    scored_df = fit_boosted_trees(
        df, "id", SMALL_BOOSTING_SETTINGS, n_classes=4
    ).transform(df)
    np.testing.assert_allclose(
        collect_in_id_order(scored_df, "probabilities"), softmax(margins).T, atol=1e-5
    )
    assert all(collect_in_id_order(scored_df, "prediction") == margins.argmax(axis=0))


def test_trees_are_unaffected_by_task_failures_cache_eviction_and_partitioning(
    spark, rows, monkeypatch
):
    settings = BoostingSettings(n_trees=4, max_depth=2, row_share=0.7, column_share=0.7)
    baseline_model = fit_boosted_trees(rows, "id", settings)

    n_retries = spark.sparkContext.accumulator(0)

    def decide_with_faults(self, summarize, *args, decide=blocks.Blocks.decide):
        def fail_once(partition_blocks):
            task = TaskContext.get()
            if (task.partitionId(), task.attemptNumber()) == (0, 0):
                raise ConnectionError("a failure staged by the test")
            n_retries.add(task.attemptNumber())
            return summarize(partition_blocks)

        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return decide(self, fail_once, *args)

    monkeypatch.setattr(blocks.Blocks, "decide", decide_with_faults)
    small_limits = {
        "MAX_ROWS_PER_TASK": 600,
        "ROWS_PER_BLOCK": 250,
        "FAN_IN": 3,
        "UPDATES_PER_CHECKPOINT": 2,
    }
    for name, value in small_limits.items():
        monkeypatch.setattr(blocks, name, value)
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "BYTES_PER_PASS", 1)
    assert same_trees(
        fit_boosted_trees(rows.repartition(3), "id", settings), baseline_model
    )
    assert n_retries.value >= settings.n_trees


def test_driver_collects_only_best_splits_from_many_partitions(spark, monkeypatch):
    df = make_vector_table(spark, np.random.default_rng(0).random((3_000, 8)), LABELS)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 75)
    with collected_sizes(monkeypatch) as sizes:
        fit_boosted_trees(df, "id", BoostingSettings(n_trees=1, max_depth=3))
    # For comparison, a single node's histogram takes 32 KB in each of the 40 tasks.
    assert len(sizes) == 3 and max(sizes) < 1_000


def test_joint_training_matches_separate_training(rows):
    folds_df = rows.withColumn("fold_no", expr("int(id % 3)"))
    model_specs = [
        (SMALL_BOOSTING_SETTINGS, [0, 2]),
        (replace(SMALL_BOOSTING_SETTINGS, n_trees=2, max_depth=8, row_share=0.8), [1]),
    ]
    separate_models = [
        fit_models_jointly(folds_df, "id", [spec])[0] for spec in model_specs
    ]
    assert all(
        map(
            same_trees, separate_models, fit_models_jointly(folds_df, "id", model_specs)
        )
    )


def test_sums_do_not_overflow_on_full_blocks(spark):
    n_rows = 10 * blocks.ROWS_PER_BLOCK
    separable_df = spark.range(n_rows).selectExpr(
        "id", "int(id % 2) AS label", "array(float(id % 2)) AS features"
    )
    [tree] = fit_boosted_trees(
        separable_df, "id", BoostingSettings(n_trees=1, max_depth=1)
    ).trees
    assert tree["weight"].tolist() == [n_rows / 4, n_rows / 8, n_rows / 8]
    assert tree["value"][1:] == pytest.approx([-0.6, 0.6], abs=1e-3)


def test_held_out_labels_do_not_affect_training(rows):
    folds_df = rows.withColumn("fold_no", expr("int(id % 2 + 1)"))
    flipped_df = folds_df.withColumn("label", expr("if(fold_no = 2, 1 - label, label)"))
    assert same_trees(
        *(
            fit_models_jointly(df, "id", [(SMALL_BOOSTING_SETTINGS, [1])])[0]
            for df in (folds_df, flipped_df)
        )
    )


def test_subsamples_rows_and_columns_per_tree(rows):
    [baseline_tree] = fit_boosted_trees(
        rows, "id", replace(SMALL_BOOSTING_SETTINGS, n_trees=1)
    ).trees
    subsampled_trees = fit_boosted_trees(
        rows, "id", replace(SMALL_BOOSTING_SETTINGS, row_share=0.5, column_share=0.3)
    ).trees
    assert subsampled_trees[0]["weight"][0] == pytest.approx(
        baseline_tree["weight"][0] / 2, rel=0.1
    )
    assert all(
        len(set(tree["feature"][tree["gain"] > 0])) <= 2 for tree in subsampled_trees
    )


def test_predicts_base_rate_for_constant_features(spark):
    constant_df = make_vector_table(spark, np.ones((5, 2)), np.array([1, 0, 0, 0, 0]))
    actual = collect_in_id_order(
        fit_boosted_trees(constant_df, "id", SMALL_BOOSTING_SETTINGS).transform(
            constant_df
        ),
        "probability",
    )
    assert actual == pytest.approx(0.23, abs=0.03)


def test_rejects_invalid_input(spark, rows):
    with pytest.raises(ValueError, match="label 0 or 1"):
        fit_boosted_trees(
            rows.withColumn("label", lit(2)), "id", SMALL_BOOSTING_SETTINGS
        )
    with pytest.raises(ValueError, match="needs rows"):
        fit_boosted_trees(rows.where("false"), "id", SMALL_BOOSTING_SETTINGS)
    with pytest.raises(ValueError, match="row_share"):
        BoostingSettings(row_share=0)


def test_dominant_value_does_not_skew_other_bins(spark):
    values = np.concatenate(
        [np.zeros(1_000), np.random.default_rng(0).lognormal(size=2_000)]
    )[:, None]
    bins = Bins.fit(make_vector_table(spark, values, np.zeros(3_000, int)), max_bins=30)
    dominant_count, *other_counts = np.bincount(
        bins.encode(blocks.to_vectors(values))[0]
    )
    assert (
        dominant_count == 1_000 and 90 <= min(other_counts) and max(other_counts) <= 110
    )


def test_importance_distinguishes_signal_from_noise(spark, rows):
    model = fit_boosted_trees(rows, "id", BoostingSettings(n_trees=8, max_depth=3))
    source_fields = [
        "strong",
        "partner",
        "noise",
        "constant",
        "category",
        "category",
        "category",
    ]
    importance_pdf = compute_permutation_importance(
        model,
        make_vector_table(spark, *make_synthetic_dataset(2_000, seed=1)),
        "id",
        source_fields,
    ).toPandas()
    assert set(importance_pdf.field_name[importance_pdf.auc_drop > 0.01]) == {
        "strong",
        "partner",
        "category",
    }
    assert importance_pdf.gain_share.sum() == pytest.approx(1)


def test_importance_is_independent_of_cluster_size(rows, monkeypatch):
    model = fit_boosted_trees(rows, "id", SMALL_BOOSTING_SETTINGS)
    rankings = []
    monkeypatch.setattr(importance, "ROWS_PER_HAND", 500)
    for n_cores in (2, 5):
        mock_cluster_cores(monkeypatch, n_cores)
        rankings.append(
            collect_sorted_rows(
                compute_permutation_importance(
                    model, rows.repartition(n_cores), "id", list("abcdefg")
                )
            )
        )
    assert rankings[0] == rankings[1]
