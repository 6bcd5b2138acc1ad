"""Tests that distributing boosted models across task groups (crews) produces identical trees."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import expr

from riskframe.models import blocks, boosting
from riskframe.models.boosting import BoostingSettings, fit_models_jointly
from riskframe.models.trees import make_leaves
from tests.support import make_synthetic_dataset, mock_cluster_cores, make_vector_table
from tests.test_boosting import same_trees

FOLDS = {0, 1, 2}
STUMPS = [
    (BoostingSettings(n_trees=1, max_depth=1), FOLDS - {fold}) for fold in FOLDS
] * 10


@pytest.fixture(scope="module")
def rows(spark):
    return make_vector_table(spark, *make_synthetic_dataset(3_000)).withColumn(
        "fold_no", expr("int(id % 3)")
    )


def test_only_assigned_task_group_emits_model_histograms(spark, rows, monkeypatch):
    n_emitted = spark.sparkContext.accumulator(0)

    def histograms_spy(*args, histograms=boosting.gradients.histograms):
        for key, partial_histograms in histograms(*args):
            n_emitted.add(len(partial_histograms))
            yield key, partial_histograms

    mock_cluster_cores(monkeypatch, 12)
    monkeypatch.setattr(boosting.gradients, "histograms", histograms_spy)
    models = fit_models_jointly(rows, "id", STUMPS)
    assert n_emitted.value == 2 * len(STUMPS)
    for model in models:
        base_rate = 1 / (1 + np.exp(-model.base_margins[0]))
        assert model.trees[0]["weight"][0] == pytest.approx(
            2_000 * base_rate * (1 - base_rate)
        )


def test_task_group_size_scales_with_row_count(rows, monkeypatch):
    mock_cluster_cores(monkeypatch, 13)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_CREW_TASK", 800)
    *_, blocks_rdd = boosting._prepare_training(rows, "id", STUMPS, n_classes=2)
    partitions = (
        blocks_rdd.map(lambda block: (block.crew, len(block.labels))).glom().collect()
    )
    assert len(partitions) == 12 and all(
        0 < sum(n for _, n in partition) <= 800 for partition in partitions
    )
    for model_id in range(len(STUMPS)):
        assert (
            sum(
                n
                for partition in partitions
                for model_ids, n in partition
                if model_id in model_ids
            )
            == 3_000
        )


@pytest.mark.parametrize("rows_to_subtract", [0, 3_000])
def test_task_groups_and_broadcast_updates_produce_identical_trees(
    rows, monkeypatch, rows_to_subtract
):
    trials = [
        BoostingSettings(n, depth, row_share=0.8)
        for n, depth in ((1, 7), (2, 3), (3, 2), (2, 1))
    ]
    model_specs = [(trial, FOLDS - {fold}) for fold in FOLDS for trial in trials]
    single_group_models = fit_models_jointly(rows, "id", model_specs)
    mock_cluster_cores(monkeypatch, 5)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "MIN_ROWS_TO_SUBTRACT", rows_to_subtract)
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "MAX_INLINE_TREE_BYTES", 0)
    assert all(
        map(
            same_trees, fit_models_jointly(rows, "id", model_specs), single_group_models
        )
    )


def test_large_finished_trees_are_not_serialized_in_task_closures(spark):
    fit = boosting._Fit(
        BoostingSettings(), np.array([1]), FOLDS, [0.0], subtracts=False
    )
    fit.trees = [make_leaves(1_000) for _ in range(50)]
    updater = boosting._make_margin_updater(spark, {0: fit.hand_over()})
    assert len(cloudpickle.dumps(updater)) < sum(tree.nbytes for tree in fit.trees) / 10
