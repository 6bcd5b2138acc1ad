"""Tests for driver and cluster resource usage during training passes."""

import numpy as np
import pytest
from pyspark import RDD

from riskframe.models import blocks, boosting
from riskframe.models.boosting import BoostingSettings, fit_boosted_trees
from tests.support import collected_sizes, mock_cluster_cores, make_vector_table
from tests.test_boosting import same_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data that produces a 32 KB histogram per node and task."""
    return make_vector_table(
        spark, np.random.default_rng(0).random((3_000, 8)), np.arange(3_000) % 2
    )


def test_small_cluster_collects_only_best_splits_to_driver(rows, monkeypatch):
    mock_cluster_cores(monkeypatch, 12)
    with collected_sizes(monkeypatch) as sizes:
        fit_boosted_trees(rows, "id", BoostingSettings(n_trees=1, max_depth=3))
    assert sum(sizes) < 3_000


def test_long_training_on_small_input_stops_collecting_histograms(rows, monkeypatch):
    monkeypatch.setattr(blocks, "COLLECTED_BYTES_PER_MODEL", 100_000)
    with collected_sizes(monkeypatch) as sizes:
        fit_boosted_trees(rows, "id", BoostingSettings(n_trees=4, max_depth=1))
    assert len(sizes) == 4 and sum(sizes) < 100_000


def test_task_count_rounds_up_to_multiple_of_core_count(spark, monkeypatch):
    mock_cluster_cores(monkeypatch, 12)
    assert [
        blocks.task_count(spark, n * blocks.MAX_ROWS_PER_TASK) for n in (12, 13, 30)
    ] == [12, 24, 36]


def test_boosting_caches_blocks_deserialized(spark, rows, monkeypatch):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    storage_levels = []
    existing_ids = set(get_cached_rdds())

    def decide_spy(self, *args, decide=blocks.Blocks.decide):
        storage_levels.extend(
            rdd.getStorageLevel()
            for rdd_id, rdd in get_cached_rdds().items()
            if rdd_id not in existing_ids
        )
        return decide(self, *args)

    monkeypatch.setattr(blocks.Blocks, "decide", decide_spy)
    fit_boosted_trees(rows, "id", BoostingSettings(n_trees=1, max_depth=1))
    assert [(level.deserialized(), level.useDisk()) for level in storage_levels] == [
        (True, True)
    ]


def test_large_input_avoids_tree_replay_and_extra_checkpoints(spark, monkeypatch):
    columns = (
        "id",
        "int(id % 8 > id % 9) AS label",
        "array(float(id % 8), float(id % 18 div 2)) AS features",
    )
    df = spark.range(600_000).selectExpr(*columns)
    settings = BoostingSettings(n_trees=3)
    replay_counts, checkpoints = [], []

    def next_step_spy(self, n_bytes, next_step=boosting._Fit.next_step):
        step = next_step(self, n_bytes)
        replay_counts.append(len(step.unapplied_trees) if n_bytes else 0)
        return step

    def checkpoint_spy(rdd, checkpoint=RDD.checkpoint):
        checkpoints.append(rdd.id())
        checkpoint(rdd)

    monkeypatch.setattr(boosting, "task_count", lambda *_: 2)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting._Fit, "next_step", next_step_spy)
    monkeypatch.setattr(RDD, "checkpoint", checkpoint_spy)
    eager_model = fit_boosted_trees(df, "id", settings)
    assert max(replay_counts) == 0 and len(checkpoints) == 1

    monkeypatch.setattr(boosting, "MANY_MARGINS", 600_000)
    assert (
        same_trees(fit_boosted_trees(df, "id", settings), eager_model)
        and max(replay_counts) == 2
    )
