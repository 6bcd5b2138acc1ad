"""Test that histogram subtraction on large tables builds one child histogram per split and yields the same trees."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskframe.models import blocks, boosting
from riskframe.models.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    fit_models_jointly,
)
from riskframe.models.bundles import BundledTree, bundle_features
from riskframe.models.trees import find_leaf_indices, make_leaves, split
from tests.support import make_synthetic_dataset, make_vector_table
from tests.test_boosting import same_trees

FEATURES, LABELS = make_synthetic_dataset(3_000)


def test_large_table_builds_one_child_histogram_per_split(spark, monkeypatch):
    columns = "id", "int(id % 8 > id % 9) AS label", "array(float(id % 8)) AS features"
    n_histograms = spark.sparkContext.accumulator(0)

    def histograms_spy(*args, original=boosting.gradients.histograms):
        for key, histograms in original(*args):
            n_histograms.add(len(histograms))
            yield key, histograms

    monkeypatch.setattr(boosting.gradients, "histograms", histograms_spy)
    monkeypatch.setattr(boosting, "task_count", lambda *_: 2)
    df = spark.range(300_000).selectExpr(*columns)
    [tree] = fit_boosted_trees(df, "id", BoostingSettings(n_trees=1, max_depth=3)).trees
    assert len(tree) == 15 and n_histograms.value == 2 * (1 + 1 + 2)


@pytest.mark.parametrize(
    ("n_classes", "fan_in", "bytes_per_pass"),
    [(2, 2, 2**20), (3, 32, 2**20), (2, 32, 8_000)],
)
def test_histogram_subtraction_produces_same_trees(
    spark, monkeypatch, n_classes, fan_in, bytes_per_pass
):
    labels = LABELS + (n_classes - 2) * (FEATURES[:, 2] > 1)
    df = make_vector_table(spark, FEATURES, labels).withColumn(
        "fold_no", expr("int(id % 3)")
    )
    model_specs = [
        (BoostingSettings(n_trees=1, max_depth=8, min_child_weight=4), [0, 1]),
        (
            BoostingSettings(
                n_trees=3,
                max_depth=3,
                row_share=0.8,
                column_share=0.8,
                positive_weight=2,
            ),
            [1, 2],
        ),
    ]
    expected_models = fit_models_jointly(df, "id", model_specs, n_classes)
    monkeypatch.setattr(boosting, "MIN_ROWS_TO_SUBTRACT", 0)
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 4)
    monkeypatch.setattr(boosting, "BYTES_PER_PASS", bytes_per_pass)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    assert all(
        map(
            same_trees,
            fit_models_jointly(df, "id", model_specs, n_classes),
            expected_models,
        )
    )


def test_bundled_tree_lookup_matches_unbundled_leaf_indices():
    rng, tree = np.random.default_rng(0), make_leaves(2)
    n_bins = np.array([256, 3, 7, 2, 5, 40])
    bin_indices = rng.integers(0, n_bins, (20_000, 6)).astype(np.uint8).T.copy()
    for depth in range(6):
        nodes = np.flatnonzero(tree["depth"] == depth)[depth // 2 :]
        split_features = rng.integers(0, 6, len(nodes))
        tree = split(
            tree, nodes, split_features, rng.integers(0, n_bins[split_features] - 1)
        )
    layout, bundles = bundle_features(bin_indices)
    actual = [
        BundledTree(tree, layout).look_up(np.arange(len(tree)), bundles, root)
        for root in range(2)
    ]
    np.testing.assert_array_equal(actual, find_leaf_indices(tree, bin_indices, 2))
