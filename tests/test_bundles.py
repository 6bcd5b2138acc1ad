"""Tests that feature bundling stores boosting data compactly and losslessly."""

import pickle

import numpy as np

from riskframe.models import blocks, boosting
from riskframe.models.boosting import BoostingSettings, fit_boosted_trees
from tests.support import collect_in_id_order, make_vector_table
from tests.test_boosting import reference_margins


def test_one_hot_features_are_cached_in_one_byte(spark):
    one_hot_expr = (
        "transform(sequence(0, 63), level -> float(id % 64 = level)) AS features"
    )
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 2) AS label", "0 AS fold_no", one_hot_expr
    )
    *_, blocks_rdd = boosting._prepare_training(
        df, "id", [(BoostingSettings(), [0])], n_classes=2
    )
    assert blocks_rdd.map(lambda block: len(pickle.dumps(block))).sum() < 5 * 20_000


def test_model_matches_reference_when_features_span_multiple_bytes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    settings = BoostingSettings(n_trees=2, max_depth=2)
    features = rng.integers(0, [5, 256, 1, 40, 2, 30], (4_000, 6)).astype(float)
    labels = (features @ [40, 1, 0, 5, 90, 6] + rng.normal(0, 50, 4_000) > 440).astype(
        int
    )
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 700)
    df = make_vector_table(spark, features, labels)
    actual = collect_in_id_order(
        fit_boosted_trees(df, "id", settings).transform(df), "margin"
    )
    np.testing.assert_allclose(
        actual, reference_margins(features, labels, settings), atol=1e-5
    )
