import math

import numpy as np
import pytest

from riskframe.operators import metrics
from riskframe.operators.frequencies import information_values
from tests.support import NAN, assert_same_rows, pairwise_auc, collect_sorted_rows

SCHEMA = "label int, score double"
SCORES = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (0, 0.7), (1, 0.8), (1, 0.9)]
INVALID_SCORES = [(None, 0.3), (2, 0.3), (1, None), (0, NAN)]


def test_evaluate_matches_manual_calculation(table):
    actual = metrics.evaluate(table(SCHEMA, SCORES + INVALID_SCORES), []).first()
    assert (actual.tp, actual.fn, actual.fp, actual.tn) == (2, 1, 1, 3)
    assert (actual.accuracy, actual.roc_auc, actual.hard_auc) == pytest.approx(
        (5 / 7, 9.5 / 12, 17 / 24)
    )


def test_auc_handles_tied_scores(table, many_partitions):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3_000)
    scores = np.where(rng.random(3_000) < 1 / 3, 0.5, 0.5 + 1e-9 * rng.normal(labels))
    df = table(SCHEMA, list(zip(labels.tolist(), scores.tolist(), strict=True)))
    assert metrics.evaluate(df, []).first().roc_auc == pytest.approx(
        pairwise_auc(labels, scores), abs=1e-12
    )
    assert metrics.approx_evaluate(df, []).first().approx_auc == pytest.approx(
        pairwise_auc(labels, scores), abs=1e-3
    )


def test_single_class_gives_null_auc_and_zero_metrics_for_absent_class(table):
    df = table(SCHEMA, [(0, 0.2), (0, 0.3)])
    assert metrics.evaluate(df, []).select(
        "roc_auc", "hard_auc", "accuracy"
    ).first() == (None, None, 1.0)
    assert ("1", 0.0, 0.0, 0.0, 0) in collect_sorted_rows(
        metrics.classification_report(df, [])
    )


def test_roc_curve_has_all_points_and_integrates_to_auc(table, many_partitions):
    curve = (
        metrics.roc_curve(table(SCHEMA, SCORES), []).toPandas().sort_values("point_no")
    )
    assert curve.point_no.tolist() == list(range(7))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(9.5 / 12)


def test_log_loss_clips_extreme_probabilities(table):
    loss = (
        metrics.approx_evaluate(table(SCHEMA, [(1, 0.0), (0, 0.5)]), [])
        .first()
        .log_loss
    )
    assert loss == pytest.approx(-(np.log(1e-7) + np.log(0.5)) / 2)


def test_calibration_matches_manual_calculation(table):
    bins = metrics.calibration(
        table(SCHEMA, [*SCORES, *INVALID_SCORES, (1, 1.0), (0, 0.0)]), [], n_bands=2
    )
    assert_same_rows(bins.collect(), [(1, 4, 0.9 / 4, 1 / 4), (2, 5, 3.9 / 5, 3 / 5)])


def test_information_values_match_manual_calculation(table):
    rows = (
        [(1, "a", "same")] * 3
        + [(0, "a", "same")]
        + [(0, None, "same")] * 2
        + [(None, "b", "same")]
    )
    actual_df = information_values(
        table("label int, telling string, constant string", rows),
        ["telling", "constant"],
    )
    # With additive smoothing of 0.5, the category counts are 3.5 and 0.5 for label 1, and 1.5 and 2.5 for label 0.
    expected_iv = (3.5 - 1.5) / 4 * math.log(3.5 / 1.5) + (0.5 - 2.5) / 4 * math.log(
        0.5 / 2.5
    )
    assert_same_rows(
        actual_df.collect(), [("telling", 2, expected_iv), ("constant", 1, 0.0)]
    )
