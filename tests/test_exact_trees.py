"""Tests that the branch-and-bound split search matches an exhaustive sort-based search."""

import numpy as np
import pandas as pd
import pytest

from riskframe.lending import NUMERIC_FIELDS, FINISHED_STATUSES
from riskframe.models.boosting import BoostingSettings
from riskframe.models.exact_trees import boost_stumps, fit_first_tree
from riskframe.plans import modelling
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def reference_best_split(frame, g, h, offset=0.0):
    """Return the best split as ``(gain, column, threshold)``, or None if there is no valid split."""
    candidates = []
    for name in frame:
        left = (
            pd.DataFrame({"g": g, "h": h})
            .groupby(frame[name].to_numpy())
            .sum()
            .cumsum()
            .iloc[:-1]
        )
        left = left[(left.h >= 1) & (h.sum() - left.h >= 1)]
        gains = (
            left.g**2 / (left.h + 1)
            + (g.sum() - left.g) ** 2 / (h.sum() - left.h + 1)
            - offset
        )
        candidates += [(gain, name, threshold) for threshold, gain in gains.items()]
    max_gain = max((gain for gain, *_ in candidates), default=0)
    return next(
        (
            candidate
            for candidate in candidates
            if candidate[0] >= max_gain - 1e-9 * abs(max_gain)
        ),
        None,
    )


def tree_by_sorting(frame, labels, node=1):
    g, h = 0.5 - labels, np.full(len(labels), 0.25)
    best_split = (
        reference_best_split(frame, g, h, g.sum() ** 2 / (h.sum() + 1))
        if node < 64
        else None
    )
    node_stats = (node, len(labels), int(labels.sum()))
    if best_split is None or best_split[0] <= 1e-6:
        return [(*node_stats, None, None, None, -0.3 * g.sum() / (h.sum() + 1))]
    gain, name, threshold = best_split
    left = (frame[name] <= threshold).to_numpy()
    subtrees = [
        tree_by_sorting(frame[mask], labels[mask], 2 * node + i)
        for i, mask in enumerate((left, ~left))
    ]
    return [(*node_stats, name, threshold, gain, None), *subtrees[0], *subtrees[1]]


def stumps_by_sorting(frame, labels):
    margins = np.zeros(len(labels))
    for round_no in range(1, 21):
        p = 1 / (1 + np.exp(-margins))
        g, h = p - labels, p * (1 - p)
        _, name, threshold = reference_best_split(frame, g, h)
        left = (frame[name] <= threshold).to_numpy()
        leaf_values = [
            -0.3 * g[mask].sum() / (h[mask].sum() + 1) for mask in (left, ~left)
        ]
        margins += np.where(left, *leaf_values)
        yield round_no, name, threshold, *leaf_values, np.log1p(
            np.exp((1 - 2 * labels) * margins)
        ).mean()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "by_sorting"),
    [
        (modelling.first_boosted_tree, tree_by_sorting),
        (modelling.boosted_stumps, stumps_by_sorting),
    ],
)
def test_matches_reference_on_loan_data(spark, request, folder, query, by_sorting):
    data_dir = request.getfixturevalue(folder)
    history = pd.read_parquet(f"{data_dir}/loans.parquet")
    finished = history[history.loan_status.isin(FINISHED_STATUSES)]
    features = finished[list(NUMERIC_FIELDS)]
    labels = (finished.loan_status == "Charged Off").to_numpy(float)
    assert_same_rows(
        query(spark, data_dir).collect(),
        by_sorting(features.fillna(features.mean()), labels),
    )


def test_handles_tied_gains_and_extreme_values(table):
    values = [*(1 + i * 1e-13 for i in range(40)), 1e300, -1e300]
    labels = np.array([float(value > values[17]) for value in values])
    df = table(
        "label int, none double, x double, twin double",
        [(int(y), NAN, x, x) for y, x in zip(labels, values)],
    )
    actual = fit_first_tree(df, ["none", "x", "twin"], BoostingSettings()).collect()
    assert actual[0][3:5] == ("x", values[17])
    assert_same_rows(
        actual, tree_by_sorting(pd.DataFrame({"x": values, "twin": values}), labels)
    )


@pytest.mark.parametrize("n_rows", [0, 7])
def test_too_few_rows_to_split(table, n_rows):
    df = table("label int, x double", [(i % 2, float(i)) for i in range(n_rows)])
    assert collect_sorted_rows(
        fit_first_tree(df, ["x"], BoostingSettings()).select("node_id", "n_rows")
    ) == [(1, n_rows)]
    assert collect_sorted_rows(boost_stumps(df, ["x"], BoostingSettings())) == []
