"""Tests that boosted models trained in the same data pass share tree traversal work."""

import numpy as np
import pytest

from riskframe.models import boosting, bundles, gradients
from riskframe.models.blocks import Block
from riskframe.models.boosting import BoostingSettings
from riskframe.models.trees import find_leaf_indices, make_leaves, split

N_BINS = np.array([256, 3, 7, 2, 5, 40])
CODES = (
    np.random.default_rng(0).integers(0, N_BINS, (20_003, 6)).astype(np.uint8).T.copy()
)


def test_split_shared_across_models_is_evaluated_once(monkeypatch):
    fit = boosting._Fit(BoostingSettings(), N_BINS - 1, {0}, [0.0], subtracts=False)
    lookup_calls = []
    fit.tree, fit.waiting = split(fit.tree, np.array([0]), [5], [9]), np.array([2])
    fit.trees.append(fit.tree)

    def lookup_spy(table, codes, original=bundles._looked_up):
        lookup_calls.append(table)
        return original(table, codes)

    monkeypatch.setattr(bundles, "_looked_up", lookup_spy)
    blocks = gradients.prepare_blocks(
        False, [Block(codes=CODES, labels=np.zeros(CODES.shape[1], np.int8), fold=0)]
    )
    histograms = gradients.histograms(
        dict.fromkeys(range(10), fit.next_step(2**20)), N_BINS - 1, blocks
    )
    hessians = [nodes[2][1, 0] * gradients.gradient_unit(1) for _, nodes in histograms]
    assert (
        len(lookup_calls) == 1 and hessians == [np.count_nonzero(CODES[5] > 9) / 4] * 10
    )


@pytest.mark.parametrize("depth", [0, 1, 8, 9])
@pytest.mark.parametrize("rows", [np.arange(2, 20_003, 5), np.arange(0)])
def test_row_subset_leaf_indices_match_full_traversal(depth, rows):
    rng = np.random.default_rng(1)
    tree = make_leaves(1)
    for level in range(depth):
        nodes = np.flatnonzero(tree["depth"] == level)[-5:]
        features = rng.integers(0, 6, len(nodes))
        tree = split(tree, nodes, features, (N_BINS[features] - 2) // 3)
    layout, bundled_codes = bundles.bundle_features(CODES)
    actual = bundles.BundledTree(tree, layout).look_up(
        np.arange(len(tree)), bundled_codes, 0, rows=rows
    )
    np.testing.assert_array_equal(actual, find_leaf_indices(tree, CODES, 1)[0, rows])


@pytest.mark.parametrize("rows", [np.arange(20_003), np.arange(2, 20_003, 5)])
def test_deep_tree_evaluates_only_upper_splits_on_all_rows(monkeypatch, rows):
    rng = np.random.default_rng(2)
    tree = make_leaves(1)
    lookup_calls = []
    for level in range(6):
        nodes = np.flatnonzero(tree["depth"] == level)
        features = rng.choice([0, 5], len(nodes))
        tree = split(tree, nodes, features, rng.integers(0, N_BINS[features] - 1))

    def lookup_spy(table, codes, original=bundles._looked_up):
        lookup_calls.append(table)
        return original(table, codes)

    monkeypatch.setattr(bundles, "_looked_up", lookup_spy)
    layout, bundled_codes = bundles.bundle_features(CODES)
    actual = bundles.BundledTree(tree, layout).look_up(
        np.arange(len(tree)), bundled_codes, 0, rows=rows
    )
    np.testing.assert_array_equal(actual, find_leaf_indices(tree, CODES, 1)[0, rows])
    assert 1 <= len(lookup_calls) <= 15
