"""Tests that permuting a field re-traverses each tree only for the rows whose leaf could change."""

import numpy as np

from riskframe.models.blocks import to_vectors
from riskframe.models.boosting import BoostingSettings, fit_boosted_trees
from riskframe.models.importance import PermutationScorer
from riskframe.models.trees import TreeTraverser, find_leaf_indices, get_parents
from tests.support import make_synthetic_dataset, make_vector_table


def count_affected_rows(tree, codes, feature_indices) -> int:
    """Count rows whose decision path uses any given feature and that differ from the previous row in any of them."""
    [node], parents, uses_feature = (
        find_leaf_indices(tree, codes, 1),
        get_parents(tree),
        False,
    )
    while node.any():
        node = parents[node]
        uses_feature |= np.isin(tree["feature"][node], feature_indices)
    return (
        uses_feature
        & (codes[feature_indices] != np.roll(codes[feature_indices], 1, axis=1)).any(
            axis=0
        )
    ).sum()


def test_permuted_margins_match_full_rescoring_with_fewer_traversals(
    spark, monkeypatch
):
    features, labels = make_synthetic_dataset(2_000)
    model = fit_boosted_trees(
        make_vector_table(spark, features, labels),
        "id",
        BoostingSettings(n_trees=3, max_depth=4),
    )
    codes = model.bins.encode(to_vectors(features))
    feature_groups = np.split(np.arange(7), [1, 2, 3, 4])
    expected = [model.margins(codes)]
    for group in feature_groups:
        permuted = codes.copy()
        permuted[group] = np.roll(codes[group], 1, axis=1)
        expected.append(model.margins(permuted))

    n_affected = sum(
        count_affected_rows(tree, codes, group)
        for tree in model.trees
        for group in feature_groups
    )
    traversal_counts = []

    def traversal_spy(
        self, flat_codes, row_starts, *args, original=TreeTraverser.go_down
    ):
        traversal_counts.append(len(row_starts))
        return original(self, flat_codes, row_starts, *args)

    monkeypatch.setattr(TreeTraverser, "go_down", traversal_spy)
    np.testing.assert_array_equal(
        PermutationScorer(model, feature_groups).margins(codes),
        np.concatenate(expected),
    )
    assert sum(traversal_counts) == len(model.trees) * len(labels) + n_affected
