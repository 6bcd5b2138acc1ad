import math

import pytest

from riskframe.operators import splits
from riskframe.operators.splits import exact_split, random_split, stratified_folds
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(0, 0.33, 0), (1, 0.33, 1), (100, 0.07, 7), (101, 0.33, 34)],
)
def test_exact_split_rounds_test_size_up(spark, n_rows, share, n_test):
    assert (
        exact_split(spark.range(n_rows), "id", share)
        .filter("split_name = 'test'")
        .count()
        == n_test
    )


def test_exact_split_converges_over_multiple_scans(spark):
    assert (
        exact_split(spark.range(3_000_000), "id").filter("split_name = 'test'").count()
        == 990_000
    )


@pytest.mark.parametrize("split", [random_split, exact_split])
def test_splits_are_uniform_and_depend_only_on_key_and_seed(spark, split):
    df = spark.range(10_000)
    assignments = collect_sorted_rows(split(df, "id"))
    assert assignments == collect_sorted_rows(split(df.repartition(3), "id"))
    assert assignments != collect_sorted_rows(split(df, "id", seed=1))
    for subset in (assignments[:5_000], assignments[::7]):
        n_test = sum(split_name == splits.TEST for _, split_name in subset)
        assert abs(n_test - 0.33 * len(subset)) < 2.5 * math.sqrt(len(subset))


@pytest.mark.parametrize("n_ones", [1, 2, 1_001])
def test_stratified_folds_are_balanced_within_each_label(spark, n_ones):
    folds_df = stratified_folds(
        spark.range(5_000).selectExpr("id", f"int(id < {n_ones}) AS label"), "id", 3
    )
    counts = {
        (label, fold): n
        for label, fold, n in folds_df.groupBy("label", "fold_no").count().collect()
    }
    for label, n_rows in ((0, 5_000 - n_ones), (1, n_ones)):
        fold_sizes = [counts.get((label, fold), 0) for fold in (1, 2, 3)]
        assert sum(fold_sizes) == n_rows and max(fold_sizes) - min(fold_sizes) <= 1


def test_splits_reject_invalid_arguments(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        random_split(spark.range(1), "id", 1.0)
    with pytest.raises(ValueError, match="two folds"):
        stratified_folds(spark.range(1), "id", 1)
