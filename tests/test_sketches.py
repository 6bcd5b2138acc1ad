"""Tests that sketch estimates stay within their documented error bounds."""

import re

import pandas as pd
import pytest

from riskframe.operators import metrics, sketches
from riskframe.plans import evaluation, profiling
from tests.support import NAN, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir):
    return pd.read_parquet(f"{data_dir}/loans.parquet")


def test_quartiles(spark, data_dir, history):
    for row in profiling.approx_describe(spark, data_dir).collect():
        values = history[row.column_name].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_distinct_counts(spark, data_dir, history):
    for name, n_non_null, estimate in profiling.approx_distinct_counts(
        spark, data_dir
    ).collect():
        assert n_non_null == history[name].count()
        assert estimate == pytest.approx(history[name].nunique(), rel=0.03)


def test_frequent_titles(spark, data_dir, history):
    counts = history.emp_title.value_counts()
    frequent_titles = profiling.approx_frequent_titles(spark, data_dir).collect()
    assert {title for title, *_ in frequent_titles} >= set(
        counts[counts >= 0.005 * counts.sum()].index
    )
    for title, estimate, n_non_null in frequent_titles:
        assert n_non_null == counts.sum() and counts[title] >= 0.004 * n_non_null
        assert abs(estimate - counts[title]) <= 0.001 * n_non_null


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN '' ELSE string(id) END AS x"
    )
    [(value, estimate, _)] = sketches.approx_frequent_values(
        df, "x", 0.005, 0.001
    ).collect()
    assert value == "" and abs(estimate - 1_000) <= 200


def test_roc_auc(spark, data_dir):
    exact = {
        tuple(row[:2]): row.roc_auc
        for row in evaluation.compare_models(spark, data_dir).collect()
    }
    estimated = {
        tuple(row[:2]): row.approx_auc
        for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.001)


def test_columns_with_only_missing_values(table):
    df = table("x double, t string", [(NAN, None), (None, None)])
    assert collect_sorted_rows(sketches.approx_describe(df, ["x"])) == [
        ("x", 0, *[None] * 5)
    ]
    assert collect_sorted_rows(sketches.approx_distinct_counts(df, ["t"])) == [
        ("t", 0, 0)
    ]
    assert (
        collect_sorted_rows(sketches.approx_frequent_values(df, "t", 0.1, 0.01)) == []
    )


def test_two_level_sketch_merge_with_uneven_buckets(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BUCKET", 3)
    df = spark.range(0, 100_000, numPartitions=10).selectExpr(
        "id / 100000 AS score",
        "int(id % 10 * 10000 < id) AS label",
        "if(id % 100 = 0, 'hot', string(id)) AS text",
    )
    estimates = (
        sketches.approx_describe(df, ["score"]).select("n_values", "q1", "q3"),
        sketches.approx_distinct_counts(df, ["text"]).selectExpr(
            "approx_distinct BETWEEN 96000 AND 102000"
        ),
        sketches.approx_frequent_values(df, "text", 0.005, 0.001).select(
            "text", "n_present"
        ),
        metrics.approx_evaluate(df, []).select("n_positive", "approx_auc"),
    )
    assert all(
        re.search(
            r"Exchange hashpartitioning\([^)]*_bucket", get_physical_plan(estimate_df)
        )
        for estimate_df in estimates
    )
    exact = metrics.evaluate(df, []).select("n_positive", "roc_auc").first()
    actual = [
        value
        for estimate_df in estimates
        for row in estimate_df.collect()
        for value in row
    ]
    assert actual == pytest.approx(
        [100_000, 0.25, 0.75, True, "hot", 100_000, *exact], abs=0.0005
    )
