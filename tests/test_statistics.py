"""Test exact statistics against NumPy and pandas, including groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskframe.operators.correlation import correlation_matrix
from riskframe.operators.histograms import Chart, histograms
from riskframe.operators.ordering import running_totals
from riskframe.operators.statistics import box_stats, describe
from tests.support import NAN, collect_sorted_rows

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.mark.parametrize("merge_small_partitions", ["true", "false"])
def test_running_totals_match_window_aggregation(
    spark, configure, merge_small_partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", merge_small_partitions)
    df = spark.range(900).selectExpr(
        "id", "nullif(if(id % 3 = 0, 99, id % 7), 5) AS k", "id % 11 AS x"
    )
    window = Window.partitionBy("k")
    expected = df.select(
        "*", F.sum("x").over(window.orderBy(desc("id"))), F.sum("x").over(window)
    )
    assert collect_sorted_rows(
        running_totals(df, ["k"], [-col("id")], ["x"])
    ) == collect_sorted_rows(expected)


@few_examples
@given(st.lists(st.integers(-20, 20).map(lambda n: n / 4), min_size=2, max_size=60))
def test_describe_matches_pandas(table, many_partitions, values):
    [(_, *summary)] = describe(table("x double", [*values, None, NAN]), ["x"]).collect()
    assert summary == pytest.approx(pd.Series(values).describe().tolist())


def test_describe_returns_null_for_undefined_statistics(table):
    summary = describe(
        table("none double, one double", [(NAN, 3.0), (None, None)]), ["none", "one"]
    )
    assert collect_sorted_rows(summary) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 3.0, None, *[3.0] * 5),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(table):
    df = table("k string, x double", [("a", x) for x in (-1.0, 2.0, 3.0, 4.0, 7.5)])
    assert collect_sorted_rows(box_stats(df, ["x"], "k")) == [
        ("x", "a", 5, 2.0, 3.0, 4.0, -1.0, 4.0, 0, 1)
    ]


def test_histograms_include_empty_bins_and_handle_constant_columns(table):
    df = table(
        "x double, flat double, none double",
        [(x, 7.0, NAN) for x in (0.0, 2.0, 10.0, None)],
    )
    bins = histograms(df, [Chart.of(name, 5) for name in df.columns]).select(
        "chart", "bin_no", "n_rows"
    )
    assert collect_sorted_rows(bins) == [
        ("flat", 1, 4),
        *(("x", i, n) for i, n in enumerate([1, 1, 0, 0, 1], 1)),
    ]


def test_correlation_matrix_uses_pairwise_complete_rows(table):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "far"])
    pdf = pdf.assign(b=pdf.a + pdf.b, far=pdf.far + 1e9).mask(
        rng.random((200, 3)) < 0.2
    )
    pdf["flat_where_a"] = np.where(pdf.a.isna(), rng.random(200), 0.25)
    df = table(
        ", ".join(f"{name} double" for name in pdf), list(pdf.itertuples(index=False))
    )
    actual = (
        correlation_matrix(df, df.columns)
        .toPandas()
        .set_index(["column_a", "column_b"])
        .correlation
    )
    np.testing.assert_allclose(
        actual.unstack().loc[df.columns, df.columns], pdf.corr(), atol=1e-6
    )
