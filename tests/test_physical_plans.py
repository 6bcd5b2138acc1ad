"""Physical plan checks that matter at scale: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from riskframe.operators.ordering import running_totals
from riskframe.plans.catalog import get_named_queries
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(get_named_queries()[name](spark, small_dir))


def test_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("charge_off_rate_by_grade")
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(annual_inc,250000.0\)", plan)
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 8


@pytest.mark.parametrize(
    "name",
    [
        "remove_outliers",
        "recode_loans",
        "random_split",
        "exact_split",
        "impute_mean",
        "one_hot",
    ],
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "missing_report",
        "counts_by_class",
        "class_rate_by_group",
        "tail_segments",
        "classification_report",
    ],
)
def test_counts_use_partial_aggregation_with_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_count" in plan


def test_top_values_applies_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_values"))


def test_running_totals_shuffle_once_and_split_large_group_across_partitions(
    spark, many_partitions
):
    df = spark.range(8_000, numPartitions=40).selectExpr(
        "id AS wide", "id * 7919 % 8000 AS place", "1L AS n"
    )
    totals_df = running_totals(df, [], ["place"], ["n"])
    plan = spark._jvm.PythonSQLUtils.explainString(
        totals_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*wide", plan)) == 1
    assert totals_df.filter("running_n = place + 1 AND total_n = 8000").count() == 8_000
    assert (
        totals_df.groupBy(spark_partition_id())
        .agg(count("running_n").alias("n"))
        .filter("n > 3000")
        .isEmpty()
    )
