import re
from functools import reduce

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskframe.operators import joins
from riskframe.operators.joins import BROADCAST_SETTING, Lookup, join_lookups
from riskframe.storage import checkpoint
from tests.support import get_physical_plan, collect_sorted_rows


def make_skewed_rows(spark):
    """Build a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(9_000, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )


def test_small_measured_lookup_is_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = Lookup.measured(spark.range(100).selectExpr("id AS k", "-id AS v"), ["k"])
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookups(make_skewed_rows(spark), lookup)
    )


def test_large_lookup_join_salts_hot_keys(spark, configure, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "1000")
    skewed_df = make_skewed_rows(spark)
    lookup_df = spark.range(5_000).selectExpr("int(id) AS k", "-id AS v")
    joined_df = join_lookups(skewed_df, Lookup.measured(lookup_df, ["k"]))
    assert "Broadcast" not in get_physical_plan(joined_df)
    unsalted_df = skewed_df.join(lookup_df, "k", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(unsalted_df)

    def get_max_partition_share(df):
        return (
            df.groupBy("k", "v", spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            / 3_000
        )

    assert (
        get_max_partition_share(unsalted_df) >= 1
        and get_max_partition_share(joined_df) < 0.4
    )


def test_multiple_large_lookups_shuffle_input_once_without_salting_cold_keys(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "0")
    df = spark.range(3_000).selectExpr(
        "id AS wide", "id % 700 AS a", "nullif(id % 9, 0) AS b", "id % 40 AS c"
    )
    lookup_dfs = {
        key: spark.range(5, 500).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in "abc"
    }
    joined_df = join_lookups(
        df, *(Lookup(lookup_df, [key]) for key, lookup_df in lookup_dfs.items())
    )
    expected_df = reduce(
        lambda acc, key: acc.join(lookup_dfs[key], key, "left"), lookup_dfs, df
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*wide", plan)) == 1 and "_salt" not in plan
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df.select(joined_df.columns)
    )


def test_small_input_avoids_shuffling_large_lookup(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "10000")
    plans = []
    monkeypatch.setattr(
        joins,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    large_lookup = Lookup(spark.range(777_777).selectExpr("id AS k", "-id AS v"), ["k"])
    joined_df = join_lookups(spark.range(50).toDF("k"), large_lookup)
    assert collect_sorted_rows(joined_df) == [(k, -k) for k in range(50)]
    [lookup_scan_plan] = [
        plan for plan in (*plans, get_physical_plan(joined_df)) if "777777" in plan
    ]
    assert "hashpartitioning" not in lookup_scan_plan
