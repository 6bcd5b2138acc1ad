"""Single-scan approximate statistics for tables where exact computation is too expensive.

Each task keeps a fixed-size mergeable sketch, so no raw values are shuffled. Sketches are first merged
per bucket of partitions, so that no single task has to merge all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from riskframe.functions.columns import col, array_literal, null_if_nan
from riskframe.functions.text import cast_to_double
from riskframe.operators.statistics import QUARTILES, add_missing_column_rows

# The inverse of the rank error of quantile sketches.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Number of quantiles used to summarize the values in a bucket.
SKETCH_POINTS = 2_000
PARTITIONS_PER_BUCKET = 512
_BUCKET = "_bucket"


def group_by_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys and by buckets of consecutive partitions."""
    bucket = expr(f"spark_partition_id() div {PARTITIONS_PER_BUCKET}")
    return df.withColumn(_BUCKET, bucket).groupBy(*keys, _BUCKET)


def quantile_points(value: Column) -> Column:
    """Aggregate into ``SKETCH_POINTS`` evenly spaced quantiles, each representing an equal share of the rows."""
    levels = array_literal(
        ((i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)), "double"
    )
    return percentile_approx(value, levels, QUANTILE_ACCURACY)


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles with a rank error of at most 0.04%."""

    def build_aggregates(name: str) -> list[Column]:
        value = cast_to_double(df, name)
        bounds = F.min(value).alias("low"), F.max(value).alias("high")
        return [
            count(value).alias("n"),
            *bounds,
            quantile_points(value).alias("points"),
        ]

    buckets = _summarize_columns_by_bucket(
        df, {name: build_aggregates(name) for name in columns}
    )
    column_window = Window.partitionBy("column_name")
    cumulative_share = F.sum("n").over(column_window.orderBy("point")) / F.sum(
        "n"
    ).over(column_window)
    points = (
        buckets.withColumn("point", explode("points"))
        .drop("points")
        .withColumn("share", cumulative_share)
    )
    summary = points.groupBy("column_name").agg(
        expr(f"sum(n) div {SKETCH_POINTS}").alias("n_values"),
        F.min("low").alias("min_value"),
        *(
            F.min(when(F.col("share") >= level, F.col("point"))).alias(name)
            for name, level in QUARTILES.items()
        ),
        F.max("high").alias("max_value"),
    )
    return add_missing_column_rows(summary, columns).fillna(0, "n_values")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count."""

    def build_aggregates(name: str) -> list[Column]:
        value = null_if_nan(df, name)
        # Hash the values first because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)
        return [count(value).alias("n"), sketch.alias("sketch")]

    buckets = _summarize_columns_by_bucket(
        df, {name: build_aggregates(name) for name in columns}
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct")
    counts = buckets.groupBy("column_name").agg(F.sum("n").alias("n_present"), estimate)
    return add_missing_column_rows(counts, columns).fillna(0)


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of the ``n_present`` non-missing rows.

    ``approx_rows`` is accurate to within ``error * n_present``, and no value with a share
    below ``min_share - error`` is reported.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # The sketch's error is below 3.5 / n_counters of the rows, which here is less than error / 2.
    n_counters = int(8 / error)
    share_threshold = min_share - error / 2
    buckets = group_by_bucket(df.select(col(column).alias("value")).dropna()).agg(
        expr(f"approx_top_k_accumulate(value, {n_counters})").alias("sketch"),
        count("*").alias("n"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {int(1 / (min_share - error)) + 1})"
    # Group by a constant so that empty input yields no rows, since its sketch cannot be merged.
    top_k_df = buckets.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("top"), F.sum("n").alias("n_present")
    )
    candidates = top_k_df.select(
        inline("top").alias(column, "approx_rows"), "n_present"
    )
    return candidates.filter(
        F.col("approx_rows") >= share_threshold * F.col("n_present")
    )


def _summarize_columns_by_bucket(
    df: DataFrame, aggs_by_column: dict[str, list[Column]]
) -> DataFrame:
    summaries = (
        struct(lit(name).alias("column_name"), *aggs)
        for name, aggs in aggs_by_column.items()
    )
    return (
        group_by_bucket(df)
        .agg(array(*summaries).alias("lines"))
        .select(inline("lines"))
    )
