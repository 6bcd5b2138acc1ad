"""Exact summary statistics, quantiles and box plots. Null and NaN values are ignored.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
derives quantiles from cumulative counts over the distinct values, distributed across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    floor,
    sqrt,
    try_divide,
    when,
)

from riskframe.functions.columns import null_if_nan
from riskframe.functions.text import cast_to_double
from riskframe.operators.joins import Lookup, join_lookups
from riskframe.operators.ordering import running_totals
from riskframe.operators.reshaping import create_literal_table, melt

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents rounding errors from flagging a value exactly on a Tukey fence as an outlier.
FENCE_TOLERANCE = 1e-6


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per column and group."""
    group_keys = ["column_name", *by]
    ranked_df = _ranked_values(_cells(df, columns, by), group_keys)
    value, count = col("value"), col("n")
    mean = try_divide("total_mass", "total_n")
    variance = try_divide(
        F.sum(count * (value - mean) * (value - mean)), F.sum(count) - 1
    )
    summary_df = ranked_df.groupBy(*group_keys).agg(
        F.sum(count).alias("n_values"),
        F.max(mean).alias("mean"),
        sqrt(variance).alias("std"),
        F.min(value).alias("min_value"),
        *_quantile_aggregates(QUARTILES),
        F.max(value).alias("max_value"),
    )
    return (
        summary_df
        if by
        else add_missing_column_rows(summary_df, columns).fillna(0, "n_values")
    )


def add_missing_column_rows(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from a summary keyed by ``column_name``."""
    names_df = create_literal_table(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(summary_df, "column_name", "left")


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named quantiles per column and group, using linear interpolation."""
    group_keys = ["column_name", *by]
    ranked_df = _ranked_values(_cells(df, columns, by), group_keys)
    return ranked_df.groupBy(*group_keys).agg(*_quantile_aggregates(probabilities))


def group_means(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and ``mean_<column>`` per group, excluding null or NaN group keys."""
    group_key = null_if_nan(df, by)
    means = (avg(cast_to_double(df, name)).alias(f"mean_{name}") for name in columns)
    return (
        df.filter(group_key.isNotNull())
        .groupBy(by)
        .agg(F.count("*").alias("n_rows"), *means)
    )


def box_stats(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute quartiles, whiskers and low and high outlier counts per column and group."""
    inlier_value = when(col("side").isNull(), col("value"))
    return (
        _flag_box_outliers(df, columns, by)
        .groupBy("column_name", by)
        .agg(
            F.count("*").alias("n_values"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(col("side") == "low").alias("n_below"),
            count_if(col("side") == "high").alias("n_above"),
        )
    )


def box_outliers(df: DataFrame, columns: Sequence[str], by: str, key: str) -> DataFrame:
    """Return the values outside their group's whiskers, with the row key and ``side`` (low or high)."""
    outliers_df = _flag_box_outliers(df, columns, by, keep=[key]).filter(
        col("side").isNotNull()
    )
    return outliers_df.select(
        key, "column_name", by, col("value").alias("outlier_value"), "side"
    )


def _cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    numeric_df = df.select(
        *keep, *(cast_to_double(df, name).alias(name) for name in columns)
    )
    return melt(numeric_df, columns, keep)


def _ranked_values(melted_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with cumulative counts. Missing values have a count of 0."""
    counts_df = melted_df.groupBy(*group_keys, "value").agg(F.count("value").alias("n"))
    weighted_df = counts_df.withColumn("mass", col("n") * col("value"))
    return running_totals(weighted_df, group_keys, ["value"], ["n", "mass"])


def _quantile_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    def get_value_at(position: Column) -> Column:
        return F.min(when(col("running_n") > position, col("value")))

    aggregates = []
    for name, probability in probabilities.items():
        position = (col("total_n") - 1) * float(probability)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        aggregates.append((lower + F.max(position % 1) * (upper - lower)).alias(name))
    return aggregates


def _flag_box_outliers(
    df: DataFrame, columns: Sequence[str], by: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each value to its group's quartiles and set ``side`` if it is outside the Tukey fences."""
    valid_df = df.filter(null_if_nan(df, by).isNotNull())
    quartile_lookup = Lookup.measured(
        quantiles(valid_df, columns, QUARTILES, [by]), ["column_name", by]
    )
    melted_df = _cells(valid_df, columns, [*keep, by]).filter(col("value").isNotNull())
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_low = (q1 - fence_offset) - value > FENCE_TOLERANCE
    is_high = value - (q3 + fence_offset) > FENCE_TOLERANCE
    return join_lookups(melted_df, quartile_lookup).withColumn(
        "side", when(is_low, "low").when(is_high, "high")
    )
