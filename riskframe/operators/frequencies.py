"""Exact counts of values, classes and segments.

Every operator aggregates before the shuffle, so even a heavily skewed value yields one row per task.
Counts are returned in ``n_rows``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    desc,
    lit,
    log,
    row_number,
    try_divide,
)

from riskframe.functions.columns import col, null_if_nan
from riskframe.functions.recoding import map_values
from riskframe.operators.ordering import add_row_numbers
from riskframe.operators.reshaping import melt, melt_mixed, stack


def count_by(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows per key, adding a conditional count for each named condition."""
    counts = (
        count_if(condition).alias(name)
        for name, condition in (conditions or {}).items()
    )
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), *counts)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values with their count, rank and the column's ``n_distinct``.

    ``sort_pos`` ranks by descending count, breaking ties by ascending value.
    """
    melted_df = melt_mixed(df, columns).filter(
        "text_value IS NOT NULL OR number_value IS NOT NULL"
    )
    counts = count_by(melted_df, melted_df.columns)
    ranked_df = add_row_numbers(
        counts, ["column_name"], [desc("n_rows"), "text_value", "number_value"]
    )
    return ranked_df.withColumnRenamed("group_size", "n_distinct")


def top_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the most frequent values of each string column, up to its limit, breaking ties by value."""
    counts = count_by(melt(df, list(limits)).dropna(), ["column_name", "value"])
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n_rows"), "value")
    )
    # A constant limit lets Spark prune each task's candidates before the shuffle.
    top_df = counts.withColumn("sort_pos", rank).filter(
        F.col("sort_pos") <= max(limits.values())
    )
    return top_df.filter(F.col("sort_pos") <= map_values(F.col("column_name"), limits))


def sorted_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, numbered in ascending order with nulls last."""
    values = melt(df, columns).distinct()
    ranked_df = add_row_numbers(values, ["column_name"], [asc_nulls_last("value")])
    return ranked_df.select("column_name", "sort_pos", F.col("value").alias("category"))


def counts_by_class(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Count rows for each observed combination of category and class, excluding missing values."""
    melted_df = (
        melt(df, columns, keep=[target]).dropna().withColumnRenamed("value", "category")
    )
    return count_by(melted_df, ["column_name", "category", target])


def class_rates(
    df: DataFrame, group: str, target: str, classes: Sequence[str]
) -> DataFrame:
    """Return each class's row count and share per group, considering only the given classes."""
    filtered_df = df.filter(
        col(target).isin(*classes) & null_if_nan(df, group).isNotNull()
    )
    conditions = {f"n_{i}": col(target) == value for i, value in enumerate(classes)}
    class_rows = stack(
        {
            target: value,
            "n_rows": F.col(count_col),
            "class_share": F.col(count_col) / F.col("n_rows"),
        }
        for value, count_col in zip(classes, conditions, strict=True)
    )
    return (
        count_by(filtered_df, [group], conditions)
        .select(group, class_rows)
        .filter("n_rows > 0")
    )


def information_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the information value (IV) of each categorical column against a 0/1 ``label``.

    The ``information_value`` is the symmetric divergence between the two classes' distributions over
    the categories; below about 0.02 a column is commonly considered non-predictive. Null is a category.
    Counts are smoothed by adding 0.5 per class and category, which keeps rare categories finite.
    """
    label = F.col("label")
    melted_df = melt(df.filter(label.isin(0, 1)), columns, keep=["label"])
    counts = count_by(
        melted_df, ["column_name", "value"], {"ones": label == 1, "zeros": label == 0}
    )
    positives = F.col("ones") + 0.5
    negatives = F.col("zeros") + 0.5
    # The class totals cancel out of the logarithm, so there is no need to join them back.
    log_odds = log(positives / negatives)
    divergence = F.sum(positives * log_odds) / F.sum(positives) - F.sum(
        negatives * log_odds
    ) / F.sum(negatives)
    return counts.groupBy("column_name").agg(
        count("*").alias("n_categories"), divergence.alias("information_value")
    )


def segment_counts(
    df: DataFrame,
    segments: Mapping[str, Column],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each segment's row count, share of all rows and conditional counts in a single scan.

    Segments may overlap. Empty segments are included, and ``sort_pos`` preserves the input order.
    """
    conditions = {"n_rows": lit(True), **(conditions or {})}
    counts = [count("*").alias("n_all")]
    segment_rows = []
    for position, (segment, in_segment) in enumerate(segments.items(), start=1):
        row = {"segment": segment, "sort_pos": position}
        for name, condition in conditions.items():
            counts.append(count_if(in_segment & condition).alias(f"{name}_{position}"))
            row[name] = F.col(f"{name}_{position}")
        segment_rows.append(row)
    segments_df = df.agg(*counts).select(stack(segment_rows), "n_all")
    return segments_df.withColumn("share", try_divide("n_rows", "n_all")).drop("n_all")


def ordered_counts(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute :func:`segment_counts` for the column values listed in ``order``, excluding other rows."""
    filtered_df = df.filter(col(column).isin(*order))
    segments = {value: col(column) == value for value in order}
    return segment_counts(filtered_df, segments, conditions).withColumnRenamed(
        "segment", column
    )
