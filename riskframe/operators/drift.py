"""Per-column distribution drift between two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, greatest, lit, log, size, when

from riskframe.functions.columns import (
    col,
    array_literal,
    is_numeric_column,
    null_if_nan,
)
from riskframe.operators.ordering import running_totals
from riskframe.operators.reshaping import melt, stack
from riskframe.operators.statistics import add_missing_column_rows

# Lower bound on a bin's share of rows, which keeps the stability index finite when a bin is empty in one dataset.
MIN_SHARE = 0.0001


def bin_counts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    n_quantiles: int = 10,
) -> DataFrame:
    """Return the ``n_baseline`` and ``n_current`` row counts per ``column_name`` and non-empty ``bin``.

    Each distinct string is its own bin. Numeric columns are binned at the baseline's exact quantiles, and a
    value's bin is the number of edges below it. Missing values go in the null bin.
    """
    edges = _compute_quantile_edges(
        baseline,
        [name for name in columns if is_numeric_column(baseline, name)],
        n_quantiles,
    )

    def assign_bin(df: DataFrame, name: str) -> Column:
        if name not in edges:
            return col(name).cast("string")
        value = null_if_nan(df, name)
        bin_edges = array_literal(edges[name], "double")
        return when(
            value.isNotNull(), size(F.filter(bin_edges, lambda edge: edge < value))
        ).cast("string")

    def unpivot_bins(df: DataFrame, is_current: bool) -> DataFrame:
        binned = stack(
            {"column_name": name, "bin": assign_bin(df, name)} for name in columns
        )
        return df.select(binned, lit(is_current).alias("is_current"))

    counts = count_if(~F.col("is_current")).alias("n_baseline"), count_if(
        "is_current"
    ).alias("n_current")
    return (
        unpivot_bins(baseline, False)
        .union(unpivot_bins(current, True))
        .groupBy("column_name", "bin")
        .agg(*counts)
    )


def stability_indexes(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``n_bins`` and population ``stability_index`` (PSI) from materialized :func:`bin_counts`.

    A PSI above about 0.25 is commonly treated as significant drift. The index is null if either dataset is empty.
    """
    totals = (
        counts_df.filter(F.col("column_name") == columns[0])
        .agg(F.sum("n_baseline"), F.sum("n_current"))
        .first()
    )
    baseline_share, current_share = (
        (
            greatest(F.col(count_column) / n_rows, lit(MIN_SHARE))
            if n_rows
            else lit(None).cast("double")
        )
        for count_column, n_rows in zip(
            ("n_baseline", "n_current"), totals, strict=True
        )
    )
    psi = F.sum(
        (current_share - baseline_share) * log(current_share / baseline_share)
    ).alias("stability_index")
    psi_df = counts_df.groupBy("column_name").agg(count("*").alias("n_bins"), psi)
    return add_missing_column_rows(psi_df, columns).fillna(0, "n_bins")


def _compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_quantiles: int
) -> dict[str, list[float]]:
    """Return each column's exact quantile edges, ignoring missing values.

    Edge ``k`` is the smallest value whose cumulative share of rows is at least ``k / n_quantiles``.
    """
    if not columns:
        return {}
    numeric_df = df.select(*(col(name).cast("double").alias(name) for name in columns))
    counts_df = (
        melt(numeric_df, columns).dropna().groupBy("column_name", "value").count()
    )
    cumulative_df = running_totals(counts_df, ["column_name"], ["value"], ["count"])
    conditions = (
        n_quantiles * F.col("running_count") >= k * F.col("total_count")
        for k in range(1, n_quantiles)
    )
    edges = array(*(F.min(when(condition, F.col("value"))) for condition in conditions))
    return {name: [] for name in columns} | dict(
        cumulative_df.groupBy("column_name").agg(edges).collect()
    )
