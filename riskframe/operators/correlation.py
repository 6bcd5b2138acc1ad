"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from riskframe.functions.text import cast_to_double


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair ``(column_a, column_b)``.

    The correlation is null if either column is constant over the rows where both are present.

    Rows are pre-aggregated by missing-value pattern, and each pair sums the patterns in which both
    columns are present. Each row therefore costs one product per pair instead of six conditional sums.
    """
    column_indices = explode(sequence(lit(0), lit(len(columns) - 1)))
    pairs_df = (
        _sums_by_missing_pattern(df, columns)
        .withColumn("a", column_indices)
        .withColumn("b", column_indices)
        .withColumn("has_both", F.expr("sums[a] IS NOT NULL AND sums[b] IS NOT NULL"))
    )

    def agg_pairwise(agg_func: str, expr: str) -> Column:
        return F.expr(f"{agg_func}({expr}) FILTER (WHERE has_both)")

    def co_moment(i: str, j: str) -> Column:
        products = agg_pairwise("sum", f"products[greatest({i}, {j})][least({i}, {j})]")
        sum_i = agg_pairwise("sum", f"sums[{i}]")
        sum_j = agg_pairwise("sum", f"sums[{j}]")
        return products - sum_i * sum_j / agg_pairwise("sum", "n")

    def has_variance(i: str) -> Column:
        return agg_pairwise("min", f"lows[{i}]") < agg_pairwise("max", f"highs[{i}]")

    ratio = try_divide(
        co_moment("a", "b"), sqrt(co_moment("a", "a") * co_moment("b", "b"))
    )
    names = lit(list(columns))
    correlation = col("ratio")
    return (
        pairs_df.groupBy("a", "b")
        .agg(
            zeroifnull(agg_pairwise("sum", "n")).alias("n_pairs"),
            when(has_variance("a") & has_variance("b"), ratio).alias("ratio"),
        )
        .select(
            names[col("a")].alias("column_a"),
            names[col("b")].alias("column_b"),
            "n_pairs",
            (correlation / greatest(F.abs(correlation), lit(1.0))).alias("correlation"),
        )
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """For each target in ``columns``, rank the other columns by ascending correlation with it."""
    correlations_df = correlation_matrix(df, columns).withColumnsRenamed(
        {"column_a": "target_name", "column_b": "column_name"}
    )
    target = col("target_name")
    window = Window.partitionBy(target).orderBy(
        asc_nulls_last("correlation"), "column_name"
    )
    target_pairs_df = correlations_df.filter(
        target.isin(*targets) & (target != col("column_name"))
    )
    return target_pairs_df.withColumn("sort_pos", row_number().over(window))


def _sums_by_missing_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the row count, minima, maxima, sums and lower-triangular cross products per missing-value pattern.

    Values are mean-centred first to avoid catastrophic cancellation.
    """
    names = [f"x{i}" for i in range(len(columns))]
    numeric_df = df.select(*(cast_to_double(df, name) for name in columns)).toDF(*names)
    means = numeric_df.groupBy().avg().first()
    centred_df = numeric_df.select(
        *(
            (col(name) - (mean or 0.0)).alias(name)
            for name, mean in zip(names, means, strict=True)
        )
    )

    def build_array_sql(template: str, items: Sequence[str] = names) -> str:
        return f"array({', '.join(map(template.format, items))})"

    lower_triangle = [
        build_array_sql(f"sum({name} * {{}})", names[: i + 1])
        for i, name in enumerate(names)
    ]
    pattern = concat(*(F.expr(f"nvl2({name}, '1', '0')") for name in names))
    sums_df = centred_df.groupBy(pattern.alias("pattern")).agg(
        count("*").alias("n"),
        F.expr(build_array_sql("min({})")).alias("lows"),
        F.expr(build_array_sql("max({})")).alias("highs"),
        F.expr(build_array_sql("sum({})")).alias("sums"),
        F.expr(build_array_sql("{}", lower_triangle)).alias("products"),
    )
    # Add a zero-count placeholder pattern so every pair appears in the result even when the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("n")
    return sums_df.unionByName(placeholder_df, allowMissingColumns=True)
