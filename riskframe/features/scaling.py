"""Fitted statistics of numeric columns, for mean imputation and min-max scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when, zip_with

from riskframe.functions.columns import array_literal
from riskframe.functions.text import cast_to_double


@dataclass(frozen=True)
class ColumnStats:
    """The min, max and mean of a column's training values. All three are None if every value is missing."""

    low: float | None
    high: float | None
    mean: float | None = None

    def fill(self, value: Column) -> Column:
        """Replace null with the unrounded mean."""
        return coalesce(value, lit(self.mean))

    def scale(self, value: Column) -> Column:
        """Min-max scale the training range to [0, 1]. Out-of-range values are not clipped.

        A column that was constant in training is only shifted.
        """
        if self.low is None:
            return lit(None).cast("double")
        return (value - self.low) / (self.high - self.low or 1.0)


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute each column's min, max and mean in a single scan, ignoring null and NaN."""
    if not columns:
        return {}
    aliases = [f"x{i}" for i in range(len(columns))]
    numeric_df = df.select(*(cast_to_double(df, name) for name in columns)).toDF(
        *aliases
    )
    stats_row = numeric_df.selectExpr(
        *(f"array(min({x}), max({x}), avg({x}))" for x in aliases)
    ).first()
    # Clamp the mean: floating-point error can push it just outside [min, max] when all values are equal.
    return {
        name: ColumnStats(
            low, high, None if mean is None else min(max(mean, low), high)
        )
        for name, (low, high, mean) in zip(columns, stats_row, strict=True)
    }


def scale_vector(
    vector: Column, column_stats: Sequence[ColumnStats], constant_value: float
) -> Column:
    """Min-max scale an array element-wise. Elements that were constant in training become ``constant_value``.

    Uses a single ``zip_with`` regardless of array length. One expression per element would generate a method
    too large for the JVM to compile.
    """
    ranges = array_literal(
        ([stats.low, stats.high - stats.low] for stats in column_stats), "array<double>"
    )
    return zip_with(
        vector,
        ranges,
        lambda x, params: when(params[1] == 0, constant_value).otherwise(
            (x - params[0]) / params[1]
        ),
    )
