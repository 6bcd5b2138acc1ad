"""Type coercion, row filtering and row count reporting."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, lit, when

from riskframe.functions.columns import col, is_string_column, nan_to_null, null_if_nan
from riskframe.functions.conditions import Threshold, all_of
from riskframe.functions.text import is_decimal_number, parse_number
from riskframe.lending import OUTLIER_BOUNDS
from riskframe.operators.reshaping import stack
from riskframe.reporting import log


def coerce_numeric(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse the given string columns as doubles, skipping absent and non-string columns."""
    string_columns = [
        name for name in df.columns if name in columns and is_string_column(df, name)
    ]
    return df.withColumns({name: parse_number(col(name)) for name in string_columns})


def count_malformed(columns: Collection[str]) -> Column:
    """Count each row's non-null strings that are not valid numbers."""
    flags = (when(~is_decimal_number(col(name)), 1).otherwise(0) for name in columns)
    return sum(flags, lit(0))


def within_bounds(
    df: DataFrame, bounds: Mapping[str, float] = OUTLIER_BOUNDS
) -> Column:
    """Build a predicate that checks every upper bound whose column exists. Missing values fail the check.

    The predicate is never null and supports pushdown to the scan.
    """
    return all_of(
        col(name).isNotNull() & Threshold(name, "<=", limit).holds()
        for name, limit in bounds.items()
        if name in df.columns
    )


def remove_outliers(
    df: DataFrame, bounds: Mapping[str, float] = OUTLIER_BOUNDS
) -> DataFrame:
    """Keep rows within the bounds, parsing bounded string columns as doubles and replacing NaN with null."""
    typed_df = coerce_numeric(df, bounds)
    return nan_to_null(typed_df.filter(within_bounds(typed_df, bounds)))


def report_outliers(
    df: DataFrame, bounds: Mapping[str, float] = OUTLIER_BOUNDS
) -> None:
    """Log the row counts before and after :func:`remove_outliers`. Only the bounded columns are read."""
    typed_df = coerce_numeric(df, bounds)
    n_before, n_after = typed_df.agg(
        count("*"), count_if(within_bounds(typed_df, bounds))
    ).first()
    log.info("Outlier removal: %d rows before, %d after", n_before, n_after)


def all_not_missing(df: DataFrame, columns: Collection[str]) -> Column:
    """Build a predicate that is true when none of the columns is null or NaN."""
    return all_of(isnotnull(null_if_nan(df, name)) for name in columns)


@dataclass(frozen=True)
class CleaningStage:
    """A cleaning step that filters rows, drops columns, or both."""

    name: str
    keeps: Column | None = None
    drops: Collection[str] = ()


def count_by_stage(df: DataFrame, stages: Sequence[CleaningStage]) -> DataFrame:
    """Count the rows and columns remaining after each successive stage, in a single scan."""
    predicate, columns = lit(True), set(df.columns)
    count_exprs = [count("*").alias("after_0")]
    stage_rows = []
    for stage_no, stage in enumerate(stages, start=1):
        if stage.keeps is not None:
            predicate = predicate & stage.keeps
        columns -= set(stage.drops)
        count_exprs.append(count_if(predicate).alias(f"after_{stage_no}"))
        stage_rows.append(
            {
                "stage_no": stage_no,
                "stage_name": stage.name,
                "n_rows": F.col(f"after_{stage_no}"),
                "n_removed": F.col(f"after_{stage_no - 1}")
                - F.col(f"after_{stage_no}"),
                "n_columns": len(columns),
            }
        )
    return df.agg(*count_exprs).select(stack(stage_rows))
