"""Detect and remove duplicate rows and columns. NaN is treated as null, and comparisons are null-safe."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from riskframe.functions.columns import (
    col,
    is_numeric_column,
    nan_to_null,
    null_if_nan,
    quote,
)
from riskframe.operators.partitioning import HAND, dealt, tasks_for
from riskframe.operators.reshaping import create_literal_table

# Approximate maximum number of distinct rows per deduplication task.
ROWS_PER_TASK = 200_000


def dedupe_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate rows and add ``n_copies``. ``key`` is excluded from the comparison and its minimum is kept.

    Duplicates are pre-aggregated per input partition so that a heavily duplicated row cannot skew one task.
    The rows are counted up front to determine the number of tasks.
    """
    compare_cols = [quote(name) for name in df.columns if name != key]
    n_tasks = tasks_for(df, ROWS_PER_TASK)
    hashable_cols = [
        quote(name)
        for name, data_type in df.dtypes
        if name != key and "map<" not in data_type
    ]
    min_key = [] if key is None else [F.min(col(key)).alias(key)]
    partitioned_df = dealt(
        nan_to_null(df), n_tasks, spark_partition_id(), *hashable_cols
    )
    partial_counts = partitioned_df.groupBy(HAND, *compare_cols).agg(
        count("*").alias("n_copies"), *min_key
    )
    n_copies = zeroifnull(F.sum("n_copies")).alias("n_copies")
    deduped_df = (
        partial_counts.repartition(n_tasks, *compare_cols)
        .groupBy(*compare_cols)
        .agg(n_copies, *min_key)
    )
    return deduped_df.select(*map(quote, df.columns), "n_copies")


def find_duplicate_columns(df: DataFrame) -> dict[str, str]:
    """Map each duplicate column to the first column that has the same value in every row.

    Numeric columns are compared by value across types; other columns must share a type. One scan
    groups the columns by a fingerprint of their values. Each further scan compares a group's columns
    with its first column, row by row; those that differ form a new group.
    """
    duplicates = {}
    groups = _group_columns_by_fingerprint(df)
    while groups := [group for group in groups if len(group) > 1]:
        pairs = [(first, other) for first, *others in groups for other in others]
        mismatches = df.agg(
            *(count_if(~_null_safe_equal(df, *pair)) for pair in pairs)
        ).first()
        for (first, other), n_mismatches in zip(pairs, mismatches, strict=True):
            if n_mismatches == 0:
                duplicates[other] = first
        groups = [
            [name for name in others if name not in duplicates] for _, *others in groups
        ]
    return duplicates


def dedupe_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the DataFrame without duplicate columns, and a report with one row per input column."""
    duplicates = find_duplicate_columns(df)
    report = create_literal_table(
        df.sparkSession,
        [
            (name, i, duplicates.get(name), name not in duplicates)
            for i, name in enumerate(df.columns, 1)
        ],
        "column_name string, column_pos int, duplicate_of string, kept boolean",
    )
    return df.drop(*duplicates), report


def _group_columns_by_fingerprint(df: DataFrame) -> list[list[str]]:
    def fingerprint(name: str) -> Column:
        value = (
            null_if_nan(df, name).cast("double")
            if is_numeric_column(df, name)
            else col(name)
        )
        # Use only 16 bits of each hash to avoid overflow. The sum is independent of row order.
        return F.sum(shiftright(xxhash64(value), 48))

    fingerprints = df.agg(*map(fingerprint, df.columns)).first()
    groups = defaultdict(list)
    for (name, data_type), value in zip(df.dtypes, fingerprints, strict=True):
        groups["number" if is_numeric_column(df, name) else data_type, value].append(
            name
        )
    return list(groups.values())


def _null_safe_equal(df: DataFrame, first: str, other: str) -> Column:
    a = null_if_nan(df, first)
    b = null_if_nan(df, other)
    if LongType() in (df.schema[first].dataType, df.schema[other].dataType):
        # Also compare as longs, since widening to double can make distinct large integers equal.
        return a.eqNullSafe(b) & a.try_cast("long").eqNullSafe(b.try_cast("long"))
    return a.eqNullSafe(b)
