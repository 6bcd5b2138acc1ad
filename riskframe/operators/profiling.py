"""What a table holds: the type, role and completeness of each column."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, when, zeroifnull

from riskframe.functions.columns import null_if_nan
from riskframe.operators.reshaping import create_literal_table, melt_mixed, stack

# The stored types that a model learns from as numbers.
NUMERIC_FEATURE_TYPES = ("int", "bigint", "float", "double")


@dataclass(frozen=True)
class ColumnRoles:
    """The candidate features of a table by how a model can use them, each in schema order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    ignored: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, exclude: Collection[str], ignore: Collection[str] = ()
    ) -> "ColumnRoles":
        """Read the roles from the schema. ``exclude`` names the target and the keys."""
        numeric, categorical, ignored = [], [], []
        for name, data_type in df.dtypes:
            if name in exclude:
                continue
            if name in ignore or data_type not in ("string", *NUMERIC_FEATURE_TYPES):
                ignored.append(name)
            else:
                (categorical if data_type == "string" else numeric).append(name)
        return cls(tuple(numeric), tuple(categorical), tuple(ignored))


def column_counts(df: DataFrame) -> DataFrame:
    """Each column's place, type and number of values, next to the number of rows. One scan."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(
            F.count(null_if_nan(df, name)).alias(f"n_{i}")
            for i, name in enumerate(df.columns, 1)
        ),
    )
    lines = stack(
        {
            "column_name": name,
            "column_pos": i,
            "data_type": data_type,
            "n_present": col(f"n_{i}"),
        }
        for i, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return counts.select(lines, "n_rows")


def count_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of rows, and of missing values in each column that has any. One scan."""
    n_rows, *n_present = df.agg(
        F.count("*"), *(F.count(null_if_nan(df, name)) for name in df.columns)
    ).first()
    return n_rows, {
        name: n_rows - n
        for name, n in zip(df.columns, n_present, strict=True)
        if n < n_rows
    }


def schema_profile(df: DataFrame, target: str, key: str) -> DataFrame:
    """:func:`column_counts` with the role that each column plays in learning."""
    roles = ColumnRoles.of(df, exclude=(target, key))
    name = col("column_name")
    role = (
        when(name == key, "id")
        .when(name == target, "target")
        .when(name.isin(*roles.numeric), "numeric")
        .when(name.isin(*roles.categorical), "categorical")
        .otherwise("ignored")
    )
    return column_counts(df).select(
        "column_name",
        "column_pos",
        "data_type",
        role.alias("column_role"),
        "n_present",
        "n_rows",
    )


def missing_report(df: DataFrame) -> DataFrame:
    """The count and percentage of missing values, for the columns that have any."""
    missing = col("n_rows") - col("n_present")
    percent = try_divide(100.0 * missing, col("n_rows"))
    return (
        column_counts(df)
        .filter(missing > 0)
        .select(
            "column_name", missing.alias("n_missing"), percent.alias("percent_missing")
        )
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: present, missing and distinct values, and the most frequent one, all exact.

    Of equally frequent values the smallest is shown.
    """
    positions = create_literal_table(
        df.sparkSession,
        [(name, i) for i, name in enumerate(df.columns, 1)],
        "column_name string, column_pos int",
    )
    counts = (
        melt_mixed(df, df.columns)
        .groupBy("column_name", "text_value", "number_value")
        .count()
    )
    count = col("count")
    has_value = col("text_value").isNotNull() | col("number_value").isNotNull()
    candidate = struct((-count).alias("negated_count"), "text_value", "number_value")
    summary = counts.groupBy("column_name").agg(
        F.sum(when(has_value, count)).alias("n_present"),
        F.sum(when(~has_value, count)).alias("n_missing"),
        count_if(has_value).alias("n_distinct"),
        F.min(when(has_value, candidate)).alias("top"),
    )
    return positions.join(summary, "column_name", "left").select(
        "column_name",
        "column_pos",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_present", "n_missing", "n_distinct")
        ),
        zeroifnull(-col("top.negated_count")).alias("top_count"),
        col("top.text_value").alias("top_text"),
        col("top.number_value").alias("top_number"),
    )
