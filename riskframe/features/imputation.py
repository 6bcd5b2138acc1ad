"""Imputation of missing numeric values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, coalesce

from riskframe.features.scaling import ColumnStats
from riskframe.functions.columns import nan_to_null, quote
from riskframe.functions.text import cast_to_double
from riskframe.operators.joins import Lookup, join_lookups
from riskframe.operators.statistics import group_means
from riskframe.storage import read_json, write_json


def impute_with_mean(
    df: DataFrame, column_stats: Mapping[str, ColumnStats]
) -> list[Column]:
    """Return a ``<column>_imputed`` expression per fitted column, replacing missing values with the fitted mean."""
    return [
        stats.fill(cast_to_double(df, name)).alias(f"{name}_imputed")
        for name, stats in column_stats.items()
    ]


@dataclass(frozen=True)
class GroupMeans:
    """Imputer that holds the fitted mean of each count column per value of a grouping column."""

    columns: Sequence[str]
    means: Lookup

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], by: str) -> "GroupMeans":
        return cls(
            columns, Lookup.measured(group_means(df, by, columns).drop("n_rows"), [by])
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing counts with their group mean, rounded half to even.

        A value stays null if its row has no matching group or the group has no values. Every NaN becomes null.
        """
        fill_exprs = {
            name: coalesce(quote(name), bround(quote(f"mean_{name}")))
            for name in self.columns
        }
        joined_df = join_lookups(nan_to_null(df), self.means)
        return joined_df.withColumns(fill_exprs).selectExpr(*map(quote, df.columns))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the means to a new directory."""
        self.means.table.write.parquet(f"{path}/means")
        metadata = {
            "columns": self.columns,
            "on": self.means.on,
            "n_bytes": self.means.n_bytes,
        }
        write_json(spark, f"{path}/summary.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "GroupMeans":
        metadata = read_json(spark, f"{path}/summary.json")
        means = Lookup(
            spark.read.parquet(f"{path}/means"), metadata["on"], metadata["n_bytes"]
        )
        return cls(metadata["columns"], means)
