"""Addressing columns by name and type, and the rule that NaN means missing."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def quote(name: str) -> str:
    """A column name as SQL text, safe for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The column with exactly this name; a dot does not address a nested field."""
    return expr(quote(name))


def array_literal(values: Iterable, element_type: str) -> Column:
    """An array literal. However long it is, it takes one call to the JVM, which folds it to a constant."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_numeric_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def is_float_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def null_if_nan(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null."""
    return (
        expr(f"nanvl({quote(name)}, null)") if is_float_column(df, name) else col(name)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """The table with every NaN turned into null."""
    return df.withColumns(
        {
            name: null_if_nan(df, name)
            for name in df.columns
            if is_float_column(df, name)
        }
    )
