"""Unpivot columns into rows, so that many columns can be processed with one scan and one shuffle."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.columns import col, is_numeric_column, null_if_nan, quote


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per mapping of output names to columns or literals."""
    rows = list(rows)
    values = (lit(value) for row in rows for value in row.values())
    return F.stack(lit(len(rows)), *values).alias(*rows[0])


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the columns into ``(column_name, value)`` rows, converting NaN to null.

    The columns must share a type.
    """
    stacked = stack(
        {"column_name": name, "value": null_if_nan(df, name)} for name in columns
    )
    return df.select(*map(quote, keep), stacked)


def melt_mixed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot mixed-type columns like :func:`melt`, storing each value in ``number_value`` or ``text_value``."""
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")

    def build_row(name: str) -> dict[str, object]:
        if is_numeric_column(df, name):
            text = null_text
            number = null_if_nan(df, name).cast("double")
        else:
            text = col(name).cast("string")
            number = null_number
        return {"column_name": name, "text_value": text, "number_value": number}

    return df.select(stack(map(build_row, columns)))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values, embedded in the query plan to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
