"""Parse numbers, months and codes from string columns. Malformed input returns null instead of raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate, lit, lower, right, try_to_date, when

from riskframe.functions.columns import col, is_string_column, null_if_nan

# Spark's cast also accepts 'NaN', 'Infinity', '1d' and hexadecimal, so validate with a regex before casting.
DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
MONTH_YEAR_PATTERN = (
    r"\A(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"
)


def is_decimal_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    return text.rlike(DECIMAL_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    return when(is_decimal_number(text), text.try_cast("double"))


def cast_to_double(df: DataFrame, col_name: str) -> Column:
    """Cast a column of any type to double, parsing strings and converting NaN to null."""
    return (
        parse_number(col(col_name))
        if is_string_column(df, col_name)
        else null_if_nan(df, col_name).cast("double")
    )


def parse_month(text: Column) -> Column:
    """Parse a case-insensitive string such as ``Mar-2014`` into the first day of that month."""
    return when(text.rlike(MONTH_YEAR_PATTERN), try_to_date(text, "MMM-yyyy"))


def lowercase(text: Column) -> Column:
    """Convert to Unicode lowercase. The root collation makes the result independent of the executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def suffix(text: Column, length: int) -> Column:
    """Return the last ``length`` characters, or the whole string if it is shorter."""
    return right(text, lit(length))
