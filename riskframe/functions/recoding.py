"""Expressions for mapping values, merging categories and deriving binary flags."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, isnan, least, lit, try_element_at, when


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``. Unmapped values become null."""
    map_args = (lit(item) for pair in mapping.items() for item in pair)
    return try_element_at(create_map(*map_args), value)


def merge_categories(
    value: Column, categories: Collection[str], replacement: str
) -> Column:
    """Replace the given categories with ``replacement``. Other values and nulls are unchanged."""
    return when(value.isin(*categories), replacement).otherwise(value)


def flag_nonzero(count: Column) -> Column:
    """Return 0 for a zero count and 1 otherwise. A missing count gives 1, as it does not prove a clean record."""
    return (~count.eqNullSafe(0)).cast("int")


def flag_at_least_one(count: Column) -> Column:
    """Cap counts at 1. Smaller values are unchanged, and null or NaN gives null."""
    return when(~isnan(count) & count.isNotNull(), least(count, lit(1)))


def predicted_class(score: Column, cutoff: float = 0.5) -> Column:
    """Return 1 for a score above ``cutoff``, 0 for one at or below it, and null for a missing score."""
    return when(~isnan(score), (score > cutoff).cast("int"))
