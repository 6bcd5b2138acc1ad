"""One-hot encoding of categorical columns."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    concat,
    expr,
    lit,
    when,
    zeroifnull,
)

from riskframe.functions.columns import col, array_literal
from riskframe.operators.reshaping import melt

# Each level adds a feature to every row, so use StringIndex for higher-cardinality columns.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder that sorts each column's levels by code point and drops the first as the reference level.

    Null, the reference level and values unseen in training all encode as zeros.
    """

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> "OneHotEncoder":
        level_rows = melt(df, columns).dropna().distinct().take(max_levels + 1)
        if len(level_rows) > max_levels:
            max_cardinality_column, _ = Counter(
                row.column_name for row in level_rows
            ).most_common(1)[0]
            raise ValueError(
                f"more than {max_levels} levels to encode, most of them in {max_cardinality_column}"
            )
        return cls(
            {
                name: sorted(
                    row.value for row in level_rows if row.column_name == name
                )[1:]
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """The ``<column>_<value>`` name of each indicator, in order."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    @property
    def sources(self) -> list[str]:
        """The source column of each indicator, in order."""
        return [name for name, levels in self.levels.items() for _ in levels]

    def indicators(self) -> Column:
        """Return all of a row's indicators as a single array."""
        return concat(*map(self.indicators_of, self.levels))

    def indicators_of(self, name: str) -> Column:
        """Return the indicators of one column as an array."""
        n_levels = len(self.levels[name])
        # Slice a zero-padded array holding a single 1, at an offset that puts the 1 at the value's position.
        padded = expr(
            f"concat(array_repeat(0, {n_levels}), array(1), array_repeat(0, {n_levels}))"
        )
        return F.slice(padded, n_levels + 2 - self.position(name), n_levels)

    def active_names(self) -> Column:
        """Return the names of a row's indicators that equal 1, in order."""
        name_exprs = (
            when(self.position(name) > 0, concat(lit(f"{name}_"), col(name)))
            for name in self.levels
        )
        return array_compact(array(*name_exprs))

    def positions(self) -> dict[str, Column]:
        """Return the :meth:`position` expression of each column, keyed by column name."""
        return {name: self.position(name) for name in self.levels}

    def position(self, name: str) -> Column:
        """Return the 1-based position of a row's value among the column's levels, or 0 if there is no match."""
        levels = array_literal(self.levels[name], "string")
        return zeroifnull(array_position(levels, col(name))).cast("int")
