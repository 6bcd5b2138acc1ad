"""Numeric threshold predicates that never match null or NaN."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit

from riskframe.functions.columns import col

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


@dataclass(frozen=True)
class Threshold:
    """A predicate such as ``dti<=50``. Reports use its string form as its name."""

    column: str
    comparison: str
    limit: float

    def __str__(self) -> str:
        return f"{self.column}{self.comparison}{self.limit}"

    def holds(self) -> Column:
        """Build the predicate on the untransformed column to allow predicate pushdown.

        Spark orders NaN above every number, so lower bounds must exclude it explicitly.
        """
        value = col(self.column)
        predicate = COMPARISONS[self.comparison](value, self.limit)
        return (
            predicate & ~isnan(value) if self.comparison in (">", ">=") else predicate
        )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns a true literal if there are none."""
    return reduce(operator.and_, conditions, lit(True))
