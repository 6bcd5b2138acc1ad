"""Frequency-ordered string indexing for columns of any cardinality.

MLlib's ``StringIndexer`` collects every vocabulary in one process, which fails on high-cardinality columns
such as addresses. Here the vocabularies stay in a distributed table. Each is applied with the cheapest
strategy for its measured size: a literal in the query plan, a broadcast join or a salted shuffle join.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    zeroifnull,
)

from riskframe.functions.columns import col, array_literal, quote
from riskframe.operators.frequencies import count_by
from riskframe.operators.joins import Lookup, join_lookups, estimate_row_bytes
from riskframe.operators.ordering import add_row_numbers
from riskframe.operators.reshaping import create_literal_table, melt
from riskframe.storage import read_json, write_scratch_table, write_json

# Vocabularies up to this size are inlined as array literals instead of being joined.
MAX_INLINE_VALUES = 64

_SCHEMA = "column_name string, value string, index bigint"


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their count ``n_rows`` and a zero-based ``index``.

    Values are ranked by descending frequency, with ties broken by code point order and null always last.
    """
    counts_df = count_by(melt(df, columns), ["column_name", "value"])
    order_by = [F.col("value").isNull(), desc("n_rows"), "value"]
    ranked_df = add_row_numbers(counts_df, ["column_name"], order_by)
    return ranked_df.select(*counts_df.columns, (F.col("sort_pos") - 1).alias("index"))


@dataclass(frozen=True)
class Vocabulary:
    """Summary statistics for one column's vocabulary.

    ``size`` is also the index assigned to null and unseen values. ``leaders`` holds the most frequent values.
    """

    size: int = 0
    has_null: bool = False
    n_bytes: int = 0
    leaders: Sequence[str] = ()

    @property
    def is_inline(self) -> bool:
        return len(self.leaders) == self.size

    @property
    def highest_seen(self) -> int:
        """The maximum index assigned to a training row."""
        return self.size if self.has_null else max(self.size - 1, 0)


@dataclass(frozen=True)
class StringIndex:
    """Fitted value-to-index mappings for multiple string columns."""

    table: DataFrame
    vocabularies: dict[str, Vocabulary]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "StringIndex":
        if not columns:
            return cls(create_literal_table(df.sparkSession, [], _SCHEMA), {})
        vocab_df = write_scratch_table(
            rank_values(df, columns).drop("n_rows"), "vocabulary"
        )
        is_top_value = f"index < {MAX_INLINE_VALUES} AND value IS NOT NULL"
        stats_df = vocab_df.groupBy("column_name").agg(
            count("value"),
            bool_or(isnull("value")),
            F.sum(estimate_row_bytes(vocab_df)),
            expr(
                f"sort_array(collect_list((index, value)) FILTER (WHERE {is_top_value})).value"
            ),
        )
        vocabularies = {
            name: Vocabulary(*values) for name, *values in stats_df.collect()
        }
        return cls(
            vocab_df, {name: vocabularies.get(name, Vocabulary()) for name in columns}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_indexed`` for every fitted column."""

        def build_index_expr(name: str, vocab: Vocabulary) -> Column:
            if not vocab.is_inline:
                return coalesce(self.indexed(name), lit(vocab.size))
            position = zeroifnull(
                array_position(array_literal(vocab.leaders, "string"), col(name))
            )
            # Positions are 1-based, with 0 for no match, which pmod wraps around to the vocabulary size.
            return pmod(position - 1, vocab.size + 1)

        lookups = (
            self._lookup(name)
            for name, vocab in self.vocabularies.items()
            if not vocab.is_inline
        )
        index_exprs = {
            f"{name}_indexed": build_index_expr(name, vocab)
            for name, vocab in self.vocabularies.items()
        }
        return (
            join_lookups(df, *lookups)
            .withColumns(index_exprs)
            .selectExpr(*map(quote, [*df.columns, *index_exprs]))
        )

    def restricted_to(self, columns: Sequence[str]) -> "StringIndex":
        """Return a copy of the index limited to the given columns."""
        vocab_df = self.table.filter(F.col("column_name").isin(*columns))
        return StringIndex(
            vocab_df, {name: self.vocabularies[name] for name in columns}
        )

    @staticmethod
    def indexed(name: str) -> Column:
        """Return the ``<name>_indexed`` column of a transformed DataFrame."""
        return col(f"{name}_indexed")

    def count_unseen(self) -> Column:
        """Count the non-null strings in a transformed row that were not seen in training."""
        unseen_flags = (
            f"int({quote(name)} IS NOT NULL AND {quote(f'{name}_indexed')} = {vocab.size})"
            for name, vocab in self.vocabularies.items()
        )
        return expr(" + ".join(["0", *unseen_flags]))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory."""
        self.table.write.parquet(f"{path}/values")
        metadata = {name: asdict(vocab) for name, vocab in self.vocabularies.items()}
        write_json(spark, f"{path}/columns.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "StringIndex":
        metadata = read_json(spark, f"{path}/columns.json")
        vocabularies = {name: Vocabulary(**values) for name, values in metadata.items()}
        return cls(spark.read.schema(_SCHEMA).parquet(f"{path}/values"), vocabularies)

    def _lookup(self, name: str) -> Lookup:
        vocab_df = self.table.filter(F.col("column_name") == name).drop("column_name")
        return Lookup(
            vocab_df.toDF(name, f"{name}_indexed"),
            [name],
            self.vocabularies[name].n_bytes,
        )
