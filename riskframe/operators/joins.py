"""Left joins against lookup tables, with handling for large lookups and skewed join keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskframe.functions.columns import col, is_string_column
from riskframe.storage import checkpoint

BROADCAST_SETTING = "spark.riskframe.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 32
# A key is hot if it reaches both this share of all rows and this row count.
HOT_KEY_SHARE, MIN_HOT_ROWS = 0.001, 1_000
_SALT = "_salt"
_KEYS = "_keys"
_DEMAND = "_demand"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size of a row of numeric and string columns in a broadcast hash table."""
    string_cols = [name for name in table.columns if is_string_column(table, name)]
    fixed_bytes = lit(ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    return sum(
        (coalesce(octet_length(col(name)), lit(0)) for name in string_cols), fixed_bytes
    )


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per join key. ``n_bytes`` is its estimated size, if measured."""

    table: DataFrame
    on: Sequence[str]
    n_bytes: int | None = None

    @classmethod
    def measured(cls, table: DataFrame, on: Sequence[str]) -> "Lookup":
        """Checkpoint a table and estimate its size. Use for tables that are usually, but not always, small."""
        checkpointed_df = checkpoint(table)
        return cls(
            checkpointed_df,
            on,
            checkpointed_df.agg(F.sum(estimate_row_bytes(checkpointed_df))).first()[0]
            or 0,
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes is not None and self.n_bytes <= broadcast_limit(
            self.table.sparkSession
        )


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join the lookups to ``rows``. Lookup columns are null for unmatched keys.

    Lookups measured as small are broadcast. For the rest, the input is counted by join key. If the distinct
    keys are small enough to broadcast, they filter the lookups with a semi join to avoid a large shuffle. Otherwise
    the lookups are combined on the distinct keys first, and ``rows`` is shuffled once with its hot keys salted.

    Keys cannot be counted on a stream, so join large lookups to its micro-batches instead.
    """
    small, large = _split_lookups_by_size(lookups)
    if rows.isStreaming:
        for lookup in large:
            rows = rows.join(lookup.table, list(lookup.on), "left")
    elif large:
        join_keys = list(dict.fromkeys(name for lookup in large for name in lookup.on))
        key_counts = Lookup.measured(
            rows.groupBy(*map(col, join_keys)).agg(count("*").alias(_DEMAND)), join_keys
        )
        if key_counts.is_small:
            pruned, large = _split_lookups_by_size(
                _filter_lookup_by_keys(lookup, key_counts.table) for lookup in large
            )
            small += pruned
        if large:
            rows = _join_with_single_shuffle(rows, large, key_counts)
    for lookup in small:
        rows = rows.join(broadcast(lookup.table), list(lookup.on), "left")
    return rows


def _split_lookups_by_size(
    lookups: Iterable[Lookup],
) -> tuple[list[Lookup], list[Lookup]]:
    small, large = [], []
    for lookup in lookups:
        (small if lookup.is_small else large).append(lookup)
    return small, large


def _filter_lookup_by_keys(lookup: Lookup, keys_df: DataFrame) -> Lookup:
    return Lookup.measured(
        lookup.table.join(broadcast(keys_df), list(lookup.on), "semi"), lookup.on
    )


def _join_with_single_shuffle(
    rows: DataFrame, lookups: Sequence[Lookup], key_counts: Lookup
) -> DataFrame:
    if len(lookups) == 1:
        return _salted_join(rows, lookups[0], key_counts.table)
    enriched_keys = key_counts.table.drop(_DEMAND)
    for lookup in lookups:
        enriched_keys = _salted_join(
            enriched_keys, lookup, key_counts.table.withColumn(_DEMAND, lit(1))
        )
    # Wrap the keys in a struct to make the join null-safe.
    keys = struct(*map(col, key_counts.on))
    combined = Lookup(
        enriched_keys.withColumn(_KEYS, keys).drop(*key_counts.on), [_KEYS]
    )
    return _salted_join(
        rows.withColumn(_KEYS, keys), combined, key_counts.table.withColumn(_KEYS, keys)
    ).drop(_KEYS)


def _salted_join(rows: DataFrame, lookup: Lookup, key_counts: DataFrame) -> DataFrame:
    """Left join with hot keys salted across the shuffle partitions, replicating their lookup rows per salt."""
    # Cast first so both sides produce the same hash even if their key types differ.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in lookup.on)
    )
    threshold = max(
        HOT_KEY_SHARE * (key_counts.agg(F.sum(_DEMAND)).first()[0] or 0), MIN_HOT_ROWS
    )
    counts_by_hash = key_counts.groupBy(key_hash).agg(F.sum(_DEMAND).alias(_DEMAND))
    hot_hashes = [
        value
        for value, _ in counts_by_hash.filter(F.col(_DEMAND) >= threshold).collect()
    ]
    if not hot_hashes:
        return rows.join(lookup.table, list(lookup.on), "left")

    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = expr(f"{_SALT} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    row_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    left = rows.withColumn(_SALT, key_hash).withColumn(_SALT, row_salt)
    right = lookup.table.withColumn(_SALT, key_hash).withColumn(_SALT, all_salts)
    return left.join(right, [*lookup.on, _SALT], "left").drop(_SALT)
