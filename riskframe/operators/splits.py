"""Deterministic random splits and cross-validation folds.

Rows are assigned by a hash of the seed and their key. The hash does not depend on row order or
partitioning, so a retried task makes the same assignments and duplicate rows stay together.
None of the splits shuffle the table.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, when, xxhash64

from riskframe.functions.columns import col

SPLIT = "split_name"
TRAIN = "train"
TEST = "test"
# Rows assigned to the train split but excluded as outliers.
OUTLIER = "outlier"
FOLD = "fold_no"
DEFAULT_SEED = 42
_BITS_PER_SCAN = 10


def hash_key(key: str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), col(key))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col(SPLIT).isin(*splits))


def random_split(
    df: DataFrame, key: str, train_share: float = 0.67, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``, assigning each key to train with probability ``train_share``, else test."""
    _validate_split_fraction(train_share)
    uniform = shiftrightunsigned(hash_key(key, seed, "split"), 11) / float(2**53)
    return df.withColumn(SPLIT, when(uniform < train_share, TRAIN).otherwise(TEST))


def exact_split(
    df: DataFrame, key: str, test_share: float = 0.33, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``, assigning exactly ``test_share`` of the rows (rounded up) to test.

    Keys must be unique.
    """
    _validate_split_fraction(test_share)
    # In floating point, 0.07 * 100 would round up to 8.
    test_fraction = Fraction(str(test_share))
    key_hash = hash_key(key, seed, "split")
    boundaries = _find_hashes_at_ranks(
        df, key_hash, lit(0), lambda n: [math.ceil(test_fraction * n)]
    )
    max_test_hash = boundaries[0][0] if boundaries else 0
    return df.withColumn(SPLIT, when(key_hash <= max_test_hash, TEST).otherwise(TRAIN))


def stratified_folds(
    df: DataFrame,
    key: str,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
    label: str = "label",
) -> DataFrame:
    """Add a 1-based ``fold_no``, stratified by a 0/1 label.

    Within each class, fold sizes differ by at most 1. Keys must be unique.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    key_hash = hash_key(key, seed, "fold")
    stratum = col(label).eqNullSafe(1)

    def get_fold_end_ranks(n: int) -> list[int]:
        return [math.ceil(Fraction(n * fold, n_folds)) for fold in range(1, n_folds)]

    above_boundary_flags = (
        ((stratum == stratum_value) & (key_hash > boundary)).cast("int")
        for stratum_value, boundaries in _find_hashes_at_ranks(
            df, key_hash, stratum, get_fold_end_ranks
        ).items()
        for boundary in boundaries
    )
    return df.withColumn(FOLD, sum(above_boundary_flags, lit(1)))


def _validate_split_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(f"a split's share must lie between 0 and 1, not {fraction}")


@dataclass
class _RadixSelectState:
    """Selection state for one target hash: its ``rank`` among the ``n_rows`` hashes sharing ``prefix``."""

    stratum: object
    rank: int
    prefix: int = 0
    n_rows: int = 0

    def narrow(self, buckets: Sequence[tuple[int, int]]) -> None:
        for self.prefix, self.n_rows in buckets:
            if self.rank <= self.n_rows:
                return
            self.rank -= self.n_rows


def _find_hashes_at_ranks(
    df: DataFrame,
    key_hash: Column,
    stratum: Column,
    get_ranks: Callable[[int], list[int]],
) -> dict[object, list[int]]:
    """Return the hashes at the 1-based ranks ``get_ranks(n)`` for each stratum of ``n`` rows.

    Uses radix selection: each scan buckets the hashes by their leading bits, and the next counts
    only within the buckets that contain a target rank. Each scan collects about a thousand counts
    per rank, and a trillion rows take four or five scans of the key column.
    """
    hashes_df = df.select(stratum.alias("stratum"), key_hash.alias("lot"))

    def count_buckets(
        candidates_df: DataFrame, shift: int
    ) -> dict[object, list[tuple[int, int]]]:
        buckets = defaultdict(list)
        counts_df = candidates_df.groupBy("stratum", shiftright("lot", shift)).count()
        for stratum_value, prefix, n_rows in sorted(counts_df.collect()):
            buckets[stratum_value].append((prefix, n_rows))
        return buckets

    shift = 64 - _BITS_PER_SCAN
    states = []
    for stratum_value, buckets in count_buckets(hashes_df, shift).items():
        for rank in get_ranks(sum(n_rows for _, n_rows in buckets)):
            states.append(_RadixSelectState(stratum_value, rank))
            states[-1].narrow(buckets)

    while states and shift > 0:
        fits_in_one_scan = max(state.n_rows for state in states) <= 2**_BITS_PER_SCAN
        step = shift if fits_in_one_scan else min(shift, _BITS_PER_SCAN)
        in_target_bucket = shiftright("lot", shift).isin(
            [state.prefix for state in states]
        )
        shift -= step
        buckets = count_buckets(hashes_df.filter(in_target_bucket), shift)
        for state in states:
            state.narrow(
                [b for b in buckets[state.stratum] if b[0] >> step == state.prefix]
            )

    hashes_by_stratum = defaultdict(list)
    for state in states:
        hashes_by_stratum[state.stratum].append(state.prefix)
    return dict(hashes_by_stratum)
