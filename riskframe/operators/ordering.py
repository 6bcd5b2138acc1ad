"""Running totals and row numbers over groups too large for one task.

A regular window sends a whole group to one task. Here rows are range-partitioned by group and
sort key, so a large group spans many ranges of similar size. Each range is then summed independently,
starting from an offset: the total of the group's preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    first,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from riskframe.functions.columns import col
from riskframe.operators.joins import Lookup
from riskframe.storage import checkpoint

SAMPLES_PER_RANGE = 100
_KEY = "_key"
_RANGE = "_range"
_IS_OFFSET_ROW = "_opening"
_POSITION = "_place"


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<name>`` (including the current row) and ``total_<name>`` for each value column.

    Rows are sorted by ``order`` ascending, nulls first. The sort key must be unique within a group, so
    aggregate duplicate keys first. This also prevents a hot key from skewing its range.
    """
    rows = checkpoint(df)
    n_ranges = rows.rdd.getNumPartitions()
    # Spark coalesces a small table into a single partition, which needs no offsets.
    if n_ranges <= 1:
        return _running_totals_single_range(
            rows.withColumn(_RANGE, spark_partition_id()), by, order, value_cols
        ).drop(_RANGE)
    return _running_totals_across_ranges(
        _assign_range_ids(rows, [*by, *order], n_ranges), by, order, value_cols
    ).drop(_RANGE)


def _assign_range_ids(
    df: DataFrame, order: Sequence[Column | str], n_ranges: int
) -> DataFrame:
    """Assign range ids by binary search over sampled boundaries, so that only the window shuffles the rows."""
    sort_cols = (
        col(sort_col) if isinstance(sort_col, str) else sort_col for sort_col in order
    )
    keyed_df = df.withColumn(
        _KEY, struct(*(sort_col.alias(f"k{i}") for i, sort_col in enumerate(sort_cols)))
    )
    sample = keyed_df.select(_KEY).sample(
        min(SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1), 1.0), seed=0
    )
    min_keys = (
        sample.repartitionByRange(n_ranges, _KEY)
        .groupBy(spark_partition_id())
        .agg(F.min(_KEY).alias(_KEY))
    )
    boundaries_json = min_keys.agg(to_json(sort_array(collect_list(_KEY)))).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(keyed_df.schema[_KEY].dataType)
    )

    ranged_df = keyed_df.withColumn(_RANGE, lit(0))
    for bit in reversed(range((n_ranges - 1).bit_length())):
        candidate_id = F.col(_RANGE) + 2**bit
        meets_lower_bound = get(boundaries, candidate_id) <= F.col(_KEY)
        ranged_df = ranged_df.withColumn(
            _RANGE, when(meets_lower_bound, candidate_id).otherwise(F.col(_RANGE))
        )
    return ranged_df.drop(_KEY)


def _running_totals_single_range(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*by, _RANGE).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranged_df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in value_cols),
    )


def _running_totals_across_ranges(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(_RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        ranged_df.groupBy(*by, _RANGE)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *by,
            _RANGE,
            lit(True).alias(_IS_OFFSET_ROW),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy(*by, _RANGE)
        .orderBy(F.col(_IS_OFFSET_ROW).asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged_df.unionByName(offsets, allowMissingColumns=True)
        .select(
            *ranged_df.columns,
            _IS_OFFSET_ROW,
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                first(f"total_{name}").over(running_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
        .filter(F.col(_IS_OFFSET_ROW).isNull())
        .drop(_IS_OFFSET_ROW)
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``sort_pos`` (the 1-based row number within the group) and ``group_size``."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {_RANGE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    if indexed_df.rdd.getNumPartitions() <= 1:
        totals = _running_totals_single_range(
            indexed_df.withColumn("rows", lit(1).cast("long")),
            by,
            [_POSITION],
            ["rows"],
        )
        return totals.select(*df.columns, "running_rows", "total_rows").toDF(
            *df.columns, "sort_pos", "group_size"
        )

    # Ids are consecutive within a range, so adding an offset per (group, range) avoids reshuffling the rows.
    window = Window.partitionBy(*by)
    n_before = F.sum("n").over(window.orderBy(_RANGE)) - F.col("n")
    range_stats = indexed_df.groupBy(*by, _RANGE).agg(
        count("*").alias("n"), F.min(_POSITION).alias(_POSITION)
    )
    offset = (n_before + 1 - F.col(_POSITION)).alias(_IS_OFFSET_ROW)
    size = F.sum("n").over(window).alias("group_size")
    offsets = Lookup.measured(
        range_stats.select(*by, _RANGE, offset, size), [*by, _RANGE]
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*offsets.on)
    offsets_df = offsets.table.select(
        join_key.alias(_RANGE), _IS_OFFSET_ROW, "group_size"
    )
    joined_df = indexed_df.withColumn(_RANGE, join_key).join(
        broadcast(offsets_df) if offsets.is_small else offsets_df, _RANGE
    )
    return joined_df.select(
        *df.columns,
        (F.col(_POSITION) + F.col(_IS_OFFSET_ROW)).alias("sort_pos"),
        "group_size",
    )


def head(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered in a leading ``sort_pos``. Each task keeps only its local top ``n``."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("sort_pos"), "*")
