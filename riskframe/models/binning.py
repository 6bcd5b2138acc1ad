"""Quantile binning that encodes each feature as one byte for tree learners."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, row_number, when

from riskframe.models.blocks import Block, to_matrix

MAX_BINS = 256
# Values are quantized to this precision for counting, which limits a feature to about a million distinct values.
_PRECISION_BITS = 12
# A task merges its buffered counts at this many entries, and flushes them if at least half as many remain.
_MOST_KEPT_VALUES = 2**21


@dataclass(frozen=True)
class Bins:
    """Bin edges for each feature: the ascending lower bounds of all bins except the first."""

    edges: list[list[float]]

    @classmethod
    def fit(cls, rows: DataFrame, max_bins: int) -> "Bins":
        """Fit roughly equal-frequency bins to the ``features`` of all rows.

        Low-cardinality features get one bin per value. Unlike a quantile sketch, counts give the same
        edges in any merge order, so training is deterministic regardless of partitioning.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie from 2 to {MAX_BINS}")
        partial_counts = rows.select("features").mapInArrow(
            _count_values, "feature int, value float, n long"
        )
        counts = partial_counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))

        feature_window = Window.partitionBy("feature")
        ordered_window = feature_window.orderBy("value")
        fraction_below = (F.sum("n").over(ordered_window) - col("n")) / F.sum("n").over(
            feature_window
        )
        is_low_cardinality = count("*").over(feature_window) <= max_bins
        bin_index = when(
            is_low_cardinality, row_number().over(ordered_window)
        ).otherwise(floor(max_bins * fraction_below))
        bins = (
            counts.withColumn("bin", bin_index)
            .groupBy("feature", "bin")
            .agg(F.min("value"))
        )

        edges: dict[int, list[float]] = {}
        for feature_index, _, edge in sorted(bins.collect()):
            edges.setdefault(feature_index, []).append(edge)
        return cls([feature_edges[1:] for feature_edges in edges.values()])

    @property
    def n_cuts(self) -> np.ndarray:
        """The number of candidate split points for each feature."""
        return np.array([len(feature_edges) for feature_edges in self.edges])

    def encode(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Encode feature vectors as a matrix of bin indices with one row per feature."""
        values = to_matrix(vectors).T
        codes = np.empty(values.shape, np.uint8)
        for feature_codes, edges, column in zip(codes, self.edges, values, strict=True):
            feature_codes[:] = np.searchsorted(np.float32(edges), column, side="right")
        return codes

    def pack(self, table: pa.Table) -> Block:
        """Pack training rows into a block of ``codes``, ``labels`` and ``lots``."""
        labels = table["label"].to_numpy().astype(np.int8)
        return Block(
            codes=self.encode(table["features"]),
            labels=labels,
            lots=table["lot"].to_numpy(),
        )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for batch in filter(len, batches):
        buffered_counts.append(_count_matrix_values(to_matrix(batch["features"])))
        if sum(map(len, buffered_counts)) >= _MOST_KEPT_VALUES:
            buffered_counts = _merge_counts(buffered_counts)
            if 2 * sum(map(len, buffered_counts)) >= _MOST_KEPT_VALUES:
                yield from buffered_counts
                buffered_counts = []
    if buffered_counts:
        yield from _merge_counts(buffered_counts)


def _count_matrix_values(matrix: np.ndarray) -> pa.RecordBatch:
    if not np.isfinite(matrix).all():
        raise ValueError("features must be finite numbers; fill missing values first")
    sorted_values = matrix.T.copy()
    sorted_values.sort()
    is_run_start = np.ones(sorted_values.shape, bool)
    is_run_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    mantissa, exponent = np.frexp(sorted_values.ravel()[run_starts])
    quantized = np.ldexp(
        np.floor(mantissa * 2**_PRECISION_BITS), exponent - _PRECISION_BITS
    )
    feature_ids = (run_starts // len(matrix)).astype(np.int32)
    return pa.record_batch(
        {
            "feature": feature_ids,
            "value": quantized,
            "n": np.diff(run_starts, append=matrix.size),
        }
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["feature", "value"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        sums.select(["feature", "value", "n_sum"])
        .rename_columns(counts[0].schema.names)
        .to_batches()
    )
