"""Training rows packed into NumPy blocks for iterative algorithms.

Each element of the underlying RDD holds thousands of training rows, so each pass avoids both
per-row serialization between the JVM and Python and query planning overhead.
"""

import gc
import math
import pickle
from collections.abc import Callable, Container, Hashable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from types import SimpleNamespace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.storage import get_shared_folder

ROWS_PER_BLOCK = 32_000
ROWS_PER_CHUNK = 4_000
MIN_TASKS = 2
MIN_ROWS_PER_TASK = 16_000
MAX_ROWS_PER_TASK = 2_000_000
# Maximum number of partial aggregates merged by a single task or the driver.
FAN_IN = 32
# Partial aggregates that may exceed this size are reduced on executors and never collected to the driver.
MAX_COLLECTED_BYTES = 16 * 2**20
# Per-model budget for partial aggregates collected to the driver across all passes.
COLLECTED_BYTES_PER_MODEL = 384 * 2**20
# Aggregate size that justifies an additional reducer.
BYTES_PER_REDUCER = 2**20
# A lost partition is recomputed by replaying at most this many updates from the last checkpoint.
UPDATES_PER_CHECKPOINT = 10
_GC_OBJECT_THRESHOLD = 10_000

# A block is a plain namespace of arrays, so it can be deserialized without importing this package.
Block = SimpleNamespace
Aggregates = list[np.ndarray]
T = TypeVar("T")


def task_count(spark: SparkSession, n_rows: int, work_per_row: float = 1) -> int:
    """Return a partition count that keeps the cores busy without making tasks too small or too large."""
    cores = spark.sparkContext.defaultParallelism
    preferred = min(cores, math.ceil(n_rows * work_per_row / MIN_ROWS_PER_TASK))
    required = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    # Every pass waits for its last wave of tasks, so round up to avoid idle cores in that wave.
    return max(
        MIN_TASKS,
        preferred,
        required if required <= cores else math.ceil(required / cores) * cores,
    )


def count_rows_by_class(
    rows: DataFrame, *by: str, n_classes: int = 2
) -> dict[tuple, int]:
    """Count rows per ``(*by, label)``. Raise ``ValueError`` on empty input or a missing or invalid label."""
    label = when(col("label").isin(*range(n_classes)), col("label").cast("int"))
    counts = {
        tuple(group): n for *group, n in rows.groupBy(*by, label).count().collect()
    }
    if not counts or any(group[-1] is None for group in counts):
        raise ValueError(
            f"training needs rows, and each must have the label {' or '.join(map(str, range(n_classes)))}"
        )
    return counts


def float_features() -> Column:
    return col("features").cast("array<float>")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a float32 matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float32, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_slices(n_rows: int, size: int | None = None) -> Iterator[slice]:
    """Yield row slices small enough for the working arrays to fit in the CPU cache."""
    size = size or ROWS_PER_CHUNK
    return (slice(start, start + size) for start in range(0, n_rows, size))


def add_up(parts: Iterable[Aggregates]) -> Aggregates:
    """Sum lists of arrays element-wise, skipping empty lists."""
    total = []
    for part in filter(None, parts):
        total = (
            [np.add(a, b, dtype=np.float64) for a, b in zip(total, part, strict=True)]
            if total
            else part
        )
    return total


def random_uint64(lots: np.ndarray, draw_idx: int) -> np.ndarray:
    """Return the SplitMix64 output at position ``draw_idx`` for each per-row seed in ``lots``."""
    state = lots.view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (draw_idx + 1) % 2**64
    )
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def random_uniform(lots: np.ndarray, draw_idx: int) -> np.ndarray:
    """Return the output of :func:`random_uint64` scaled to uniform floats in [0, 1)."""
    return (random_uint64(lots, draw_idx) >> 11) / 2.0**53


def pack_blocks(
    rows: DataFrame, pack_fn: Callable[[pa.Table], Block], apart: str | None = None
) -> RDD:
    """Pack each partition into blocks. For rows sorted by the column ``apart``, each block has one value of it."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _split_batches_by_value(batches, apart), key=lambda item: item[0]
        ):
            for table in _rebatch(batch for _, batch in group):
                yield pa.record_batch(
                    {"payload": [pickle.dumps(pack_fn(table), pickle.HIGHEST_PROTOCOL)]}
                )

    return rows.mapInArrow(pack_partition, "payload binary").rdd.map(
        lambda row: pickle.loads(row.payload)
    )


def replicate_blocks(blocks: RDD, n_copies: int) -> RDD:
    """Replicate the blocks without changing the partition count, which must be a multiple of ``n_copies``.

    Partition ``i`` holds a shard of replica ``i % n_copies``.
    """
    if n_copies == 1:
        return blocks

    def key_by_target_partition(
        partition_id: int, partition: Iterator[Block]
    ) -> Iterator[tuple[int, Block]]:
        base_id = partition_id - partition_id % n_copies
        return (
            (base_id + replica_idx, block)
            for block in partition
            for replica_idx in range(n_copies)
        )

    return (
        blocks.mapPartitionsWithIndex(key_by_target_partition)
        .partitionBy(blocks.getNumPartitions(), int)
        .values()
    )


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate the ``records``, ``labels`` and ``lots`` of several blocks into a single block."""
    names = "records", "labels", "lots"
    return Block(
        **{
            name: np.concatenate([getattr(block, name) for block in blocks])
            for name in names
        }
    )


def prepickle(func: Callable[..., T]) -> Callable[..., T]:
    """Pickle a function once and return a wrapper, so its code is not serialized again on every pass."""
    payload = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(payload)(*args)


class Blocks:
    """A cached RDD of blocks backed by a reliable checkpoint. Use as a context manager to unpersist on exit.

    Set ``dense`` for blocks that are already compact: they are cached uncompressed, so passes skip decompression.
    """

    def __init__(
        self, spark: SparkSession, blocks: RDD, n_models: int = 1, dense: bool = False
    ):
        get_shared_folder(spark)
        self._level = (
            StorageLevel.MEMORY_AND_DISK_DESER
            if dense
            else StorageLevel.MEMORY_AND_DISK
        )
        self.n_tasks = blocks.getNumPartitions()
        self._most_reducers = max(self.n_tasks, spark.sparkContext.defaultParallelism)
        self._collectable_bytes = n_models * COLLECTED_BYTES_PER_MODEL
        self._n_updates = 0
        self._versions: list[RDD] = []
        self._shuffles: list[RDD] = []
        self._original = blocks
        self._keep(blocks, reliably=True)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._forget(keep=0)
        self._release(keep=0)

    def total(
        self,
        agg_fn: Callable[[Iterator[Block]], T],
        combine_fn: Callable[[Iterable[T]], T] = add_up,
    ) -> T:
        """Aggregate each partition in a single pass and combine the results with a tree reduction."""
        partials = self._each_partition(lambda blocks: [agg_fn(blocks)])
        depth = math.ceil(math.log(max(self.n_tasks, 2), FAN_IN))
        total = (
            partials.treeReduce(lambda a, b: combine_fn([a, b]), depth)
            if self.n_tasks
            else combine_fn([])
        )
        self._release(keep=1)
        return total

    def decide(
        self,
        agg_fn: Callable[[Iterator[Block]], Iterable[tuple[Hashable, T]]],
        merge_fn: Callable[[T, T], T],
        select_fn: Callable[[Hashable, T], object],
        n_bytes: int,
    ) -> dict:
        """Reduce per-partition aggregates by key in a single pass and return ``select_fn(key, total)`` for each key.

        ``n_bytes`` is an upper bound on the size of one partition's aggregates. Selection runs on executors, unless
        the data has at most ``MIN_TASKS`` partitions and the aggregates fit the collection budget. In that case it
        runs on the driver, which saves the second stage.
        """
        partials = self._each_partition(agg_fn)
        n_partials = self.n_tasks
        if n_partials <= MIN_TASKS and n_partials * n_bytes <= min(
            MAX_COLLECTED_BYTES, self._collectable_bytes
        ):
            self._collectable_bytes -= n_partials * n_bytes
            results = {
                key: select_fn(key, total)
                for key, total in partials.reduceByKeyLocally(merge_fn).items()
            }
        else:
            shuffled = self._shuffled(
                partials, merge_fn, max(n_bytes // BYTES_PER_REDUCER, 1)
            )
            results = _reduce_and_select(shuffled, merge_fn, select_fn)
            shuffled.cleanShuffleDependencies()
        self._release(keep=1)
        return results

    def decide_with_earlier(
        self,
        agg_fn: Callable[[Iterator[Block]], Iterable[tuple[Hashable, T]]],
        merge_fn: Callable[[T, T], T],
        select_fn: Callable[[Hashable, T], object],
        keys: Container[Hashable],
        n_previous_passes: int,
        n_reducers: int,
    ) -> dict:
        """Like :meth:`decide`, but the totals for ``keys`` also include the last ``n_previous_passes`` such passes.

        Previous aggregates are read from their shuffle output, which needs no extra stage as long as ``n_reducers``
        is unchanged. Shuffle output from older passes is cleaned up.
        """
        self._forget(keep=n_previous_passes)
        self._shuffles.append(
            self._shuffled(self._each_partition(agg_fn), merge_fn, n_reducers)
        )
        results = _reduce_and_select(
            reduce(RDD.union, self._shuffles).filter(lambda item: item[0] in keys),
            merge_fn,
            select_fn,
        )
        self._release(keep=1)
        return results

    def update(self, update_fn: Callable[[Block], Block], effort: float = 1) -> None:
        """Lazily replace every block with ``update_fn(block)``, to be evaluated in the next pass.

        ``effort`` is the update's weight towards the checkpoint interval. Use a fraction if it is cheap to recompute.
        """
        self._n_updates += effort
        self._keep(
            self._each_partition(partial(map, update_fn)),
            self._n_updates >= UPDATES_PER_CHECKPOINT,
        )

    def rewind(self) -> None:
        """Revert to the original blocks. Later passes do not depend on anything the updates used."""
        if self._versions[-1] is not self._original:
            self._release(keep=0)
            self._n_updates = 0
            self._versions.append(self._original)

    def _each_partition(self, func: Callable[[Iterator[Block]], Iterable]) -> RDD:
        def process_partition(blocks: Iterator[Block]) -> Iterable:
            # PySpark runs GC after each task, and scanning the loaded modules takes longer than a small task.
            if len(gc.get_objects(generation=2)) > _GC_OBJECT_THRESHOLD:
                gc.freeze()
            return func(blocks)

        return self._versions[-1].mapPartitions(process_partition)

    def _shuffled(
        self, partials: RDD, merge_fn: Callable[[T, T], T], n_reducers: int
    ) -> RDD:
        """Pre-aggregate to at most ``FAN_IN`` partial aggregates per key, then partition by key."""
        keyed = partials.mapPartitionsWithIndex(
            lambda idx, items: (((key, idx), value) for key, value in items)
        )
        n_partials = self.n_tasks
        while n_partials > FAN_IN:
            rekeyed = keyed.map(
                lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
            )
            n_partials = math.ceil(n_partials / FAN_IN)
            keyed = rekeyed.reduceByKey(
                merge_fn, min(n_partials * n_reducers, self._most_reducers)
            )
        return keyed.map(lambda item: (item[0][0], item[1])).partitionBy(
            min(n_reducers, self._most_reducers)
        )

    def _forget(self, keep: int) -> None:
        while len(self._shuffles) > keep:
            self._shuffles.pop(0).cleanShuffleDependencies()

    def _keep(self, blocks: RDD, reliably: bool) -> None:
        self._versions.append(blocks.persist(self._level))
        if reliably:
            self._n_updates = 0
            blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()


def _reduce_and_select(
    partials: RDD,
    merge_fn: Callable[[T, T], T],
    select_fn: Callable[[Hashable, T], object],
) -> dict:
    totals = partials.reduceByKey(merge_fn, partials.getNumPartitions())
    return totals.map(lambda item: (item[0], select_fn(*item))).collectAsMap()


def _split_batches_by_value(
    batches: Iterable[pa.RecordBatch], column: str | None
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split batches wherever ``column`` changes value, yielding ``(value, batch)`` pairs."""
    for batch in filter(len, batches):
        values = batch[column].to_numpy() if column else np.zeros(len(batch))
        for start, stop in pairwise(
            [0, *(1 + np.flatnonzero(np.diff(values))), len(batch)]
        ):
            yield values[start], batch[start:stop]


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``ROWS_PER_BLOCK`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= ROWS_PER_BLOCK:
            yield table.slice(0, ROWS_PER_BLOCK)
            table = table.slice(ROWS_PER_BLOCK)
        buffered = list(filter(len, table.to_batches()))
    if buffered:
        yield pa.Table.from_batches(buffered)
