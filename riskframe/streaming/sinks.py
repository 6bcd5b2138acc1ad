"""Output sinks for streaming queries.

A sink is a folder that holds both the output and the checkpoint, so restarting the same job on the
same folder resumes it. Without an ``interval``, a query processes the available data and stops;
with one, such as ``"1 minute"``, it keeps running on a processing-time trigger.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.storage import VersionedFolder, read_json, write_json

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def append_rows(
    stream: DataFrame,
    folder: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's commit log provides exactly-once semantics."""
    with _stream_writer(stream, folder, interval) as writer:
        return writer.partitionBy(*partition_by).start(
            f"{folder}/rows", format="parquet"
        )


def read_appended_rows(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the rows committed so far by :func:`append_rows`."""
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the output of ``transform`` for each micro-batch, which is cached so it can be read repeatedly.

    Writes are idempotent: each batch is committed with its ID, so a replay after a failure is skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        versions = VersionedFolder(spark, f"{folder}/batches")
        last_batch_id = next(
            (
                read_json(spark, f"{path}/note.json")["batch_no"]
                for path in versions.committed()
            ),
            -1,
        )
        # Streaming state is only updated if every row is consumed, even when the batch is skipped.
        n_rows = batch_df.persist().count()
        try:
            if n_rows and batch_id > last_batch_id:
                with versions.new_version() as path:
                    transform(batch_df).write.parquet(f"{path}/rows")
                    write_json(spark, f"{path}/note.json", {"batch_no": batch_id})
        finally:
            batch_df.unpersist()

    with _stream_writer(stream, folder, interval) as writer:
        return writer.foreachBatch(append_batch).start()


def read_appended_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows committed so far by :func:`append_batches`."""
    version_paths = VersionedFolder(spark, f"{folder}/batches").committed()
    return spark.read.schema(schema).parquet(
        *(f"{path}/rows" for path in version_paths)
    )


def publish_totals(
    totals: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish a full snapshot of a small streaming aggregate after each micro-batch.

    A batch replayed after a failure publishes the same totals, so nothing is double-counted.
    """

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        with VersionedFolder(
            batch_df.sparkSession, f"{folder}/totals"
        ).new_version() as path:
            batch_df.write.parquet(path)

    with _stream_writer(totals, folder, interval) as writer:
        return writer.outputMode("complete").foreachBatch(write_snapshot).start()


def read_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot written by :func:`publish_totals`."""
    return spark.read.parquet(VersionedFolder(spark, f"{folder}/totals").latest())


@contextmanager
def _stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> Iterator[DataStreamWriter]:
    """Yield a configured stream writer, which must be started inside the ``with`` block.

    State keyed by loan version outgrows Spark's default on-heap state store, so RocksDB is used unless
    the session already sets a provider. The query copies the session config when it starts.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    conf = stream.sparkSession.conf
    configured_provider = conf.get(_STATE_STORE_SETTING, None)
    conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield stream.writeStream.option(
            "checkpointLocation", f"{folder}/progress"
        ).trigger(**trigger)
    finally:
        if configured_provider is None:
            conf.unset(_STATE_STORE_SETTING)
