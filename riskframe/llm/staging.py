"""Staging tables for intermediate results in multi-step jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskframe.storage import new_scratch_path

STAGING_SPARK_CONF = {
    # Without this, shuffle files from every step accumulate until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, since several copies of each text batch are in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_intermediate_paths: ContextVar[list[str]] = ContextVar("made_on_the_way")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and return the staged table.

    Spark then knows the table's size and can split skewed join keys, which it cannot do for an unmaterialized
    aggregate. ``STAGING_SPARK_CONF`` is applied to the session for the duration of the write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    original_conf = {name: spark.conf.get(name) for name in STAGING_SPARK_CONF}
    try:
        for name, value in STAGING_SPARK_CONF.items():
            spark.conf.set(name, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_cleanup(build_df: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage the result of ``build_df``, then delete the intermediate tables it created with :func:`stage`."""
    with _track_staged_paths() as paths:
        result = build_df()
    staged = stage(result, purpose)
    _delete_paths(result.sparkSession, paths)
    return staged


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables created by :func:`stage` within this context on exit, even if an exception is raised."""
    with _track_staged_paths() as paths:
        try:
            yield
        finally:
            _delete_paths(spark, paths)


@contextmanager
def _track_staged_paths() -> Iterator[list[str]]:
    paths: list[str] = []
    reset_token = _intermediate_paths.set(paths)
    try:
        yield paths
    finally:
        _intermediate_paths.reset(reset_token)


def _delete_paths(spark: SparkSession, paths: list[str]) -> None:
    for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
