"""Shared storage utilities: checkpoints, scratch tables and versioned directories with atomic commits.

All paths go through the Hadoop FileSystem API, so they may be on HDFS or an object store.
This module never deletes or overwrites files.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskframe-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet to allow column pruning and predicate pushdown."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a scan, based on file sizes. Does not read any rows."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_first_data_file(spark: SparkSession, pattern: str) -> str:
    """Return the first non-empty file at or under a path or glob pattern, without a full recursive listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def walk(statuses: Iterable) -> Iterator[str]:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory():
                yield from walk(file_system.globStatus(path.suffix("/[^._]*")))
            elif status.getLen():
                yield path.toString()

    matches = file_system.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"the data path {pattern} does not exist")
    for path in walk(matches):
        return path
    raise FileNotFoundError(f"the data path {pattern} holds no files")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """The names directly inside a folder; none if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class VersionedFolder:
    """A directory whose contents are replaced atomically by committing a new numbered version.

    A version is committed once its marker file exists. The marker is written last, so a failed
    write leaves the previous version current. Jobs that are still reading an older version are
    unaffected. Concurrent writers are not supported.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for version in sorted(self._numbers(), reverse=True):
            if exists(self.spark, f"{self._version(version)}/{self.MARKER}"):
                yield self._version(version)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        version_path = next(self.committed(), None)
        if version_path is None:
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return version_path

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an exception."""
        version_path = self._version(max(self._numbers(), default=0) + 1)
        yield version_path
        write_json(self.spark, f"{version_path}/{self.MARKER}", {})

    def _version(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _numbers(self) -> list[int]:
        names = list_child_names(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)]
