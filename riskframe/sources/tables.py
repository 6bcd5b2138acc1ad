"""Read tables by name from a data directory, or by path in Parquet or CSV format."""

import csv
import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.lending import LOAN_ID, LOAN_TYPES
from riskframe.sources import csv_files
from riskframe.sources.csv_files import CsvLayout
from riskframe.storage import (
    estimate_scan_bytes,
    find_first_data_file,
    new_scratch_path,
)

SMALL_SCAN_BYTES_PER_CORE = 16 * 2**20
# Maximum input size per micro-batch. A larger backlog is processed over multiple batches.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(8 * 2**30)}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in ``data_dir`` as the file or directory ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive processing. Large scans are returned unchanged.

    A small file often has a single row group, which only one task can read regardless of how the scan is split.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_scan_bytes(df) < parallelism * SMALL_SCAN_BYTES_PER_CORE
        else df
    )


def stream_parquet(
    spark: SparkSession, path: str, batch_limit: Mapping[str, str] = DEFAULT_BATCH_LIMIT
) -> DataFrame:
    """Read a Parquet table as a stream, processing existing files first and then new files as they arrive."""
    schema = spark.read.parquet(path).schema
    # The streaming file source requires a directory or glob pattern, but the table may be a single file.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return spark.readStream.schema(schema).options(**batch_limit).parquet(glob_pattern)


def read_data(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] = LOAN_TYPES,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Read Parquet or CSV data, detecting the format from the file extension. Fails if the path contains no data.

    CSV files use ``layout`` if given, or :func:`infer_csv_layout` otherwise. Parsing CSV is much slower than
    scanning Parquet, so the typed rows are materialized in the shared directory along with the malformed records.
    """
    if find_first_data_file(spark, path).endswith(".parquet"):
        return spark.read.parquet(path)
    layout = layout or infer_csv_layout(spark, path, column_types)
    valid_df, _ = csv_files.load_files(
        spark, path, new_scratch_path(spark, "csv-rows"), layout
    )
    return valid_df


def infer_csv_layout(
    spark: SparkSession, path: str, column_types: Mapping[str, str] = LOAN_TYPES
) -> CsvLayout:
    """Build a layout from the first file's header. Types not in ``column_types`` are inferred from all records."""
    layout = _layout_from_header(spark, find_first_data_file(spark, path))
    if any(name not in column_types for name in layout.types):
        inferred_types_df = csv_files.infer_types(
            csv_files.read_files(spark, path, layout), layout
        )
        column_types = {
            **dict(inferred_types_df.select("column_name", "data_type").collect()),
            **column_types,
        }
    return replace(layout, types={name: column_types[name] for name in layout.types})


def _layout_from_header(spark: SparkSession, path: str) -> CsvLayout:
    header = (
        spark.read.text(path, lineSep="\n")
        .first()
        .value.removeprefix(csv_files.BYTE_ORDER_MARK)
    )
    column_names = next(csv.reader([header]))
    if not column_names:
        raise ValueError(f"the CSV file {path} has no header")
    if len(set(column_names)) < len(column_names):
        raise ValueError(f"the CSV header of {path} repeats a column name")
    return CsvLayout(
        dict.fromkeys(column_names, "string"),
        key=LOAN_ID if LOAN_ID in column_names else None,
        line_end="\r\n" if header.endswith("\r") else "\n",
    )
