"""Read and write CSV files whose quoted fields may contain commas, doubled quotes and line breaks.

Fields are read as strings and cast afterwards, so an unparseable number becomes null instead of
invalidating the record. All readers produce *parsed records*, a DataFrame with these columns:

* ``file_name``;
* ``record_kind``: ``header``, ``malformed`` or ``data``;
* ``record_text``: the raw record, populated only for malformed records;
* ``fields``: a struct of the string values in file order, with nulls for empty fields.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_csv,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    replace,
    sort_array,
    struct,
    to_csv,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from riskframe.functions.text import is_decimal_number, parse_number
from riskframe.lending import LOAN_ID, LOAN_TYPES
from riskframe.operators.reshaping import create_literal_table
from riskframe.reporting import log
from riskframe.storage import estimate_scan_bytes

HEADER = "header"
MALFORMED = "malformed"
DATA = "data"
BYTE_ORDER_MARK = "\ufeff"
# Maximum file size processed without repartitioning. Defaults to twice the bytes per core, clamped to these limits.
WHOLE_FILE_SETTING = "spark.riskframe.csv.maxWholeFileBytes"
WHOLE_FILE_LIMITS = (32 * 2**20, 2**30)
BYTES_PER_TASK = 128 * 2**20

_RECORD_KEY_PATTERN = r"\A[0-9]{1,18}\z"
_CORRUPT_RECORD_COLUMN = "unsplit"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class CsvLayout:
    """The ordered column names and data types of a CSV file. The ``key`` field, if set, must be 1 to 18 digits.

    If ``checks_headers`` is true, a header with mismatched or reordered columns fails the job.
    Otherwise, headers are skipped without validation and fields are mapped by position.
    """

    types: Mapping[str, str]
    key: str | None = None
    line_end: str = "\n"
    checks_headers: bool = True

    def field(self, name: str) -> Column:
        """Return the raw string column for the named field of the parsed records."""
        return col(f"fields.f{list(self.types).index(name)}")

    def typed_columns(self) -> list[Column]:
        """Return the parsed fields cast to their declared types. Unparseable values become null."""

        def cast_field(raw_value: Column, data_type: str) -> Column:
            return (
                parse_number(raw_value)
                if data_type == "double"
                else raw_value.try_cast(data_type)
            )

        return [
            cast_field(self.field(name), data_type).alias(name)
            for name, data_type in self.types.items()
        ]


LOAN_LAYOUT = CsvLayout(LOAN_TYPES, key=LOAN_ID, checks_headers=False)


def write_files(records_df: DataFrame, output_dir: str) -> None:
    """Write ``(file_name, record_no, record_text)`` rows as CSV files to a new directory.

    Each file becomes a partition directory, ``file_name=<name>``, whose part files hold contiguous
    ranges of records, so no single task has to write or later read an entire large file.
    """
    sort_keys = ("file_name", "record_no")
    partitioned_df = records_df.select(*sort_keys, "record_text").repartitionByRange(
        *sort_keys
    )
    partitioned_df.sortWithinPartitions(*sort_keys).drop("record_no").write.partitionBy(
        "file_name"
    ).text(output_dir)


def read_files(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file, or all files under a directory, as parsed records.

    Each file is parsed by a single task because a split could start inside a quoted field, so very large exports
    should be delivered as multiple files. If any file is large, the records are repartitioned for downstream work.
    """
    raw_df = _parse_files(spark.read, path, layout)
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    total_bytes = estimate_scan_bytes(lines_df)
    if not lines_df.filter(
        col("_metadata.file_size") > _max_whole_file_bytes(spark, total_bytes)
    ).isEmpty():
        raw_df = raw_df.repartition(
            max(
                spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK + 1
            )
        )
    return _split_parsed(raw_df, layout)


def stream_files(reader: DataStreamReader, path: str, layout: CsvLayout) -> DataFrame:
    """Stream parsed records from files as they arrive under a directory. Each file is read by a single task."""
    return _split_parsed(_parse_files(reader, path, layout), layout)


def split_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Convert a batch or streaming DataFrame of ``(file_name, record_text)`` rows to parsed records."""
    parsed = from_csv("record_text", _text_schema(layout), _CSV_OPTIONS)
    # The explode blocks predicate pushdown, which would duplicate the parsing expression in downstream filters.
    fields = explode(array(parsed)).alias("fields")
    return _classify_records(
        records_df.select("file_name", "record_text", fields), layout
    )


def load_files(
    spark: SparkSession, csv_path: str, table_path: str, layout: CsvLayout = LOAN_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into Parquet and return the typed rows and the malformed records with their file names.

    The files are parsed once, and both results are read from partitions of the same new table.
    """
    record_kind = col("record_kind")
    metadata_columns = ("file_name", "record_text")
    records_df = read_files(spark, csv_path, layout).filter(record_kind != HEADER)
    typed_df = records_df.select(
        *layout.typed_columns(), *metadata_columns, record_kind
    )
    typed_df.write.partitionBy("record_kind").parquet(table_path)

    written_df = spark.read.schema(typed_df.schema).parquet(table_path)
    n_rows, n_malformed = written_df.agg(
        count_if(record_kind == DATA), count_if(record_kind == MALFORMED)
    ).first()
    log.info(
        "Loaded %d rows of %d columns into %s", n_rows, len(layout.types), table_path
    )
    log.info("Set %d malformed records aside", n_malformed)
    valid_df = written_df.filter(record_kind == DATA).drop(
        *metadata_columns, "record_kind"
    )
    return valid_df, written_df.filter(record_kind == MALFORMED).select(
        *metadata_columns
    )


def infer_types(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest ``data_type`` for each column from all well-formed parsed records.

    ``n_not_number`` counts the non-numeric values that prevent a column from being inferred as numeric.
    """
    values_df = records_df.filter(col("record_kind") == DATA).select(
        posexplode(array(*map(layout.field, layout.types))).alias("place", "text")
    )
    text = col("text")
    is_integer = col("is_number") & ~(
        text.contains(".") | text.contains("e") | text.contains("E")
    )
    integer_value = when(is_integer, text.try_cast("bigint"))
    counts_df = (
        values_df.withColumn("is_number", is_decimal_number(text))
        .withColumn("integer", integer_value)
        .groupBy((col("place") + 1).alias("column_pos"))
        .agg(
            count_if(text.isNull()).alias("n_empty"),
            count_if(~col("is_number")).alias("n_not_number"),
            count(text).alias("n_filled"),
            count("integer").alias("n_bigint"),
            count_if(col("integer").between(-(2**31), 2**31 - 1)).alias("n_int"),
        )
    )
    n_non_null = zeroifnull("n_filled")
    data_type = (
        when((n_non_null == 0) | (col("n_not_number") > 0), "string")
        .when(col("n_int") == n_non_null, "int")
        .when(col("n_bigint") == n_non_null, "bigint")
        .otherwise("double")
    )
    columns_df = create_literal_table(
        records_df.sparkSession,
        enumerate(layout.types, 1),
        "column_pos int, column_name string",
    )
    return columns_df.join(counts_df, "column_pos", "left").select(
        "column_name",
        "column_pos",
        data_type.alias("data_type"),
        *(zeroifnull(name).alias(name) for name in ("n_empty", "n_not_number")),
    )


def _max_whole_file_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the file size threshold for repartitioning. The shuffle only pays off if it avoids a straggler task."""
    min_bytes, max_bytes = WHOLE_FILE_LIMITS
    default_bytes = min(
        max(2 * total_bytes // spark.sparkContext.defaultParallelism, min_bytes),
        max_bytes,
    )
    return int(spark.conf.get(WHOLE_FILE_SETTING, str(default_bytes)))


def _parse_files(
    reader: DataFrameReader | DataStreamReader, path: str, layout: CsvLayout
) -> DataFrame:
    options = {
        "multiLine": True,
        "lineSep": layout.line_end,
        "recursiveFileLookup": True,
    }
    # Disable column pruning so Spark detects records with too few or too many fields.
    raw_df = reader.options(**_CSV_OPTIONS, **options, columnPruning=False).csv(
        path, _text_schema(layout)
    )
    return raw_df.select(_file_name().alias("file_name"), *raw_df.columns)


def _split_parsed(raw_df: DataFrame, layout: CsvLayout) -> DataFrame:
    column_names = raw_df.drop("file_name").columns
    fields = struct(*column_names[:-1])
    to_csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    records_df = raw_df.select(
        "file_name",
        coalesce(_CORRUPT_RECORD_COLUMN, to_csv(fields, to_csv_options)).alias(
            "record_text"
        ),
        struct(*column_names).alias("fields"),
    )
    return _classify_records(records_df, layout)


def _text_schema(layout: CsvLayout) -> str:
    return ", ".join(
        [
            *(f"f{i} string" for i in range(len(layout.types))),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )


def _file_name() -> Column:
    """Return the source file name, or the original file name for a part file written by :func:`write_files`."""
    partition_value = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )

    def unescape(text: Column) -> Column:
        return try_url_decode(replace(text, lit("+"), lit("%2B")))

    # File names are percent-encoded once in the URI, and a second time when used as a partition value.
    return coalesce(
        when(partition_value != "", unescape(unescape(partition_value))),
        unescape(col("_metadata.file_name")),
    )


def _is_header(layout: CsvLayout) -> Column:
    """Detect headers by the first column name. With ``checks_headers``, raise on mismatched or reordered headers."""
    column_names = list(layout.types)
    first_field, *other_fields = map(layout.field, column_names)
    first_field_matches = first_field.isin(
        column_names[0], BYTE_ORDER_MARK + column_names[0]
    )
    if not layout.checks_headers:
        return first_field_matches
    values = array(replace(first_field, lit(BYTE_ORDER_MARK)), *other_fields)
    is_permutation = values[0].isin(column_names) & (
        sort_array(values) == sort_array(lit(column_names))
    )
    message = concat(
        lit("a header of "),
        "file_name",
        lit(f" differs from the columns {','.join(column_names)}"),
    )
    return when(
        first_field_matches | is_permutation,
        when(values == lit(column_names), True).otherwise(raise_error(message)),
    )


def _classify_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    is_well_formed = col(f"fields.{_CORRUPT_RECORD_COLUMN}").isNull()
    if layout.key is not None:
        is_well_formed &= layout.field(layout.key).rlike(_RECORD_KEY_PATTERN)
    record_kind = (
        when(_is_header(layout), HEADER).when(is_well_formed, DATA).otherwise(MALFORMED)
    )
    # Without the explode, a filter on record_kind would reference every field and stall constraint propagation.
    classified_df = records_df.withColumn("record_kind", explode(array(record_kind)))
    record_text = when(col("record_kind") == MALFORMED, col("record_text"))
    return classified_df.select(
        "file_name", "record_kind", record_text.alias("record_text"), "fields"
    )
