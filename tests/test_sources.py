"""Tests for reading CSV files and tables. The malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from riskframe.sources.csv_files import (
    WHOLE_FILE_SETTING,
    CsvLayout,
    load_files,
    read_files,
    write_files,
)
from riskframe.sources.tables import read_data
from tests.support import get_physical_plan, collect_sorted_rows

LAYOUT = CsvLayout({"id": "bigint", "amount": "double", "note": "string"}, key="id")
RECORDS = [
    "id,amount,note",
    '1,2.5,"two\r\nlines, ""quoted"" \\"',
    "2,18.5%, null ",
    "id,amount,note",
    "3,,",
    "4,1",
    "5,1,x,y",
    "pending,1,x",
]


def test_csv_round_trip_quarantines_malformed_records(
    spark, table, tmp_path, many_partitions
):
    file_name = "odd name+1%.csv"
    records_df = table(
        "file_name string, record_no int, record_text string",
        [(file_name, *r) for r in enumerate(RECORDS)],
    )
    write_files(records_df, f"{tmp_path}/csv")
    valid_df, malformed_df = load_files(
        spark, f"{tmp_path}/csv", f"{tmp_path}/table", LAYOUT
    )
    assert collect_sorted_rows(valid_df) == [
        (1, 2.5, 'two\r\nlines, "quoted" \\'),
        (2, None, " null "),
        (3, None, None),
    ]
    assert collect_sorted_rows(malformed_df) == [
        (file_name, "4,1"),
        (file_name, "5,1,x,y"),
        (file_name, "pending,1,x"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_are_split_across_partitions(spark, tmp_path, configure, line_end):
    rng = random.Random(0)
    layout = CsvLayout(LAYOUT.types, LAYOUT.key, line_end)
    fragments = ['"', ",", "\n", "\r\n", "\n\n", "é", "\\", '7,1,"looks like a record"']
    rows = [
        (i, i / 2, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for i in range(1_500)
    ]
    for file_name, file_rows in {
        "large": rows[:900],
        "also large": rows[900:1_490],
        "small": rows[1_490:],
    }.items():
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8") as file:
            csv.writer(
                file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
            ).writerows([layout.types, *file_rows])

    configure(WHOLE_FILE_SETTING, "5000")
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    records_df = read_files(spark, str(tmp_path), layout)
    assert (
        collect_sorted_rows(
            records_df.filter("record_kind != 'header'").select(*layout.typed_columns())
        )
        == rows
    )
    assert (
        records_df.filter("file_name = 'large'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )


@pytest.mark.parametrize(
    ("note", "is_regular"),
    [
        ('55" tv', True),
        ('a ""b"" "c', True),
        (' "blank first', True),
        ('"' + "a line of a record that is longer than a block\n" * 200 + '"', True),
        ('"closed" too early', False),
        ('"never closed', False),
    ],
    ids=lambda value: str(value)[:16],
)
def test_stray_quotes_parse_identically_in_whole_file_and_split_reads(
    spark, tmp_path, configure, note, is_regular
):
    lines = [f"{i},1,{note if i == 9 else 'plain'}\n" for i in range(1_000)]
    (tmp_path / "export.csv").write_text("".join(lines))
    whole_file_rows = collect_sorted_rows(read_files(spark, str(tmp_path), LAYOUT))

    configure(WHOLE_FILE_SETTING, "0")
    configure("spark.sql.files.maxPartitionBytes", "2000")
    records_df = read_files(spark, str(tmp_path), LAYOUT)
    assert collect_sorted_rows(records_df) == whole_file_rows
    assert records_df.select(spark_partition_id()).distinct().count() > 1
    assert len(whole_file_rows) == 1_000 or not is_regular


def test_large_file_is_parsed_in_one_scan_without_python_udfs(
    spark, tmp_path, configure
):
    (tmp_path / "export.csv").write_text(
        "".join(f'{i},1,"two\nlines"\n' for i in range(100))
    )
    configure(WHOLE_FILE_SETTING, "0")
    df = read_files(spark, str(tmp_path), LAYOUT).select(*LAYOUT.typed_columns())
    assert get_physical_plan(df).count(
        "FileScan"
    ) == 1 and "Arrow" not in get_physical_plan(df)
    assert collect_sorted_rows(df) == [(i, 1.0, "two\nlines") for i in range(100)]


@pytest.mark.parametrize(
    "header", ["loan_id,annual_inc,dti", "dti,loan_id,annual_inc", "loan_id,dti,income"]
)
@pytest.mark.parametrize("largest_whole_file", ["0", "1000"])
def test_rejects_files_with_mismatched_headers(
    spark, tmp_path, configure, header, largest_whole_file
):
    configure(WHOLE_FILE_SETTING, largest_whole_file)
    (tmp_path / "a.csv").write_text("loan_id,dti,annual_inc\n1,12,50000\n")
    (tmp_path / "b.csv").write_text(f"{header}\n2,3,4\n")
    with pytest.raises(PySparkException, match="header of b.csv differs"):
        read_data(spark, str(tmp_path))


def test_infers_unknown_column_types_from_all_records(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "﻿small,large,real,mixed,dti\r\n1,1,1,1,n/a\r\n2,3000000000,1e3,x,7\r\n".encode()
    )
    df = read_data(spark, str(path))
    assert (
        df.schema.simpleString()
        == "struct<small:int,large:bigint,real:double,mixed:string,dti:double>"
    )
    assert collect_sorted_rows(df) == [
        (1, 1, 1.0, "1", None),
        (2, 3_000_000_000, 1000.0, "x", 7.0),
    ]


def test_detects_parquet_directory(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    assert read_data(spark, f"{tmp_path}/table").count() == 3


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_data(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(FileNotFoundError, match="holds no files"):
        read_data(spark, str(tmp_path))
    (tmp_path / "twice.csv").write_text("a,a\n1,2\n")
    with pytest.raises(ValueError, match="repeats a column name"):
        read_data(spark, str(tmp_path))
