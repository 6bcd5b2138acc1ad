"""Generate a deliberately corrupted copy of the loan tables. All edge-case values are synthetic.

The copy has nulls and NaNs throughout, an all-null column, a constant column, one row duplicated to
make up a third of the rows, and strings that differ only in case, whitespace or Unicode normalization.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NON_NULLABLE_COLUMNS = {
    "loan_id",
    "application_id",
    "revision",
    "sent_at",
    "received_at",
    "model_name",
    "split_name",
    "scored_at",
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NaN",
    "null",
    "café",
    "café",
    "～",
    "\U0001f3e0",
    "Mar-2014\n",
    "7\n",
]
EDGE_CASE_RECORDS = [
    "",
    "loan_id",
    '"loan_id",x',
    "End of export",
    "12" + "," * 27,
    "13" + "," * 28,
    "1" * 19 + "," * 27,
    " 14" + "," * 27,
    '"15","1e3","""",Infinity,1d,#,"a\\",\\,"",null, 5. ,"x\r\ny","x\ry",,,"a,""b"",c",-.5e-1'
    + "," * 11,
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows = (
            _add_edge_case_records(rows)
            if name == "loan_csv"
            else _inject_dirty_data(name, rows, table.schema)
        )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _add_edge_case_records(rows: list[dict]) -> list[dict]:
    return rows + [
        {
            "record_id": i,
            "file_name": "odd file+1%.csv",
            "record_no": i,
            "record_text": text,
        }
        for i, text in enumerate(EDGE_CASE_RECORDS)
    ]


def _inject_dirty_data(
    table_name: str, rows: list[dict], schema: pa.Schema
) -> list[dict]:
    def get_edge_case_values(field: pa.Field) -> list:
        if pa.types.is_floating(field.type):
            return [None, float("nan")]
        if pa.types.is_string(field.type):
            return [None] * 5 + EDGE_CASE_TEXTS
        return [None, 2] if field.name == "label" else [None]

    for row in rows:
        # Seed by row key so that duplicate rows remain identical after corruption.
        rng = random.Random(
            repr([row[key] for key in sorted(NON_NULLABLE_COLUMNS) if key in row])
        )
        for field in schema:
            if field.name not in NON_NULLABLE_COLUMNS and rng.random() < 0.02:
                row[field.name] = rng.choice(get_edge_case_values(field))
        if table_name == "loans":
            row["application_type"] = "INDIVIDUAL"
            row["emp_length"] = None
            row["pub_rec_bankruptcies"] = 0.0

    duplicates = [dict(rows[3]) for _ in range(len(rows) // 2)]
    if table_name == "loans":
        duplicates = [row | {"loan_id": i} for i, row in enumerate(duplicates)]
    return rows + duplicates
