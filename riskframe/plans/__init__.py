"""Named queries over a lender's data directory.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The
directory contains the tables ``loans``, ``loan_csv``, ``incoming_loans``, ``accepted_loans``,
``rejected_applications`` and ``score_log`` as ``<name>.parquet``. Queries write any intermediate
output to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<query>.sql``, and the
tests check that the results match.
"""

from importlib.resources import files


def get_equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL that produces the same rows as the named query."""
    return (files(__name__) / "sql" / f"{query_name}.sql").read_text(encoding="utf-8")
