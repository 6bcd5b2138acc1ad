from importlib.resources import files

import duckdb
import pytest

from riskframe.llm import queries
from tests.support import assert_same_rows

SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (files("riskframe.llm") / "sql").iterdir()
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_equivalent_sql(spark, medium_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
    actual = getattr(queries, name)(spark, medium_dir)
    expected = connection.sql(queries.get_equivalent_sql(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
