"""Tests that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from riskframe.plans import get_equivalent_sql
from riskframe.plans.catalog import get_named_queries
from tests.support import assert_same_rows, computed_ahead, connect_duckdb

SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in (files("riskframe.plans") / "sql").iterdir()
)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(spark, data_dir, awkward_dir):
    # The edge-case tables are tiny, so they only span multiple partitions when AQE coalescing is disabled.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", data_dir != awkward_dir
    )

    def run_query(name):
        result_df = get_named_queries()[name](session, data_dir)
        return result_df.columns, result_df.collect()

    with computed_ahead(run_query, SQL_QUERY_NAMES) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_duckdb(run, data_dir, name):
    columns, rows = run(name)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(name))
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
