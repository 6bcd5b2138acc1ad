import pytest

from riskframe.llm.staging import (
    STAGING_SPARK_CONF,
    stage,
    stage_with_cleanup,
    temporary_tables,
)
from riskframe.storage import exists


def test_cleanup_removes_only_intermediate_tables(spark):
    original_conf = list(map(spark.conf.get, STAGING_SPARK_CONF))
    existing_df = stage(spark.range(5), "earlier")
    temp_files = []

    def build_result():
        intermediate_df = stage(existing_df.filter("id > 1"), "between")
        temp_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        stage_with_cleanup(build_result, "result").count() == 3
        and existing_df.count() == 5
    )
    assert temp_files and not any(exists(spark, path) for path in temp_files)
    assert list(map(spark.conf.get, STAGING_SPARK_CONF)) == original_conf


def test_removes_temporary_tables_on_error(spark):
    existing_df = stage(spark.range(5), "earlier")
    with pytest.raises(ConnectionError), temporary_tables(spark):
        temp_files = stage(existing_df, "between").inputFiles()
        raise ConnectionError("a failure staged by the test")
    assert (
        temp_files
        and not any(exists(spark, path) for path in temp_files)
        and existing_df.count() == 5
    )
