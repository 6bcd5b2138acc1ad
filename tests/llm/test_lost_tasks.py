"""File writers must not lose or duplicate records when tasks fail after producing their output."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from riskframe.llm.queries import token_round_trip, warc_round_trip
from riskframe.storage import list_child_names, get_shared_folder
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, lasting", [(token_round_trip, "token-shards"), (warc_round_trip, "warc")]
)
def test_task_retries_are_idempotent_and_leave_no_staging_tables(
    spark, small_dir, monkeypatch, query, lasting
):
    expected = query(spark, small_dir).collect()
    n_retries = spark.sparkContext.accumulator(0)

    def map_with_injected_failure(
        self, func, schema, map_in_arrow=DataFrame.mapInArrow
    ):
        def fail_once(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if (task_context.partitionId(), task_context.attemptNumber()) == (0, 0):
                raise ConnectionError("a failure staged by the test")
            n_retries.add(task_context.attemptNumber())

        return map_in_arrow(self, fail_once, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_with_injected_failure)
    assert_same_rows(query(spark, small_dir).collect(), expected)
    assert expected and n_retries.value >= 2

    dir_prefixes = {
        name.rpartition("-")[0]
        for name in list_child_names(spark, get_shared_folder(spark))
    }
    assert lasting in dir_prefixes and not dir_prefixes & {
        "tokenized",
        "warc-originals",
    }
