from pyspark.sql.functions import spark_partition_id

from riskframe.operators import duplicates
from tests.support import collect_sorted_rows


def test_dedupe_rows_limits_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 200)
    df = spark.range(4_000, numPartitions=3).selectExpr(
        "id", "double(if(id % 2 = 0, id, -1)) AS x"
    )
    deduplicated_df = duplicates.dedupe_rows(df, "id")
    assert collect_sorted_rows(deduplicated_df) == sorted(
        [(1, -1.0, 2_000), *((i, float(i), 1) for i in range(0, 4_000, 2))]
    )
    assert (
        deduplicated_df.groupBy(spark_partition_id())
        .count()
        .filter("count > 200")
        .isEmpty()
    )
