"""Test that streaming matches batch results regardless of micro-batch boundaries, ordering, restarts or replays."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskframe.features.scaling import compute_column_stats
from riskframe.lending import NUMERIC_FIELDS
from riskframe.operators.cleaning import remove_outliers
from riskframe.plans import cleaning, feeds
from riskframe.sources.csv_files import LOAN_LAYOUT, stream_files
from riskframe.sources.tables import read_table, stream_parquet
from riskframe.streaming import monitoring
from riskframe.streaming.feature_table import FeatureTable, merge_backlog
from riskframe.streaming.ingest import LoanIngestTable
from riskframe.streaming.sinks import publish_totals, read_published_totals
from tests.support import assert_same_rows


def delete_last_commit(sink_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(sink_dir, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def run_with_restarts(spark, source_path: str, work_dir: Path, start_query) -> str:
    """Stream a table in three interleaved batches, newest rows first, simulating a crash after the second."""
    arrow_table = pq.read_table(source_path)
    input_dir = work_dir / "inbox"
    sink_dir = str(work_dir / "sink")
    input_dir.mkdir()
    for i in range(3):
        pq.write_table(
            arrow_table.take(list(range(len(arrow_table) - 1 - i, -1, -3))),
            input_dir / f"{i}.parquet",
        )
        start_query(stream_parquet(spark, str(input_dir)), sink_dir).awaitTermination()
        if i == 1:
            delete_last_commit(sink_dir)
    return sink_dir


@pytest.mark.parametrize("name", ["incoming_loans", "score_log"])
def test_daily_totals_count_late_rows_exactly_once(
    spark, small_dir, loans, tmp_path, name
):
    def aggregate(df):
        return (
            monitoring.daily_accuracy(df)
            if name == "score_log"
            else monitoring.daily_quality(df, loans)
        )

    source_path = f"{small_dir}/{name}.parquet"
    sink = run_with_restarts(
        spark,
        source_path,
        tmp_path,
        lambda df, path: publish_totals(aggregate(df), path),
    )
    assert_same_rows(
        read_published_totals(spark, sink).collect(),
        aggregate(read_table(spark, small_dir, name)).collect(),
    )


def test_csv_files_are_ingested_exactly_once(spark, small_dir, tmp_path):
    records = pd.read_parquet(f"{small_dir}/loan_csv.parquet").sort_values("record_no")
    files = list(records.groupby("file_name").record_text)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest_table = LoanIngestTable(spark, f"{tmp_path}/intake")
    for batch in (files[::2], files[1::2]):
        for file_name, csv_records in batch:
            (input_dir / file_name).write_bytes(
                "".join(f"{record}\n" for record in csv_records).encode()
            )
        ingest_table.start(
            stream_files(spark.readStream, str(input_dir), LOAN_LAYOUT)
        ).awaitTermination()
        delete_last_commit(ingest_table.folder)

    ledger = ingest_table.ledger().collect()
    assert_same_rows(ledger, feeds.stream_csv_ingest(spark, small_dir).collect())
    assert_same_rows(
        ingest_table.loans().collect(),
        remove_outliers(cleaning.csv_load(spark, small_dir)).collect(),
    )
    assert (
        ingest_table.malformed().count() == sum(row.n_malformed for row in ledger) > 0
    )


def test_upsert_ignores_stale_revisions(spark, table, tmp_path):
    def make_batch(*rows):
        return table("loan_id long, revision int, dti double", list(rows))

    features = FeatureTable(
        spark,
        str(tmp_path),
        compute_column_stats(make_batch((0, 1, 8.0)), ["dti"]),
        max_pending=2,
    )
    features.merge(make_batch((1, 2, 20.0), (1, 2, 20.0), (2, 1, 5.0)), border=1)
    for _ in range(2):
        features.merge(make_batch((1, 1, 10.0), (2, 2, None)), border=2)
    features.merge(make_batch((3, 1, 60.0), (2, 1, 5.0)), border=3)
    assert features.border() == 3
    assert_same_rows(
        features.read().collect(),
        [(1, 2, True, 20.0), (2, 2, False, 8.0), (3, 1, False, 60.0)],
    )


@pytest.mark.parametrize("n_later_deliveries", [2, 4])
def test_merge_backlog_resumes_after_failure(
    spark, small_dir, loans, incoming, tmp_path, n_later_deliveries
):
    class FailingFeatureTable(FeatureTable):
        def merge(self, df, border):
            if self.border() is not None:
                raise InterruptedError
            super().merge(df, border)

    column_stats = compute_column_stats(loans, NUMERIC_FIELDS)
    with pytest.raises(InterruptedError):
        merge_backlog(
            FailingFeatureTable(spark, str(tmp_path), column_stats),
            incoming,
            n_deliveries=4,
        )
    resumed_table = FeatureTable(spark, str(tmp_path), column_stats)
    assert 0 < resumed_table.read().count() < incoming.count() / 2
    merge_backlog(resumed_table, incoming, n_later_deliveries)
    assert_same_rows(
        resumed_table.read().collect(),
        feeds.incoming_features_upsert(spark, small_dir).collect(),
    )


def test_merge_backlog_ingests_new_rows_incrementally(spark, tmp_path):
    ts_expr = "timestamp_ntz'2019-01-01 00:00:00.000001' + make_dt_interval(0, 0, 0, id div 7)"
    feed_df = spark.range(200).selectExpr(
        "id AS loan_id", "1 AS revision", "1D AS dti", f"{ts_expr} AS received_at"
    )
    features = FeatureTable(
        spark, str(tmp_path), compute_column_stats(feed_df, ["dti"])
    )
    # The 100th loan shares its received_at with the next few, so they tie at the high-water mark.
    for n_received in (0, 100, 200, 200):
        merge_backlog(
            features, feed_df.where(f"loan_id < {n_received}"), n_deliveries=2
        )
        assert features.read().count() == n_received
