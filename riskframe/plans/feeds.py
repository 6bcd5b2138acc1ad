"""Queries that run an incremental job over all available data and return its result."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.scaling import compute_column_stats
from riskframe.jobs.training import fit_default_classifier
from riskframe.lending import NUMERIC_FIELDS
from riskframe.models.boosting import BoostingSettings
from riskframe.operators.cleaning import remove_outliers
from riskframe.sources.csv_files import LOAN_LAYOUT, split_records
from riskframe.sources.tables import read_table, stream_parquet, table_path
from riskframe.storage import new_scratch_path
from riskframe.streaming import monitoring
from riskframe.streaming.feature_table import FeatureTable, merge_backlog
from riskframe.streaming.ingest import LoanIngestTable
from riskframe.streaming.scoring import start_scoring, read_streamed_scores
from riskframe.streaming.sinks import publish_totals, read_published_totals


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return a per-file summary of record outcomes."""
    ingest_table = LoanIngestTable(spark, new_scratch_path(spark, "intake"))
    ingest_table.start(
        split_records(_read_table_stream(spark, data_dir, "loan_csv"), LOAN_LAYOUT)
    ).awaitTermination()
    return ingest_table.ledger()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming loans and score each revision once for charge-off risk."""
    scratch_dir = new_scratch_path(spark, "stream-scoring")
    history_df = remove_outliers(read_table(spark, data_dir, "loans"))
    fit_default_classifier(history_df, BoostingSettings()).save(
        spark, f"{scratch_dir}/model"
    )
    stream_df = _read_table_stream(spark, data_dir, "incoming_loans")
    start_scoring(
        stream_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    ).awaitTermination()
    return read_streamed_scores(spark, f"{scratch_dir}/scores")


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming loan revisions with outliers, missing values or unseen categories per day."""
    stream_df = _read_table_stream(spark, data_dir, "incoming_loans")
    history_df = read_table(spark, data_dir, "loans")
    return _publish_and_read_totals(monitoring.daily_quality(stream_df, history_df))


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion matrix counts and accuracy for each model and split."""
    return _publish_and_read_totals(
        monitoring.daily_accuracy(_read_table_stream(spark, data_dir, "score_log"))
    )


def incoming_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming loans in four batches and return each loan's latest mean-imputed numeric features."""
    column_stats = compute_column_stats(
        read_table(spark, data_dir, "loans"), NUMERIC_FIELDS
    )
    feature_table = FeatureTable(
        spark, new_scratch_path(spark, "feature-table"), column_stats
    )
    merge_backlog(
        feature_table, read_table(spark, data_dir, "incoming_loans"), n_deliveries=4
    )
    return feature_table.read()


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table))


def _publish_and_read_totals(totals_df: DataFrame) -> DataFrame:
    scratch_dir = new_scratch_path(totals_df.sparkSession, "totals")
    publish_totals(totals_df, scratch_dir).awaitTermination()
    return read_published_totals(totals_df.sparkSession, scratch_dir)
