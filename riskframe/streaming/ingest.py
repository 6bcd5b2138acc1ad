"""Ingest loan CSV exports as they arrive and track the outcome of every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from riskframe.lending import LOAN_COLUMNS, LOAN_TYPES
from riskframe.operators.cleaning import within_bounds
from riskframe.operators.frequencies import count_by
from riskframe.sources.csv_files import DATA, HEADER, LOAN_LAYOUT, MALFORMED
from riskframe.streaming.sinks import append_rows, read_appended_rows

KEPT, OUTLIER = "kept", "outlier"

_LOAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOAN_TYPES.items()
)
_SCHEMA = f"{_LOAN_SCHEMA}, file_name string, record_text string, outcome string"


class LoanIngestTable:
    """A table of all ingested records, partitioned by ingestion outcome.

    Valid loans, rejected records and their counts are all read from this table. Each batch is committed
    atomically and never duplicated, so they remain consistent no matter when the stream stops.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, records_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of parsed CSV records in the loan layout."""
        typed_df = records_df.select(
            *LOAN_LAYOUT.typed_columns(), "file_name", "record_text", "record_kind"
        )
        record_kind = col("record_kind")
        outcome = (
            when(record_kind != DATA, record_kind)
            .when(within_bounds(typed_df), KEPT)
            .otherwise(OUTLIER)
        )
        classified_df = typed_df.withColumn("outcome", outcome).drop("record_kind")
        return append_rows(
            classified_df, self.folder, trigger_interval, partition_by=["outcome"]
        )

    def loans(self) -> DataFrame:
        """Return the typed loan records that are within the outlier bounds."""
        return self._records().filter(col("outcome") == KEPT).select(*LOAN_COLUMNS)

    def malformed(self) -> DataFrame:
        """Return the file name and raw text of each malformed record."""
        return (
            self._records()
            .filter(col("outcome") == MALFORMED)
            .select("file_name", "record_text")
        )

    def ledger(self) -> DataFrame:
        """Return record counts for each file, in total and by ingestion outcome."""
        outcomes = {
            "n_headers": HEADER,
            "n_malformed": MALFORMED,
            "n_kept": KEPT,
            "n_outliers": OUTLIER,
        }
        conditions = {
            name: col("outcome") == outcome for name, outcome in outcomes.items()
        }
        return count_by(self._records(), ["file_name"], conditions).withColumnRenamed(
            "n_rows", "n_records"
        )

    def _records(self) -> DataFrame:
        return read_appended_rows(self.spark, self.folder, _SCHEMA)
