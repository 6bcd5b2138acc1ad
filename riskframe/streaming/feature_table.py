"""A table of the latest features for each incoming loan, maintained through incremental upserts."""

from collections.abc import Iterator, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from riskframe.features.imputation import impute_with_mean
from riskframe.features.scaling import ColumnStats
from riskframe.lending import LOAN_ID, REVISION
from riskframe.operators.cleaning import within_bounds
from riskframe.storage import VersionedFolder, read_json, write_json


class FeatureTable:
    """A merge-on-read table holding the highest revision of each loan, regardless of arrival order.

    To avoid rewriting the whole table for every batch, each batch is written as a delta containing only
    its own loans. Readers select each loan's highest revision from the latest full snapshot and any
    subsequent deltas. After ``max_pending`` deltas, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        means: Mapping[str, ColumnStats],
        max_pending: int = 16,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, folder)
        self.means = means
        self.max_pending = max_pending

    def border(self) -> int | None:
        """Return the high watermark of merged arrival times, in epoch microseconds. A restarted job resumes from it."""
        watermarks = (metadata.get("border") for _, metadata in self._live_versions())
        return max(
            (watermark for watermark in watermarks if watermark is not None),
            default=None,
        )

    def merge(self, loans_df: DataFrame, border: int | None = None) -> None:
        """Upsert a batch of loans, keeping the highest revision of each. This operation is idempotent.

        The batch's high watermark, ``border``, is committed atomically with its rows.
        """
        features_df = loans_df.select(
            LOAN_ID,
            REVISION,
            within_bounds(loans_df).alias("within_bounds"),
            *impute_with_mean(loans_df, self.means),
        )
        n_live_versions = len(list(self._live_versions()))
        self._commit(
            get_latest_revisions(features_df), border, is_full=n_live_versions == 0
        )
        if n_live_versions >= self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Compact pending deltas into a full snapshot so readers do not need to merge them."""
        if len(list(self._live_versions())) > 1:
            self._commit(self.read(), self.border(), is_full=True)

    def read(self) -> DataFrame:
        paths = [f"{version_path}/rows" for version_path, _ in self._live_versions()]
        if not paths:
            raise FileNotFoundError(
                f"no delivery has been merged into {self.versions.path}"
            )
        df = self.spark.read.parquet(*paths)
        return df if len(paths) == 1 else get_latest_revisions(df)

    def _commit(self, df: DataFrame, border: int | None, is_full: bool) -> None:
        with self.versions.new_version() as version_path:
            df.write.parquet(f"{version_path}/rows")
            write_json(
                self.spark,
                f"{version_path}/note.json",
                {"border": border, "is_full": is_full},
            )

    def _live_versions(self) -> Iterator[tuple[str, dict]]:
        """Yield ``(path, metadata)`` for each version, newest first, up to and including the latest full snapshot."""
        for version_path in self.versions.committed():
            metadata = read_json(self.spark, f"{version_path}/note.json")
            yield version_path, metadata
            if metadata["is_full"]:
                return


def merge_backlog(table: FeatureTable, source_df: DataFrame, n_deliveries: int) -> None:
    """Upsert rows received since the table's high watermark, in batches covering equal ``received_at`` intervals.

    Rows exactly at the watermark are reprocessed because more may have arrived with the same timestamp.
    """
    received_at = col("received_at")
    epoch = lit("1970-01-01").cast(source_df.schema["received_at"].dataType)

    def to_timestamp(microseconds: int) -> Column:
        return epoch + lit(timedelta(microseconds=microseconds))

    def get_rows_since(border: int | None) -> DataFrame:
        return (
            source_df
            if border is None
            else source_df.filter(received_at >= to_timestamp(border))
        )

    start, end = (
        get_rows_since(table.border())
        .agg(F.min(received_at) - epoch, F.max(received_at) - epoch)
        .first()
    )
    if start is None:
        table.merge(source_df.limit(0), table.border())
    else:
        start, end = (offset // timedelta(microseconds=1) for offset in (start, end))
        for batch_number in range(1, n_deliveries + 1):
            watermark = start + (end - start) * batch_number // n_deliveries
            table.merge(
                get_rows_since(table.border()).filter(
                    received_at <= to_timestamp(watermark)
                ),
                watermark,
            )
    table.compact()


def get_latest_revisions(df: DataFrame) -> DataFrame:
    """Return the highest revision of each loan. Using an aggregation deduplicates map-side, before the shuffle."""
    agg_exprs = (
        max_by(name, REVISION).alias(name) for name in df.columns if name != LOAN_ID
    )
    return df.groupBy(LOAN_ID).agg(*agg_exprs)
