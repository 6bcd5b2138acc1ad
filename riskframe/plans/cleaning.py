"""Queries that load, cast, filter, recode and deduplicate loan records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.features.imputation import GroupMeans
from riskframe.features.model_table import (
    LOW_SIGNAL_COLUMNS,
    drop_incomplete_rows,
    recode,
    term_months,
)
from riskframe.functions.columns import null_if_nan
from riskframe.functions.recoding import flag_at_least_one
from riskframe.lending import LOAN_COLUMNS, LOAN_FIELDS, LOAN_ID, OUTLIER_BOUNDS
from riskframe.operators import cleaning, duplicates
from riskframe.operators.cleaning import CleaningStage
from riskframe.reporting import log
from riskframe.sources import csv_files
from riskframe.sources.csv_files import LOAN_LAYOUT
from riskframe.sources.tables import read_table, repartition_small_scan
from riskframe.storage import new_scratch_path, write_scratch_table


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw exports as CSV files and load them into a typed loan table."""
    scratch_dir = new_scratch_path(spark, "csv-load")
    csv_files.write_files(
        read_table(spark, data_dir, "loan_csv"), f"{scratch_dir}/exports"
    )
    loans_df, _ = csv_files.load_files(
        spark, f"{scratch_dir}/exports", f"{scratch_dir}/loaded"
    )
    return loans_df


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records and report malformed values in numeric columns."""
    records_df = csv_files.split_records(
        repartition_small_scan(read_table(spark, data_dir, "loan_csv")), LOAN_LAYOUT
    )
    return csv_files.infer_types(records_df, LOAN_LAYOUT)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the accepted loans' numeric strings to doubles and count the malformed values per row."""
    accepted_df = read_table(spark, data_dir, "accepted_loans")
    n_malformed = cleaning.count_malformed(OUTLIER_BOUNDS).alias("n_malformed")
    return cleaning.coerce_numeric(
        accepted_df.select(LOAN_ID, *OUTLIER_BOUNDS, n_malformed), OUTLIER_BOUNDS
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans with outliers in income, debt ratio, credit lines, utilization or balance."""
    return _filter_outliers(read_table(spark, data_dir, "loans"), OUTLIER_BOUNDS)


def remove_outliers_any_table(
    spark: SparkSession, data_dir: str, bounds: Mapping[str, float] = OUTLIER_BOUNDS
) -> DataFrame:
    """Drop outliers from the rejected applications, applying only the bounds whose columns exist."""
    return _filter_outliers(
        read_table(spark, data_dir, "rejected_applications"), bounds
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each outlier filter, the column drop and the completeness filter."""
    loans_df = read_table(spark, data_dir, "loans").select(*LOAN_FIELDS)
    retained_columns = [name for name in LOAN_FIELDS if name not in LOW_SIGNAL_COLUMNS]
    stages = [
        CleaningStage("loaded"),
        *(
            CleaningStage(name, cleaning.within_bounds(loans_df, {name: bound}))
            for name, bound in OUTLIER_BOUNDS.items()
        ),
        CleaningStage("columns_dropped", drops=LOW_SIGNAL_COLUMNS),
        CleaningStage("complete", cleaning.all_not_missing(loans_df, retained_columns)),
    ]
    return cleaning.count_by_stage(loans_df, stages)


def complete_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text, redundant and target-leaking columns, and loans with missing values."""
    return drop_incomplete_rows(
        read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    )


def recode_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each loan's title, zip code, dates, home ownership, label, term and credit flags."""
    return recode(read_table(spark, data_dir, "loans")).select(
        LOAN_ID,
        "title",
        "zip_code",
        col("issue_d").alias("issue_month"),
        col("earliest_cr_line").alias("earliest_cr_month"),
        "earliest_cr_year",
        "home_ownership",
        "label",
        term_months().alias("term_months"),
        col("pub_rec").cast("int").alias("pub_rec_flag"),
        col("mort_acc").alias("mort_acc_flag"),
        col("pub_rec_bankruptcies").alias("bankruptcy_flag"),
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mortgage counts and flags from means grouped by number of credit lines."""
    loans_df = read_table(spark, data_dir, "loans")
    mortgages_df = loans_df.select(
        LOAN_ID,
        "total_acc",
        "mort_acc",
        flag_at_least_one(col("mort_acc")).alias("mort_acc_flag"),
        null_if_nan(loans_df, "mort_acc").isNull().alias("was_missing"),
    )
    imputed_df = GroupMeans.fit(
        mortgages_df, ["mort_acc", "mort_acc_flag"], by="total_acc"
    ).fill(mortgages_df)
    was_filled = col("was_missing") & col("mort_acc").isNotNull()
    return imputed_df.withColumn("was_filled", was_filled).drop("was_missing")


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans that match on every field, recording the number of copies of each."""
    loans_df = read_table(spark, data_dir, "loans")
    deduped_df = write_scratch_table(
        duplicates.dedupe_rows(loans_df, key=LOAN_ID), "distinct-loans"
    )
    log.info(
        "Removal of repeats: %d rows before, %d after",
        loans_df.count(),
        deduped_df.count(),
    )
    return deduped_df


def dedupe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted loans' columns that duplicate an earlier one, and write the table without them."""
    deduped_df, report_df = duplicates.dedupe_columns(
        read_table(spark, data_dir, "accepted_loans")
    )
    path = new_scratch_path(spark, "distinct-columns")
    deduped_df.write.parquet(path)
    log.info(
        "Wrote the table with its %d distinct columns to %s",
        len(deduped_df.columns),
        path,
    )
    return report_df


def _filter_outliers(rows: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    cleaning.report_outliers(rows, bounds)
    return cleaning.remove_outliers(rows, bounds)
