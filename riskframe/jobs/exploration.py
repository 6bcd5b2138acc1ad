"""Explore a loan history: the tables behind the usual analysis charts, and a job to write them all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from riskframe.concurrency import map_concurrently
from riskframe.features.model_table import recode
from riskframe.functions.conditions import Threshold
from riskframe.lending import (
    LOAN_FIELDS,
    NUMERIC_FIELDS,
    FINISHED_STATUSES,
    STATUS,
    is_finished,
    outcome_conditions,
)
from riskframe.operators import correlation, frequencies, statistics
from riskframe.operators.histograms import Chart, date_histograms, histograms
from riskframe.operators.profiling import column_overview
from riskframe.sources.tables import read_data
from riskframe.storage import VersionedFolder, write_table

BOX_PLOT_FIELDS = ("loan_amnt", "installment")
VALUE_COUNT_FIELDS = (
    STATUS,
    "home_ownership",
    "purpose",
    "earliest_cr_line",
    "dti",
    "mort_acc",
)
TOP_VALUE_LIMITS = {"emp_title": 30, "title": 10, "purpose": 5}
CATEGORICAL_FIELDS = (
    "grade",
    "sub_grade",
    "term",
    "home_ownership",
    "verification_status",
    "purpose",
    "initial_list_status",
    "application_type",
)
TAIL_THRESHOLDS = (
    Threshold("annual_inc", ">=", 250_000),
    Threshold("annual_inc", ">=", 1_000_000),
    Threshold("dti", ">=", 40),
    Threshold("dti", ">=", 50),
    Threshold("open_acc", ">", 40),
    Threshold("total_acc", ">", 80),
    Threshold("revol_util", ">", 120),
    Threshold("revol_bal", ">", 250_000),
)
# Bins per chart. A long tail squeezes most loans into one bin, so such fields are also drawn cut off.
HISTOGRAM_BINS = {
    "loan_amnt": 30,
    "int_rate": 20,
    "installment": 50,
    "annual_inc": 50,
    "open_acc": 50,
    "total_acc": 50,
    "revol_util": 50,
    "revol_bal": 50,
    Threshold("annual_inc", "<=", 250_000): 50,
    Threshold("dti", "<=", 50): 50,
    Threshold("revol_util", "<", 120): 50,
    Threshold("revol_bal", "<=", 250_000): 50,
}
DATE_BINS = 35
MAX_CONCURRENT_TABLES = 4


def rename_to_loan_counts(counts: DataFrame) -> DataFrame:
    """Counts of rows that are loans, named accordingly."""
    return counts.withColumnRenamed("n_rows", "n_loans")


def describe_numeric(loans: DataFrame) -> DataFrame:
    return statistics.describe(loans, NUMERIC_FIELDS)


def describe_by_status(loans: DataFrame) -> DataFrame:
    with_status = loans.filter(col(STATUS).isNotNull())
    return statistics.describe(with_status, ["loan_amnt"], by=[STATUS]).drop(
        "column_name"
    )


def box_stats(loans: DataFrame) -> DataFrame:
    return statistics.box_stats(loans, BOX_PLOT_FIELDS, by=STATUS)


def value_counts(loans: DataFrame) -> DataFrame:
    counts = rename_to_loan_counts(frequencies.value_counts(loans, VALUE_COUNT_FIELDS))
    return counts.select(
        "column_name", "sort_pos", "text_value", "number_value", "n_loans"
    )


def top_values(loans: DataFrame) -> DataFrame:
    leaders = rename_to_loan_counts(
        frequencies.top_values(recode(loans), TOP_VALUE_LIMITS)
    )
    return leaders.select(
        "column_name", "sort_pos", col("value").alias("text_value"), "n_loans"
    )


def counts_by_class(loans: DataFrame) -> DataFrame:
    return rename_to_loan_counts(
        frequencies.counts_by_class(recode(loans), CATEGORICAL_FIELDS, STATUS)
    )


def tail_segments(loans: DataFrame) -> DataFrame:
    tallies = outcome_conditions()
    counts = frequencies.segment_counts(
        loans, {str(tail): tail.holds() for tail in TAIL_THRESHOLDS}, tallies
    )
    percent = zeroifnull(100 * col("share")).alias("percent_of_all")
    return rename_to_loan_counts(counts).select("segment", "n_loans", percent, *tallies)


def histogram_by_class(loans: DataFrame) -> DataFrame:
    charts = [Chart.of(subject, n_bins) for subject, n_bins in HISTOGRAM_BINS.items()]
    return histograms(loans.filter(is_finished()), charts, outcome_conditions()).drop(
        "n_rows"
    )


def date_histogram(loans: DataFrame) -> DataFrame:
    months = ("issue_d", "earliest_cr_line")
    return rename_to_loan_counts(
        date_histograms(recode(loans), months, STATUS, FINISHED_STATUSES, DATE_BINS)
    )


def corr_matrix(loans: DataFrame) -> DataFrame:
    return correlation.correlation_matrix(loans, NUMERIC_FIELDS)


def target_corr(loans: DataFrame) -> DataFrame:
    flagged = recode(loans).withColumn(STATUS, col("label"))
    return correlation.target_correlations(
        flagged, (STATUS, *NUMERIC_FIELDS), (STATUS, "mort_acc")
    )


def field_overview(loans: DataFrame) -> DataFrame:
    return column_overview(loans.select(*LOAN_FIELDS))


REPORT_TABLES = (
    field_overview,
    describe_numeric,
    describe_by_status,
    box_stats,
    value_counts,
    top_values,
    counts_by_class,
    tail_segments,
    histogram_by_class,
    date_histogram,
    corr_matrix,
    target_corr,
)


def run_exploration(
    spark: SparkSession, data_path: str, report_path: str
) -> dict[str, DataFrame]:
    """Write all report tables as a new version of the report folder, and return them by name."""
    loans = read_data(spark, data_path).select(*LOAN_FIELDS)
    with VersionedFolder(spark, report_path).new_version() as version:

        def write(build) -> tuple[str, DataFrame]:
            return build.__name__, write_table(
                build(loans), f"{version}/{build.__name__}"
            )

        return dict(
            map_concurrently(spark, write, REPORT_TABLES, MAX_CONCURRENT_TABLES)
        )
