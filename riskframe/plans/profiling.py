"""Profiling queries for the loan data: summary statistics, frequencies, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lpad, try_divide, zeroifnull

from riskframe.features.model_table import recode
from riskframe.functions.columns import nan_to_null
from riskframe.functions.conditions import Threshold
from riskframe.functions.recoding import flag_at_least_one, flag_nonzero
from riskframe.functions.text import lowercase
from riskframe.jobs import exploration
from riskframe.jobs.exploration import rename_to_loan_counts
from riskframe.lending import (
    EMPLOYMENT_LENGTHS,
    LOAN_ID,
    NUMERIC_FIELDS,
    FINISHED_STATUSES,
    STATUS,
    STRING_FIELDS,
    default_label,
    is_finished,
    outcome_conditions,
    repaid_label,
)
from riskframe.operators import (
    drift,
    frequencies,
    profiling,
    redundancy,
    sketches,
    statistics,
)
from riskframe.operators.cleaning import remove_outliers
from riskframe.operators.histograms import Chart, histograms
from riskframe.operators.metrics import evaluate
from riskframe.operators.ordering import head, add_row_numbers
from riskframe.operators.reshaping import melt
from riskframe.reporting import log
from riskframe.sources.tables import read_table, repartition_small_scan, table_path
from riskframe.storage import new_scratch_path, write_table
from riskframe.streaming.feature_table import get_latest_revisions


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables for all analysis charts and return an overview of each loan column."""
    report_path = new_scratch_path(spark, "exploration")
    return exploration.run_exploration(
        spark, table_path(data_dir, "loans"), report_path
    )["field_overview"]


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five loans with the lowest IDs."""
    return nan_to_null(head(_read_loans(spark, data_dir), [LOAN_ID], 5))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, modeling role and value count of each column in the accepted loans table."""
    return profiling.schema_profile(
        read_table(spark, data_dir, "accepted_loans"), STATUS, LOAN_ID
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per loan column, omitting columns that have none."""
    return profiling.missing_report(_read_loans(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return exploration.describe_numeric(_read_loans(spark, data_dir))


def describe_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the loan amount, grouped by status."""
    return exploration.describe_by_status(_read_loans(spark, data_dir))


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by the total number of credit lines and compute the mean of the other numeric columns."""
    value_columns = [name for name in NUMERIC_FIELDS if name != "total_acc"]
    return rename_to_loan_counts(
        statistics.group_means(_read_loans(spark, data_dir), "total_acc", value_columns)
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the loan amount and installment, grouped by status."""
    return exploration.box_stats(_read_loans(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose amount or installment falls outside the box plot whiskers for their status."""
    return statistics.box_outliers(
        _read_loans(spark, data_dir), exploration.BOX_PLOT_FIELDS, STATUS, LOAN_ID
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for six selected columns, most frequent first."""
    return exploration.value_counts(_read_loans(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles, lowercased loan titles and purposes."""
    return exploration.top_values(_read_loans(spark, data_dir))


def sorted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of grade, sub-grade, term and employment length."""
    columns = ("grade", "sub_grade", "term", "emp_length")
    return frequencies.sorted_categories(_read_loans(spark, data_dir), columns)


def derived_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by zip code and by year of the earliest credit line."""
    year = lpad(col("earliest_cr_year").cast("string"), 4, "0").alias(
        "earliest_cr_year"
    )
    derived_df = recode(_read_loans(spark, data_dir)).select("zip_code", year)
    counts_df = rename_to_loan_counts(
        frequencies.value_counts(derived_df, derived_df.columns)
    )
    return counts_df.select(
        col("column_name").alias("feature_name"), "text_value", "n_loans", "n_distinct"
    )


def counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by status for each value of the categorical columns."""
    return exploration.counts_by_class(_read_loans(spark, data_dir))


def credit_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by public records, mortgages and bankruptcies, using both raw values and binary flags."""
    flags = {
        "pub_rec_flag": flag_nonzero(col("pub_rec")).cast("double"),
        "mort_acc_flag": flag_at_least_one(col("mort_acc")),
        "bankruptcy_flag": flag_at_least_one(col("pub_rec_bankruptcies")),
    }
    finished_df = _read_loans(spark, data_dir).filter(is_finished()).withColumns(flags)
    melted_df = melt(
        finished_df,
        ("pub_rec", "mort_acc", "pub_rec_bankruptcies", *flags),
        keep=[STATUS],
    )
    features_df = melted_df.dropna().toDF(STATUS, "feature_name", "feature_value")
    counts_df = frequencies.count_by(
        features_df, ["feature_name", "feature_value"], outcome_conditions()
    )
    return counts_df.drop("n_rows")


def risky_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans in the two riskiest grades (F and G) by sub-grade and outcome."""
    group_keys = ["grade", "sub_grade"]
    conditions = outcome_conditions()
    risky_df = _read_loans(spark, data_dir).filter(
        col("grade").isin("F", "G") & col("sub_grade").isNotNull()
    )
    ranked_df = rename_to_loan_counts(
        add_row_numbers(
            frequencies.count_by(risky_df, group_keys, conditions), [], group_keys
        )
    )
    return ranked_df.select(
        *group_keys, col("sort_pos").cast("int"), "n_loans", *conditions
    )


def emp_length_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and charge-off rates by employment length, from shortest to longest."""
    finished_df = _read_loans(spark, data_dir).filter(is_finished())
    conditions = outcome_conditions()
    counts_df = frequencies.ordered_counts(
        finished_df, "emp_length", EMPLOYMENT_LENGTHS, conditions
    )
    rate = try_divide("n_charged_off", "n_rows").alias("charge_off_rate")
    return counts_df.select("emp_length", "sort_pos", *conditions, rate)


def charge_off_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charge-off rate of finished loans by grade, excluding outliers."""
    graded_df = remove_outliers(_read_loans(spark, data_dir)).filter(
        is_finished() & col("grade").isNotNull()
    )
    counts_df = rename_to_loan_counts(
        frequencies.count_by(graded_df, ["grade"], outcome_conditions())
    )
    rate = (col("n_charged_off") / col("n_loans")).alias("charge_off_rate")
    return counts_df.select("grade", "n_loans", "n_charged_off", rate)


def class_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each outcome by job title."""
    return rename_to_loan_counts(
        frequencies.class_rates(
            _read_loans(spark, data_dir), "emp_title", STATUS, FINISHED_STATUSES
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance as each outcome's share of the finished loans."""
    counts_df = rename_to_loan_counts(
        frequencies.ordered_counts(
            _read_loans(spark, data_dir), STATUS, FINISHED_STATUSES
        )
    )
    return counts_df.select(
        STATUS,
        repaid_label().alias("label"),
        "n_loans",
        col("share").alias("class_share"),
    )


def tail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan counts and outcomes for the tails of the income, debt and credit line distributions."""
    return exploration.tail_segments(_read_loans(spark, data_dir))


def extreme_utilization_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with revolving utilization above 200% for inspection."""
    return nan_to_null(
        _read_loans(spark, data_dir).filter(Threshold("revol_util", ">", 200).holds())
    )


def accepted_rejected_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accepted and rejected applications by state on count, mean amount and median debt-to-income ratio."""

    def read_applications(decision: str, table_name: str, id_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).filter(
            col("addr_state").isNotNull()
        )
        deduplicated_df = df.select(
            id_column, "addr_state", col("loan_amnt").cast("double"), "dti"
        ).distinct()
        return deduplicated_df.drop(id_column).withColumn("decision", lit(decision))

    applications_df = read_applications(
        "accepted", "accepted_loans", LOAN_ID
    ).unionByName(
        read_applications("rejected", "rejected_applications", "application_id")
    )
    # Add a non-null constant column so the same aggregation also counts the applications.
    group_keys = ["addr_state", "decision"]
    summary_df = statistics.describe(
        applications_df.withColumn("one", lit(1)),
        ["one", "loan_amnt", "dti"],
        group_keys,
    )
    profile_df = summary_df.groupBy(*group_keys).agg(
        expr("max(n_values) AS n_applications"),
        expr("max(mean) FILTER (WHERE column_name = 'loan_amnt') AS mean_loan_amnt"),
        expr("max(median) FILTER (WHERE column_name = 'dti') AS median_dti"),
    )
    share = col("n_applications") / F.sum("n_applications").over(
        Window.partitionBy("addr_state")
    )
    return profile_df.select(
        *group_keys,
        "n_applications",
        share.alias("share_of_state"),
        "mean_loan_amnt",
        "median_dti"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the debt-to-income ratio, with and without outliers."""
    charts = [Chart.of("dti", 50), Chart.of(Threshold("dti", "<=", 50), 50)]
    return rename_to_loan_counts(histograms(_read_loans(spark, data_dir), charts))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the numeric columns for repaid and charged-off loans, using shared bins."""
    return exploration.histogram_by_class(_read_loans(spark, data_dir))


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the issue date and earliest credit line date for each outcome."""
    return exploration.date_histogram(_read_loans(spark, data_dir))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return exploration.corr_matrix(_read_loans(spark, data_dir))


def target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by their correlation with repayment and with having a mortgage."""
    return exploration.target_corr(_read_loans(spark, data_dir))


def default_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns as univariate predictors of charge-off, by absolute Gini coefficient."""
    finished_df = (
        _read_loans(spark, data_dir)
        .filter(is_finished())
        .withColumn("label", default_label())
    )
    scores_df = melt(finished_df, NUMERIC_FIELDS, keep=["label"]).withColumnRenamed(
        "value", "score"
    )
    metrics_df = statistics.add_missing_column_rows(
        evaluate(scores_df, ["column_name"]), NUMERIC_FIELDS
    )
    ranked_df = head(
        metrics_df,
        [F.abs("gini").desc_nulls_last(), "column_name"],
        len(NUMERIC_FIELDS),
    )
    return ranked_df.select(
        "column_name", zeroifnull("n_rows").alias("n_values"), "roc_auc", "sort_pos"
    )


def category_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical columns by information value to identify which are worth encoding."""
    columns = (*exploration.CATEGORICAL_FIELDS, "emp_length", "zip_code")
    information_values_df = frequencies.information_values(
        recode(_read_loans(spark, data_dir)), columns
    )
    return head(
        information_values_df,
        [F.round("information_value", 12).desc(), "column_name"],
        len(columns),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between historical and incoming loans to help decide when to retrain."""
    columns = (*NUMERIC_FIELDS, *exploration.CATEGORICAL_FIELDS, "emp_length")
    path = new_scratch_path(spark, "drift-bins")
    incoming_df = get_latest_revisions(read_table(spark, data_dir, "incoming_loans"))
    counts_df = write_table(
        drift.bin_counts(_read_loans(spark, data_dir), incoming_df, columns), path
    )
    log.info("Wrote both sides' counts per field and bin to %s", path)
    return drift.stability_indexes(counts_df, columns)


def field_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise predictability between string columns to identify redundant ones."""
    columns = [name for name in STRING_FIELDS if name != STATUS]
    strings_df = repartition_small_scan(
        _read_loans(spark, data_dir).select(columns)
    ).withColumn("title", lowercase(col("title")))
    return redundancy.predictability(strings_df, columns)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in a single scan."""
    return sketches.approx_describe(_read_loans(spark, data_dir), NUMERIC_FIELDS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to identify those with too many distinct values to encode."""
    return sketches.approx_distinct_counts(_read_loans(spark, data_dir), STRING_FIELDS)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job titles with an approximate frequency of at least 0.5% among loans that have a job title."""
    frequent_df = sketches.approx_frequent_values(
        _read_loans(spark, data_dir), "emp_title", 0.005, error=0.001
    )
    return frequent_df.toDF("emp_title", "approx_loans", "n_titled")


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")
