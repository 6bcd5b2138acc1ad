"""Feature engineering for the loan history: recoding, imputation, dropping incomplete rows and encoding."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, monotonically_increasing_id, year

from riskframe.concurrency import run_concurrently
from riskframe.features.imputation import GroupMeans
from riskframe.features.one_hot import MAX_LEVELS, OneHotEncoder
from riskframe.functions.columns import nan_to_null
from riskframe.functions.recoding import (
    flag_at_least_one,
    flag_nonzero,
    map_values,
    merge_categories,
)
from riskframe.functions.text import lowercase, parse_month, suffix
from riskframe.lending import (
    LOAN_COLUMNS,
    LOAN_FIELDS,
    LOAN_ID,
    TERM_MONTHS,
    repaid_label,
)
from riskframe.operators.profiling import count_missing
from riskframe.reporting import log
from riskframe.sources.tables import repartition_small_scan
from riskframe.storage import write_scratch_table

# emp_title has too many distinct values, emp_length is not predictive, and title is a free-text copy of purpose.
LOW_SIGNAL_COLUMNS = ("emp_title", "emp_length", "title")
# grade is implied by sub_grade, address is replaced by zip_code, and issue_d is unknown before origination.
REDUNDANT_COLUMNS = ("grade", "address", "issue_d")

NUMERIC_FEATURES = (
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "earliest_cr_year",
    "open_acc",
    "pub_rec",
    "revol_bal",
    "revol_util",
    "total_acc",
    "mort_acc",
    "pub_rec_bankruptcies",
)
CATEGORICAL_FEATURES = (
    "sub_grade",
    "verification_status",
    "purpose",
    "initial_list_status",
    "application_type",
    "home_ownership",
    "zip_code",
)
PASSTHROUGH_COLUMNS = (LOAN_ID, "label", *NUMERIC_FEATURES)


def build_recode_exprs() -> dict[str, Column]:
    """Return expressions that recode loan fields and derive ``zip_code``, ``earliest_cr_year`` and ``label``.

    Months are parsed as dates, titles are lowercased, rare home ownership categories are merged into ``OTHER``,
    and the three credit record counts become binary flags. Label 1 means the loan was repaid.
    """
    earliest_month = parse_month(col("earliest_cr_line"))
    return {
        "home_ownership": merge_categories(
            col("home_ownership"), ("ANY", "NONE"), "OTHER"
        ),
        "issue_d": parse_month(col("issue_d")),
        "title": lowercase(col("title")),
        "earliest_cr_line": earliest_month,
        "pub_rec": flag_nonzero(col("pub_rec")).cast("double"),
        "mort_acc": flag_at_least_one(col("mort_acc")),
        "pub_rec_bankruptcies": flag_at_least_one(col("pub_rec_bankruptcies")),
        "zip_code": suffix(col("address"), 5),
        "earliest_cr_year": year(earliest_month),
        "label": repaid_label(),
    }


def recode(loans: DataFrame) -> DataFrame:
    """Replace NaN with null and apply the expressions from :func:`build_recode_exprs`."""
    return nan_to_null(loans).withColumns(build_recode_exprs())


def term_months() -> Column:
    """Return the term in months, or null if it does not exactly match the export format."""
    return map_values(col("term"), TERM_MONTHS)


def drop_incomplete_rows(loans: DataFrame) -> DataFrame:
    """Drop the low-signal columns, then rows with any missing value, then the redundant columns."""
    return loans.drop(*LOW_SIGNAL_COLUMNS).dropna().drop(*REDUNDANT_COLUMNS)


@dataclass(frozen=True)
class ModelTable:
    """Numeric and categorical features of closed loans with complete data, and the fitted one-hot encoder.

    Categorical columns are stored as strings and expanded to indicators only on read.
    """

    rows: DataFrame
    mortgages: GroupMeans
    encoder: OneHotEncoder

    @classmethod
    def build(
        cls,
        loans: DataFrame,
        max_levels: int = MAX_LEVELS,
        extra_columns: Mapping[str, Column] | None = None,
    ) -> "ModelTable":
        """Recode, impute and filter raw loans, logging missing-value counts and table sizes.

        If ``loan_id`` is absent, ids are generated in storage order. ``max_levels`` limits the total number of
        categorical levels. ``extra_columns`` are computed from the recoded loans and stored with the features.
        """
        extra_columns = extra_columns or {}
        if missing_columns := [
            name for name in LOAN_FIELDS if name not in loans.columns
        ]:
            raise ValueError(f"the table lacks the loan fields {missing_columns}")
        if LOAN_ID not in loans.columns:
            loans = loans.withColumn(LOAN_ID, monotonically_increasing_id())
        raw_df = loans.select(*LOAN_COLUMNS)
        recoded_df = recode(raw_df)
        mort_acc_imputer = GroupMeans.fit(recoded_df, ["mort_acc"], by="total_acc")
        imputed_df = mort_acc_imputer.fill(recoded_df).withColumns(extra_columns)
        # earliest_cr_year replaces earliest_cr_line in the null check, since both are null in the same rows.
        complete_df = drop_incomplete_rows(
            imputed_df.drop("earliest_cr_line")
        ).withColumn("term", term_months())
        materialized_df, (n_raw, missing_before), (_, missing_after) = run_concurrently(
            loans.sparkSession,
            lambda: write_scratch_table(
                complete_df.select(
                    *PASSTHROUGH_COLUMNS, *CATEGORICAL_FEATURES, *extra_columns
                ),
                "model-table",
            ),
            lambda: count_missing(raw_df),
            lambda: count_missing(imputed_df.select("mort_acc")),
        )
        encoder = OneHotEncoder.fit(materialized_df, CATEGORICAL_FEATURES, max_levels)

        log.info("Raw loans: %d rows, %d columns", n_raw, len(raw_df.columns))
        log.info("Missing values before the fill: %s", missing_before)
        log.info(
            "Missing values after the fill: %s",
            {**missing_before, "mort_acc": 0, **missing_after},
        )
        log.info(
            "Model table: %d rows, %d columns",
            materialized_df.count(),
            len(PASSTHROUGH_COLUMNS) + len(encoder.names),
        )
        return cls(materialized_df, mort_acc_imputer, encoder)

    def compact(self) -> DataFrame:
        """Return the table with each loan's active indicator names in an ``indicators`` array."""
        active_names = self.encoder.active_names().alias("indicators")
        return self.rows.select(*PASSTHROUGH_COLUMNS, active_names)

    def wide(self) -> DataFrame:
        """Return the table in wide format, with one 0/1 column per indicator.

        Spark column names are case-insensitive, so names that differ only in case get a numeric suffix.
        """
        name_counts, output_names = Counter(), []
        for name in self.encoder.names:
            name_counts[name.lower()] += 1
            output_names.append(
                name
                if name_counts[name.lower()] == 1
                else f"{name}#{name_counts[name.lower()]}"
            )
        indexed_df = self.rows.withColumns(self.encoder.positions())
        indicator_exprs = (
            f"int({name} = {position})"
            for name, levels in self.encoder.levels.items()
            for position in range(1, len(levels) + 1)
        )
        return indexed_df.selectExpr(*PASSTHROUGH_COLUMNS, *indicator_exprs).toDF(
            *PASSTHROUGH_COLUMNS, *output_names
        )

    def usable_rows(self) -> DataFrame:
        """Return the loans usable for training: those whose term could be parsed."""
        return self.rows.filter("term IS NOT NULL")

    def vectors(self, *extra_columns: Column) -> DataFrame:
        """Return the usable loans with unscaled numeric values and indicators as ``features``, plus extra columns."""
        features = concat(array(*NUMERIC_FEATURES), self.encoder.indicators()).cast(
            "array<float>"
        )
        return repartition_small_scan(self.usable_rows()).select(
            LOAN_ID, "label", features.alias("features"), *extra_columns
        )
