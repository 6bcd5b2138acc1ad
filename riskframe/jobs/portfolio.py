"""Estimate the default risk of active loans using a model trained on finished loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from riskframe.jobs.training import fit_default_classifier
from riskframe.lending import (
    LOAN_ID,
    OUTLIER_BOUNDS,
    ACTIVE_STATUSES,
    STATUS,
    is_finished,
)
from riskframe.models.boosting import BoostingSettings
from riskframe.operators.cleaning import coerce_numeric, remove_outliers, within_bounds
from riskframe.reporting import log
from riskframe.sources.tables import repartition_small_scan
from riskframe.storage import write_scratch_table, write_table


def run_portfolio_risk(
    loans: DataFrame, scores_path: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the active loan count, funded amount, expected charge-offs and expected loss for each ``grade``.

    Loans are deduplicated by ID. The model is trained on finished non-outlier loans and scores all active loans,
    including outliers. Predicted probabilities are written to a new table. Amounts are not net of repayments to date.
    """
    deduped_df = write_scratch_table(
        coerce_numeric(loans.dropDuplicates([LOAN_ID]), OUTLIER_BOUNDS), "portfolio"
    )
    is_active = col(STATUS).isin(*ACTIVE_STATUSES)
    n_loans, n_train, n_active = deduped_df.agg(
        count("*"),
        count_if(is_finished() & within_bounds(deduped_df)),
        count_if(is_active),
    ).first()
    log.info(
        "Loans: %d for training, %d running, %d unused",
        n_train,
        n_active,
        n_loans - n_train - n_active,
    )

    predictions_df = fit_default_classifier(
        remove_outliers(deduped_df), settings
    ).transform(repartition_small_scan(deduped_df.filter(is_active)))
    scores_df = write_table(
        predictions_df.select(LOAN_ID, "grade", "funded_amnt", "probability"),
        scores_path,
    )
    funded_amount = zeroifnull("funded_amnt")
    return (
        scores_df.fillna("unknown", "grade")
        .groupBy("grade")
        .agg(
            count("*").alias("n_loans"),
            F.sum(funded_amount).alias("funded_amount"),
            F.sum("probability").alias("expected_charge_offs"),
            F.sum(col("probability") * funded_amount).alias("amount_at_risk"),
        )
    )
