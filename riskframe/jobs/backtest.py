"""Run a yearly walk-forward backtest to measure model performance on out-of-time loans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if

from riskframe.features.model_table import ModelTable
from riskframe.lending import LOAN_ID
from riskframe.models.boosting import BoostingSettings, fit_models_jointly
from riskframe.models.trees import sigmoid
from riskframe.operators.cleaning import within_bounds
from riskframe.operators.metrics import as_scores, evaluate
from riskframe.operators.reshaping import create_literal_table
from riskframe.operators.splits import FOLD
from riskframe.storage import checkpoint, write_table

YEAR_COLUMN = "issue_year"


def run_backtest(
    loans: DataFrame, scores_path: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return train, test and charge-off counts, ``mean_risk`` and ``roc_auc`` for each ``issue_year``.

    Each year's loans, including outliers, are scored by boosted trees trained only on non-outlier loans from earlier
    years. A year is scored only if its training set contains both classes. All yearly models share data passes and
    feature bins, which are computed without labels. Scores are written to a new table, with label 1 for a charge-off.
    """
    model_table = ModelTable.build(
        loans, extra_columns={YEAR_COLUMN: F.year("issue_d")}
    )
    vectors_df = model_table.vectors(
        col(YEAR_COLUMN), within_bounds(model_table.rows).alias("is_plausible")
    )
    labeled_df = checkpoint(vectors_df.withColumn("label", 1 - col("label")))
    count_exprs = count("*").alias("n"), count_if("is_plausible").alias("n_kept")
    counts = labeled_df.groupBy(YEAR_COLUMN, "label").agg(*count_exprs).collect()

    years = sorted({row[YEAR_COLUMN] for row in counts})
    summary_rows = []
    test_years = []
    for year in years:
        train_counts, test_counts = [
            row for row in counts if row[YEAR_COLUMN] < year
        ], [row for row in counts if row[YEAR_COLUMN] == year]
        n_train = sum(row.n_kept for row in train_counts)
        n_test = sum(row.n for row in test_counts)
        summary_rows.append(
            (year, n_train, n_test, sum(row.n * row.label for row in test_counts))
        )
        if {row.label for row in train_counts if row.n_kept} == {0, 1}:
            test_years.append(year)

    model_specs = [(settings, years[: years.index(year)]) for year in test_years]
    train_df = labeled_df.filter("is_plausible").withColumnRenamed(YEAR_COLUMN, FOLD)
    models = dict(
        zip(
            test_years,
            fit_models_jointly(train_df, LOAN_ID, model_specs) if model_specs else [],
            strict=True,
        )
    )

    @arrow_udf("double")
    def predict_risk(features: pa.Array, issue_years: pa.Array) -> pa.Array:
        probabilities = np.zeros(len(issue_years))
        for year, model in models.items():
            if (year_mask := issue_years.to_numpy() == year).any():
                probabilities[year_mask] = sigmoid(
                    model.margins(model.bins.encode(features.filter(year_mask)))[0]
                )
        return pa.array(probabilities)

    predictions_df = labeled_df.filter(col(YEAR_COLUMN).isin(test_years)).withColumn(
        "probability", predict_risk("features", YEAR_COLUMN)
    )
    scores_df = write_table(
        predictions_df.select(LOAN_ID, YEAR_COLUMN, "label", "probability"), scores_path
    )
    metrics_df = evaluate(as_scores(scores_df), [YEAR_COLUMN]).select(
        YEAR_COLUMN, col("mean_score").alias("mean_risk"), "roc_auc"
    )
    schema = f"{YEAR_COLUMN} int, n_train bigint, n_test bigint, n_charged_off bigint"
    return create_literal_table(loans.sparkSession, summary_rows, schema).join(
        metrics_df, YEAR_COLUMN, "left"
    )
