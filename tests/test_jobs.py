"""End-to-end tests for the batch jobs, using small models."""

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from riskframe.features.model_table import ModelTable
from riskframe.jobs.backtest import run_backtest
from riskframe.jobs.exploration import REPORT_TABLES, run_exploration
from riskframe.jobs.portfolio import run_portfolio_risk
from riskframe.models.boosting import BoostingSettings
from riskframe.operators.cleaning import remove_outliers
from riskframe.sources.tables import read_table
from riskframe.storage import VersionedFolder
from tests.support import assert_same_rows

SMALL_BOOSTING_SETTINGS = BoostingSettings(n_trees=5, max_depth=3)


def export_as_csv(data_dir, table_name, output_dir):
    path = str(output_dir / f"{table_name}.csv")
    pd.read_parquet(f"{data_dir}/{table_name}.parquet").to_csv(path, index=False)
    return path


def test_max_one_hot_levels_is_configurable(loans):
    with pytest.raises(ValueError, match="more than 20 levels"):
        ModelTable.build(loans, max_levels=20)


def test_portfolio_risk_aggregates_deduplicated_active_loans(
    spark, small_dir, tmp_path
):
    accepted_df = read_table(spark, small_dir, "accepted_loans")
    totals = run_portfolio_risk(
        accepted_df.union(accepted_df), f"{tmp_path}/scores", SMALL_BOOSTING_SETTINGS
    ).collect()
    scores = pd.read_parquet(f"{tmp_path}/scores").fillna(
        {"grade": "unknown", "funded_amnt": 0}
    )
    active_loans = accepted_df.where("loan_status IN ('Current', 'Late')").toPandas()
    assert sorted(scores.loan_id) == sorted(set(active_loans.loan_id))
    expected = [
        (
            grade,
            len(group),
            int(group.funded_amnt.sum()),
            group.probability.sum(),
            group.probability @ group.funded_amnt,
        )
        for grade, group in scores.groupby("grade")
    ]
    assert_same_rows(totals, expected)


def test_backtest_does_not_leak_labels_from_test_year_or_later(loans, tmp_path):
    flip_expr = (
        "decode(loan_status, 'Fully Paid', 'Charged Off', 'Charged Off', 'Fully Paid')"
    )
    flipped_df = loans.withColumn(
        "loan_status",
        expr(f"if(right(issue_d, 4) >= '2015', {flip_expr}, loan_status)"),
    )
    yearly_metrics = (
        run_backtest(loans, f"{tmp_path}/true", SMALL_BOOSTING_SETTINGS)
        .toPandas()
        .sort_values("issue_year")
    )
    run_backtest(flipped_df, f"{tmp_path}/changed", SMALL_BOOSTING_SETTINGS)
    scores = (pd.read_parquet(tmp_path / name) for name in ("true", "changed"))
    merged = pd.merge(*scores, on=["loan_id", "issue_year"])
    assert (
        (merged.probability_x == merged.probability_y) == (merged.issue_year <= 2015)
    ).all()
    assert yearly_metrics.n_train.iloc[0] == 0 and pd.isna(
        yearly_metrics.mean_risk.iloc[0]
    )
    assert len(merged) == yearly_metrics.n_test[yearly_metrics.mean_risk.notna()].sum()


def test_exploration_writes_every_table(spark, small_dir, tmp_path):
    run_exploration(
        spark, export_as_csv(small_dir, "loans", tmp_path), f"{tmp_path}/report"
    )
    report_dir = VersionedFolder(spark, f"{tmp_path}/report").latest()
    assert all(
        len(pd.read_parquet(f"{report_dir}/{build_table.__name__}"))
        for build_table in REPORT_TABLES
    )
