"""Tests that the named queries that train full-size models score every eligible loan and generalize to unseen data."""

import numpy as np
import pandas as pd
import pytest

from riskframe.lending import FINISHED_STATUSES, OUTLIER_BOUNDS
from riskframe.models.blocks import random_uniform
from riskframe.models.boosting import fit_boosted_trees
from riskframe.models.trees import find_leaf_indices, sigmoid
from riskframe.operators.splits import hash_key
from riskframe.plans import modelling
from riskframe.plans.catalog import get_named_queries
from tests.support import compute_auc, computed_ahead, pairwise_auc

pytestmark = pytest.mark.slow

TRAINING_QUERIES = (
    "training_job",
    "training_job_any_table",
    "train_boosted_trees",
    "train_regularized_boosting",
    "train_random_forest",
    "train_neural_net",
    "learning_curve",
    "model_comparison_job",
    "scoring_job",
    "forest_scoring",
    "stream_scoring",
    "model_save_load",
    "cross_validated_scores",
    "model_feature_importance",
    "training_job_any_target",
    "model_stage_chain",
    "portfolio_risk_job",
    "yearly_backtest_job",
    "score_explanations",
)


@pytest.fixture(scope="module")
def run(spark, medium_dir):
    def run_query(name):
        return get_named_queries()[name](spark, medium_dir).toPandas()

    with computed_ahead(run_query, TRAINING_QUERIES, n_at_once=5) as get_result:
        yield get_result


def within_bounds(loans: pd.DataFrame) -> pd.DataFrame:
    return loans[(loans[list(OUTLIER_BOUNDS)] <= pd.Series(OUTLIER_BOUNDS)).all(axis=1)]


def count_trainable(loans: pd.DataFrame) -> int:
    return within_bounds(loans).loan_status.isin(FINISHED_STATUSES).sum()


def validate_predictions(scored: pd.DataFrame) -> pd.DataFrame:
    assert (
        scored.probability.between(0, 1).all()
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    return scored


def test_training_from_csv_exports(run):
    metrics = run("training_job").set_index("split_name")
    assert metrics.n_rows.sum() == count_trainable(run("csv_load"))
    assert 0.65 < metrics.roc_auc["test"] < 0.9 and metrics.roc_auc["train"] > 0.7


def test_training_on_wide_export_uses_all_usable_columns(run):
    metrics = run("training_job_any_table").set_index("split_name")
    profile = run("schema_profile")
    usable_columns = profile.query(
        "column_role in ('numeric', 'categorical') and n_present > 0"
    )
    assert set(metrics.n_features) == {len(usable_columns)}
    assert 0.62 < metrics.roc_auc["test"] < 0.9


def test_boosted_trees(run, medium_dir):
    scored = validate_predictions(run("train_boosted_trees"))
    assert len(scored) == count_trainable(
        pd.read_parquet(f"{medium_dir}/loans.parquet")
    )
    np.testing.assert_allclose(scored.probability, 1 / (1 + np.exp(-scored.margin)))
    test_split = scored.query("split_name == 'test'")
    assert (
        0.69 < compute_auc(test_split) < 0.9
        and abs(test_split.probability.mean() - test_split.label.mean()) < 0.08
    )


def test_class_weighting_increases_minority_class_probability(run):
    test_split = validate_predictions(run("train_regularized_boosting")).query(
        "split_name == 'test'"
    )
    assert (
        0.69 < compute_auc(test_split) < 0.9
        and test_split.probability.mean() > test_split.label.mean() + 0.03
    )


@pytest.mark.parametrize(
    ("name", "lowest_auc"), [("train_random_forest", 0.72), ("train_neural_net", 0.64)]
)
def test_models_score_all_model_inputs_with_expected_auc(run, name, lowest_auc):
    scored = validate_predictions(run(name))
    keys = ["loan_id", "label", "split_name"]
    assert sorted(scored[keys].values.tolist()) == sorted(
        run("model_inputs")[keys].values.tolist()
    )
    assert lowest_auc < compute_auc(scored.query("split_name == 'test'")) < 0.9


def test_learning_curve(run):
    curve = run("learning_curve").set_index(["split_name", "epoch"])
    assert len(curve) == 40 and curve.log_loss["train", 20] < curve.log_loss["train", 1]
    assert 0.64 < curve.roc_auc["test", 20] < 0.9


def test_model_comparison(run):
    test_auc = (
        run("model_comparison_job")
        .query("split_name == 'test'")
        .set_index("model_name")
        .roc_auc
    )
    assert (
        test_auc["neural_net"] > 0.64
        and test_auc[["boosted_trees", "random_forest"]].between(0.72, 0.9).all()
    )


@pytest.mark.parametrize(
    ("name", "covered"),
    [
        ("scoring_job", within_bounds),
        ("forest_scoring", lambda feed: feed),
        ("stream_scoring", lambda feed: feed.drop_duplicates(["loan_id", "revision"])),
    ],
)
def test_scoring_incoming_loans(run, medium_dir, name, covered):
    scored = validate_predictions(run(name))
    feed = pd.read_parquet(f"{medium_dir}/incoming_loans.parquet")
    assert sorted(scored.loan_id) == sorted(covered(feed).loan_id)
    assert 0.62 < compute_auc(scored.dropna()) < 0.9


def test_model_save_and_load_preserves_scores(run):
    scored = run("model_save_load")
    assert (scored.probability_before == scored.probability_after).all()
    assert compute_auc(scored.dropna(), "probability_after") > 0.7


def test_cross_validation(run):
    scored = run("cross_validated_scores")
    assert (
        np.ptp(pd.crosstab(scored.fold_no, scored.label).to_numpy(), axis=0).max() <= 1
    )
    assert all(0.72 < compute_auc(fold) < 0.9 for _, fold in scored.groupby("fold_no"))


def test_interest_rate_ranks_in_top_three_by_feature_importance(run):
    assert "int_rate" in set(
        run("model_feature_importance").query("sort_pos <= 3").field_name
    )


def test_multiclass_training_predicts_probability_per_status(run, medium_dir):
    scored = run("training_job_any_target")
    labels = run("index_label").set_index("loan_status")
    assert dict(scored.label.value_counts()) == dict(
        zip(labels.label, labels.n_rows, strict=True)
    )
    probabilities = np.stack(scored.probabilities)
    assert probabilities.sum(axis=1) == pytest.approx(1) and all(
        probabilities.argmax(axis=1) == scored.prediction
    )
    is_test = scored.split_name == "test"
    for status, lowest_auc in (("Charged Off", 0.6), ("Current", 0.68)):
        label = labels.label[status]
        assert (
            lowest_auc
            < pairwise_auc(
                scored.label[is_test] == label, probabilities[is_test, label]
            )
            < 0.9
        )


def test_chained_stages_match_standalone_model(run):
    join_keys = ["loan_id", "label", "split_name", "prediction"]
    merged = run("model_stage_chain").merge(run("train_boosted_trees"), on=join_keys)
    assert len(merged) == len(run("train_boosted_trees"))
    np.testing.assert_array_equal(
        np.stack(merged.raw_prediction), np.outer(merged.margin, [-1, 1])
    )


def test_worse_grades_have_higher_expected_charge_off_rate(run):
    grades = run("portfolio_risk_job").set_index("grade")
    charge_off_rate = grades.expected_charge_offs / grades.n_loans
    assert (
        charge_off_rate["A"] < charge_off_rate["C"]
        and charge_off_rate["B"] < charge_off_rate["D"]
    )


def test_backtest_models_generalize_to_later_years(run):
    yearly_metrics = run("yearly_backtest_job").query(
        "n_train >= 4000 and n_test >= 1500"
    )
    assert len(yearly_metrics) and yearly_metrics.roc_auc.between(0.67, 0.9).all()
    assert (
        abs(
            yearly_metrics.mean_risk
            - yearly_metrics.n_charged_off / yearly_metrics.n_test
        )
        < 0.07
    ).all()


def test_contributions_sum_to_margin_and_have_expected_direction(run, medium_dir):
    keys = ["loan_id", "revision"]
    explanations = run("score_explanations")
    totals = (
        explanations.groupby([*keys, "base_margin", "margin"])
        .contribution.agg(["sum", "size"])
        .reset_index()
    )
    totals = totals.merge(run("stream_scoring"), on=keys, how="outer")
    assert set(totals["size"]) == {26}
    np.testing.assert_allclose(
        totals.base_margin + totals["sum"], totals.margin, atol=1e-9
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-totals.margin)), totals.probability)

    merged = explanations.merge(
        pd.read_parquet(f"{medium_dir}/incoming_loans.parquet").drop_duplicates(keys),
        on=keys,
    )
    for name, direction in (("dti", 1), ("annual_inc", -1)):
        ranks = (
            merged[merged.field_name == name][[name, "contribution"]].dropna().rank()
        )
        assert direction * ranks[name].corr(ranks.contribution) > 0.5


def test_regularized_boosting_enforces_min_hessian_sum_per_leaf(
    spark, small_dir, monkeypatch
):
    fit_calls = []

    def fit_spy(df, key, settings):
        fit_calls.append((df, settings, fit_boosted_trees(df, key, settings)))
        return fit_calls[-1][-1]

    monkeypatch.setattr(modelling, "fit_boosted_trees", fit_spy)
    modelling.train_regularized_boosting(spark, small_dir)
    [(train_df, settings, model)] = fit_calls
    block = model.bins.pack(
        train_df.withColumn(
            "lot", hash_key("loan_id", settings.seed, "boosting")
        ).toArrow()
    )

    margins = model.base_margins[0]
    weights = np.where(block.labels, settings.positive_weight, 1)
    for tree_no, tree in enumerate(model.trees):
        [leaf_indices], probs = find_leaf_indices(tree, block.codes, 1), sigmoid(
            margins
        )
        hessians = (
            weights
            * probs
            * (1 - probs)
            * (random_uniform(block.lots, tree_no) < settings.row_share)
        )
        assert np.bincount(leaf_indices, hessians)[leaf_indices].min() >= 5 - 1e-4
        margins = margins + tree["value"][leaf_indices].astype(float)
