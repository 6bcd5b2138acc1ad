"""Queries that evaluate models from their logged scores, where label 1 is a charge-off."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, when, zeroifnull

from riskframe.functions.columns import nan_to_null
from riskframe.functions.recoding import predicted_class
from riskframe.lending import LOAN_ID
from riskframe.operators import metrics
from riskframe.operators.splits import SPLIT, TEST, TRAIN
from riskframe.sources.tables import read_table

_MODEL = "model_name"
_MODEL_AND_SPLIT = (_MODEL, SPLIT)
_CLASS_NAMES = {0: "Fully-Paid", 1: "Default"}


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its predicted class and whether the prediction is correct."""
    prediction = predicted_class(col("score"))
    label = col("label")
    is_correct = when(label.isin(0, 1), prediction == label)
    return nan_to_null(_read_score_log(spark, data_dir)).select(
        LOAN_ID,
        *_MODEL_AND_SPLIT,
        "score",
        prediction.alias("prediction"),
        is_correct.alias("is_correct"),
    )


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test ROC AUC and accuracy to reveal overfitting."""

    def get_split_metric(split: str, metric: str):
        return F.max(when(col(SPLIT) == split, col(metric)))

    return (
        metrics.evaluate(_read_score_log(spark, data_dir), _MODEL_AND_SPLIT)
        .groupBy(_MODEL)
        .agg(
            *(
                zeroifnull(get_split_metric(split, "n_rows")).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ),
            *(
                get_split_metric(split, "roc_auc").alias(f"{split}_roc_auc")
                for split in (TRAIN, TEST)
            ),
            *(
                get_split_metric(split, "accuracy").alias(f"{split}_accuracy")
                for split in (TRAIN, TEST)
            ),
        )
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on each split by ROC AUC, also reporting the AUC of their 0/1 predictions."""
    rank = row_number().over(
        Window.partitionBy(SPLIT).orderBy(desc_nulls_last("roc_auc"), _MODEL)
    )
    metrics_df = metrics.evaluate(_read_score_log(spark, data_dir), _MODEL_AND_SPLIT)
    return metrics_df.select(
        *_MODEL_AND_SPLIT, "n_rows", "roc_auc", "hard_auc", rank.alias("sort_pos")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve on the test split."""
    return metrics.roc_curve(
        _read_score_log(spark, data_dir).filter(col(SPLIT) == TEST), [_MODEL]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and split."""
    return metrics.confusion_matrix(
        _read_score_log(spark, data_dir), _MODEL_AND_SPLIT, _CLASS_NAMES
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each model and split."""
    return metrics.classification_report(
        _read_score_log(spark, data_dir), _MODEL_AND_SPLIT
    )


def metrics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics by loan grade to measure within-grade discrimination."""
    scores_df = _join_test_scores_with_loans(spark, data_dir, "grade").fillna(
        "unknown", "grade"
    )
    metrics_df = metrics.evaluate(scores_df, [_MODEL, "grade"])
    return metrics_df.select(
        _MODEL, "grade", "n_rows", "n_positive", "mean_score", "accuracy", "roc_auc"
    )


def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charge-offs avoided with good loans declined for each model and rejection cutoff."""
    scores_df = _join_test_scores_with_loans(spark, data_dir, "loan_amnt")
    return metrics.cutoff_tradeoff(scores_df, [_MODEL], "loan_amnt", range(5, 100, 5))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration on the test split: predicted versus observed charge-offs."""
    return metrics.calibration(
        _read_score_log(spark, data_dir).filter(col(SPLIT) == TEST), [_MODEL]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each model and split without sorting the scores."""
    metrics_df = metrics.approx_evaluate(
        _read_score_log(spark, data_dir), _MODEL_AND_SPLIT
    )
    return metrics_df.select(
        *_MODEL_AND_SPLIT, "n_positive", "n_negative", "approx_auc"
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _join_test_scores_with_loans(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    """Left-join the valid test scores to their loans to add ``field``, which is null if no loan matches."""
    scores_df = metrics.filter_valid_scores(_read_score_log(spark, data_dir)).filter(
        col(SPLIT) == TEST
    )
    loans_df = (
        read_table(spark, data_dir, "accepted_loans").select(LOAN_ID, field).distinct()
    )
    return scores_df.join(loans_df, LOAN_ID, "left")
