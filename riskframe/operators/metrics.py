"""Binary classification metrics, computed for any number of models and splits at once.

Every operator takes a DataFrame with a 0/1 ``label`` and a ``score`` (the predicted probability of label 1),
plus the columns to group by. Rows missing a label or score are skipped. A score above 0.5 predicts 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnan,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from riskframe.functions.recoding import predicted_class
from riskframe.operators.ordering import running_totals
from riskframe.operators.reshaping import stack
from riskframe.operators.sketches import SKETCH_POINTS, group_by_bucket, quantile_points

# The cells of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}
# Clip probabilities to this minimum so log loss stays finite for confidently wrong predictions.
PROBABILITY_FLOOR = 1e-7


def as_scores(predictions: DataFrame) -> DataFrame:
    """Rename the ``probability`` column of a model's predictions to ``score``."""
    return predictions.withColumnRenamed("probability", "score")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score that is neither null nor NaN."""
    score = col("score")
    return scores.filter(col("label").isin(0, 1) & score.isNotNull() & ~isnan(score))


def accuracy(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy`` per group from a binary or multiclass ``prediction``."""
    n_correct = count_if(col("prediction") == col("label"))
    counts = predictions.groupBy(*by).agg(
        count("label").alias("n_rows"), n_correct.alias("n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def confusion_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fn``, ``fp``, ``tn`` and ``accuracy`` per group. Supports streaming DataFrames."""
    label = col("label")
    prediction = predicted_class(col("score"))
    cell_counts = (
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*cell_counts)
        .withColumn("accuracy", _accuracy())
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str], class_names: Mapping[int, str]
) -> DataFrame:
    """Return each group's confusion matrix as four rows, including zero counts, with class display names."""
    matrix_rows = stack(
        {
            "label": actual,
            "prediction": predicted,
            "label_name": class_names[actual],
            "prediction_name": class_names[predicted],
            "n_rows": col(cell),
        }
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scores, by).select(*by, matrix_rows)


def classification_report(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro and weighted averages.

    A ratio with a zero denominator is reported as 0.
    """
    tp, fn, fp, tn = map(col, CONFUSION_CELLS)
    n_negative = tn + fp
    n_positive = tp + fn
    n_rows = tp + fn + fp + tn

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        denominators = (
            true_pos + false_pos,
            true_pos + false_neg,
            true_pos + (false_pos + false_neg) / 2,
        )
        return [
            coalesce(try_divide(true_pos, denominator), lit(0.0))
            for denominator in denominators
        ]

    def build_row(
        name: str, values: Sequence[Column], support: Column
    ) -> dict[str, object]:
        metrics = zip(
            ("precision_score", "recall_score", "f1_score"), values, strict=True
        )
        return {"line_name": name, **dict(metrics), "support": support}

    negative_metrics = compute_class_metrics(tn, fn, fp)
    positive_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    report_rows = [
        build_row("0", negative_metrics, n_negative),
        build_row("1", positive_metrics, n_positive),
        build_row("accuracy", [col("accuracy")] * 3, n_rows),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], n_rows),
        build_row(
            "weighted avg",
            [(a * n_negative + b * n_positive) / n_rows for a, b in metric_pairs],
            n_rows,
        ),
    ]
    return confusion_counts(scores, by).select(*by, stack(report_rows))


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, accuracy and exact ROC AUC per group in a single scan of the scores.

    ``roc_auc`` is the probability that a positive row scores above a negative row, with ties counting half.
    ``gini`` rescales it to [-1, 1]. ``hard_auc`` is the AUC of the 0/1 predictions, which equals
    balanced accuracy (the mean of both recalls). All three are null unless both classes are present.
    """
    positives = col("ones")
    negatives = col("zeros")
    prediction = predicted_class(col("score"))
    cell_counts = (
        F.sum(
            when(prediction == predicted, positives if actual else negatives).otherwise(
                0
            )
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    totals = (
        _cumulative_counts_by_score(scores, by)
        .groupBy(*by)
        .agg(
            F.sum(positives + negatives).alias("n_rows"),
            F.sum(positives).alias("n_positive"),
            (
                F.sum((positives + negatives) * col("score"))
                / F.sum(positives + negatives)
            ).alias("mean_score"),
            *cell_counts,
            *_ranking_aggregates(),
        )
    )
    tp, fn, fp, tn = map(col, CONFUSION_CELLS)
    hard_auc = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    return totals.withColumns(
        {"n_correct": tp + tn, "accuracy": _accuracy(), "hard_auc": hard_auc}
    )


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, numbered by descending ``threshold``. Point 0 is the origin."""
    cumulative_counts = _cumulative_counts_by_score(scores, by)
    point_no = col("running_steps")
    # Emit the first row twice so that one copy can serve as the origin.
    is_origin = explode(when(point_no == 1, lit([True, False])).otherwise(lit([False])))

    def zero_if_origin(name: str) -> Column:
        return when(col("is_origin"), 0).otherwise(col(name))

    return cumulative_counts.withColumn("is_origin", is_origin).select(
        *by,
        zero_if_origin("running_steps").alias("point_no"),
        when(~col("is_origin"), col("score")).alias("threshold"),
        zero_if_origin("running_ones").alias("tp"),
        zero_if_origin("running_zeros").alias("fp"),
        try_divide(zero_if_origin("running_ones"), col("total_ones")).alias("tpr"),
        try_divide(zero_if_origin("running_zeros"), col("total_zeros")).alias("fpr"),
    )


def approx_evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ``log_loss``, and ``approx_auc`` within 0.001, without sorting the input.

    Each class's scores are summarized as evenly spaced quantiles from a sketch. Unlike with
    fixed-width bins, the accuracy does not depend on the score distribution.
    """
    label, score = col("label"), col("score")
    likelihood = greatest(
        when(label == 1, score).otherwise(1 - score), lit(PROBABILITY_FLOOR)
    )
    buckets = group_by_bucket(filter_valid_scores(scores), *by, "label").agg(
        count("*").alias("n"),
        F.sum(-log(likelihood)).alias("loss"),
        quantile_points(score).alias("points"),
    )
    # Each point repeats its bucket's totals, so all sums below are inflated by a factor of SKETCH_POINTS.
    points = buckets.select(*by, "label", "n", "loss", explode("points").alias("score"))
    score_counts = points.groupBy(*by, "score").agg(
        F.sum(when(label == 1, col("n")).otherwise(0)).alias("ones"),
        F.sum(when(label == 0, col("n")).otherwise(0)).alias("zeros"),
        F.sum("loss").alias("loss"),
    )
    # Each group now has only a few rows per input partition, so a regular window is sufficient.
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    cumulative_counts = score_counts.withColumn(
        "running_ones", F.sum("ones").over(score_window)
    )
    totals = cumulative_counts.groupBy(*by).agg(
        expr(f"sum(ones) div {SKETCH_POINTS}").alias("n_positive"),
        expr(f"sum(zeros) div {SKETCH_POINTS}").alias("n_negative"),
        expr("sum(loss) / sum(ones + zeros)").alias("log_loss"),
        *_ranking_aggregates(),
    )
    return totals.drop("gini").withColumnRenamed("roc_auc", "approx_auc")


def cutoff_tradeoff(
    scores: DataFrame, by: Sequence[str], amount_col: str, percents: Sequence[int]
) -> DataFrame:
    """Count the bad (label 1) and good rows that score above each cutoff, and sum their amounts.

    Rows are pre-aggregated into the bands between cutoffs, so only the bands are replicated per cutoff.
    """
    max_cutoff_exceeded = lit(-1)
    for percent in sorted(percents):
        max_cutoff_exceeded = when(col("score") > percent / 100, percent).otherwise(
            max_cutoff_exceeded
        )
    bands = (
        filter_valid_scores(scores)
        .groupBy(*by, "label", max_cutoff_exceeded.alias("band"))
        .agg(count("*").alias("n"), F.sum(amount_col).alias("amount"))
    )
    is_refused = col("band") >= col("cutoff_percent")
    is_bad_refused = is_refused & (col("label") == 1)
    is_good_refused = is_refused & (col("label") == 0)

    def sum_if(name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    return (
        bands.withColumn("cutoff_percent", explode(lit(list(percents))))
        .groupBy(*by, "cutoff_percent")
        .agg(
            sum_if("n", ~is_refused).alias("n_approved"),
            sum_if("n", is_bad_refused).alias("n_bad_refused"),
            sum_if("n", is_good_refused).alias("n_good_refused"),
            sum_if("amount", is_bad_refused).alias("bad_amount_refused"),
            sum_if("amount", is_good_refused).alias("good_amount_refused"),
        )
    )


def calibration(scores: DataFrame, by: Sequence[str], n_bands: int = 10) -> DataFrame:
    """Compute the ``mean_score`` and the ``observed_rate`` of label 1 in equal-width score bands.

    The two differ when a model is miscalibrated, even if it ranks well. Bands are numbered
    from 1, the last includes a score of 1, and empty bands are omitted.
    """
    band = expr(
        f"int(least(floor(greatest(least(score, 1), 0) * {n_bands}) + 1, {n_bands}))"
    )
    return (
        filter_valid_scores(scores)
        .groupBy(*by, band.alias("band_no"))
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg("label").alias("observed_rate"),
        )
    )


def _accuracy() -> Column:
    return expr("try_divide(tp + tn, tp + fn + fp + tn)")


def _class_counts() -> list[Column]:
    label = col("label")
    return [count_if(label == 1).alias("ones"), count_if(label == 0).alias("zeros")]


def _cumulative_counts_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per distinct score and add running totals in descending score order."""
    score_counts = (
        filter_valid_scores(scores).groupBy(*by, "score").agg(*_class_counts())
    )
    counts_with_steps = score_counts.withColumn("steps", lit(1).cast("long"))
    return running_totals(
        counts_with_steps, by, [-col("score")], ["ones", "zeros", "steps"]
    )


def _ranking_aggregates() -> list[Column]:
    """Build ``roc_auc`` and ``gini`` aggregates over per-score counts. Pair counts use doubles to avoid overflow."""
    positives = col("ones").cast("double")
    negatives = col("zeros").cast("double")
    concordant_pairs = F.sum(negatives * (col("running_ones") - positives / 2))
    total_pairs = F.sum(positives) * F.sum(negatives)
    return [
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(2 * concordant_pairs - total_pairs, total_pairs).alias("gini"),
    ]
