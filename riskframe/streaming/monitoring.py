"""Daily aggregates for monitoring data quality in the scoring feed and model accuracy.

Both functions accept a streaming or batch DataFrame. They set no watermark, because late rows must still
count toward their event date. Publish the results with :func:`riskframe.streaming.sinks.publish_totals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.features.indexing import StringIndex
from riskframe.lending import LOAN_ID, NUMERIC_FIELDS, REVISION
from riskframe.operators.cleaning import all_not_missing, within_bounds
from riskframe.operators.frequencies import count_by
from riskframe.operators.metrics import confusion_counts
from riskframe.operators.splits import SPLIT
from riskframe.streaming.versions import dedupe_versions

MONITORED_CATEGORY_COLUMNS = ("term", "sub_grade", "home_ownership", "purpose")


def daily_quality(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count distinct loan versions per send date, and those with outliers, missing values or unseen categories."""
    category_index = StringIndex.fit(history, MONITORED_CATEGORY_COLUMNS)
    quality_flags = {
        "n_outliers": ~within_bounds(feed),
        "n_missing": ~all_not_missing(feed, NUMERIC_FIELDS),
        "n_unseen": category_index.count_unseen() > 0,
    }
    flagged_df = category_index.transform(feed).select(
        LOAN_ID,
        REVISION,
        col("sent_at").cast("date").alias("sent_on"),
        *(condition.alias(name) for name, condition in quality_flags.items()),
    )
    counts_df = count_by(
        dedupe_versions(flagged_df),
        ["sent_on"],
        {name: col(name) for name in quality_flags},
    )
    return counts_df.withColumnRenamed("n_rows", "n_versions")


def daily_accuracy(score_log: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per model, split and scoring date."""
    dated_df = score_log.withColumn("scored_on", col("scored_at").cast("date"))
    return confusion_counts(dated_df, ["model_name", SPLIT, "scored_on"])
