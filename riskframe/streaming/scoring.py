"""Score a stream of loans with a saved model, once per loan version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.jobs.scoring import score
from riskframe.lending import LOAN_ID, REVISION
from riskframe.models.classifier import Classifier
from riskframe.streaming.sinks import append_batches, read_appended_batches
from riskframe.streaming.versions import dedupe_versions

_SCHEMA = "loan_id bigint, revision int, label int, probability double, prediction int"


def start_scoring(
    feed: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that appends the score of each new loan version to a table.

    Each micro-batch is scored as a batch DataFrame, so large vocabularies can be filtered to the values in
    that batch instead of being shuffled.
    """
    classifier = Classifier.load(feed.sparkSession, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return score(classifier, batch_df).select(
            LOAN_ID, REVISION, "label", "probability", "prediction"
        )

    return append_batches(dedupe_versions(feed), score_batch, folder, interval)


def read_streamed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores committed so far by :func:`start_scoring`."""
    return read_appended_batches(spark, folder, _SCHEMA)
