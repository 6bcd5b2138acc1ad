"""Deduplicate loan versions, regardless of how often or how late they are delivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.lending import LOAN_ID, REVISION


def dedupe_versions(df: DataFrame) -> DataFrame:
    """Keep the first record received for each ``loan_id`` and ``revision``. Pass only the required columns.

    There is no watermark, so the state store retains every key seen. Spark shuffles all duplicates of a key
    to the same partition; deduplicating each Arrow batch first keeps a hot key from overloading one task.
    """
    return df.mapInArrow(_dedupe_arrow_batches, df.schema).dropDuplicates(
        [LOAN_ID, REVISION]
    )


def _dedupe_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(
            {
                LOAN_ID: batch[LOAN_ID],
                REVISION: batch[REVISION],
                "row": np.arange(len(batch)),
            }
        )
        first_indices = keys.group_by([LOAN_ID, REVISION], use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].to_numpy())
