"""Helpers shared by the tests."""

import math
import pickle
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
from pyspark import RDD, SparkContext

from riskframe.models import blocks
from riskframe.operators.reshaping import create_literal_table
from riskframe.storage import checkpoint

NAN = float("nan")
TABLES = (
    "loans",
    "loan_csv",
    "incoming_loans",
    "accepted_loans",
    "rejected_applications",
    "score_log",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@contextmanager
def computed_ahead(job, names, n_at_once=3):
    """Yield a function that returns ``job(name)``. Small queries mostly wait, so results are prefetched concurrently."""
    pool = ThreadPoolExecutor(n_at_once)
    futures = {name: pool.submit(job, name) for name in names}
    try:
        yield lambda name: (
            job(name)
            if name not in futures or futures[name].cancel()
            else futures[name].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted so that the order does not depend on the query plan."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return ((positives > negatives).sum() + (positives == negatives).sum() / 2) / (
        len(positives) * len(negatives)
    )


def compute_auc(scored_pdf: pd.DataFrame, score_column: str = "probability") -> float:
    return pairwise_auc(scored_pdf.label, scored_pdf[score_column])


def make_synthetic_dataset(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate low-cardinality features and binary labels that depend on a subset of them.

    The features are three numeric columns, a constant, and three one-hot columns for one categorical variable.
    """
    rng = np.random.default_rng(seed)
    numeric = rng.integers(-8, 9, (n_rows, 3)) / 4
    one_hot = np.eye(4)[rng.integers(0, 4, n_rows), 1:]
    margins = numeric[:, 0] - numeric[:, 0] * numeric[:, 1] + 2 * one_hot[:, 1] - 1
    labels = rng.random(n_rows) < 1 / (1 + np.exp(-margins))
    return np.column_stack([numeric, np.ones(n_rows), one_hot]), labels.astype(int)


def make_vector_table(spark, features: np.ndarray, labels: np.ndarray):
    """Create a DataFrame with the ``id``, ``label`` and ``features`` columns required for training."""
    rows = zip(range(len(labels)), labels.tolist(), features.tolist(), strict=True)
    return checkpoint(
        create_literal_table(spark, rows, "id long, label int, features array<float>")
    )


def collect_in_id_order(df, column: str) -> np.ndarray:
    return np.array([value for _, value in sorted(df.select("id", column).collect())])


def mock_cluster_cores(monkeypatch, n_cores: int) -> None:
    """Mock a cluster with ``n_cores`` cores and make training use all of them, even on small inputs."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)


@contextmanager
def collected_sizes(monkeypatch):
    """Yield a list that records the serialized bytes collected to the driver in each training pass."""
    sizes = []

    def collect_spy(rdd, collect=RDD.collect):
        result = collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(RDD, "collect", collect_spy)
        yield sizes


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, float(f"{value:.6g}") if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
