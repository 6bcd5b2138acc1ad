"""Tests for partial aggregation: value counts are emitted once per task rather than once per batch."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.models import binning
from riskframe.models.blocks import to_vectors

VALUES = np.random.default_rng(0).integers(-25, 25, (20_000, 3)).astype(np.float32)


def collect_partial_counts() -> list[dict]:
    batches = (
        pa.record_batch({"features": to_vectors(chunk)})
        for chunk in np.split(VALUES, 20)
    )
    return pa.Table.from_batches(binning._count_values(batches)).to_pylist()


def test_counts_are_merged_within_task():
    assert len(collect_partial_counts()) == 3 * 50


@pytest.mark.parametrize("most_kept", [1, 200, 700, 10_000])
def test_counts_are_exact_for_any_buffer_size(monkeypatch, most_kept):
    monkeypatch.setattr(binning, "_MOST_KEPT_VALUES", most_kept)
    actual = Counter()
    for row in collect_partial_counts():
        actual[row["feature"], row["value"]] += row["n"]
    assert actual == Counter(
        feature_value for row in VALUES.tolist() for feature_value in enumerate(row)
    )
