import re

import numpy as np
import pytest

from riskframe.llm import count_min, substrings
from riskframe.llm.count_min import CountMinConfig
from riskframe.llm.substrings import remove_repeated_passages
from tests.llm.corpus import make_document, random_text, words_of
from tests.support import assert_same_rows, get_physical_plan


def reference_substring_dedupe(rows, window):
    """Yield the expected output for ordered (id, text) rows by tracking every window seen."""
    seen = set()
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        positions = iter(range(len(words)))
        cleaned_text = text and re.sub(
            r"(?a)\S+\s*",
            lambda match: "" if next(positions) in removed else match[0],
            text,
        )
        yield doc_id, len(words), len(removed), cleaned_text


def test_edge_case_rows_match_reference(awkward, awkward_in_order):
    assert_same_rows(
        remove_repeated_passages(awkward).collect(),
        reference_substring_dedupe(awkward_in_order, 20),
    )


def test_normalizes_whitespace_when_keep_spacing_is_false(awkward, awkward_in_order):
    expected = [
        (*counts, text and " ".join(words_of(text)))
        for *counts, text in reference_substring_dedupe(awkward_in_order, 20)
    ]
    assert_same_rows(
        remove_repeated_passages(awkward, keep_spacing=False).collect(), expected
    )


@pytest.mark.parametrize("cells_per_byte", [substrings.CELLS_PER_BYTE, 0.001])
def test_result_is_exact_despite_sketch_collisions(
    documents, many_partitions, monkeypatch, cells_per_byte
):
    monkeypatch.setattr(substrings, "CELLS_PER_BYTE", cells_per_byte)
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 2_000)
    rows = [
        (doc_id, random_text(doc_id, doc_id % 90, letters="a")) for doc_id in range(200)
    ]
    cleaned_df = remove_repeated_passages(
        documents([make_document(*row) for row in rows]), window=6
    )
    assert_same_rows(cleaned_df.collect(), reference_substring_dedupe(rows, 6))
    assert get_physical_plan(cleaned_df).count("ReusedExchange") == 2


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    sketch = CountMinConfig(depth=2, width=160_000, shard_cells=7_000)
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**64, 10_000, np.uint64)
    partitions = [values[:6_000], values[5_000:], values[[0, 0, 0, 1]]]
    packed = [
        [
            (shard_id, count_min.pack(cells))
            for shard_id, cells in sketch.split(sketch.count(partition))
        ]
        for partition in partitions
    ]
    merged = count_min.add(
        [
            sketch.join(
                (shard_id, count_min.unpack(cells)) for shard_id, cells in shards
            )
            for shards in packed
        ]
    )
    candidates = set(
        sketch.estimated_repeats(
            values, count_min.fold(count_min.find_saturated_cells(merged))
        )
    )
    assert candidates >= {0, 1, *range(5_000, 6_000)} and len(candidates) < 1_002 + 90


def test_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
