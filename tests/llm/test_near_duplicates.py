import random
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import near_duplicates
from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from riskframe.llm.similarity import (
    SimilarityConfig,
    fast_similarity_sketch,
    pairwise_intersection_sizes,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    make_document,
    apply_random_edits,
    random_text,
    words_of,
)
from tests.support import assert_same_rows


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def reference_duplicate_groups(rows):
    """Compute the expected duplicate groups for sorted ``(doc_id, text)`` rows using all-pairs Jaccard similarity."""
    tokenized_docs = [
        words_of(text and text.translate(ASCII_LOWER)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    canonical_rows = [
        rows[label] for label in reference_connected_components(len(rows), edges)
    ]
    return [
        (row[0], len(shingles), canonical[0], row == canonical)
        for row, shingles, canonical in zip(
            rows, shingle_sets, canonical_rows, strict=True
        )
    ]


def test_edge_cases_match_reference_implementation(awkward, awkward_in_order):
    assert_same_rows(
        find_near_duplicates(awkward).collect(),
        reference_duplicate_groups(awkward_in_order),
    )


def test_keeps_one_row_per_duplicate_group(awkward, awkward_in_order):
    canonical_rows = {
        row
        for row, result in zip(
            awkward_in_order, reference_duplicate_groups(awkward_in_order), strict=True
        )
        if result[3]
    }
    assert_same_rows(
        drop_near_duplicates(awkward).collect(),
        {row for row in EDGE_CASE_ROWS if row[:2] in canonical_rows},
    )


def test_finds_all_duplicates_in_skewed_lsh_buckets(
    documents, configure, many_partitions, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    chain_words = random_text(0, 400).split()
    boilerplate = random_text(1, 24)
    threshold_words = random_text(2, 104).split()
    texts = [
        *(
            apply_random_edits(random_text(3, 90), 2 + seed % 3, seed)
            for seed in range(250)
        ),
        *(" ".join(chain_words[start : start + 84]) for start in range(0, 300, 10)),
        *(
            f"{boilerplate} {random_text(seed, 3 + seed % 9)}"
            for seed in range(100, 200)
        ),
        # One variant exactly at the similarity threshold and one just below it.
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:79], threshold_words[26:])
        ),
        *[random_text(4, 30)] * 200,
    ]
    random.Random(0).shuffle(texts)
    actual_df = find_near_duplicates(
        documents([make_document(*row) for row in enumerate(texts)])
    )
    assert_same_rows(
        actual_df.collect(), reference_duplicate_groups(list(enumerate(texts)))
    )


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_are_dense_unbiased_and_low_variance(size):
    rng = np.random.default_rng(0)
    jaccard_estimates = []
    for _ in range(300):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        sketch = fast_similarity_sketch(shingles, 240)
        assert sketch.max() < np.iinfo(np.uint64).max
        jaccard_estimates.append(
            (sketch == fast_similarity_sketch(shingles[: size * 3 // 4], 240)).mean()
        )
        assert set(SimilarityConfig().band_keys(shingles)) & set(
            SimilarityConfig().band_keys(shingles[: size * 3 // 4])
        )
    assert np.mean(jaccard_estimates) == pytest.approx(0.75, abs=0.006)
    assert np.std(jaccard_estimates) < 1.15 * np.sqrt(0.75 * 0.25 / 240)


def test_union_sketch_equals_elementwise_min_of_partial_sketches():
    shingles = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    partial_sketches = [
        fast_similarity_sketch(subset, 64) for subset in np.split(shingles, [1, 7, 90])
    ]
    assert all(fast_similarity_sketch(shingles, 64) == np.min(partial_sketches, axis=0))


def test_pairwise_intersection_sizes_are_exact():
    shingle_sets = [
        np.random.default_rng(size).choice(9_000, size, replace=False)
        for size in (1, 50, 4_000, 8_000)
    ]
    actual = pairwise_intersection_sizes(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
    assert all(
        actual[a, b] == len(set(shingle_sets[a]) & set(shingle_sets[b]))
        for a, b in combinations(range(4), 2)
    )


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(150, 300))]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(600, edges))
        if node != label
    ]
    assert_same_rows(
        connected_components(table("a long, b long", edges)).collect(), expected
    )
