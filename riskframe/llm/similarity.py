"""Shingling, fast similarity sketching, and exact pairwise comparison of a bounded number of shingle sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.words import (
    HASH_MULTIPLIER,
    RollingHash,
    Words,
    run_start_mask,
    mix64,
)

# A sketch value stores the hash in these low bits and the round above them, so earlier rounds always compare lower.
HASH_BITS = 48
MATMUL_CHUNK_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts match if their ``shingle``-word shingle sets have Jaccard similarity >= ``min_percent``.

    Two texts form a candidate pair if their sketches agree in any of ``n_bands`` bands of ``band_size`` bins. With the
    defaults, the false negative rate is about two in a million at the threshold, and lower above it.
    """

    shingle: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_size: int = 5

    def __post_init__(self):
        if (
            min(self.shingle, self.n_bands, self.band_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")
        if 2 * self.n_bands * self.band_size >= 2 ** (64 - HASH_BITS):
            raise ValueError("the sketch has too many bins")

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, numpy arrays and Spark columns."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            size + other_size
        )

    def largest_partner(self, overlap, size):
        """Return the largest set size that can match a set of ``size`` shingles, given ``overlap`` shared shingles."""
        return (100 + self.min_percent) * overlap / self.min_percent - size

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band of the set's sketch, or an empty array for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        n_bins = self.n_bands * self.band_size
        bin_hashes = mix64(
            fast_similarity_sketch(shingles, n_bins)
            + np.arange(n_bins, dtype=np.uint64) * HASH_MULTIPLIER
        )
        return bin_hashes.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's sorted, distinct shingle hashes. A text below the size is one shingle."""
    words = Words.split(pc.ascii_lower(texts))
    text_indices, starts, lengths = words.windows_or_whole(shingle_size)
    hashes = RollingHash(words).of(starts, lengths)
    sorted_hashes = map(
        np.sort,
        np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def fast_similarity_sketch(shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """Sketch a non-empty set following Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

    In each of ``n_bins`` rounds, every element is hashed to a bin and a value, and each bin keeps the minimum from its
    earliest round. Another ``n_bins`` rounds target one bin each, so no bin stays empty. Two sketches agree in a bin
    with probability equal to the Jaccard similarity, and the number of matching bins obeys Chernoff bounds. Rounds
    after all bins are filled have no effect, so the expected running time is O(n_bins log n_bins + len(shingles)).
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketch = np.full(n_bins, empty_sentinel, np.uint64)
    # Batch enough rounds that one iteration usually fills all bins.
    rounds_per_batch = math.ceil(n_bins * (math.log(n_bins) + 1) / len(shingles))
    for first_round in range(0, 2 * n_bins, rounds_per_batch):
        rounds = np.arange(
            first_round,
            min(first_round + rounds_per_batch, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(shingles + rounds * HASH_MULTIPLIER)
        bins = np.where(
            rounds < n_bins, ((hashes & 0xFFFFFFFF) * n_bins) >> 32, rounds - n_bins
        )
        values = (rounds << HASH_BITS) | (hashes >> (64 - HASH_BITS))
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() < empty_sentinel:
            break
    return sketch


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets. ``shingles`` holds the concatenated sets."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for first_column in range(
        0, np.count_nonzero(is_run_start[is_shared]), MATMUL_CHUNK_COLUMNS
    ):
        chunk = slice(
            *np.searchsorted(
                columns, [first_column, first_column + MATMUL_CHUNK_COLUMNS]
            )
        )
        incidence = np.zeros(
            (len(sizes), columns[chunk][-1] + 1 - first_column), np.float32
        )
        incidence[rows[chunk], columns[chunk] - first_column] = 1
        np.add(counts, incidence @ incidence.T, out=counts, casting="unsafe")
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
