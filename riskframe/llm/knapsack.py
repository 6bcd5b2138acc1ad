"""Choose how many documents of each length to select to meet a token budget."""

import numpy as np

from riskframe.llm.words import lengths_to_offsets

# Minimum number of tokens reserved for the exact search, giving it room to match the budget exactly.
EXACT_SEARCH_BUDGET = 2**14


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents to select per length, up to ``counts``, for a total close to ``budget``.

    ``lengths`` must be ascending. Most of a large budget is filled by sampling the same fraction of every length, which
    preserves the length distribution. The rounding error is less than the maximum length, so the size of the knapsack
    table for the remainder is bounded by the longest document, regardless of the budget.
    """
    proportional_budget = budget - EXACT_SEARCH_BUDGET - int(lengths[-1])
    fraction = min(max(proportional_budget, 0) / int(lengths @ counts), 1)
    n_selected = np.diff(
        np.floor(lengths_to_offsets(counts) * fraction + rng.random())
    ).astype(np.int64)
    return n_selected + solve_bounded_knapsack(
        lengths, counts - n_selected, budget - int(lengths @ n_selected), rng
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, up to ``counts``, with the total closest to ``budget``. Ties go to the lower total."""
    limit = min(2 * budget, budget + int(lengths.max()))
    bundles = _binary_split_counts(np.minimum(counts, limit // lengths))
    rng.shuffle(bundles)

    reachable = np.zeros(limit + 1, bool)
    last_bundle = np.zeros(limit + 1, np.int32)
    reachable[0], max_total = True, 0
    for bundle_index, (length_index, bundle_size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = bundle_size * int(lengths[length_index])
        max_total = min(max_total + weight, limit)
        new_totals = weight + np.flatnonzero(
            reachable[: max_total + 1 - weight] > reachable[weight : max_total + 1]
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    n_selected = np.zeros(len(lengths), np.int64)
    while total:
        length_index, bundle_size = bundles[last_bundle[total]]
        n_selected[length_index] += bundle_size
        total -= bundle_size * lengths[length_index]
    return n_selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... and a remainder, so any number up to the count is a subset sum."""
    bundles = []
    for length_index, remaining in enumerate(counts.tolist()):
        bundle_size = 1
        while remaining > 0:
            bundles.append((length_index, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    return bundles
