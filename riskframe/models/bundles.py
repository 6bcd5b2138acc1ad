"""Feature bundling: pack several features into one byte to reduce the data scanned and aggregated per pass.

The one-hot columns of a categorical feature, or a few low-cardinality features, have at most 256 bin
combinations. A *bundle* dictionary-encodes them losslessly by storing the index of each row's combination.
"""

from types import SimpleNamespace

import numpy as np

from riskframe.models.blocks import iter_row_slices
from riskframe.models.trees import gather

BUNDLE_SIZE = 256
# Number of bitmap split evaluations per row that cost as much as traversing one tree level.
SPLITS_PER_STEP = 16
# Fixed overhead of evaluating a split, expressed as an equivalent row count.
_ROWS_PER_SPLIT = 20_000
# A row's path through the bitmap-evaluated levels must fit in one byte.
_MAX_BITMAP_DEPTH = 8
# Chunk size that keeps the index arrays in the CPU cache during tree traversal.
_ROWS_PER_TRAVERSAL = 12_000
# Up to this many vectorized comparisons are cheaper than a table lookup for each byte.
_SPARSE_UPDATE_THRESHOLD = 4

# ``bundle_of[feature]`` is a feature's bundle index; ``bins[feature, combination]`` is its bin in that combination.
BundleLayout = SimpleNamespace


def bundle_features(codes: np.ndarray) -> tuple[BundleLayout, np.ndarray]:
    """Bundle ``(n_features, n_rows)`` bin codes, returning the layout and the ``(n_bundles, n_rows)`` codes."""
    layout = BundleLayout(
        bundle_of=np.full(len(codes), -1),
        bins=np.zeros((len(codes), BUNDLE_SIZE), np.uint8),
    )
    bundles = []
    for feature, feature_codes in enumerate(codes):
        candidates = [*bundles, np.zeros_like(feature_codes)]
        # Related features are adjacent, so try the most recent bundle first. Any feature fits in an empty bundle.
        for idx in [*reversed(range(len(bundles))), len(bundles)]:
            pairs = candidates[idx].astype(np.uint16) * BUNDLE_SIZE + feature_codes
            if (
                len(_distinct_values(pairs[: BUNDLE_SIZE**2])) <= BUNDLE_SIZE
                and len(uniques := _distinct_values(pairs)) <= BUNDLE_SIZE
            ):
                break
        pair_to_code = np.zeros(BUNDLE_SIZE**2, np.uint8)
        pair_to_code[uniques] = np.arange(len(uniques))
        bundles[idx : idx + 1] = [gather(pair_to_code, pairs)]
        in_bundle = layout.bundle_of == idx
        layout.bins[in_bundle, : len(uniques)] = layout.bins[in_bundle][
            :, uniques // BUNDLE_SIZE
        ]
        layout.bundle_of[feature], layout.bins[feature, : len(uniques)] = (
            idx,
            uniques % BUNDLE_SIZE,
        )
    return layout, np.stack(bundles)


class SplitBitmapCache:
    """Cached bitmaps of the rows that each split sends right. Trees sharing a cache evaluate each split only once."""

    def __init__(self, layout: BundleLayout, bundles: np.ndarray):
        self.layout = layout
        self.lines = bundles
        self._answers = {}

    def above(self, feature: int, cut: int) -> np.ndarray:
        if (feature, cut) not in self._answers:
            goes_right = _looked_up(
                self.layout.bins[feature] > cut,
                self.lines[self.layout.bundle_of[feature]],
            )
            self._answers[feature, cut] = np.packbits(goes_right, bitorder="little")
        return self._answers[feature, cut]


class BundledTree:
    """A decision tree evaluated directly on bundled features."""

    def __init__(self, tree: np.ndarray, layout: BundleLayout):
        self.tree = tree
        self.layout = layout
        self.depth = int(tree["depth"].max())
        self.values = tree["value"].astype(np.float64)
        self._routes = {}
        self._children = None

    def look_up(
        self,
        node_values: np.ndarray,
        bundles: np.ndarray,
        root: int,
        bitmap_cache: SplitBitmapCache | None = None,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ``node_values`` entry of the leaf each row reaches from ``root``, optionally only for ``rows``.

        The few splits in the top levels are evaluated as bitmaps over all rows. The remaining levels are
        traversed only for the selected rows.
        """
        n_rows = bundles.shape[1]
        n_selected = n_rows if rows is None else len(rows)
        levels, frontier = self._route(
            root, SPLITS_PER_STEP * n_selected // (n_rows + _ROWS_PER_SPLIT)
        )
        path_bits = taken(
            _encode_path_bits(
                levels, bitmap_cache or SplitBitmapCache(self.layout, bundles)
            ),
            rows,
        )
        if np.array_equal(self.tree["left"][frontier], frontier):
            return gather(gather(node_values, frontier), path_bits)
        rows = np.arange(n_rows) if rows is None else rows
        result = np.empty(n_selected, node_values.dtype)
        for chunk in iter_row_slices(n_selected, _ROWS_PER_TRAVERSAL):
            leaves = self._descend(
                bundles,
                rows[chunk],
                gather(frontier, path_bits[chunk]),
                self.depth - len(levels),
            )
            result[chunk] = gather(node_values, leaves)
        return result

    def _route(
        self, root: int, max_splits: int
    ) -> tuple[list[list[tuple]], np.ndarray]:
        """Return the levels to evaluate as bitmaps and a lookup table from path bits to the node reached.

        Levels start at ``root`` and stop before the first one with more than ``max_splits`` splits. Each level
        is a list of ``(node, feature, cut, left_child)`` tuples.
        """
        if (root, max_splits) not in self._routes:
            features, cuts, lefts = (
                self.tree[name].tolist() for name in ("feature", "cut", "left")
            )
            levels, frontier = [], [root]
            for _ in range(_MAX_BITMAP_DEPTH):
                internal_nodes = [node for node in frontier if lefts[node] != node]
                if not 1 <= len(internal_nodes) <= max_splits:
                    break
                levels.append(
                    [
                        (node, features[node], cuts[node], lefts[node])
                        for node in internal_nodes
                    ]
                )
                frontier = [
                    lefts[node] + branch
                    for node in frontier
                    for branch in (0, lefts[node] != node)
                ]
            self._routes[root, max_splits] = levels, np.array(frontier)
        return self._routes[root, max_splits]

    def _descend(
        self, bundles: np.ndarray, rows: np.ndarray, node: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Return the node each row reaches after descending ``n_levels`` from its starting ``node``."""
        tree = self.tree
        bundle_offsets = self.layout.bundle_of[self.tree["feature"]] * bundles.shape[1]
        if self._children is None:
            goes_right = self.layout.bins[tree["feature"]] > tree["cut"][:, None]
            self._children = tree["left"].astype(np.intp)[:, None] + goes_right
        for _ in range(n_levels):
            flat_indices = gather(bundle_offsets, node)
            flat_indices += rows
            node *= BUNDLE_SIZE
            node += gather(bundles, flat_indices)
            node = gather(self._children, node)
        return node


def unbundle_histograms(
    histograms: np.ndarray, layout: BundleLayout, n_cuts: np.ndarray
) -> np.ndarray:
    """Convert histograms indexed by ``(bundle, node, combination)`` to per-feature histograms.

    The result has one row per node: the node total, followed by each feature's bins except the first.
    """
    features, combinations = np.nonzero(layout.bins)
    slots = (np.cumsum(n_cuts) - n_cuts)[features] + layout.bins[features, combinations]
    flat_indices = layout.bundle_of[features] * histograms[0].size + combinations
    unbundled = np.zeros((histograms.shape[1], n_cuts.sum() + 1), histograms.dtype)
    unbundled[:, 0] = histograms[0].sum(axis=1)
    for node, node_histogram in enumerate(unbundled):
        np.add.at(
            node_histogram, slots, gather(histograms, flat_indices + node * BUNDLE_SIZE)
        )
    return unbundled


def taken(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    """Select ``rows`` along the last axis, or all rows if ``None``. Indices must be ascending and unique."""
    return (
        values
        if rows is None or len(rows) == values.shape[-1]
        else values.take(rows, axis=-1, mode="wrap")
    )


def _encode_path_bits(
    levels: list[list[tuple]], bitmap_cache: SplitBitmapCache
) -> np.ndarray:
    """Encode each row's path as one bit per level, set if the row goes right. The last level is the lowest bit."""
    path_bits = np.zeros(bitmap_cache.lines.shape[1], np.uint8)
    node_masks = {}
    for level in levels:
        level_right_mask = 0
        for node, feature, cut, left in level:
            node_mask = node_masks.pop(node, 255)
            node_masks[left + 1] = right_mask = (
                bitmap_cache.above(feature, cut) & node_mask
            )
            node_masks[left] = node_mask ^ right_mask
            level_right_mask |= right_mask
        path_bits += path_bits
        path_bits += np.unpackbits(
            level_right_mask, count=len(path_bits), bitorder="little"
        )
    return path_bits


def _looked_up(table: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Compute ``table[line]`` for a boolean lookup table."""
    transitions = (table[1:] != table[:-1]).nonzero()[0].tolist()
    if not 1 <= len(transitions) <= _SPARSE_UPDATE_THRESHOLD:
        return np.frombuffer(bytearray(line).translate(table.tobytes()), bool)
    mask = line <= transitions[0] if table[0] else line > transitions[0]
    for transition in transitions[1:]:
        mask ^= line > transition
    return mask


def _distinct_values(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(values) > 0)
