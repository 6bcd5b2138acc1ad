"""Small, interpretable boosted trees that use exact split finding rather than binned thresholds.

Exact split finding usually requires sorting every feature. This module uses a branch-and-bound
search instead. Each pass divides the candidate value ranges into cells and sums the gradients per
cell. That gives the exact gain at every cell's upper boundary, and an upper bound on the gain inside
it. Only cells that could still beat the best split are searched in the next pass, so a tree level
usually takes two or three passes, and each pass returns a bounded number of cells.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from riskframe.features.scaling import ColumnStats, compute_column_stats
from riskframe.functions.text import cast_to_double
from riskframe.models.blocks import (
    Block,
    Blocks,
    Aggregates,
    add_up,
    pack_blocks,
    task_count,
)
from riskframe.models.boosting import MIN_GAIN, BoostingSettings
from riskframe.models.trees import sigmoid
from riskframe.operators.reshaping import create_literal_table

# Gains within this relative tolerance of the best are ties, broken by lowest feature index, then lowest threshold.
TIE_TOLERANCE = 1e-9
CELLS_PER_PASS = 2**15
MAX_CELLS_PER_RANGE = 2**10
RANGES_PER_PASS = CELLS_PER_PASS // 8

# Indices into a vector of sums: row count, positive-label count, gradient and hessian.
N, N_POSITIVE, G, H = range(4)

# A range of one feature's values, from ``low`` to ``high``, within a node. ``below``, ``through`` and
# ``total`` hold the sums over the node's rows below ``low``, up to and including ``high``, and overall.
_RANGE_DTYPE = np.dtype(
    [
        ("node", int),
        ("feature", int),
        ("low", float),
        ("high", float),
        ("below", float, 4),
        ("through", float, 4),
        ("total", float, 4),
        ("gain", float),
        ("bound", float),
    ]
)

# Returns the node ID and margin of every row in a block.
_NodeAssigner = Callable[[Block], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Split:
    feature: int
    threshold: float
    gain: float
    left: np.ndarray
    right: np.ndarray


def fit_first_tree(
    df: DataFrame, columns: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    """Fit the first tree of a boosted model from a base margin of zero, and return one row per node.

    The root is node 1. Node ``k`` routes values at or below its threshold to ``2k`` and the rest to
    ``2k + 1``. Missing values are imputed with the column mean.
    """
    n, n_positive = df.agg(count("*"), count_if(col("label") == 1)).first()
    node_sums = {1: np.array([n, n_positive, n / 2 - n_positive, n / 4])}
    splits: dict[int, _Split] = {}
    blocks, column_stats = _build_imputed_blocks(df, columns, n)
    with blocks:
        for depth in range(settings.max_depth):
            nodes = [
                node
                for node, sums in node_sums.items()
                if node >= 2**depth and 0 < sums[N_POSITIVE] < sums[N]
            ]
            features, thresholds = np.zeros(2**depth, int), np.full(2**depth, np.inf)
            for node, best in splits.items():
                features[node], thresholds[node] = best.feature, best.threshold
            assign_nodes = partial(_assign_tree_nodes, features, thresholds, depth)
            for node, best in _find_best_splits(
                blocks, assign_nodes, nodes, column_stats, settings, net=True
            ).items():
                if best.gain > MIN_GAIN:
                    splits[node], node_sums[2 * node], node_sums[2 * node + 1] = (
                        best,
                        best.left,
                        best.right,
                    )

    def build_node_row(node: int, sums: np.ndarray) -> tuple:
        counts = (node, int(sums[N]), int(sums[N_POSITIVE]))
        if best := splits.get(node):
            return (
                *counts,
                list(column_stats)[best.feature],
                best.threshold,
                best.gain,
                None,
            )
        return (*counts, None, None, None, settings.leaf_value(sums[G], sums[H]))

    return create_literal_table(
        df.sparkSession,
        [build_node_row(node, sums) for node, sums in node_sums.items()],
        "node_id int, n_rows bigint, n_positive bigint, feature_name string, "
        "threshold double, gain double, leaf_value double",
    )


def boost_stumps(
    df: DataFrame, columns: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    """Fit an additive scorecard of decision stumps, with the training ``log_loss`` after each round.

    Stops before ``n_trees`` only if there is no valid split. Missing values are imputed with the column mean.
    """
    n_rows, stumps = df.count(), []
    blocks, column_stats = _build_imputed_blocks(df, columns, n_rows)
    with blocks:
        while len(stumps) < settings.n_trees:
            assign_nodes = partial(_assign_root_node, tuple(stumps))
            best = _find_best_splits(
                blocks, assign_nodes, [1], column_stats, settings, net=False
            ).get(1)
            if best is None:
                break
            leaf_values = (
                float(settings.leaf_value(sums[G], sums[H]))
                for sums in (best.left, best.right)
            )
            stumps.append((best.feature, best.threshold, *leaf_values))
        losses = blocks.total(partial(_sum_losses, stumps))

    names = list(column_stats)
    return create_literal_table(
        df.sparkSession,
        [
            (i, names[feature], *rest, losses[i] / n_rows)
            for i, (feature, *rest) in enumerate(stumps, 1)
        ],
        "round_no int, feature_name string, threshold double, "
        "left_value double, right_value double, log_loss double",
    )


def _build_imputed_blocks(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> tuple[Blocks, dict[str, ColumnStats]]:
    """Return cached blocks of labels and mean-imputed values, plus column stats. All-missing columns are dropped."""

    def to_block(table: pa.Table) -> Block:
        labels, *values = (column.to_numpy().astype(float) for column in table.columns)
        return Block(labels=labels, values=np.array(values))

    column_stats = {
        name: stats
        for name, stats in compute_column_stats(df, columns).items()
        if stats.mean is not None
    }
    imputed_df = df.select(
        "label",
        *(stats.fill(cast_to_double(df, name)) for name, stats in column_stats.items()),
    )
    n_tasks = task_count(df.sparkSession, n_rows)
    renamed_df = imputed_df.toDF(*(f"x{i}" for i in range(len(column_stats) + 1)))
    return (
        Blocks(df.sparkSession, pack_blocks(renamed_df.repartition(n_tasks), to_block)),
        column_stats,
    )


def _find_best_splits(
    blocks: Blocks,
    place: _NodeAssigner,
    nodes: Sequence[int],
    column_stats: dict[str, ColumnStats],
    settings: BoostingSettings,
    net: bool,
) -> dict[int, _Split]:
    """Return the best valid split for each node that has one.

    The gain is the sum of both children's scores, minus the parent's score if ``net`` is set.
    """
    full_ranges = [
        (node, i, stats.low, stats.high)
        for node in nodes
        for i, stats in enumerate(column_stats.values())
    ]
    ranges = np.array(
        [(*full_range, 0, 0, np.nan, 0, np.inf) for full_range in full_ranges],
        _RANGE_DTYPE,
    )
    top_cells, best_gain = ranges[:0], np.full(max(nodes, default=0) + 1, -np.inf)

    def compute_gain(total: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        children_score = settings.score(g, h) + settings.score(
            total[G] - g, np.maximum(total[H] - h, 0)
        )
        return (
            children_score - settings.score(total[G], total[H])
            if net
            else children_score
        )

    while len(ranges):
        cells, neg_grad = _split_ranges_into_cells(
            blocks, place, ranges[:RANGES_PER_PASS]
        )
        below, through, total = cells["below"].T, cells["through"].T, cells["total"].T
        cells["gain"] = compute_gain(total, through[G], through[H])
        # The gain is convex in the left child's sums, so within a cell it peaks at a corner of their bounding box.
        corners = [
            (g, h)
            for g in (below[G] + neg_grad, through[G] - neg_grad)
            for h in (below[H], through[H])
        ]
        cells["bound"] = np.max([compute_gain(total, g, h) for g, h in corners], axis=0)

        min_child_hessian = np.minimum(through[H], total[H] - through[H])
        valid_cells = cells[
            (min_child_hessian >= settings.min_child_weight) & (through[N] < total[N])
        ]
        np.maximum.at(best_gain, valid_cells["node"], valid_cells["gain"])
        cutoff = best_gain - TIE_TOLERANCE * np.abs(best_gain)
        top_cells = np.concatenate(
            [
                arr[arr["gain"] >= cutoff[arr["node"]]]
                for arr in (top_cells, valid_cells)
            ]
        )
        pending_ranges = ranges[RANGES_PER_PASS:], cells[cells["low"] < cells["high"]]
        ranges = np.concatenate(
            [arr[arr["bound"] >= cutoff[arr["node"]]] for arr in pending_ranges]
        )

    best_splits = {}
    for cell in top_cells[np.lexsort((top_cells["high"], top_cells["feature"]))]:
        child_sums = cell["through"], cell["total"] - cell["through"]
        split = _Split(
            int(cell["feature"]), float(cell["high"]), float(cell["gain"]), *child_sums
        )
        best_splits.setdefault(int(cell["node"]), split)
    return best_splits


def _split_ranges_into_cells(
    blocks: Blocks, place: _NodeAssigner, ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Subdivide the ranges in one pass, returning the non-empty cells and each one's sum of negative gradients."""
    ranges = ranges[np.lexsort((ranges["low"], ranges["node"], ranges["feature"]))]
    n_cells = min(CELLS_PER_PASS // len(ranges), MAX_CELLS_PER_RANGE)
    range_fields = [ranges[name].copy() for name in ("feature", "node", "low", "high")]
    get_stats = partial(_compute_cell_stats, place, *range_fields, n_cells)
    sums, (lows, negated_highs) = blocks.total(
        lambda part: _merge_cell_stats(map(get_stats, part)), _merge_cell_stats
    )

    *cell_sums, neg_grad = sums
    cell_sums = np.stack(cell_sums, axis=1).reshape(len(ranges), n_cells, 4)
    cumulative_sums = ranges["below"][:, None] + np.cumsum(cell_sums, axis=1)
    # A range that has not been subdivided yet covers all of its node's rows.
    ranges["total"] = np.where(
        np.isnan(ranges["total"]), cumulative_sums[:, -1], ranges["total"]
    )
    non_empty = np.flatnonzero(sums[N])
    cells = ranges[non_empty // n_cells]
    cells["low"], cells["high"] = lows[non_empty], -negated_highs[non_empty]
    cells["through"] = cumulative_sums.reshape(-1, 4)[non_empty]
    cells["below"] = cells["through"] - cell_sums.reshape(-1, 4)[non_empty]
    return cells, neg_grad[non_empty]


def _compute_cell_stats(
    place: _NodeAssigner,
    features: np.ndarray,
    nodes: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    n_cells: int,
    block: Block,
) -> Aggregates:
    """Compute each cell's sums, minimum value and negated maximum value for one block."""
    node, margins = place(block)
    probability = sigmoid(margins)
    gradient = probability - block.labels
    row_stats = (
        block.labels,
        gradient,
        probability * (1 - probability),
        np.minimum(gradient, 0),
    )
    sums = np.zeros((5, len(lows) * n_cells))
    extremes = np.full((2, len(lows) * n_cells), np.inf)
    widths = np.where(highs > lows, highs - lows, 1)

    for feature, start, n_ranges in zip(
        *np.unique(features, return_index=True, return_counts=True), strict=True
    ):
        range_slice = slice(start, start + n_ranges)
        cell_slice = slice(start * n_cells, (start + n_ranges) * n_cells)
        # An unpickled array has its own copy of the dtype, which triggers a slow path in ``minimum.at``.
        values = block.values[feature].view(np.float64)
        # Complex numbers sort by real part first, so they act as a composite (node, value) sort key.
        idx = (
            np.searchsorted(
                nodes[range_slice] + 1j * lows[range_slice],
                node + 1j * values,
                side="right",
            )
            - 1
        )
        rows = np.flatnonzero(
            (idx >= 0)
            & (nodes[range_slice][idx] == node)
            & (values <= highs[range_slice][idx])
        )
        idx, values = idx[rows], values[rows]
        offsets = (
            (values - lows[range_slice][idx]) / widths[range_slice][idx] * (n_cells - 1)
        ).astype(np.intp)
        cell = idx * n_cells + offsets
        for total, weights in zip(
            sums, [None, *(stat[rows] for stat in row_stats)], strict=True
        ):
            total[cell_slice] = np.bincount(cell, weights, n_ranges * n_cells)
        np.minimum.at(extremes[0, cell_slice], cell, values)
        np.minimum.at(extremes[1, cell_slice], cell, -values)
    return [sums, extremes]


def _merge_cell_stats(parts: Iterable[Aggregates]) -> Aggregates:
    return reduce(
        lambda a, b: [a[0] + b[0], np.minimum(a[1], b[1])] if a else b,
        filter(None, parts),
        [],
    )


def _assign_tree_nodes(
    features: np.ndarray, thresholds: np.ndarray, depth: int, block: Block
) -> tuple:
    rows = np.arange(len(block.labels))
    node = np.ones_like(rows)
    for _ in range(depth):
        node = 2 * node + (block.values[features[node], rows] > thresholds[node])
    return node, np.zeros(len(rows))


def _assign_root_node(stumps: Sequence[tuple], block: Block) -> tuple:
    *_, margins = _iter_staged_margins(stumps, block)
    return np.ones(len(margins), int), margins


def _iter_staged_margins(stumps: Sequence[tuple], block: Block) -> Iterator[np.ndarray]:
    """Yield the initial margins, then the updated margins after each stump."""
    yield (margins := np.zeros(len(block.labels)))
    for feature, threshold, left, right in stumps:
        yield (
            margins := margins
            + np.where(block.values[feature] <= threshold, left, right)
        )


def _sum_losses(stumps: Sequence[tuple], blocks: Iterator[Block]) -> Aggregates:
    def compute_losses(block: Block) -> Aggregates:
        signs = 1 - 2 * block.labels
        return [
            np.logaddexp(0, signs * margins).sum()
            for margins in _iter_staged_margins(stumps, block)
        ]

    return add_up(map(compute_losses, blocks))
