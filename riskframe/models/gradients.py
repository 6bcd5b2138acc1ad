"""Executor-side logic for a boosting pass: each task sums its rows' gradients per active node and bin.

A task receives one *step* per model, a plain namespace containing:

* ``folds``: the folds the model trains on. Each block belongs to a single fold;
* ``base_margins``, ``positive_weight`` and ``row_share``;
* ``unapplied_trees``: completed trees not yet included in the blocks' cached margins;
* ``tree_no`` and ``tree``: the tree being grown, with one root per margin;
* ``counted``: the leaves of that tree to build histograms for, and the ``parts`` they belong to.

A node's histogram stores its totals in slot 0, followed by one slot per bin, excluding each feature's
first bin, which is derived from the totals. Rows are aggregated once per feature bundle (see
:mod:`riskframe.models.bundles`), and a task converts those sums to histograms after its last block.

Gradients are quantized to integers at float32 precision, so sums do not depend on aggregation order.
"""

from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import groupby, islice
from types import SimpleNamespace

import numpy as np

from riskframe.models.blocks import Block, iter_row_slices, random_uniform
from riskframe.models.bundles import (
    BUNDLE_SIZE,
    BundledTree,
    BundleLayout,
    SplitBitmapCache,
    bundle_features,
    taken,
    unbundle_histograms,
)
from riskframe.models.trees import sigmoid, softmax

TrainingStep = SimpleNamespace
# Maps each node to an array of shape (2, n_slots) holding its gradient and hessian sums.
Histograms = dict[int, np.ndarray]

# Blocks concatenated into each cached block, so arrays stay large when only a subset of rows is aggregated.
BLOCKS_PER_CONCAT = 4
# Sized so that a batch's cell indices and gradients stay in the CPU cache while all bundles are aggregated.
_ROWS_PER_AGGREGATION = 16_000
_UNITS_PER_GRADIENT = 2**24


def gradient_unit(positive_weight: float) -> float:
    """Return the quantization step: the gradient value of one histogram unit."""
    return max(positive_weight, 1) / _UNITS_PER_GRADIENT


def prepare_blocks(
    with_hashes: bool, blocks: Iterable[Block], crew: Container[int] | None = None
) -> Iterator[Block]:
    """Concatenate a task's blocks by fold and pack their bin codes into ``bundles`` with a shared ``layout``.

    ``crew`` holds the IDs of the models that train on these blocks, or None for all models.
    """
    if blocks := sorted(blocks, key=lambda block: block.fold):
        layout, bundles = bundle_features(
            np.concatenate([block.codes for block in blocks], axis=1)
        )
        for fold, fold_blocks in groupby(blocks, key=lambda block: block.fold):
            while batch := list(islice(fold_blocks, BLOCKS_PER_CONCAT)):
                labels = np.concatenate([block.labels for block in batch])
                hashes = (
                    np.concatenate([block.lots for block in batch])
                    if with_hashes
                    else None
                )
                chunk, bundles = np.split(bundles, [len(labels)], axis=1)
                yield Block(
                    layout=layout,
                    bundles=chunk.copy(),
                    labels=labels,
                    lots=hashes,
                    fold=fold,
                    crew=crew,
                    margins={},
                )


def with_new_margins(steps: Mapping[int, TrainingStep], block: Block) -> Block:
    """Update the block's margins in place for the models in ``steps`` that train on it, dropping all others."""
    block_steps = _get_block_steps(steps, block)
    cache = SplitBitmapCache(block.layout, block.bundles)
    block.margins = {
        i: _HistogramAccumulator(i, step, block.layout).margins(block, cache)
        for i, step in block_steps.items()
    }
    return block


def histograms(
    steps: Mapping[int, TrainingStep], n_cuts: np.ndarray, blocks: Iterable[Block]
) -> Iterator[tuple[tuple[int, int, int], Histograms]]:
    """Yield the histograms of the ``counted`` nodes, keyed by (model number, tree number, part)."""
    accumulators = {}
    for block in blocks:
        cache = SplitBitmapCache(block.layout, block.bundles)
        for model_no, step in _get_block_steps(steps, block).items():
            if model_no not in accumulators:
                accumulators[model_no] = _HistogramAccumulator(
                    model_no, step, block.layout
                )
            accumulators[model_no].count(block, cache)
    for model_no, acc in accumulators.items():
        unbundled = unbundle_histograms(acc.sums, acc.layout, n_cuts)
        step = acc.step
        parts = {}
        int_histograms = np.stack(
            [unbundled.real, unbundled.imag], axis=1, dtype=np.int64, casting="unsafe"
        )
        for node, part, histogram in zip(
            step.counted.tolist(), step.parts.tolist(), int_histograms, strict=True
        ):
            parts.setdefault((model_no, step.tree_no, part), {})[node] = histogram
        yield from parts.items()


def add_histograms(a: Histograms, b: Histograms) -> Histograms:
    return a | {
        node: a[node] + histogram if node in a else histogram
        for node, histogram in b.items()
    }


def _get_block_steps(
    steps: Mapping[int, TrainingStep], block: Block
) -> dict[int, TrainingStep]:
    """Return the steps of the models that train on the block."""
    assigned_models = steps if block.crew is None else block.crew
    return {
        i: step
        for i, step in steps.items()
        if i in assigned_models and block.fold in step.folds
    }


class _HistogramAccumulator:
    """Accumulates ``sums`` for one model's step in one task, by bundle, ``counted`` node and bin combination."""

    def __init__(self, model_no: int, step: TrainingStep, layout: BundleLayout):
        self.model_no = model_no
        self.step = step
        self.layout = layout
        self.tree, *self.unapplied = (
            BundledTree(tree, layout) for tree in (step.tree, *step.unapplied_trees)
        )
        # Store gradients in the real part and hessians in the imaginary part, so one loop sums both.
        self.sums = np.zeros(
            (layout.bundle_of.max() + 1, len(step.counted), BUNDLE_SIZE), complex
        )
        self.starts = np.full(len(step.tree), -1, np.int32)
        self.starts[step.counted] = np.arange(len(step.counted)) * BUNDLE_SIZE

    def margins(
        self, block: Block, cache: SplitBitmapCache, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return up-to-date margins of shape (n_margins, n_rows) for ``rows``, or for the whole block."""
        if self.model_no in block.margins:
            margins = taken(block.margins[self.model_no], rows).copy()
        else:
            margins = np.array(self.step.base_margins)[:, None].repeat(
                len(taken(block.labels, rows)), axis=1
            )
        for tree in self.unapplied:
            for root, root_margins in enumerate(margins):
                root_margins += tree.look_up(
                    tree.values, block.bundles, root, cache, rows
                )
        return margins

    def count(self, block: Block, cache: SplitBitmapCache) -> None:
        step = self.step
        n_roots = len(self.step.base_margins)
        # Each class aggregates different rows, and their probabilities depend on the margins of all classes.
        class_probs = (
            _margins_to_probabilities(self.margins(block, cache))
            if n_roots > 1
            else None
        )
        for root in range(n_roots):
            offsets = self.tree.look_up(self.starts, block.bundles, root, cache)
            rows = np.flatnonzero(offsets >= 0)
            if class_probs is None:
                probs = _margins_to_probabilities(self.margins(block, cache, rows))[0]
                labels = taken(block.labels, rows)
            else:
                probs = taken(class_probs[root], rows)
                labels = taken(block.labels, rows) == root
            # Twice the diagonal bounds the full hessian, so all classes can be updated simultaneously.
            grad_pairs = _amounts(
                probs,
                labels,
                _gradient_weights(step, block, rows),
                curvature=min(n_roots, 2),
            )
            self._add(taken(offsets, rows), taken(block.bundles, rows), grad_pairs)

    def _add(
        self, offsets: np.ndarray, bundles: np.ndarray, grad_pairs: np.ndarray
    ) -> None:
        for row_slice in iter_row_slices(len(offsets), _ROWS_PER_AGGREGATION):
            cell_indices = offsets[row_slice].astype("<i8")
            # Offsets are multiples of 256, so a row's bin combination is the low byte of its cell index.
            combinations = cell_indices.view(np.uint8)[::8]
            for sums, bundle in zip(self.sums, bundles[:, row_slice], strict=True):
                combinations[:] = bundle
                np.add.at(sums.ravel(), cell_indices, grad_pairs[row_slice])


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities in place."""
    link = sigmoid if len(margins) == 1 else softmax
    for row_slice in iter_row_slices(margins.shape[1]):
        margins[:, row_slice] = link(margins[:, row_slice])
    return margins


def _gradient_weights(
    step: TrainingStep, block: Block, rows: np.ndarray
) -> np.ndarray | float:
    """Return gradient multipliers for ``rows``, combining class weight, quantization scale and subsampling."""
    extra_weight = (
        0
        if step.positive_weight == 1
        else (taken(block.labels, rows) == 1) * (step.positive_weight - 1)
    )
    weights = (1 + extra_weight) / gradient_unit(step.positive_weight)
    if step.row_share < 1:
        weights *= (
            random_uniform(taken(block.lots, rows), step.tree_no) < step.row_share
        )
    return weights


def _amounts(
    chances: np.ndarray, truths: np.ndarray, weights: np.ndarray | float, curvature: int
) -> np.ndarray:
    """Compute each row's weighted, quantized gradient and hessian of the logistic or softmax loss for one margin."""
    grad_pairs = np.empty(len(chances), complex)
    np.rint((chances - truths) * weights, out=grad_pairs.real)
    np.rint(curvature * chances * (1 - chances) * weights, out=grad_pairs.imag)
    return grad_pairs
