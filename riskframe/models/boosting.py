"""Second-order gradient-boosted trees (Chen and Guestrin, KDD 2016) for binary and multiclass classification.

MLlib's ``GBTClassifier`` is binary only and lacks leaf regularization, a minimum child weight and per-tree
column sampling. Trees are grown sequentially, one level per Spark job: tasks build gradient histograms per
node and bin, the histograms are reduced by node, and the best split for each node is returned. Models trained
on the same table, such as those for cross-validation folds, share these passes.

A node's histogram has a fixed cost per task, however few rows the task holds. Large sets of models are therefore
divided into model groups (``crew_no``). Each group has its own replica of the binned rows, sharded across
dedicated tasks that build histograms only for that group's models.

Large tables use histogram subtraction: only the child with the smaller hessian sum is aggregated, and the other
is derived as parent minus sibling from the shuffle output of previous levels.

The sums are exact (see :mod:`riskframe.models.gradients`), so training is deterministic for the same
rows and seed, regardless of partitioning or task retries.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit

from riskframe.functions.recoding import predicted_class
from riskframe.models import gradients
from riskframe.models.binning import MAX_BINS, Bins
from riskframe.models.blocks import (
    MIN_TASKS,
    Block,
    Blocks,
    count_rows_by_class,
    replicate_blocks,
    float_features,
    pack_blocks,
    prepickle,
    task_count,
    to_vectors,
)
from riskframe.models.gradients import (
    Histograms,
    TrainingStep,
    add_histograms,
    gradient_unit,
)
from riskframe.models.trees import (
    MAX_DEPTH,
    add_tree_predictions,
    from_columns,
    find_internal_nodes,
    make_leaves,
    get_parents,
    softmax,
    split,
    to_columns,
)
from riskframe.operators.splits import DEFAULT_SEED, FOLD, hash_key
from riskframe.storage import read_json, write_json

# Lower bound on the L2 penalty, to avoid division by zero for an empty child.
MIN_L2 = 1e-6
MIN_GAIN = 1e-6
MAX_CLASSES = 100
# Histogram memory budget per task. A level whose open nodes exceed it takes multiple passes.
BYTES_PER_PASS = 128 * 2**20
# Tasks re-evaluate finished trees on every pass until they are applied to the cached margins.
PASSES_PER_UPDATE = 18
# With this many margins per task, rewriting them is faster than re-evaluating a tree, so update as soon as
# every model has a new tree.
MANY_MARGINS = 300_000
FEWEST_PASSES_PER_UPDATE = 6
# The per-margin work in a pass is small, so an extra task only pays off at large row counts.
MARGIN_UPDATE_COST = 1 / 8
# Open nodes are grouped into parts; one task merges a part's histograms and finds its splits. Histogram
# subtraction happens within a part, which is then a subtree of at most this many levels.
LEVELS_PER_SUBTREE = 6
NODES_PER_SUBTREE = 2 ** (LEVELS_PER_SUBTREE - 1)
# Below this row count, building histograms directly is faster than re-reading previous ones.
MIN_ROWS_TO_SUBTRACT = 256_000
# An extra replica pays off at this many models per group, up to the task size at which row processing
# outweighs the fixed histogram cost.
MIN_MODELS_PER_CREW = 5
MAX_ROWS_PER_CREW_TASK = 500_000
# Every pass ships all updates since the last checkpoint with its tasks, so larger updates are broadcast instead.
MAX_INLINE_TREE_BYTES = 64 * 2**10

# A node's best split, with the gradient and hessian sums of the node and its two children.
_SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), ("gain", "f8"), ("sums", "f8", (3, 2))]
)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``l1`` and ``l2`` regularize leaf values, ``min_child_weight`` is the minimum hessian sum of a
    child, ``row_share`` and ``column_share`` are the per-tree row and feature sampling fractions,
    and ``positive_weight`` is the sample weight of rows with label 1.
    """

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    l1: float = 0.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    positive_weight: float = 1.0
    max_bins: int = MAX_BINS
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"boosting needs at least one tree and a depth from 1 to {MAX_DEPTH}"
            )
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError("row_share and column_share must be above 0 and at most 1")
        if min(self.learning_rate, self.l1, self.l2, self.min_child_weight) < 0:
            raise ValueError(
                "the learning rate, penalties and child weight cannot be negative"
            )
        if self.positive_weight <= 0:
            raise ValueError("positive_weight must be above 0")

    def score(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction of the optimal leaf value for the given gradient and hessian sums."""
        return self._shrink(gradient) ** 2 / (hessian + max(self.l2, MIN_L2))

    def leaf_value(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return a leaf's contribution to the margin for the given gradient and hessian sums."""
        return (
            -self.learning_rate
            * self._shrink(gradient)
            / (hessian + max(self.l2, MIN_L2))
        )

    def _shrink(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - np.clip(gradient, -self.l1, self.l1) if self.l1 else gradient


# A model's settings and its training folds.
ModelSpec = tuple[BoostingSettings, Collection[int]]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. Its size depends only on the settings, so it is shipped in task closures.

    Binary models have one margin, the log-odds of label 1. Multiclass models have one per class, and each
    entry of ``trees`` then holds all trees of one boosting round, with their roots first.
    """

    bins: Bins
    base_margins: list[float]
    trees: list[np.ndarray]

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Predict margins for binned rows as an array of shape ``(n_margins, n_rows)``."""
        return add_tree_predictions(
            np.array(self.base_margins)[:, None] + np.zeros(codes.shape[1]),
            self.trees,
            codes,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` columns. Supports streaming DataFrames.

        Multiclass models instead add ``probabilities``, in label order, and ``prediction``, the most probable
        label. Ties go to the lowest label.
        """

        @arrow_udf("double")
        def margin(features: pa.Array) -> pa.Array:
            return pa.array(self.margins(self.bins.encode(features))[0])

        @arrow_udf("array<double>")
        def probabilities(features: pa.Array) -> pa.Array:
            return to_vectors(softmax(self.margins(self.bins.encode(features))).T)

        if len(self.base_margins) > 1:
            top_label = expr(
                "int(array_position(probabilities, array_max(probabilities)) - 1)"
            )
            return rows.withColumn(
                "probabilities", probabilities(float_features())
            ).withColumn("prediction", top_label)
        return (
            rows.withColumn("margin", margin(float_features()))
            .withColumn("probability", 1 / (1 + exp(-col("margin"))))
            .withColumn("prediction", predicted_class(col("probability")))
        )

    def importance(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the split count and total gain for each feature."""
        splits = np.concatenate(
            [tree[find_internal_nodes(tree)] for tree in self.trees]
        )
        count_by_feature = partial(
            np.bincount, splits["feature"], minlength=len(self.bins.edges)
        )
        return count_by_feature(), count_by_feature(weights=splits["gain"]).astype(
            float
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` as plain JSON."""
        trees = list(map(to_columns, self.trees))
        payload = {
            "bin_edges": self.bins.edges,
            "base_margin": self.base_margins,
            "trees": trees,
        }
        write_json(spark, f"{folder}/boosted_trees.json", payload)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        payload = read_json(spark, f"{folder}/boosted_trees.json")
        base_margins = np.atleast_1d(payload["base_margin"]).tolist()
        return cls(
            Bins(payload["bin_edges"]),
            base_margins,
            list(map(from_columns, payload["trees"])),
        )


def fit_boosted_trees(
    rows: DataFrame, key: str, settings: BoostingSettings, n_classes: int = 2
) -> BoostedTrees:
    """Fit one model on all rows. The input is scanned three times, so it should be cheap to read."""
    [model] = fit_models_jointly(
        rows.withColumn(FOLD, lit(0)), key, [(settings, [0])], n_classes
    )
    return model


def fit_models_jointly(
    rows: DataFrame, key: str, wanted: Sequence[ModelSpec], n_classes: int = 2
) -> list[BoostedTrees]:
    """Fit multiple models, each on its own set of ``fold_no`` values, sharing every pass over the data.

    The models also share bins and per-row random seeds, so ``max_bins`` and ``seed`` must match.
    """
    bins, fits, blocks_rdd = _prepare_training(rows, key, wanted, n_classes)
    n_cuts = bins.n_cuts
    n_reducers = sum(fit.most_parts for fit in fits)
    build_histograms = prepickle(gradients.histograms)
    choose_splits = prepickle(_choose_subtree_splits)
    with Blocks(rows.sparkSession, blocks_rdd, len(fits), dense=True) as blocks:
        n_passes = 0
        while active := {idx: fit for idx, fit in enumerate(fits) if not fit.is_done}:
            if _should_update_margins(active.values(), n_passes, blocks.n_tasks):
                finished = {idx: fit.hand_over() for idx, fit in active.items()}
                blocks.update(
                    _make_margin_updater(rows.sparkSession, finished),
                    effort=n_passes / PASSES_PER_UPDATE,
                )
                n_passes = 0
            group_sizes = Counter(fit.crew_no for fit in active.values())
            steps = {
                idx: fit.next_step(BYTES_PER_PASS // group_sizes[fit.crew_no])
                for idx, fit in active.items()
            }
            tree_states = {
                idx: (fit.settings, fit.tree, steps[idx].open_parts)
                for idx, fit in active.items()
            }
            agg_fn, select_fn = partial(build_histograms, steps, n_cuts), partial(
                choose_splits, n_cuts, tree_states
            )
            if fits[0].subtracts:
                keys = {
                    (idx, step.tree_no, part)
                    for idx, step in steps.items()
                    for part in step.open_parts
                }
                n_previous_passes = max(fit.n_earlier for fit in active.values())
                splits = blocks.decide_with_earlier(
                    agg_fn,
                    add_histograms,
                    select_fn,
                    keys,
                    n_previous_passes,
                    n_reducers,
                )
            else:
                n_bytes = sum(
                    len(step.counted) * active[idx].node_bytes
                    for idx, step in steps.items()
                )
                splits = blocks.decide(agg_fn, add_histograms, select_fn, n_bytes)
            for idx, step in steps.items():
                active[idx].advance(
                    np.concatenate(
                        [splits[idx, step.tree_no, part] for part in step.open_parts]
                    )
                )
            n_passes += 1
    return [BoostedTrees(bins, fit.base_margins, fit.trees) for fit in fits]


def _should_update_margins(
    fits: Collection["_Fit"], n_passes: int, n_tasks: int
) -> bool:
    """Return whether to apply finished trees to the cached margins, given ``n_passes`` since the last update."""
    if (
        sum(fit.n_rows * len(fit.base_margins) for fit in fits)
        >= MANY_MARGINS * n_tasks
    ):
        if n_passes >= FEWEST_PASSES_PER_UPDATE and all(
            fit.n_applied < len(fit.trees) for fit in fits
        ):
            return True
    return n_passes >= PASSES_PER_UPDATE


def _make_margin_updater(
    spark: SparkSession, finished: Mapping[int, TrainingStep]
) -> Callable[[Block], Block]:
    """Return a function that applies the given models' finished trees to a block's margins."""
    if (
        sum(tree.nbytes for step in finished.values() for tree in step.unapplied_trees)
        <= MAX_INLINE_TREE_BYTES
    ):
        return partial(gradients.with_new_margins, finished)
    broadcast_steps = spark.sparkContext.broadcast(finished)
    return lambda block: gradients.with_new_margins(broadcast_steps.value, block)


def _prepare_training(
    rows: DataFrame, key: str, wanted: Sequence[ModelSpec], n_classes: int
) -> tuple[Bins, list["_Fit"], RDD]:
    if not 2 <= n_classes <= MAX_CLASSES:
        raise ValueError(f"boosting tells 2 to {MAX_CLASSES} classes apart")
    [(max_bins, seed)] = {(settings.max_bins, settings.seed) for settings, _ in wanted}
    class_counts = count_rows_by_class(rows, FOLD, n_classes=n_classes)
    bins = Bins.fit(rows, max_bins)
    use_subtraction = sum(class_counts.values()) > MIN_ROWS_TO_SUBTRACT
    fits = []
    for model_settings, folds in wanted:
        base_margins = _compute_base_margins(
            model_settings, folds, class_counts, n_classes
        )
        n_rows = sum(n for (fold, _), n in class_counts.items() if fold in folds)
        fits.append(
            _Fit(
                model_settings,
                bins.n_cuts,
                set(folds),
                base_margins,
                use_subtraction,
                n_rows,
            )
        )

    def pack_block(table: pa.Table) -> Block:
        return Block(**vars(bins.pack(table)), fold=table[FOLD][0].as_py())

    training_df = rows.select(
        float_features(), "label", FOLD, hash_key(key, seed, "boosting").alias("lot")
    )
    n_margins = sum(len(fit.base_margins) for fit in fits)
    n_tasks = task_count(
        rows.sparkSession, sum(class_counts.values()), n_margins * MARGIN_UPDATE_COST
    )
    groups = _assign_model_groups(fits, sum(class_counts.values()), n_tasks)
    n_tasks -= n_tasks % len(groups)
    binned_rdd = pack_blocks(
        training_df.repartition(n_tasks).sortWithinPartitions(FOLD),
        pack_block,
        apart=FOLD,
    )
    needs_seeds = any(settings.row_share < 1 for settings, _ in wanted)
    blocks_rdd = replicate_blocks(binned_rdd, len(groups)).mapPartitionsWithIndex(
        lambda idx, partition: gradients.prepare_blocks(
            needs_seeds, partition, groups[idx % len(groups)]
        )
    )
    return bins, fits, blocks_rdd


def _assign_model_groups(
    fits: Sequence["_Fit"], n_rows: int, n_tasks: int
) -> list[set[int]]:
    """Set each model's group index (``crew_no``) and return the model indices in each group."""
    min_tasks_per_group = max(MIN_TASKS, math.ceil(n_rows / MAX_ROWS_PER_CREW_TASK))
    groups = [
        set()
        for _ in range(
            max(
                min(n_tasks // min_tasks_per_group, len(fits) // MIN_MODELS_PER_CREW), 1
            )
        )
    ]
    # Assign round-robin in expected completion order, so groups stay balanced as models finish.
    finish_order = sorted(
        range(len(fits)),
        key=lambda idx: fits[idx].settings.n_trees * fits[idx].settings.max_depth,
    )
    for rank, idx in enumerate(finish_order):
        fits[idx].crew_no = rank % len(groups)
        groups[fits[idx].crew_no].add(idx)
    return groups


def _compute_base_margins(
    settings: BoostingSettings,
    folds: Collection[int],
    sizes: Mapping[tuple, int],
    n_classes: int,
) -> list[float]:
    """Compute initial margins from weighted class priors, adding 0.5 to each count to keep the margins finite."""
    counts = np.array(
        [
            sum(sizes.get((fold, label), 0) for fold in folds)
            for label in range(n_classes)
        ],
        float,
    )
    if not counts.any():
        raise ValueError(f"there are no rows to train on in the folds {sorted(folds)}")
    counts[1] *= settings.positive_weight
    log_counts = np.log(counts + 0.5)
    return (np.diff(log_counts) if n_classes == 2 else log_counts).tolist()


def _choose_subtree_splits(
    n_cuts: np.ndarray, growing: Mapping[int, tuple], key: tuple, counted: Histograms
) -> np.ndarray:
    """Return the best split for each open node in a part.

    ``growing`` maps each model index to its settings, current tree and open nodes by part.
    """
    model_idx, tree_no, part = key
    settings, tree, open_parts = growing[model_idx]
    parents = get_parents(tree)

    def get_histogram(node: int) -> np.ndarray:
        sibling_histograms = []
        while node not in counted:
            sibling_histograms.append(counted[_get_siblings(tree, parents, node)])
            node = parents[node]
        return reduce(np.subtract, sibling_histograms, counted[node])

    return _find_best_splits(
        n_cuts,
        settings,
        tree_no,
        np.stack(list(map(get_histogram, open_parts[part])), axis=1),
    )


def _get_siblings(
    tree: np.ndarray, parents: np.ndarray, nodes: np.ndarray | int
) -> np.ndarray:
    return 2 * tree["left"][parents[nodes]] + 1 - nodes


def _find_best_splits(
    n_cuts: np.ndarray, settings: BoostingSettings, tree_no: int, histograms: np.ndarray
) -> np.ndarray:
    """Return the best split per node from gradient and hessian histograms of shape ``(2, n_nodes, n_slots)``."""
    unit = gradient_unit(settings.positive_weight)
    nodes = np.arange(histograms.shape[1])
    splits = np.zeros(len(nodes), _SPLIT_DTYPE)
    totals = histograms[:, :, 0] * unit
    splits["sums"][:, 0] = totals.T
    if not n_cuts.any():
        return splits

    features = np.repeat(np.arange(len(n_cuts)), n_cuts)
    ends = np.cumsum(n_cuts)
    prefix_sums = np.cumsum(histograms, axis=2)
    right = (
        np.repeat(prefix_sums[:, :, ends], n_cuts, axis=2) - prefix_sums[:, :, :-1]
    ) * unit
    left = totals[:, :, None] - right
    scores = settings.score(*left) + settings.score(*right)
    scores *= np.minimum(left[1], right[1]) >= max(settings.min_child_weight, unit / 2)
    if settings.column_share < 1:
        feature_ranks = np.random.default_rng([settings.seed, tree_no]).permutation(
            len(n_cuts)
        )
        scores *= feature_ranks[features] < max(
            1, int(settings.column_share * len(n_cuts))
        )

    best = scores.argmax(axis=1)
    splits["feature"], splits["cut"] = (
        features[best],
        best - (ends - n_cuts)[features[best]],
    )
    splits["gain"] = scores[nodes, best] - settings.score(*totals)
    splits["sums"][:, 1], splits["sums"][:, 2] = (
        left[:, nodes, best].T,
        right[:, nodes, best].T,
    )
    return splits


@dataclass
class _Fit:
    """Training state for one model: its finished trees, the current tree and the queue of nodes to split.

    If ``subtracts`` is set, the last ``n_earlier`` passes each provide one ancestor histogram for every queued node.
    """

    settings: BoostingSettings
    n_cuts: np.ndarray
    folds: set[int]
    base_margins: list[float]
    subtracts: bool
    n_rows: int = 0
    trees: list[np.ndarray] = field(default_factory=list)
    n_applied: int = 0
    crew_no: int = 0

    def __post_init__(self) -> None:
        self.node_bytes = 16 * (int(self.n_cuts.sum()) + 1)
        self._plant()

    @property
    def is_done(self) -> bool:
        return len(self.trees) == self.settings.n_trees

    @property
    def most_parts(self) -> int:
        """Maximum number of full parts in the widest tree level."""
        return len(self.base_margins) * 2 ** max(
            self.settings.max_depth - LEVELS_PER_SUBTREE, 0
        )

    def next_step(self, n_bytes: int) -> TrainingStep:
        """Plan the next pass for the queued nodes whose histograms fit in ``n_bytes``, taking at least one node."""
        nodes = self.waiting[: max(n_bytes // self.node_bytes, 1)]
        open_parts = {}
        source_nodes, parts = self._sources(nodes)
        for node, part in zip(nodes.tolist(), parts.tolist(), strict=True):
            open_parts.setdefault(part, []).append(node)
        histogram_nodes, first_indices = np.unique(source_nodes, return_index=True)
        return TrainingStep(
            folds=self.folds,
            base_margins=self.base_margins,
            positive_weight=self.settings.positive_weight,
            row_share=self.settings.row_share,
            unapplied_trees=self.trees[self.n_applied :],
            tree_no=len(self.trees),
            tree=self.tree,
            counted=histogram_nodes,
            parts=parts[first_indices],
            open_parts=open_parts,
        )

    def hand_over(self) -> TrainingStep:
        """Return a step with the finished trees missing from the cached margins, and mark them as applied."""
        step = self.next_step(0)
        self.n_applied = len(self.trees)
        return step

    def advance(self, choices: np.ndarray) -> None:
        """Apply the chosen splits to the nodes at the front of the queue. Finish the tree once the queue is empty."""
        settings, (nodes, remaining) = self.settings, np.split(
            self.waiting, [len(choices)]
        )
        has_gain = choices["gain"] > MIN_GAIN
        tree = split(
            self.tree,
            nodes[has_gain],
            choices["feature"][has_gain],
            choices["cut"][has_gain],
        )
        tree["gain"][nodes[has_gain]] = choices["gain"][has_gain]

        children = np.arange(len(self.tree), len(tree))
        child_sums = choices["sums"][has_gain, 1:].reshape(-1, 2)
        for node_ids, (gradient, hessian) in (
            (nodes, choices["sums"][:, 0].T),
            (children, child_sums.T),
        ):
            tree["weight"][node_ids], tree["value"][node_ids] = (
                hessian,
                settings.leaf_value(gradient, hessian),
            )
        can_split = (tree["depth"][children] < settings.max_depth) & (
            child_sums[:, 1] >= 2 * settings.min_child_weight
        )
        self.tree, self.waiting = tree, np.concatenate([remaining, children[can_split]])
        self.n_earlier = (
            (self.n_earlier + 1) % LEVELS_PER_SUBTREE
            if self.subtracts and not len(remaining)
            else 0
        )
        if not len(self.waiting):
            self.trees.append(tree)
            self._plant()

    def _sources(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node to aggregate and the part for each given queued node. Nodes in a part are contiguous."""
        if not self.n_earlier:
            return nodes, (
                nodes if self.subtracts else np.arange(len(nodes)) // NODES_PER_SUBTREE
            )
        parents = get_parents(self.tree)
        ancestors = nodes
        weights = self.tree["weight"]
        for _ in range(self.n_earlier):
            ancestors = parents[ancestors]
        left = self.tree["left"][parents[nodes]]
        return left + (weights[left + 1] < weights[left]), ancestors

    def _plant(self) -> None:
        self.n_earlier = 0
        self.tree, self.waiting = make_leaves(len(self.base_margins)), np.arange(
            len(self.base_margins)
        )
