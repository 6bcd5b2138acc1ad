"""Permutation feature importance for boosted trees."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, posexplode

from riskframe.models.blocks import float_features, task_count, to_vectors
from riskframe.models.boosting import BoostedTrees
from riskframe.models.trees import (
    TreeTraverser,
    find_leaf_indices,
    gather,
    find_internal_nodes,
)
from riskframe.operators.metrics import evaluate
from riskframe.operators.ordering import head
from riskframe.operators.reshaping import create_literal_table
from riskframe.operators.splits import DEFAULT_SEED, hash_key

# Rows are hashed by key into buckets of about this size and permuted within each, independent of partitioning.
ROWS_PER_HAND = 4_000


def compute_permutation_importance(
    model: BoostedTrees,
    holdout_df: DataFrame,
    key: str,
    sources: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank fields by ``auc_drop``, the decrease in holdout ROC AUC when a field is permuted.

    ``sources`` gives the source field of each feature, so a categorical field's indicators are grouped.
    ``n_splits`` and ``gain_share`` show how much the field was used in training. They are not the primary
    sort key, because they favour high-cardinality fields even when those are pure noise.
    """
    fields = {name: np.flatnonzero(np.array(sources) == name) for name in sources}
    scorer = PermutationScorer(model, list(fields.values()))

    def score_bucket(bucket: pa.Table) -> pa.Table:
        # Sorting by hash randomizes the order, so the previous row's value is a random row's value.
        bucket = bucket.sort_by("lot")
        margins = scorer.margins(model.bins.encode(bucket["features"]))
        return pa.table({"label": bucket["label"], "margins": to_vectors(margins.T)})

    spark = holdout_df.sparkSession
    n_rows = holdout_df.count()
    hashed_df = holdout_df.select(
        float_features(),
        col("label").cast("int"),
        hash_key(key, seed, "importance").alias("lot"),
    )
    bucketed_df = hashed_df.withColumn(
        "hand", pmod("lot", lit(n_rows // ROWS_PER_HAND + 1))
    )
    buckets = bucketed_df.repartition(
        task_count(spark, n_rows, work_per_row=len(fields)), "hand"
    ).groupBy("hand")
    margins_df = buckets.applyInArrow(score_bucket, "label int, margins array<double>")
    scores_df = margins_df.select(
        "label", posexplode("margins").alias("variant", "score")
    )
    auc = dict(evaluate(scores_df, ["variant"]).select("variant", "roc_auc").collect())

    n_splits, gains = model.importance()
    gain_shares = gains / (gains.sum() or 1)
    rows = [
        (
            name,
            int(n_splits[idx].sum()),
            gain_shares[idx].sum(),
            None if auc.get(0) is None else auc[0] - auc[i],
        )
        for i, (name, idx) in enumerate(fields.items(), start=1)
    ]
    result_df = create_literal_table(
        spark,
        rows,
        "field_name string, n_splits bigint, gain_share double, auc_drop double",
    )
    return head(
        result_df, [desc("auc_drop"), desc("gain_share"), "field_name"], len(rows)
    )


class PermutationScorer:
    """Scores variants of a batch: the original rows, then one variant per field with that field shifted by one row.

    A variant re-traverses a tree only if the row's original decision path splits on the changed field.
    """

    def __init__(self, model: BoostedTrees, fields: Sequence[np.ndarray]):
        self.model, self.fields = model, fields
        self.variant_of = np.zeros(len(model.bins.edges), np.intp)
        for variant, feature_indices in enumerate(fields, start=1):
            self.variant_of[feature_indices] = variant
        self.asked = list(map(self._asked, model.trees))

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Return margins of shape (n_variants * n_margins, n_rows) for the binned rows."""
        (n_features, n_rows), base_margins = codes.shape, np.array(
            self.model.base_margins
        )
        variants = np.repeat(codes.T[None], 1 + len(self.fields), axis=0)
        for variant, feature_indices in zip(variants[1:], self.fields, strict=True):
            variant[:, feature_indices] = np.roll(codes[feature_indices], 1, axis=1).T
        has_changed = (variants != variants[0]).any(axis=2)
        flat_codes = variants.ravel()

        margins = base_margins[:, None] + np.zeros(has_changed.size)
        for tree, first_splits in zip(self.model.trees, self.asked, strict=True):
            traverser = TreeTraverser(tree)
            values = tree["value"].astype(np.float64)
            depth = int(tree["depth"].max())
            for root_margins, leaves in zip(
                margins, find_leaf_indices(tree, codes, len(margins)), strict=True
            ):
                preds = np.tile(gather(values, leaves), len(variants))
                split_nodes = first_splits.take(leaves, axis=1, mode="wrap")
                affected = np.flatnonzero((split_nodes >= 0) & has_changed)
                start_nodes = gather(split_nodes, affected).astype(np.intp)
                preds[affected] = gather(
                    values,
                    traverser.go_down(
                        flat_codes, affected * n_features, start_nodes, depth
                    ),
                )
                root_margins += preds
        return (
            margins.reshape(len(margins), -1, n_rows).swapaxes(0, 1).reshape(-1, n_rows)
        )

    def _asked(self, tree: np.ndarray) -> np.ndarray:
        """Return, for each variant and node, the topmost ancestor that splits on the variant's field, or -1."""
        first_splits = np.full(
            (1 + len(self.fields), len(tree)), -1, np.min_scalar_type(-len(tree))
        )
        for node in find_internal_nodes(tree):
            variant = self.variant_of[tree["feature"][node]]
            left = tree["left"][node]
            first_splits[:, left : left + 2] = first_splits[:, node, None]
            if first_splits[variant, node] < 0:
                first_splits[variant, left : left + 2] = node
        return first_splits
