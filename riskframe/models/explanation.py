"""Per-row feature attribution for boosted tree scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, posexplode

from riskframe.functions.columns import col, array_literal
from riskframe.models.blocks import float_features, to_vectors
from riskframe.models.boosting import BoostedTrees
from riskframe.models.classifier import Classifier
from riskframe.models.trees import find_internal_nodes


def explain_scores(classifier: Classifier, df: DataFrame, *keys: str) -> DataFrame:
    """Return each row's ``keys`` with the ``contribution`` of every ``field_name``, ranked descending in ``sort_pos``.

    At each split on a row's decision path, the change in expected leaf value is attributed to the split's field.
    A row's contributions therefore sum to its ``margin`` minus the ``base_margin``, which is the expected margin
    before any split. Rows are processed independently, without a shuffle.
    """
    model = classifier.model
    sources = classifier.preprocessor.feature_sources
    if not isinstance(model, BoostedTrees) or len(model.base_margins) > 1:
        raise ValueError("only boosted trees for two classes can be explained")
    fields = sorted(set(sources))
    feature_to_field = np.array([fields.index(name) for name in sources])
    expected_by_tree = list(map(expected_values, model.trees))
    base_margin = model.base_margins[0] + sum(
        expected[0] for expected in expected_by_tree
    )

    @arrow_udf("margin double, fields array<long>, contributions array<double>")
    def explain(features: pa.Array) -> pa.Array:
        codes = model.bins.encode(features)
        row_indices = np.arange(len(features))
        contribs = np.zeros((len(features), len(fields)))
        for tree, expected in zip(model.trees, expected_by_tree, strict=True):
            node = np.zeros_like(row_indices)
            for _ in range(tree["depth"].max()):
                feature = tree["feature"][node]
                child = tree["left"][node] + (
                    codes[feature, row_indices] > tree["cut"][node]
                )
                contribs[row_indices, feature_to_field[feature]] += (
                    expected[child] - expected[node]
                )
                node = child
        order = np.argsort(-contribs, axis=1, kind="stable")
        columns = (
            model.margins(codes)[0],
            to_vectors(order),
            to_vectors(np.take_along_axis(contribs, order, axis=1)),
        )
        return pa.StructArray.from_arrays(
            columns, ["margin", "fields", "contributions"]
        )

    scored_df = classifier.preprocessor.transform(df).select(
        *map(col, keys), explain(float_features()).alias("_why")
    )
    return scored_df.select(
        "*", posexplode("_why.fields").alias("_rank", "_field")
    ).select(
        *map(col, keys),
        array_literal(fields, "string")[F.col("_field")].alias("field_name"),
        expr("_why.contributions[_rank]").alias("contribution"),
        (F.col("_rank") + 1).alias("sort_pos"),
        lit(float(base_margin)).alias("base_margin"),
        "_why.margin",
    )


def expected_values(tree: np.ndarray) -> np.ndarray:
    """Return the mean leaf value of each node's subtree, weighted by the training weights."""
    expected = tree["value"].astype(float)
    weight = tree["weight"].astype(float)
    for node in find_internal_nodes(tree)[::-1]:
        children = slice(tree["left"][node], tree["left"][node] + 2)
        expected[node] = expected[children] @ weight[children] / weight[children].sum()
    return expected
