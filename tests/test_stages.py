"""Test that the pipeline stages are compatible with Spark ML stages, evaluators and tuners."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.tuning import TrainValidationSplit

from riskframe.stages import Boosting, Preprocessing


@pytest.fixture(scope="module")
def rows(spark):
    kind_expr = (
        "CASE WHEN id % 10 < 5 THEN 'low' WHEN id % 3 = 0 THEN 'third' ELSE 'rest' END"
    )
    return spark.range(600).selectExpr(
        "id",
        "id % 10 AS x",
        "string(id % 3) AS t",
        f"{kind_expr} AS kind",
        "1 AS margin",
    )


def test_mixed_pipeline_predictions_match_after_save_and_load(rows, tmp_path):
    stages = [
        Preprocessing(excludedCols=["id", "kind"], featuresCol="plain"),
        StandardScaler(inputCol="plain", outputCol="scaled"),
        StringIndexer(inputCol="kind", outputCol="label"),
        Boosting(featuresCol="scaled", n_trees=3, max_depth=3),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(rows)
    model.save(f"{tmp_path}/fitted")
    scored = PipelineModel.load(f"{tmp_path}/fitted").transform(rows)
    assert scored.columns == [
        *rows.columns,
        "plain",
        "scaled",
        "label",
        "rawPrediction",
        "probability",
        "prediction",
    ]
    assert scored.collect() == model.transform(rows).collect()
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored) == 1
    )


def test_train_validation_split_finds_best_max_depth(rows):
    df = rows.selectExpr("x", "int(t) AS t", "double((x < 5) != (t = '0')) AS label")
    features_df = VectorAssembler(inputCols=["x", "t"], outputCol="features").transform(
        df
    )
    boosting = Boosting(n_trees=2)
    grid = [{boosting.max_depth: depth} for depth in (1, 2)]
    tuner = TrainValidationSplit(
        estimator=boosting,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(),
    )
    shallow_auc, deep_auc = tuner.setSeed(0).fit(features_df).validationMetrics
    assert shallow_auc < 0.9 and deep_auc == pytest.approx(1)
