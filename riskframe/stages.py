"""``pyspark.ml`` pipeline stages for preprocessing and boosted trees.

These stages can be combined with built-in stages in a ``Pipeline`` and are saved and loaded with it. They output
the ``features``, ``rawPrediction`` and ``probability`` vector columns that Spark's evaluators and tuners expect.
"""

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, struct, xxhash64

from riskframe.features.preprocessing import Preprocessor
from riskframe.functions.columns import col
from riskframe.models.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from riskframe.operators.profiling import ColumnRoles
from riskframe.storage import checkpoint

_ROW = "_row"


class _PartWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.part.write(self.sparkSession, path)


class _PartReader(DefaultParamsReader):
    def load(self, path: str) -> "_FittedStage":
        stage = super().load(path)
        stage.part = stage.part_type.read(self.sparkSession, path)
        return stage


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that wrap a fitted component (``part``) and persist it alongside their params."""

    part_type: type

    def __init__(self, part: Preprocessor | BoostedTrees | None = None):
        super().__init__()
        self.part = part

    def write(self) -> _PartWriter:
        return _PartWriter(self)

    @classmethod
    def read(cls) -> _PartReader:
        return _PartReader(cls)


class Preprocessing(
    Estimator, shared.HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a :class:`Preprocessor` on all numeric and string columns not in ``excludedCols``."""

    excludedCols = Param(
        Params._dummy(),
        "excludedCols",
        "columns that are no features",
        TypeConverters.toListString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(excludedCols=["label"])._set(**params)

    def _fit(self, dataset: DataFrame) -> "PreprocessingModel":
        roles = ColumnRoles.of(dataset, exclude=self.getOrDefault(self.excludedCols))
        return self._copyValues(PreprocessingModel(Preprocessor.fit(dataset, roles)))


class PreprocessingModel(_FittedStage, shared.HasFeaturesCol):
    """Model that appends the scaled feature vector column."""

    part_type = Preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessed_df = self.part.transform(dataset.withColumn(_ROW, struct("*")))
        return preprocessed_df.select(
            f"{_ROW}.*", array_to_vector(F.col("features")).alias(self.getFeaturesCol())
        )


class _BoostingColumns(
    shared.HasFeaturesCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
):
    pass


def _with_boosting_params(stage: type) -> type:
    """Expose each :class:`BoostingSettings` field as a ``Param`` for Spark's hyperparameter tuners."""
    for field in fields(BoostingSettings):
        converter = (
            TypeConverters.toInt if field.type is int else TypeConverters.toFloat
        )
        setattr(
            stage,
            field.name,
            Param(
                Params._dummy(),
                field.name,
                f"see BoostingSettings.{field.name}",
                converter,
            ),
        )
    return stage


@_with_boosting_params
class Boosting(
    Estimator,
    _BoostingColumns,
    shared.HasLabelCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits boosted trees on zero-based labels. Accepts :class:`BoostingSettings` fields as params."""

    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "what row sampling goes by, if not the features",
        TypeConverters.toString,
    )
    trainingRows = Param(
        Params._dummy(),
        "trainingRows",
        "SQL that picks the rows to fit",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            keyCol="", trainingRows="true", **asdict(BoostingSettings())
        )._set(**params)

    def _fit(self, dataset: DataFrame) -> "BoostingModel":
        features = vector_to_array(col(self.getFeaturesCol()), "float32")
        key_column = self.getOrDefault(self.keyCol)
        train_df = dataset.filter(self.getOrDefault(self.trainingRows)).select(
            (col(key_column) if key_column else xxhash64(features)).alias("key"),
            col(self.getLabelCol()).alias("label"),
            features.alias("features"),
        )
        train_df = checkpoint(train_df)
        n_classes = int(train_df.agg(greatest(F.max("label"), lit(1))).first()[0]) + 1
        settings = BoostingSettings(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(BoostingSettings)
            }
        )
        return self._copyValues(
            BoostingModel(fit_boosted_trees(train_df, "key", settings, n_classes))
        )


class BoostingModel(_FittedStage, _BoostingColumns):
    """Model that appends vectors of per-class margins and probabilities, along with the predicted label."""

    part_type = BoostedTrees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(col(self.getFeaturesCol()), "float32")
        scored_df = self.part.transform(
            dataset.select(struct("*").alias(_ROW), features.alias("features"))
        )
        if "margin" in scored_df.columns:
            margins = expr("array(-margin, margin)")
            probabilities = expr("array(1 - probability, probability)")
        else:
            margins = expr("transform(probabilities, p -> ln(greatest(p, 1e-300)))")
            probabilities = F.col("probabilities")
        return scored_df.select(
            f"{_ROW}.*",
            array_to_vector(margins).alias(self.getRawPredictionCol()),
            array_to_vector(probabilities).alias(self.getProbabilityCol()),
            F.col("prediction").cast("double").alias(self.getPredictionCol()),
        )
