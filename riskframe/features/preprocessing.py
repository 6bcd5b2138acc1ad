"""Generic feature preprocessing for any table, driven by column types."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from riskframe.concurrency import run_concurrently
from riskframe.features.indexing import StringIndex
from riskframe.features.scaling import ColumnStats, compute_column_stats, scale_vector
from riskframe.functions.columns import col, is_string_column
from riskframe.functions.text import cast_to_double
from riskframe.operators.profiling import ColumnRoles
from riskframe.storage import VersionedFolder, read_json, write_json

# Scaled value of a feature that is constant in the training data.
CONSTANT_FEATURE_VALUE = 0.5


@dataclass(frozen=True)
class Preprocessor:
    """Mean-imputes numeric columns, indexes string columns by frequency and min-max scales both.

    All statistics come from :meth:`fit`, so a row's features never depend on other rows in the batch.
    """

    numbers: dict[str, ColumnStats]
    texts: StringIndex

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> "Preprocessor":
        """Fit on a DataFrame. Numeric columns whose values are all missing are excluded."""
        column_stats, string_index = run_concurrently(
            df.sparkSession,
            lambda: compute_column_stats(df, roles.numeric),
            lambda: StringIndex.fit(df, roles.categorical),
        )
        return cls(
            {
                name: stats
                for name, stats in column_stats.items()
                if stats.mean is not None
            },
            string_index,
        )

    @property
    def input_types(self) -> dict[str, str]:
        """The required input columns and the types they are cast to, in feature order."""
        return dict.fromkeys(self.numbers, "double") | dict.fromkeys(
            self.texts.vocabularies, "string"
        )

    @property
    def feature_names(self) -> list[str]:
        return list(self.input_types)

    # Each input column maps to exactly one feature.
    feature_sources = feature_names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features_raw`` and ``features`` arrays, and ``n_unseen``, the count of unseen strings.

        Supports streaming DataFrames.
        """
        if missing_columns := [
            name for name in self.input_types if name not in df.columns
        ]:
            raise ValueError(f"the table lacks the feature columns {missing_columns}")
        string_casts = {
            n: col(n).cast("string")
            for n in self.texts.vocabularies
            if not is_string_column(df, n)
        }

        imputed = (
            stats.fill(cast_to_double(df, name)) for name, stats in self.numbers.items()
        )
        unscaled = array(
            *imputed, *map(self.texts.indexed, self.texts.vocabularies)
        ).cast("array<double>")
        index_stats = (
            ColumnStats(0.0, float(vocab.highest_seen))
            for vocab in self.texts.vocabularies.values()
        )
        scaled = scale_vector(
            F.col("features_raw"),
            [*self.numbers.values(), *index_stats],
            CONSTANT_FEATURE_VALUE,
        )
        return (
            self.texts.transform(df.withColumns(string_casts))
            .select(
                *map(col, df.columns),
                unscaled.alias("features_raw"),
                self.texts.count_unseen().alias("n_unseen"),
            )
            .withColumn("features", scaled)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a new version under ``path``, superseding any previous version."""
        with VersionedFolder(spark, path).new_version() as version_path:
            self.write(spark, version_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls.read(spark, VersionedFolder(spark, path).latest())

    def write(self, spark: SparkSession, path: str) -> None:
        """Write to a new directory without versioning, as part of a larger saved artifact."""
        self.texts.write(spark, f"{path}/texts")
        serialized_stats = {name: asdict(stats) for name, stats in self.numbers.items()}
        write_json(spark, f"{path}/numbers.json", serialized_stats)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Preprocessor":
        serialized_stats = read_json(spark, f"{path}/numbers.json")
        column_stats = {
            name: ColumnStats(**values) for name, values in serialized_stats.items()
        }
        return cls(column_stats, StringIndex.read(spark, f"{path}/texts"))


def preprocess(
    df: DataFrame, target: str, key: str | None = None
) -> tuple[DataFrame, Preprocessor]:
    """Fit a preprocessor and transform the DataFrame, adding the target's frequency rank as ``label``."""
    input_df = df.withColumn(target, col(target).cast("string"))
    roles = ColumnRoles.of(df, (target, key))
    # Index the target in the same scan as the categorical features.
    fitted = Preprocessor.fit(
        input_df, replace(roles, categorical=(*roles.categorical, target))
    )
    preprocessor = replace(fitted, texts=fitted.texts.restricted_to(roles.categorical))
    transformed_df = preprocessor.transform(
        fitted.texts.restricted_to([target]).transform(input_df)
    )
    return (
        transformed_df.withColumn("label", StringIndex.indexed(target)).drop(
            f"{target}_indexed"
        ),
        preprocessor,
    )
