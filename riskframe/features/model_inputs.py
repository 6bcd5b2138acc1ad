"""Scaled train/test feature vectors for model comparison, and the encoder that produces them for new loans."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, concat, count_if, struct, when

from riskframe.concurrency import run_concurrently
from riskframe.features.imputation import GroupMeans
from riskframe.features.model_table import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ModelTable,
    build_recode_exprs,
    term_months,
)
from riskframe.features.one_hot import MAX_LEVELS, OneHotEncoder
from riskframe.features.scaling import ColumnStats, compute_column_stats
from riskframe.functions.columns import col
from riskframe.lending import LOAN_ID, LOAN_TYPES, NUMERIC_FIELDS
from riskframe.operators.cleaning import coerce_numeric, within_bounds
from riskframe.operators.splits import (
    DEFAULT_SEED,
    OUTLIER,
    SPLIT,
    TEST,
    TRAIN,
    exact_split,
    filter_splits,
)
from riskframe.reporting import log
from riskframe.sources.tables import repartition_small_scan
from riskframe.storage import checkpoint, read_json, write_json


@dataclass(frozen=True)
class LoanEncoder:
    """Fitted imputation, encoding and scaling state for converting raw loans to feature vectors.

    For a categorical column, ``extents`` holds the statistics of its level position.
    """

    mortgages: GroupMeans
    categories: OneHotEncoder
    extents: dict[str, ColumnStats]

    @property
    def input_types(self) -> dict[str, str]:
        return LOAN_TYPES

    @property
    def feature_sources(self) -> list[str]:
        """The source column of each element of the feature vector."""
        return [*NUMERIC_FEATURES, *self.categories.sources]

    def features(self) -> Column:
        """Assemble a model table row into a scaled float32 array: numeric features, then one-hot indicators."""
        columns_with_stats = [
            (col(name), self.extents[name]) for name in NUMERIC_FEATURES
        ]
        scaled_numeric = array(
            *(stats.scale(stats.fill(value)) for value, stats in columns_with_stats)
        )
        indicators = concat(*map(self._scaled_indicators, CATEGORICAL_FEATURES))
        return concat(
            scaled_numeric.cast("array<float>"), indicators.cast("array<float>")
        ).alias("features")

    def transform(self, loans: DataFrame) -> DataFrame:
        """Add ``features`` to raw loans. No rows are dropped: missing numeric values get the training mean."""
        recode_exprs = {
            name: expr
            for name, expr in build_recode_exprs().items()
            if name in self.extents
        }
        typed_df = coerce_numeric(loans.withColumn("_raw", struct("*")), NUMERIC_FIELDS)
        recoded_df = typed_df.withColumns({**recode_exprs, "term": term_months()})
        return self.mortgages.fill(recoded_df).select("_raw.*", self.features())

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the encoder's files into a directory."""
        self.mortgages.write(spark, f"{path}/mortgages")
        column_stats = {name: asdict(stats) for name, stats in self.extents.items()}
        write_json(
            spark,
            f"{path}/loan_encoder.json",
            {"levels": self.categories.levels, "extents": column_stats},
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LoanEncoder":
        metadata = read_json(spark, f"{path}/loan_encoder.json")
        column_stats = {
            name: ColumnStats(**values) for name, values in metadata["extents"].items()
        }
        return cls(
            GroupMeans.read(spark, f"{path}/mortgages"),
            OneHotEncoder(metadata["levels"]),
            column_stats,
        )

    def _scaled_indicators(self, name: str) -> Column:
        """Min-max scale a column's indicators. Only one that is 1 in every training row changes: it shifts by -1."""
        indicators = self.categories.indicators_of(name)
        position_stats = self.extents[name]
        if position_stats.low < position_stats.high:
            return indicators
        return F.transform(
            indicators, lambda flag, i: flag - (i + 1 == position_stats.low).cast("int")
        )


@dataclass(frozen=True)
class ModelInputs:
    """``loan_id``, ``label``, ``split_name`` and ``features`` of every usable loan, with the fitted encoder."""

    rows: DataFrame
    encoder: LoanEncoder

    @classmethod
    def build(
        cls,
        loans: DataFrame,
        test_fraction: float = 0.33,
        seed: int = DEFAULT_SEED,
        max_levels: int = MAX_LEVELS,
    ) -> "ModelInputs":
        """Build the model table, split it into train and test, and min-max scale it using training statistics.

        Outliers are excluded from the training split only, so the test split stays representative of real applications.
        """
        model_table = ModelTable.build(loans, max_levels)
        split = F.col(SPLIT)
        split_expr = when(
            (split == TRAIN) & ~within_bounds(model_table.rows), OUTLIER
        ).otherwise(split)
        split_df = exact_split(
            model_table.usable_rows(), LOAN_ID, test_fraction, seed
        ).withColumn(SPLIT, split_expr)
        train_df = filter_splits(split_df, TRAIN).withColumns(
            model_table.encoder.positions()
        )
        column_stats, _ = run_concurrently(
            loans.sparkSession,
            lambda: compute_column_stats(
                train_df, NUMERIC_FEATURES + CATEGORICAL_FEATURES
            ),
            lambda: _log_split_sizes(split_df),
        )
        if column_stats["term"].low is None:
            raise ValueError("there are no training rows to take ranges from")
        encoder = LoanEncoder(model_table.mortgages, model_table.encoder, column_stats)
        return cls(
            repartition_small_scan(split_df).select(
                LOAN_ID, "label", SPLIT, encoder.features()
            ),
            encoder,
        )

    def computed(self) -> "ModelInputs":
        """Return a copy with the rows checkpointed, so that downstream consumers do not recompute them."""
        return replace(self, rows=checkpoint(self.rows))

    def of(self, *splits: str) -> DataFrame:
        return filter_splits(self.rows, *splits)


def _log_split_sizes(df: DataFrame) -> None:
    split = F.col(SPLIT)
    count_exprs = (
        count_if(condition)
        for condition in (split == TEST, split != TEST, split == TRAIN)
    )
    repaid_rate, charge_off_rate, *split_sizes = df.agg(
        avg("label"), 1 - avg("label"), *count_exprs
    ).first()
    log.info("Class shares: %s repaid, %s charged off", repaid_rate, charge_off_rate)
    log.info(
        "Split: %d test rows and %d train rows, of which %d are left after outlier removal",
        *split_sizes,
    )
