"""Queries that build model features and split the loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.features.imputation import impute_with_mean
from riskframe.features.indexing import StringIndex, rank_values
from riskframe.features.model_inputs import ModelInputs
from riskframe.features.model_table import CATEGORICAL_FEATURES, ModelTable, recode
from riskframe.features.one_hot import OneHotEncoder
from riskframe.features.preprocessing import Preprocessor, preprocess
from riskframe.features.scaling import compute_column_stats
from riskframe.functions.text import cast_to_double
from riskframe.lending import LOAN_ID, NUMERIC_FIELDS, REVISION, STATUS, STRING_FIELDS
from riskframe.operators import splits
from riskframe.operators.cleaning import remove_outliers
from riskframe.operators.profiling import ColumnRoles
from riskframe.reporting import log
from riskframe.sources.tables import read_table
from riskframe.storage import new_scratch_path, write_scratch_table


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric column with the column mean."""
    loans_df = read_table(spark, data_dir, "loans")
    return loans_df.select(
        LOAN_ID,
        *impute_with_mean(loans_df, compute_column_stats(loans_df, NUMERIC_FIELDS)),
    )


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every string column except the status by frequency, including free-text columns."""
    columns = [name for name in STRING_FIELDS if name != STATUS]
    strings_df = read_table(spark, data_dir, "loans").select(LOAN_ID, *columns)
    return StringIndex.fit(strings_df, columns).transform(strings_df).drop(*columns)


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each status in the accepted loans to a label index, ordered by frequency."""
    ranks_df = rank_values(read_table(spark, data_dir, "accepted_loans"), [STATUS])
    return ranks_df.select(
        col("index").cast("int").alias("label"), col("value").alias(STATUS), "n_rows"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode incoming loans using the categories found in historical loans."""
    encoder = OneHotEncoder.fit(
        recode(read_table(spark, data_dir, "loans")), CATEGORICAL_FEATURES
    )
    log.info("Indicators in order: %s", encoder.names)
    return recode(read_table(spark, data_dir, "incoming_loans")).select(
        LOAN_ID,
        REVISION,
        encoder.indicators().alias("indicators"),
        encoder.active_names().alias("active_names"),
    )


def minmax_scale_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale incoming loans' numeric columns as float32, using outlier-free historical ranges."""
    column_stats = compute_column_stats(
        remove_outliers(read_table(spark, data_dir, "loans")), NUMERIC_FIELDS
    )
    incoming_df = read_table(spark, data_dir, "incoming_loans")
    scaled_columns = (
        stats.scale(cast_to_double(incoming_df, name))
        .cast("float")
        .alias(f"{name}_scaled")
        for name, stats in column_stats.items()
    )
    return incoming_df.select(LOAN_ID, REVISION, *scaled_columns)


def auto_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's label and raw and scaled feature vectors, based only on column types."""
    preprocessed_df, preprocessor = preprocess(
        read_table(spark, data_dir, "loans"), STATUS, LOAN_ID
    )
    log.info("Features in order: %s", preprocessor.feature_names)
    preprocessor.save(spark, new_scratch_path(spark, "preprocessing"))
    return preprocessed_df.select(LOAN_ID, "label", "features_raw", "features")


def preprocess_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for incoming loans with a saved and reloaded preprocessor."""
    loans_df = read_table(spark, data_dir, "loans")
    path = new_scratch_path(spark, "preprocessing")
    Preprocessor.fit(
        loans_df, ColumnRoles.of(loans_df, exclude=(STATUS, LOAN_ID))
    ).save(spark, path)
    preprocessed_df = Preprocessor.load(spark, path).transform(
        read_table(spark, data_dir, "incoming_loans")
    )
    return preprocessed_df.select(LOAN_ID, REVISION, "features", "n_unseen")


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table with one 0/1 column per indicator, and return it with indicators listed by name."""
    model_table = ModelTable.build(read_table(spark, data_dir, "loans"))
    write_scratch_table(model_table.wide(), "loan-features")
    return model_table.compact()


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model table as scaled float32 vectors, split into train, test and train outliers."""
    return ModelInputs.build(read_table(spark, data_dir, "loans")).rows


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to the train split with 67% probability, otherwise to test."""
    return splits.random_split(
        read_table(spark, data_dir, "loans").select(LOAN_ID, STATUS), LOAN_ID
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 33% of the loans to the test split and the rest to train."""
    return splits.exact_split(
        read_table(spark, data_dir, "loans").select(LOAN_ID, STATUS), LOAN_ID
    )
