"""Queries that train, tune, save and apply classifiers."""

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from riskframe.features.model_inputs import ModelInputs
from riskframe.features.model_table import ModelTable
from riskframe.features.preprocessing import Preprocessor
from riskframe.jobs.backtest import run_backtest
from riskframe.jobs.comparison import repayment_classifier, run_comparison, run_search
from riskframe.jobs.portfolio import run_portfolio_risk
from riskframe.jobs.scoring import run_scoring, score
from riskframe.jobs.training import (
    EVERY_CLASS,
    TrainingOptions,
    feature_vectors,
    fit_default_classifier,
    run_training,
)
from riskframe.lending import (
    LOAN_ID,
    NUMERIC_FIELDS,
    REVISION,
    STATUS,
    default_label,
    is_finished,
)
from riskframe.models import exact_trees, tuning
from riskframe.models.boosting import BoostingSettings, fit_boosted_trees
from riskframe.models.classifier import Classifier
from riskframe.models.explanation import explain_scores
from riskframe.models.forest import ForestSettings, fit_forest
from riskframe.models.importance import compute_permutation_importance
from riskframe.models.network import NetworkSettings, fit_network
from riskframe.operators.cleaning import remove_outliers
from riskframe.operators.metrics import evaluate
from riskframe.operators.profiling import ColumnRoles
from riskframe.operators.splits import (
    FOLD,
    SPLIT,
    TEST,
    TRAIN,
    random_split,
    filter_splits,
    stratified_folds,
)
from riskframe.reporting import log
from riskframe.sources import csv_files
from riskframe.sources.tables import read_table, repartition_small_scan, table_path
from riskframe.stages import Boosting, Preprocessing
from riskframe.storage import checkpoint, new_scratch_path

_PREDICTION_COLUMNS = (LOAN_ID, "label", SPLIT, "probability", "prediction")


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a loan default classifier from the raw CSV exports; return its metrics per split."""
    scratch_dir = new_scratch_path(spark, "training")
    csv_files.write_files(
        read_table(spark, data_dir, "loan_csv"), f"{scratch_dir}/exports"
    )
    options = TrainingOptions(
        csv_layout=csv_files.LOAN_LAYOUT, model_path=f"{scratch_dir}/model"
    )
    result = run_training(spark, f"{scratch_dir}/exports", options)
    return result.metrics.select(
        SPLIT, "n_rows", "n_positive", "n_correct", "accuracy", "roc_auc"
    )


def training_job_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 200 deeper trees at a lower learning rate on the accepted loans, selecting features by type."""
    options = TrainingOptions(
        trees=BoostingSettings(n_trees=200, max_depth=8, learning_rate=0.1),
        model_path=new_scratch_path(spark, "model"),
    )
    result = run_training(spark, table_path(data_dir, "accepted_loans"), options)
    n_features = lit(len(result.roles.numeric + result.roles.categorical)).alias(
        "n_features"
    )
    return result.metrics.select(
        SPLIT, n_features, "n_rows", "n_positive", "accuracy", "roc_auc"
    )


def training_job_any_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each accepted loan's probability per status (including null), excluding outliers from training only."""
    options = TrainingOptions(
        classes=EVERY_CLASS,
        outlier_scope=TRAIN,
        model_path=new_scratch_path(spark, "model"),
    )
    result = run_training(spark, table_path(data_dir, "accepted_loans"), options)
    log.info("Accuracy: %s", dict(result.metrics.select(SPLIT, "accuracy").collect()))
    probabilities_sql = (
        "probabilities"
        if len(result.classifier.classes) > 2
        else "array(1 - probability, probability)"
    )
    return result.scored.select(
        LOAN_ID,
        "label",
        SPLIT,
        expr(probabilities_sql).alias("probabilities"),
        "prediction",
    )


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-outlier incoming loans for charge-off risk with a saved model trained on historical loans."""
    scored_df = run_scoring(
        spark,
        _train_and_save_history_model(spark, data_dir),
        table_path(data_dir, "incoming_loans"),
    )
    return scored_df.select(LOAN_ID, REVISION, "label", "probability", "prediction")


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the charge-off margin of each incoming loan revision."""
    classifier = Classifier.load(spark, _train_and_save_history_model(spark, data_dir))
    revisions_df = read_table(spark, data_dir, "incoming_loans").dropDuplicates(
        [LOAN_ID, REVISION]
    )
    return explain_scores(
        classifier, repartition_small_scan(revisions_df), LOAN_ID, REVISION
    )


def portfolio_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected charge-offs and loss of funded amount for active loans, by grade."""
    return run_portfolio_risk(
        read_table(spark, data_dir, "accepted_loans"),
        new_scratch_path(spark, "portfolio-scores"),
    )


def yearly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year's charge-off predictions using a model trained on loans issued earlier."""
    return run_backtest(
        _read_loans(spark, data_dir), new_scratch_path(spark, "backtest-scores")
    )


def model_stage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score finished loans with a saved and reloaded Spark ML pipeline of preprocessing and boosted trees."""
    split_df = random_split(
        _label_finished_loans(remove_outliers(_read_loans(spark, data_dir))), LOAN_ID
    )
    preprocessing = Preprocessing(excludedCols=[LOAN_ID, STATUS, "label", SPLIT])
    path = new_scratch_path(spark, "chain")
    Pipeline(
        stages=[
            preprocessing,
            Boosting(keyCol=LOAN_ID, trainingRows=f"{SPLIT} = '{TRAIN}'"),
        ]
    ).fit(split_df).save(path)

    vector_columns = {
        "features": "features",
        "raw_prediction": "rawPrediction",
        "probability": "probability",
    }
    array_columns = (
        vector_to_array(col(column)).alias(name)
        for name, column in vector_columns.items()
    )
    scored_df = PipelineModel.load(path).transform(repartition_small_scan(split_df))
    scored_df = checkpoint(
        scored_df.select(
            LOAN_ID, "label", SPLIT, *array_columns, col("prediction").cast("int")
        )
    )
    metrics_df = evaluate(scored_df.withColumn("score", col("probability")[1]), [SPLIT])
    log.info("Metrics: %s", metrics_df.select(SPLIT, "roc_auc", "accuracy").collect())
    return scored_df


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loan before and after a save/load round trip that overwrites an existing model."""
    loans_df = _read_loans(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    classifier = fit_default_classifier(loans_df, BoostingSettings())
    single_tree_classifier = replace(
        classifier, model=replace(classifier.model, trees=classifier.model.trees[:1])
    )
    single_tree_classifier.save(spark, model_path)
    classifier.save(spark, model_path)
    scored_df = classifier.transform(
        repartition_small_scan(loans_df)
    ).withColumnRenamed("probability", "probability_before")
    rescored_df = score(Classifier.load(spark, model_path), scored_df)
    return rescored_df.select(
        LOAN_ID,
        "label",
        "probability_before",
        col("probability").alias("probability_after"),
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees and predict each finished loan's charge-off margin, probability and class."""
    features_df = _build_default_vectors(spark, data_dir)
    model = fit_boosted_trees(
        filter_splits(features_df, TRAIN), LOAN_ID, BoostingSettings()
    )
    return model.transform(features_df).select(
        LOAN_ID, "label", SPLIT, "margin", "probability", "prediction"
    )


def train_regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply boosted trees with L1/L2 regularization, row and column sampling and balanced class weights."""
    features_df = _build_default_vectors(spark, data_dir)
    train_df = filter_splits(features_df, TRAIN)
    imbalance_ratio = train_df.agg(
        expr("try_divide(count_if(label = 0), count_if(label = 1))")
    ).first()[0]
    settings = BoostingSettings(
        l1=1,
        l2=10,
        min_child_weight=5,
        row_share=0.8,
        column_share=0.8,
        positive_weight=imbalance_ratio or 1,
    )
    return (
        fit_boosted_trees(train_df, LOAN_ID, settings)
        .transform(features_df)
        .select(*_PREDICTION_COLUMNS)
    )


def first_boosted_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first boosted tree on the numeric columns; return its splits and leaves as interpretable risk segments."""
    nodes_df = exact_trees.fit_first_tree(
        _label_finished_loans(_read_loans(spark, data_dir)),
        NUMERIC_FIELDS,
        BoostingSettings(),
    )
    return nodes_df.withColumnRenamed("n_rows", "n_loans")


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk scorecard from 20 boosted decision stumps on the numeric columns."""
    labeled_df = _label_finished_loans(_read_loans(spark, data_dir))
    return exact_trees.boost_stumps(
        labeled_df, NUMERIC_FIELDS, BoostingSettings(n_trees=20)
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-tree random forest on the model table and predict each loan's repayment probability."""
    inputs = _build_model_inputs(spark, data_dir)
    forest = fit_forest(inputs.of(TRAIN), LOAN_ID, ForestSettings())
    return forest.transform(inputs.rows).select(*_PREDICTION_COLUMNS)


def forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming loan's repayment probability using a random forest saved with the model table's encoder."""
    inputs = _build_model_inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    repayment_classifier(
        inputs, fit_forest(inputs.of(TRAIN), LOAN_ID, ForestSettings())
    ).save(spark, model_path)
    scored_df = run_scoring(
        spark, model_path, table_path(data_dir, "incoming_loans"), bounds={}
    )
    return scored_df.select(LOAN_ID, REVISION, "label", "probability", "prediction")


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network with three hidden layers on the model table and predict repayment probabilities."""
    inputs = _build_model_inputs(spark, data_dir)
    network = fit_network(inputs.of(TRAIN), LOAN_ID, NetworkSettings())
    return network.transform(inputs.rows).select(*_PREDICTION_COLUMNS)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neural network's loss and ROC AUC on the train and test splits after each epoch."""
    inputs = _build_model_inputs(spark, data_dir)
    network = fit_network(inputs.of(TRAIN), LOAN_ID, NetworkSettings())
    return network.learning_curve(inputs.of(TRAIN, TEST), [SPLIT])


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a neural network, boosted trees and a random forest on the same train/test split."""
    metrics_df = run_comparison(
        _read_loans(spark, data_dir), new_scratch_path(spark, "comparison")
    )
    return metrics_df.select(
        "model_name", SPLIT, "tp", "fn", "fp", "tn", "accuracy", "hard_auc", "roc_auc"
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the loan fields by permutation importance for boosted trees on the test split."""
    inputs = _build_model_inputs(spark, data_dir)
    model = fit_boosted_trees(inputs.of(TRAIN), LOAN_ID, BoostingSettings())
    return compute_permutation_importance(
        model, inputs.of(TEST), LOAN_ID, inputs.encoder.feature_sources
    )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's out-of-fold repayment probability with boosted trees."""
    features_df = ModelTable.build(_read_loans(spark, data_dir)).vectors()
    folds_df = checkpoint(
        stratified_folds(features_df, LOAN_ID, n_folds=3).select(
            LOAN_ID, "label", FOLD, "features"
        )
    )
    scores_df = tuning.cross_validate_boosting(
        folds_df, LOAN_ID, [BoostingSettings()], n_folds=3
    )
    auc_df = evaluate(scores_df, [FOLD]).rollup(FOLD).agg(avg("roc_auc"))
    log.info(
        "ROC AUC per fold: %s", {fold or "mean": auc for fold, auc in auc_df.collect()}
    )
    return scores_df.select(LOAN_ID, "label", FOLD, col("score").alias("probability"))


def random_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 60-trial cross-validated random search for boosted trees; refit, test and save the best model."""
    loans_df = _read_loans(spark, data_dir)
    model_path = new_scratch_path(spark, "search")
    return run_search(
        loans_df, model_path, BoostingSettings(), tuning.BOOSTING_SPACE
    ).trials


def random_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 60-trial cross-validated random search for a random forest; refit, test and save the best model."""
    loans_df = _read_loans(spark, data_dir)
    model_path = new_scratch_path(spark, "search")
    return run_search(
        loans_df, model_path, ForestSettings(), tuning.FOREST_SPACE
    ).trials


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def _train_and_save_history_model(spark: SparkSession, data_dir: str) -> str:
    history_df = remove_outliers(_read_loans(spark, data_dir))
    model_path = new_scratch_path(spark, "model")
    fit_default_classifier(history_df, BoostingSettings()).save(spark, model_path)
    return model_path


def _build_model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    return ModelInputs.build(_read_loans(spark, data_dir)).computed()


def _label_finished_loans(loans_df: DataFrame) -> DataFrame:
    return loans_df.filter(is_finished()).withColumn("label", default_label())


def _build_default_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the non-outlier finished loans and build feature vectors based on column types."""
    loans_df = remove_outliers(_read_loans(spark, data_dir))
    split_df = random_split(_label_finished_loans(loans_df), LOAN_ID)
    preprocessor = Preprocessor.fit(
        split_df, ColumnRoles.of(loans_df, exclude=(STATUS, LOAN_ID))
    )
    return feature_vectors(preprocessor, split_df, LOAN_ID, SPLIT)
