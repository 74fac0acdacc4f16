"""Queries that train, calibrate and apply models."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.sql import literal_at
from ledgersieve.models.logistic import fit_logistic
from ledgersieve.models.trees import TreeOptions
from ledgersieve.operators.decisions import CONFUSION_COLUMNS
from ledgersieve.operators.features import feature_columns
from ledgersieve.operators.splits import Cutoffs
from ledgersieve.plans.experiments import (
    log_run,
    rank_features,
    fit_with_learning_curve,
)
from ledgersieve.plans.scoring import score_deliveries, score_table
from ledgersieve.plans.selection import search_regularization, run_walk_forward
from ledgersieve.plans.training import (
    TrainingOptions,
    calibrate_predictions,
    fit_model,
    train_models,
)
from ledgersieve.plans.triage import run_triage
from ledgersieve.queries.features import build_feature_table
from ledgersieve.queries.tables import daily_events, load, load_messages, table_path
from ledgersieve.sources.predictions import (
    HELD_OUT_SPLITS,
    LOGISTIC,
    RAW_SCORE,
    TREES,
    PredictionFolder,
    union_splits,
)
from ledgersieve.sources.storage import create_local_df, scratch_folder, shared_folder


def fit_trees_on_transactions(
    spark: SparkSession, data_dir: str, model_folder: str
) -> DataFrame:
    """Build the feature table, fit and save the tree model, and return the scored validation rows."""
    features_df = build_feature_table(spark, data_dir)
    cutoffs = Cutoffs.of(features_df).require_increasing()
    model = fit_model(features_df, cutoffs, TREES)
    model.save(spark, model_folder)
    return model.score(cutoffs.labelled(features_df, "valid"))


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    model: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run the training job on the feature table and return its saved predictions with a ``split`` column."""
    output_dir = scratch_folder(spark, "training")
    train_models(build_feature_table(spark, data_dir), output_dir, [model], options)
    return union_splits(PredictionFolder(spark, output_dir).read_splits(model))


def train_logistic_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic baseline with sigmoid calibration and return validation and test predictions."""
    return _train_and_predict(spark, data_dir, LOGISTIC)


def train_logistic_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic baseline with isotonic calibration and return validation and test predictions."""
    return _train_and_predict(
        spark, data_dir, LOGISTIC, TrainingOptions(calibration="isotonic")
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and return validation and test predictions with context columns for analysts."""
    return _train_and_predict(spark, data_dir, TREES)


def train_on_custom_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on a custom feature table and return their quality metrics."""
    quality_df = train_models(
        load(spark, data_dir, "custom_features"), scratch_folder(spark, "training")
    )
    probability_metrics_df = quality_df.filter(f"score_col != '{RAW_SCORE}'")
    return probability_metrics_df.select(
        "model", "score_col", "split", "n", "frauds", "average_precision", "brier"
    )


def train_weighted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train trees with balanced class weights and return scores for all splits, along with the training weights."""
    features_df = load(spark, data_dir, "custom_features")
    cutoffs = Cutoffs.of(features_df)
    model = fit_model(
        features_df,
        cutoffs,
        TREES,
        TrainingOptions(trees=TreeOptions(balance_classes=True)),
    )
    model.save(spark, scratch_folder(spark, "model"))
    weight_expr = f"if(split = 'train', {literal_at(model.label_weights, 'label')}, NULL) AS weight"
    scores_df = model.score(cutoffs.labelled(features_df))
    return scores_df.selectExpr(
        "split",
        "event_id",
        "bigint(label) AS y_true",
        weight_expr,
        "p_uncal",
        RAW_SCORE,
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve over boosting rounds, showing where the validation loss plateaus."""
    return fit_with_learning_curve(
        build_feature_table(spark, data_dir), scratch_folder(spark, "model")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's permutation feature importance as the drop in validation average precision."""
    model_folder = scratch_folder(spark, "model")
    return rank_features(
        fit_trees_on_transactions(spark, data_dir, model_folder), model_folder
    )


def experiment_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on custom features, tune their thresholds and return the run's log entries."""
    table_name = "custom_features"
    log_df = log_run(
        load(spark, data_dir, table_name),
        table_path(data_dir, table_name),
        f"{shared_folder(spark)}/experiments",
    )
    count_cols = "n_train", "n_valid", "n_test", "valid_frauds", "test_frauds"
    outcome_cols = [
        f"{split}_{column}"
        for split in HELD_OUT_SPLITS
        for column in (*CONFUSION_COLUMNS, "cost")
    ]
    return log_df.select(
        "model",
        "t1",
        "t2",
        *count_cols,
        "threshold",
        *outcome_cols,
        "pr_auc_valid",
        "pr_auc_test",
    )


def triage_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw transactions and return the review queue."""
    return run_triage(
        spark, table_path(data_dir, "raw_txns"), scratch_folder(spark, "triage")
    ).drop("p_uncal")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and each feature's effect on fraud log-odds per training standard deviation."""
    features_df = load(spark, data_dir, "custom_features")
    model = fit_logistic(
        Cutoffs.of(features_df).labelled(features_df, "train"),
        feature_columns(features_df),
    )
    terms = [*model.coefficients.items(), ("intercept", model.intercept)]
    return create_local_df(spark, terms, "term string, coefficient double")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw tree scores on the test split to probabilities with Platt scaling fitted on validation."""
    return _calibrate(spark, data_dir, "sigmoid")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw tree scores on the test split to probabilities with isotonic regression fitted on validation."""
    return _calibrate(spark, data_dir, "isotonic")


def _calibrate(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    predictions = PredictionFolder(spark, data_dir).read_splits(TREES)
    calibrated_df = calibrate_predictions(
        predictions["valid"],
        predictions["test"],
        method,
        scratch_folder(spark, "calibrator"),
    )
    return calibrated_df.select("event_id", "y_true", RAW_SCORE, "p_cal")


def batch_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibrated logistic model, then reload it to score the entire feature table."""
    features_df = load(spark, data_dir, "custom_features")
    output_dir = scratch_folder(spark, "scoring")
    fit_model(features_df, Cutoffs.of(features_df).require_increasing(), LOGISTIC).save(
        spark, f"{output_dir}/model"
    )
    return score_table(features_df, f"{output_dir}/model", f"{output_dir}/scores")


def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's new transactions with the tree model and flag the top 1.5% for review."""
    output_dir = scratch_folder(spark, "deliveries")
    fit_trees_on_transactions(spark, data_dir, f"{output_dir}/model")
    events_df = daily_events(spark, data_dir)
    messages_df = load_messages(spark, data_dir)
    return score_deliveries(
        events_df, messages_df, f"{output_dir}/model", output_dir
    ).drop("rank")


def regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularization strengths for the logistic model and select the best on validation."""
    return search_regularization(
        load(spark, data_dir, "custom_features"), scratch_folder(spark, "model")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model over four periods with an expanding training window."""
    return run_walk_forward(
        load(spark, data_dir, "custom_features"), scratch_folder(spark, "backtest")
    )
