"""Queries that evaluate stored predictions: review policies, quality metrics and curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersieve.functions.probability import shift_prior, sigmoid
from ledgersieve.operators import curves
from ledgersieve.operators.audits import check_prediction_tables
from ledgersieve.operators.comparison import compare_missed_fraud_costs, compare_quality
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    OUTCOME_COLUMNS,
    PER_REVIEW_COLUMNS,
    Costs,
    flag_by_threshold,
)
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.plans.evaluation import (
    COST_THRESHOLD,
    SCORE_STATISTICS,
    Policy,
    evaluate,
    fraud_rate,
)
from ledgersieve.plans.release import BASELINE_POLICY
from ledgersieve.plans.requests import evaluate_requests, validate_requests
from ledgersieve.plans.training import write_coarse_threshold
from ledgersieve.queries.tables import load
from ledgersieve.sources.predictions import (
    LOGISTIC,
    MAIN_SCORE,
    RAW_SCORE,
    ROW_COLUMNS,
    TREES,
    PredictionFolder,
    union_splits,
)
from ledgersieve.sources.storage import scratch_folder

DEPLOYMENT_FRAUD_RATE = 0.005
MISSED_FRAUD_COSTS = (1, 5, 10, 20, 50, 100)

_POLICY_RESULT_COLUMNS = (
    "n",
    "threshold",
    "flagged",
    "flagged_frac",
    *OUTCOME_COLUMNS,
    "flag_none_cost",
    "savings",
    *PER_REVIEW_COLUMNS,
    "pr_auc_valid",
    "pr_auc_test",
)


def _evaluate_logistic(
    spark: SparkSession, data_dir: str, policy: Policy, with_curves: bool = True
) -> DataFrame:
    predictions = PredictionFolder(spark, data_dir).read_splits(LOGISTIC)
    return evaluate(
        predictions["valid"],
        predictions["test"],
        policy,
        scratch_folder(spark, "evaluation"),
        with_curves,
    )


def _load_held_out_scores(spark: SparkSession, data_dir: str, model: str) -> Scores:
    predictions = PredictionFolder(spark, data_dir).read_splits(model)
    return Scores(
        {
            split: select_scores(df, MAIN_SCORE[model])
            for split, df in predictions.items()
        }
    )


def evaluate_strict_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cost and quality of reviewing exactly the top 1% by calibrated probability."""
    return _evaluate_logistic(spark, data_dir, Policy()).select(
        "k", *_POLICY_RESULT_COLUMNS, *SCORE_STATISTICS
    )


def evaluate_topk_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cost and quality of reviewing the top 1% by uncalibrated probability, including ties."""
    return _evaluate_logistic(spark, data_dir, BASELINE_POLICY).select(
        "k", *_POLICY_RESULT_COLUMNS, *SCORE_STATISTICS
    )


def evaluate_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test cost and quality at the threshold that minimizes validation cost."""
    return _evaluate_logistic(spark, data_dir, Policy(COST_THRESHOLD)).select(
        "valid_cost", *_POLICY_RESULT_COLUMNS
    )


def evaluate_prior_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default policy after correcting for the shift in fraud rate from validation to test."""
    result_df = _evaluate_logistic(
        spark, data_dir, Policy(adjust_prior=True), with_curves=False
    )
    return result_df.select(
        "pi_train",
        "pi_deploy",
        "n",
        "k",
        "threshold",
        *OUTCOME_COLUMNS,
        "savings",
        *SCORE_STATISTICS,
    )


def validate_eval_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation request with defaults applied and its validation error, if any."""
    return validate_requests(load(spark, data_dir, "eval_settings")).drop(
        "pi_train", "pi_deploy"
    )


def evaluate_settings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test results for every valid evaluation request."""
    settings_df = load(spark, data_dir, "eval_settings")
    return evaluate_requests(
        settings_df,
        PredictionFolder(spark, data_dir),
        scratch_folder(spark, "requests"),
    )


def prediction_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four prediction tables are consistent with each other."""
    return check_prediction_tables(PredictionFolder(spark, data_dir).read_all())


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, Brier score and score statistics for each model, score column and split."""
    quality_df = compare_quality(PredictionFolder(spark, data_dir).read_all())
    metric_cols = ("n", "fraud_rate", "average_precision", "brier", *SCORE_STATISTICS)
    return quality_df.select("model", "score_col", "split", *metric_cols)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's full precision-recall curve on the validation and test splits."""
    scores = _load_held_out_scores(spark, data_dir, TREES)
    return scores.with_names(
        curves.pr_curve(scores, curves.score_levels(scores)), "split"
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's validation cost at 2,001 score quantiles and at +/- infinity."""
    scores = Scores(
        {
            "valid": select_scores(
                PredictionFolder(spark, data_dir).read(TREES, "valid"), RAW_SCORE
            )
        }
    )
    return curves.cost_curve(curves.threshold_grid(curves.score_levels(scores))).drop(
        "series"
    )


def coarse_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the percentile threshold that minimizes cost on calibrated validation scores."""
    valid_df = PredictionFolder(spark, data_dir).read(LOGISTIC, "valid")
    return write_coarse_threshold(
        valid_df, f"{scratch_folder(spark, 'threshold')}/threshold.json"
    )


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned threshold and its test results across false negative costs."""
    outcomes_df = compare_missed_fraud_costs(
        _load_held_out_scores(spark, data_dir, TREES), MISSED_FRAUD_COSTS
    )
    return outcomes_df.selectExpr(
        "int(cost_fn) AS cost_fn",
        "threshold",
        "valid_cost",
        *CONFUSION_COLUMNS,
        "cost AS test_cost",
        "savings",
    )


def cost_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's fraud probability and its flag at the tree threshold that minimizes validation cost."""
    predictions = PredictionFolder(spark, data_dir).read_splits(TREES)
    valid_scores = Scores({"valid": select_scores(predictions["valid"], RAW_SCORE)})
    (best,) = curves.find_min_cost_thresholds(valid_scores, [("valid", Costs())])
    test_df = predictions["test"].select(
        *ROW_COLUMNS, RAW_SCORE, sigmoid(col(RAW_SCORE)).alias("probability")
    )
    return flag_by_threshold(test_df, RAW_SCORE, best.threshold)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates in 20 quantile bins, per model and split."""
    probability_by_model = {LOGISTIC: col("p_cal"), TREES: sigmoid(col(RAW_SCORE))}
    scores = Scores(
        {
            (model, split): select_scores(
                df.withColumn("p", probability_by_model[model]), "p"
            )
            for model, splits in PredictionFolder(spark, data_dir).read_all().items()
            for split, df in splits.items()
        }
    )
    return scores.with_names(curves.reliability_curve(scores), "model", "split")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation and test in the same score bins to distinguish score drift from a shift in fraud rate."""
    return curves.compare_score_bins(
        _load_held_out_scores(spark, data_dir, LOGISTIC), baseline="valid"
    )


def prior_shift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust calibrated probabilities to the assumed deployment fraud rate, without using test labels."""
    predictions = PredictionFolder(spark, data_dir).read_splits(LOGISTIC)
    p_adjusted = shift_prior(
        col("p_cal"), fraud_rate(predictions["valid"]), DEPLOYMENT_FRAUD_RATE
    )
    return union_splits(predictions).select(
        "split", "event_id", "p_cal", p_adjusted.alias("p_adjusted")
    )
