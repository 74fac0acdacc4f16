"""Approximate queries that trade a bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import estimates
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.operators.splits import SPLIT_QUANTILES
from ledgersieve.queries.tables import load, load_events
from ledgersieve.sources.predictions import (
    MAIN_SCORE,
    RAW_SCORE,
    TREES,
    PredictionFolder,
)

MONITORED_BUDGETS = (0.001, 0.005, 0.01, 0.015, 0.02, 0.05)
MONITORED_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the split cutoffs with a rank error of at most 0.1%."""
    return estimates.estimate_time_quantiles(
        load_events(spark, data_dir), SPLIT_QUANTILES
    )


def approx_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tree score thresholds for six review budgets with a rank error of at most 0.02%."""
    test_df = PredictionFolder(spark, data_dir).read(TREES, "test")
    return estimates.estimate_budget_thresholds(test_df, RAW_SCORE, MONITORED_BUDGETS)


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision for each model and split to within 0.01."""
    scores = Scores(
        {
            (model, split): select_scores(df, MAIN_SCORE[model])
            for model, splits in PredictionFolder(spark, data_dir).read_all().items()
            for split, df in splits.items()
        }
    )
    return scores.with_names(
        estimates.estimate_average_precision(scores), "model", "split"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles and tail quantiles with a rank error of at most 0.1%."""
    return estimates.estimate_feature_quantiles(
        load(spark, data_dir, "custom_features"), MONITORED_QUANTILES
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of senders, receivers and pairs, per day and overall."""
    return estimates.estimate_active_accounts(load_events(spark, data_dir))
