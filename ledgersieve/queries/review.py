"""Queries that evaluate review budgets and produce review queues and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgersieve.operators import budgets, depth, queues
from ledgersieve.operators.comparison import compare_at_budgets
from ledgersieve.operators.decisions import OUTCOME_COLUMNS, PER_REVIEW_COLUMNS
from ledgersieve.operators.monitoring import monitor_daily
from ledgersieve.plans.release import (
    run_release,
    write_daily_queues,
    write_queue,
    write_report,
)
from ledgersieve.sources.predictions import (
    LOGISTIC,
    MAIN_SCORE,
    RAW_SCORE,
    ROW_COLUMNS,
    TREES,
    PredictionFolder,
)
from ledgersieve.sources.storage import scratch_folder

COMPARED_BUDGETS = (0.005, 0.01, 0.015, 0.03)


def _load_tree_predictions(
    spark: SparkSession, data_dir: str, split: str = "test"
) -> DataFrame:
    return PredictionFolder(spark, data_dir).read(TREES, split)


def _load_test_predictions(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, str]]:
    folder = PredictionFolder(spark, data_dir)
    return {
        model: (folder.read(model, "test"), score_col)
        for model, score_col in MAIN_SCORE.items()
    }


def package_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review queue: exactly the top 1.5% of test rows by raw tree score."""
    return write_queue(
        _load_tree_predictions(spark, data_dir), scratch_folder(spark, "queue")
    )


def package_final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final report and return its fields."""
    return write_report(
        _load_tree_predictions(spark, data_dir),
        f"{scratch_folder(spark, 'report')}/final_report.json",
    )


def release_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release job, which writes the review queue and report, and return its two evaluations."""
    results_df = run_release(
        PredictionFolder(spark, data_dir), scratch_folder(spark, "release")
    )
    policy_cols = (
        "model",
        "score_col",
        "policy",
        "k_frac",
        "n",
        "k",
        "threshold",
        "flagged",
    )
    return results_df.select(
        *policy_cols, *OUTCOME_COLUMNS, "savings", "pr_auc_valid", "pr_auc_test"
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return review queues containing the top 1.5% of each day's test rows."""
    queues_df = write_daily_queues(
        _load_tree_predictions(spark, data_dir), scratch_folder(spark, "queues")
    )
    return queues_df.select("event_date", "rank", *ROW_COLUMNS, RAW_SCORE)


def strict_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's review rank and its decision under both budget policies."""
    return queues.rank_for_review(
        _load_tree_predictions(spark, data_dir).select(*ROW_COLUMNS, RAW_SCORE),
        RAW_SCORE,
    )


def queue_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions queued by either model, with their rank under each model."""
    queued_by_trees = col(f"{TREES}_queued")
    queued_by_logistic = col(f"{LOGISTIC}_queued")
    return queues.queue_overlap(_load_test_predictions(spark, data_dir)).select(
        "event_id",
        col(f"{TREES}_rank").alias("tree_rank"),
        col(f"{LOGISTIC}_rank").alias("logit_rank"),
        when(queued_by_trees & queued_by_logistic, "both")
        .when(queued_by_trees, TREES)
        .otherwise(LOGISTIC)
        .alias("queued_by"),
        "any_fraud",
    )


def budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tree model at nine review budgets from 1% to 3%."""
    outcomes_df = budgets.evaluate_budgets(
        _load_tree_predictions(spark, data_dir), RAW_SCORE, budgets.SWEEP_BUDGETS
    )
    return outcomes_df.select(
        "k_frac", "k", "threshold", *OUTCOME_COLUMNS, *PER_REVIEW_COLUMNS
    )


def budget_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three small budgets with and without ties to show how ties inflate the review workload."""
    test_df = PredictionFolder(spark, data_dir).read(LOGISTIC, "test")
    outcomes_df = budgets.evaluate_budgets(
        test_df, "p_uncal", budgets.LADDER_BUDGETS, (budgets.STRICT, budgets.WITH_TIES)
    )
    return outcomes_df.select(
        "policy", "k_frac", "k", "threshold", "flagged", *OUTCOME_COLUMNS
    )


def strict_topk_custom_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final budget, breaking ties by lowest 24-hour pair count, then smallest amount."""
    tie_break_cols = ("pair_cnt_24h", "amount", "event_id")
    outcome_df = budgets.evaluate_budgets(
        _load_tree_predictions(spark, data_dir),
        RAW_SCORE,
        [budgets.FINAL_BUDGET],
        ties=tie_break_cols,
    )
    return outcome_df.select(
        "k", "threshold", "flagged_frac", *OUTCOME_COLUMNS, *PER_REVIEW_COLUMNS
    )


def equal_budget_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models at the same strict top-k budgets."""
    outcomes_df = compare_at_budgets(
        _load_test_predictions(spark, data_dir), COMPARED_BUDGETS
    )
    return outcomes_df.select("model", "k_frac", "k", *OUTCOME_COLUMNS, "extra_cost")


def best_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the queue length that minimizes validation cost and evaluate it on the test split."""
    return depth.tune_budget(
        _load_tree_predictions(spark, data_dir, "valid"),
        _load_tree_predictions(spark, data_dir),
        RAW_SCORE,
    )


def review_depth_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains in fraud count and amount at each 1% step of review depth."""
    return depth.compute_cumulative_gains(
        _load_tree_predictions(spark, data_dir), RAW_SCORE
    )


def daily_policy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily workload and cost on the test split, using a budget threshold fixed on validation."""
    threshold = budgets.budget_threshold(
        _load_tree_predictions(spark, data_dir, "valid"), RAW_SCORE
    )
    return monitor_daily(_load_tree_predictions(spark, data_dir), RAW_SCORE, threshold)
