"""Experiment tracking and model diagnostics jobs.

The run log is a directory. ``runs/<run_id>`` holds a run's models, predictions and policies, and the
``entries`` table is partitioned by run. Entries are written last, so the log lists only completed runs.
"""

import datetime
import json
import uuid
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersieve.functions.clock import timestamp_literal
from ledgersieve.models.diagnostics import learning_curve, permutation_importance
from ledgersieve.models.saved import load_model
from ledgersieve.operators.decisions import CONFUSION_COLUMNS
from ledgersieve.operators.splits import Cutoffs
from ledgersieve.plans.evaluation import COST_THRESHOLD, Policy, evaluate
from ledgersieve.plans.training import TrainingOptions, fit_model, train_models
from ledgersieve.session import run_concurrently
from ledgersieve.sources.predictions import MAIN_SCORE, TREES, PredictionFolder
from ledgersieve.sources.storage import (
    collect_single_row,
    read_json,
    read_table,
    write_json,
    write_table,
)


def log_run(
    features_df: DataFrame,
    table_name: str,
    log_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train both models, tune their cost thresholds, log the run to ``log_dir`` and return its stored entries."""
    spark = features_df.sparkSession
    run_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    out = f"{log_dir}/runs/{run_id}"
    train_models(features_df, out, options=options)
    cutoffs = Cutoffs(**read_json(spark, f"{out}/training.json")["cutoffs"])
    run_metadata = {
        "t1": timestamp_literal(cutoffs.t1),
        "t2": timestamp_literal(cutoffs.t2),
        "n_train": lit(cutoffs.labelled(features_df, "train").count()).cast("long"),
        "table": lit(table_name),
        "folder": lit(out),
        "quantiles": lit(list(map(float, options.quantiles))),
        "options": lit(json.dumps(asdict(options))),
    }
    results = run_concurrently(
        spark,
        [
            partial(_tune_cost_threshold, spark, out, model, options)
            for model in MAIN_SCORE
        ],
    )
    write_table(
        reduce(DataFrame.union, results).withColumns(run_metadata).coalesce(1),
        f"{log_dir}/entries/run_id={run_id}",
    )
    return read_log(spark, log_dir).filter(col("run_id") == run_id)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row per ``run_id`` and ``model``, with the run's settings and its validation and test results."""
    return read_table(spark, f"{log_dir}/entries")


def _tune_cost_threshold(
    spark: SparkSession, out: str, model: str, options: TrainingOptions
) -> DataFrame:
    policy = Policy(COST_THRESHOLD, MAIN_SCORE[model], costs=options.costs)
    policy_dir = f"{out}/policies/{model}"
    result = evaluate(
        **PredictionFolder(spark, out).read_splits(model),
        policy=policy,
        out=policy_dir,
        with_curves=False,
    )
    valid_counts = read_json(spark, f"{policy_dir}/policy.json")["valid_counts"]
    return result.selectExpr(
        f"'{model}' AS model",
        "score_col",
        "cost_fp",
        "cost_fn",
        f"{sum(valid_counts.values())}L AS n_valid",
        "n AS n_test",
        f"{valid_counts['tp'] + valid_counts['fn']}L AS valid_frauds",
        "tp + fn AS test_frauds",
        "threshold",
        *[f"{valid_counts[name]}L AS valid_{name}" for name in CONFUSION_COLUMNS],
        "valid_cost",
        *[f"{name} AS test_{name}" for name in (*CONFUSION_COLUMNS, "cost")],
        "pr_auc_valid",
        "pr_auc_test",
    )


def fit_with_learning_curve(
    features_df: DataFrame, model_dir: str, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Fit and save the tree model with its ``learning_curve``, and write the first plateau to ``plateau.json``."""
    spark = features_df.sparkSession
    cutoffs = Cutoffs.of(features_df, options.quantiles).require_increasing()
    model = fit_model(features_df, cutoffs, TREES, options)
    model.save(spark, model_dir)
    curve = learning_curve(
        model,
        cutoffs.labelled(features_df, "train"),
        cutoffs.labelled(features_df, "valid"),
    )
    plateau = collect_single_row(
        curve.selectExpr("min(round) FILTER (WHERE plateau) AS first_plateau_round")
    )
    write_json(spark, f"{model_dir}/plateau.json", plateau.asDict())
    return write_table(curve.coalesce(1), f"{model_dir}/learning_curve")


def rank_features(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Compute a saved model's permutation feature importance on the labelled rows of ``features_df``."""
    return permutation_importance(
        load_model(features_df.sparkSession, model_dir), features_df
    )
