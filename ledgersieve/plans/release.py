"""Release artifacts for the review team: review queues, the final report and supporting evaluations."""

from functools import reduce

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import literal
from ledgersieve.operators.budgets import (
    FINAL_BUDGET,
    STRICT,
    WITH_TIES,
    evaluate_budgets,
)
from ledgersieve.operators.decisions import CONFUSION_COLUMNS
from ledgersieve.operators.queues import build_review_queue
from ledgersieve.plans.evaluation import Policy, evaluate
from ledgersieve.session import run_concurrently
from ledgersieve.sources.daily_table import DailyTable, gather_days, with_event_date
from ledgersieve.sources.predictions import (
    LOGISTIC,
    RAW_SCORE,
    ROW_COLUMNS,
    TREES,
    PredictionFolder,
)
from ledgersieve.sources.storage import collect_single_row, write_json, write_table
from ledgersieve.validation import require_columns

FINAL_POLICY = Policy(STRICT, RAW_SCORE, FINAL_BUDGET)
BASELINE_POLICY = Policy(WITH_TIES, "p_uncal", 0.01)

# The two sections of the final report and their fields.
REPORT_SECTIONS = {
    "final_policy": [
        "model",
        "score_col",
        "policy",
        "k_frac",
        "k",
        "threshold_at_k",
        "cost_fp",
        "cost_fn",
    ],
    "test_metrics": [
        "n",
        "flagged",
        "flagged_frac",
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "test_cost",
        "flag_none_cost",
        "savings",
        "cost_per_review",
        "fp_per_tp",
    ],
}


def run_release(predictions: PredictionFolder, out: str) -> DataFrame:
    """Evaluate the final tree policy and the logistic baseline, then package the tree policy.

    Each evaluation is written to its own directory under ``evaluation``. Returns one row per model.
    The budgets differ, so the costs are not directly comparable.
    """
    policies = {TREES: FINAL_POLICY, LOGISTIC: BASELINE_POLICY}
    splits_by_model = {model: predictions.read_splits(model) for model in policies}
    results = []
    for model, policy in policies.items():
        result = evaluate(
            **splits_by_model[model], policy=policy, out=f"{out}/evaluation/{model}"
        )
        results.append(result.selectExpr(f"{literal(model)} AS model", "*"))
    package_release(splits_by_model[TREES]["test"], out)
    return reduce(DataFrame.union, results)


def package_release(
    test: DataFrame, out: str, policy: Policy = FINAL_POLICY, model: str = TREES
) -> DataFrame:
    """Write ``review_queue`` and ``final_report.json`` under ``out``, and return the queue."""
    actions = [
        lambda: write_queue(test, f"{out}/review_queue", policy),
        lambda: write_report(test, f"{out}/final_report.json", policy, model),
    ]
    queue, _ = run_concurrently(test.sparkSession, actions)
    return queue


def write_queue(test: DataFrame, path: str, policy: Policy = FINAL_POLICY) -> DataFrame:
    """Overwrite the review queue with the top-scoring rows, keeping all columns and adding ``rank``."""
    _require_packageable(test, policy)
    return write_table(build_review_queue(test, policy.score_col, policy.k_frac), path)


def write_daily_queues(
    predictions: DataFrame, path: str, policy: Policy = FINAL_POLICY
) -> DataFrame:
    """Apply the review budget per day, overwrite those date partitions, and return all stored queues."""
    _require_packageable(predictions, policy)
    queues = build_review_queue(
        with_event_date(predictions), policy.score_col, policy.k_frac, by=["event_date"]
    )
    table = DailyTable(predictions.sparkSession, path)
    table.replace_days(gather_days(queues))
    return table.read()


def write_report(
    test: DataFrame, path: str, policy: Policy = FINAL_POLICY, model: str = TREES
) -> DataFrame:
    """Write the policy and its test metrics as one JSON object, and return their fields as one row."""
    _require_packageable(test, policy)
    field_exprs = {
        "model": literal(model),
        "score_col": literal(policy.score_col),
        "threshold_at_k": "threshold",
        "test_cost": "cost",
        # Unlike an evaluation, the report leaves this ratio null when there are no true positives.
        "fp_per_tp": "try_divide(fp, tp)",
    }
    metrics = evaluate_budgets(
        test, policy.score_col, [policy.k_frac], costs=policy.costs
    )
    report = metrics.selectExpr(
        *[
            f"{field_exprs.get(field, field)} AS {field}"
            for fields in REPORT_SECTIONS.values()
            for field in fields
        ]
    )
    row = collect_single_row(report)
    document = {
        section: {field: row[field] for field in fields}
        for section, fields in REPORT_SECTIONS.items()
    }
    write_json(test.sparkSession, path, document)
    return report


def _require_packageable(predictions: DataFrame, policy: Policy) -> None:
    if policy.name != STRICT or policy.adjust_prior:
        raise ValueError(
            f"only {STRICT} on uncorrected scores can be packaged, got {policy}"
        )
    require_columns(
        predictions, [policy.score_col, *ROW_COLUMNS], "the prediction table"
    )
