"""Performance metrics for a fixed flagging rule, per transaction type or per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgersieve.functions.clock import event_date
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    Costs,
    confusion_counts,
    meets_threshold_sql,
    with_decision_metrics,
)

_RESULT_COLUMNS = (*CONFUSION_COLUMNS, "precision", "recall", "cost", "savings")


def rule_flag_baseline(events: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Evaluate the existing ``is_flagged_fraud`` rule as a review policy on labelled events, per type and overall."""
    counts = confusion_counts("is_flagged_fraud <=> 1", "label")
    per_type = events.filter("label IS NOT NULL").groupBy("event_type").agg(*counts)
    overall = per_type.selectExpr(
        "'all'",
        "string(NULL)",
        *[f"coalesce(sum({name}), 0)" for name in CONFUSION_COLUMNS],
    )
    counts_by_scope = per_type.selectExpr("'type' AS scope", "*").union(overall)
    return with_decision_metrics(counts_by_scope, costs).select(
        "scope", "event_type", *_RESULT_COLUMNS
    )


def monitor_daily(
    predictions: DataFrame, score_col: str, threshold: float, costs: Costs = Costs()
) -> DataFrame:
    """Compute daily workload, cost and running savings at a fixed threshold. The global window has one row per day."""
    daily_counts = predictions.groupBy(event_date().alias("event_date")).agg(
        *confusion_counts(meets_threshold_sql(score_col, threshold))
    )
    return with_decision_metrics(daily_counts, costs).select(
        "event_date",
        lit(threshold).alias("threshold"),
        "n",
        "flagged_frac",
        *_RESULT_COLUMNS,
        F.sum("savings").over(Window.orderBy("event_date")).alias("running_savings"),
    )
