"""Confusion counts, classification metrics and costs for review decisions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ledgersieve.functions.sql import literal, quoted

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
OUTCOME_COLUMNS = (*CONFUSION_COLUMNS, "precision", "recall", "cost")
PER_REVIEW_COLUMNS = ("cost_per_review", "fp_per_tp")
CONFUSION_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


@dataclass(frozen=True)
class Costs:
    """Unit costs of a false positive (unnecessary review) and a false negative (missed fraud)."""

    false_alarm: float = 1.0
    missed_fraud: float = 20.0

    def of(
        self, false_positives: int | Column, false_negatives: int | Column
    ) -> float | Column:
        """Return the total misclassification cost for the given error counts."""
        return false_positives * float(self.false_alarm) + false_negatives * float(
            self.missed_fraud
        )

    @property
    def break_even(self) -> float:
        """The fraud probability at which flagging and not flagging have the same expected cost."""
        return self.false_alarm / (self.false_alarm + self.missed_fraud)


_COST_SQL = "(fp * cost_fp + fn * cost_fn)"
_METRIC_EXPRESSIONS = {
    "n": "tp + fp + fn + tn",
    "flagged": "tp + fp",
    "flagged_frac": "try_divide(tp + fp, tp + fp + fn + tn)",
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "cost": _COST_SQL,
    "flag_none_cost": "(tp + fn) * cost_fn",
    "savings": f"(tp + fn) * cost_fn - {_COST_SQL}",
    "cost_per_review": f"{_COST_SQL} / greatest(tp + fp, 1)",
    "fp_per_tp": "fp / greatest(tp, 1)",
}


def meets_threshold_sql(score_col: str, threshold: float) -> str:
    """Return a SQL predicate for ``score >= threshold``. Null and NaN scores evaluate to false."""
    return f"coalesce(nanvl({quoted(score_col)}, double(NULL)) >= {literal(float(threshold))}, false)"


def flag_by_threshold(
    predictions: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    """Add the columns ``threshold`` and ``flagged`` (1 if the score is at or above the threshold, else 0)."""
    flagged = expr(meets_threshold_sql(score_col, threshold)).cast("int")
    return predictions.withColumns(
        {"threshold": lit(float(threshold)), "flagged": flagged}
    )


def confusion_counts(flag_condition: str, label_col: str = "y_true") -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a SQL predicate, which must never be null."""
    label = quoted(label_col)
    return [
        expr(f"count_if(({flag_condition}) AND {label} = 1) AS tp"),
        expr(f"count_if(({flag_condition}) AND {label} = 0) AS fp"),
        expr(f"count_if(NOT ({flag_condition}) AND {label} = 1) AS fn"),
        expr(f"count_if(NOT ({flag_condition}) AND {label} = 0) AS tn"),
    ]


def with_decision_metrics(
    counts: DataFrame, costs: Costs | None = Costs()
) -> DataFrame:
    """Add workload, precision, recall, cost and savings to rows of confusion counts.

    With ``costs=None``, unit costs are read from the ``cost_fp`` and ``cost_fn`` columns.
    """
    if costs is not None:
        cost_columns = {
            "cost_fp": lit(float(costs.false_alarm)),
            "cost_fn": lit(float(costs.missed_fraud)),
        }
        counts = counts.withColumns(cost_columns)
    return counts.withColumns(
        {name: expr(sql) for name, sql in _METRIC_EXPRESSIONS.items()}
    )
