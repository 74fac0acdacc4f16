"""Evaluate a review policy on a model's validation and test predictions.

Each run writes ``policy.json`` and ``metrics.json`` to its output directory. By default it also writes
the ``pr_curve`` and ``reliability`` tables for both splits and ``cost_curve`` for validation.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col

from ledgersieve.functions.probability import shift_prior, sigmoid
from ledgersieve.operators import curves
from ledgersieve.operators.budgets import (
    LADDER_BUDGETS,
    STRICT,
    WITH_TIES,
    Budget,
    ReviewOutcome,
    apply_thresholds,
    budget_size,
    outcome_table,
    spend_budgets,
)
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    CONFUSION_SCHEMA,
    Costs,
    with_decision_metrics,
)
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.session import run_concurrently
from ledgersieve.sources.predictions import RAW_SCORE
from ledgersieve.sources.storage import (
    create_local_df,
    collect_single_row,
    checkpoint_df,
    write_json,
    write_table,
)
from ledgersieve.validation import require_choice, require_rate, require_fraction

COST_THRESHOLD = "cost_threshold"
POLICIES = (STRICT, WITH_TIES, COST_THRESHOLD)

SCORE_STATISTICS = ("p_mean", "p_p95", "p_p99", "p_max")
_RESULT_SCHEMA = f"""
    score_col string, policy string, k_frac double, k bigint, pi_train double, pi_deploy double,
    valid_cost double, threshold double, {CONFUSION_SCHEMA}, pr_auc_valid double, pr_auc_test double,
    p_mean double, p_p95 double, p_p99 double, p_max double"""


@dataclass(frozen=True)
class Policy:
    """Configuration for turning scores into review decisions.

    ``topk_strict`` and ``topk`` flag the top ``k_frac`` of the test rows. ``cost_threshold`` flags scores
    at or above the threshold that minimizes validation cost. With ``adjust_prior``, probabilities
    are first adjusted from the fraud rate ``pi_train`` to ``pi_deploy``. These default to the
    validation and test fraud rates; the latter is only known in hindsight.
    """

    name: str = STRICT
    score_col: str = "p_cal"
    k_frac: float = 0.01
    costs: Costs = Costs()
    adjust_prior: bool = False
    pi_train: float | None = None
    pi_deploy: float | None = None

    def __post_init__(self) -> None:
        require_choice(self.name, POLICIES, "the policy")
        if self.name != COST_THRESHOLD:
            require_fraction(self.k_frac, "the budget")
        if self.adjust_prior:
            if self.score_col == RAW_SCORE:
                raise ValueError(
                    "only probabilities can be corrected for a fraud rate, not raw scores"
                )
            for name, rate in (
                ("pi_train", self.pi_train),
                ("pi_deploy", self.pi_deploy),
            ):
                if rate is not None:
                    require_rate(rate, name)

    def with_observed_rates(self, valid: DataFrame, test: DataFrame) -> "Policy":
        """Return this policy with unset priors filled from the observed fraud rates, if ``adjust_prior`` is set."""
        if not self.adjust_prior:
            return self
        return replace(
            self,
            pi_train=self.pi_train or fraud_rate(valid),
            pi_deploy=self.pi_deploy or fraud_rate(test),
        )

    def corrected(self, df: DataFrame, column: str = "score") -> DataFrame:
        """Apply the prior correction, if any, to a column."""
        if not self.adjust_prior:
            return df
        return df.withColumn(
            column, shift_prior(col(column), self.pi_train, self.pi_deploy)
        )


def fraud_rate(predictions: DataFrame) -> float:
    """Return the mean label of a prediction table. Raise if it is empty."""
    (rate,) = collect_single_row(predictions.agg(avg("y_true")))
    if rate is None:
        raise ValueError("the predictions are empty")
    return rate


def fraud_rates(valid: DataFrame, test: DataFrame) -> tuple[float, float]:
    """Return the fraud rates of the validation and test predictions."""
    return fraud_rate(valid), fraud_rate(test)


def evaluate(
    valid: DataFrame,
    test: DataFrame,
    policy: Policy,
    out: str,
    with_curves: bool = True,
) -> DataFrame:
    """Apply a policy to the test predictions; return one row with its settings, outcome and score metrics."""
    tie_breakers = DEFAULT_TIE_BREAKERS if policy.name == STRICT else ()
    tables = {
        "valid": select_scores(valid, policy.score_col),
        "test": select_scores(test, policy.score_col, tie_breakers),
    }
    policy = policy.with_observed_rates(**tables)
    tables = {split: policy.corrected(df) for split, df in tables.items()}
    scores = Scores(tables)

    # Both steps refine the same histogram, so they run sequentially in one thread.
    def evaluate_budgets_and_reliability() -> dict[Budget, ReviewOutcome]:
        budget_outcomes = spend_budgets(scores, _budgets(policy))
        if with_curves:
            _write_reliability_curve(scores, tables, policy, f"{out}/reliability")
        return budget_outcomes

    compute_curves = partial(
        _compute_curves, scores, policy, out if with_curves else None
    )
    outcomes, (summary, min_cost_row) = run_concurrently(
        scores.spark, [evaluate_budgets_and_reliability, compute_curves]
    )

    if policy.name == COST_THRESHOLD:
        (outcome,) = apply_thresholds(scores, [("test", min_cost_row.threshold)])
        valid_counts = {name: min_cost_row[name] for name in CONFUSION_COLUMNS}
        policy_fields = {
            "k_frac": None,
            "k": None,
            "valid_cost": min_cost_row.cost,
            "valid_counts": valid_counts,
        }
    else:
        outcome = outcomes[Budget("test", policy.name, policy.k_frac)]
        policy_fields = {
            "k": budget_size(policy.k_frac, scores.size("test")),
            "valid_cost": None,
        }
    resolved_policy = asdict(policy) | policy_fields | {"threshold": outcome.threshold}
    write_json(scores.spark, f"{out}/policy.json", resolved_policy)

    result_row = (
        {"policy": policy.name, **resolved_policy, **outcome._asdict()}
        | {f"pr_auc_{split}": summary[split].average_precision for split in tables}
        | {name: summary["test"][name] for name in SCORE_STATISTICS}
    )
    result = with_decision_metrics(
        create_local_df(scores.spark, [result_row], _RESULT_SCHEMA), policy.costs
    )
    _write_metrics(
        result, outcome_table(scores, outcomes, policy.costs), f"{out}/metrics.json"
    )
    return result


def _budgets(policy: Policy) -> list[Budget]:
    """Return the policy's budget, if any. A strict policy adds three small ones, with and without ties."""
    if policy.name == COST_THRESHOLD:
        return []
    comparison_budgets = [
        Budget("test", name, k_frac)
        for name in (STRICT, WITH_TIES)
        for k_frac in LADDER_BUDGETS
    ]
    return [
        Budget("test", policy.name, policy.k_frac),
        *(comparison_budgets if policy.name == STRICT else []),
    ]


def _compute_curves(
    scores: Scores, policy: Policy, out: str | None
) -> tuple[dict[str, Row], Row | None]:
    """Return the score summary by split and, for a cost policy, the threshold row with the lowest validation cost."""
    levels = checkpoint_df(curves.score_levels(scores))

    def evaluate_cost_curve() -> Row | None:
        grid = curves.threshold_grid(
            levels.filter(col("series") == scores.series("valid"))
        )
        curve = curves.cost_curve(grid, policy.costs).drop("series")
        if out:
            curve = write_table(curve, f"{out}/cost_curve")
        return (
            collect_single_row(curve.filter("is_best"))
            if policy.name == COST_THRESHOLD
            else None
        )

    def write_pr_curve() -> None:
        if out:
            write_table(
                scores.with_names(curves.pr_curve(scores, levels), "split"),
                f"{out}/pr_curve",
            )

    actions = [
        curves.score_summary(levels).collect,
        evaluate_cost_curve,
        write_pr_curve,
    ]
    summary, min_cost_row, _ = run_concurrently(scores.spark, actions)
    return {scores.names[row.series]: row for row in summary}, min_cost_row


def _write_reliability_curve(
    scores: Scores, tables: Mapping[str, DataFrame], policy: Policy, path: str
) -> None:
    if policy.score_col == RAW_SCORE:
        scores = Scores(
            {
                split: df.withColumn("score", sigmoid(col("score")))
                for split, df in tables.items()
            }
        )
    write_table(scores.with_names(curves.reliability_curve(scores), "split"), path)


def _write_metrics(result: DataFrame, budgets: DataFrame, path: str) -> None:
    budget_rows = budgets.select(
        "policy", "k_frac", "k", "cost", "precision", "recall"
    ).collect()
    write_json(
        result.sparkSession,
        path,
        collect_single_row(result).asDict()
        | {"budgets": [row.asDict() for row in budget_rows]},
    )
