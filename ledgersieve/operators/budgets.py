"""Top-k evaluation of scores under a review budget.

A budget is a fraction of the rows. ``topk_strict`` reviews exactly that many in review order; ``topk``
also reviews every row tied at the cutoff. Neither needs a global sort: the histogram gives the cutoff
score and the totals above it, and only rows tied at the cutoff are ranked.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import literal
from ledgersieve.operators.decisions import (
    CONFUSION_SCHEMA,
    Costs,
    with_decision_metrics,
)
from ledgersieve.operators.histogram import Bin
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.sources.storage import create_local_df, collect_single_row
from ledgersieve.validation import require_choice, require_fraction

STRICT, WITH_TIES = "topk_strict", "topk"

FINAL_BUDGET = 0.015
SWEEP_BUDGETS = (0.01, 0.0125, 0.015, 0.0175, 0.02, 0.0225, 0.025, 0.0275, 0.03)
LADDER_BUDGETS = (0.001, 0.005, 0.01)


class Budget(NamedTuple):
    """A fraction ``k_frac`` of the series ``name`` to review under ``policy``."""

    name: Hashable
    policy: str
    k_frac: float | Fraction


class ReviewOutcome(NamedTuple):
    """The score threshold of a review policy and the resulting confusion counts."""

    threshold: float
    tp: int
    fp: int
    fn: int
    tn: int


def budget_size(k_frac: float | Fraction, row_count: int) -> int:
    """Return the number of rows to review, rounded half to even with a minimum of one."""
    require_fraction(k_frac, "the budget")
    return max(1, round(k_frac * row_count))


def spend_budgets(
    scores: Scores, budgets: Iterable[Budget]
) -> dict[Budget, ReviewOutcome]:
    """Compute the review outcome of each budget, in a few shared passes over the data."""
    sizes = {
        budget: budget_size(budget.k_frac, scores.size(budget.name))
        for budget in budgets
    }
    for budget in sizes:
        require_choice(budget.policy, (STRICT, WITH_TIES), "a budget's policy")

    def get_cutoff_bins(series: int) -> list[Bin]:
        name = scores.names[series]
        return [
            scores.bin_at_rank(name, k)
            for budget, k in sizes.items()
            if budget.name == name
        ]

    # After refinement, each budget's cutoff bin contains only the rows tied at its cutoff score.
    scores.histogram.refine(get_cutoff_bins)

    allocations = {}
    for budget, k in sizes.items():
        ties = scores.bin_at_rank(budget.name, k)
        rows_above, _ = scores.above(budget.name, ties)
        num_selected = k - rows_above if budget.policy == STRICT else ties.rows
        allocations[budget] = _TieAllocation(
            scores.series(budget.name), ties, num_selected
        )
    tied_frauds = _count_frauds_in_ties(scores, set(allocations.values()))

    outcomes = {}
    for budget, allocation in allocations.items():
        rows_above, frauds_above = scores.above(budget.name, allocation.ties)
        num_flagged = rows_above + allocation.taken
        tp = frauds_above + tied_frauds[allocation]
        outcomes[budget] = _build_outcome(
            scores, budget.name, allocation.ties.low, num_flagged, tp
        )
    return outcomes


def apply_thresholds(
    scores: Scores, thresholds: Sequence[tuple[Hashable, float]]
) -> list[ReviewOutcome]:
    """Evaluate (series name, threshold) pairs in one pass, flagging scores at or above each threshold."""
    if not thresholds:
        return []
    predicates = [
        f"series = {scores.series(name)} AND score >= {literal(value)}"
        for name, value in thresholds
    ]
    counts_df = scores.only({name for name, _ in thresholds}).selectExpr(
        *[
            f"array(count_if({predicate}), count_if({predicate} AND y_true = 1))"
            for predicate in predicates
        ]
    )
    return [
        _build_outcome(scores, *pair, *counts)
        for pair, counts in zip(thresholds, collect_single_row(counts_df), strict=True)
    ]


def budget_table(
    scores: Scores,
    k_fracs: Sequence[float],
    policies: Sequence[str] = (STRICT,),
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute decision metrics for every series, policy and budget."""
    budgets = [
        Budget(name, policy, k_frac)
        for name in scores.names
        for policy in policies
        for k_frac in k_fracs
    ]
    return outcome_table(scores, spend_budgets(scores, budgets), costs)


def outcome_table(
    scores: Scores, outcomes: Mapping[Budget, ReviewOutcome], costs: Costs = Costs()
) -> DataFrame:
    """Convert the result of :func:`spend_budgets` to a DataFrame of decision metrics."""
    rows = [
        (
            scores.series(name),
            policy,
            float(k_frac),
            budget_size(k_frac, scores.size(name)),
            *outcome,
        )
        for (name, policy, k_frac), outcome in outcomes.items()
    ]
    schema = f"series int, policy string, k_frac double, k bigint, threshold double, {CONFUSION_SCHEMA}"
    return with_decision_metrics(create_local_df(scores.spark, rows, schema), costs)


def evaluate_budgets(
    predictions_df: DataFrame,
    score_col: str,
    k_fracs: Sequence[float] = SWEEP_BUDGETS,
    policies: Sequence[str] = (STRICT,),
    ties: Sequence[str] = DEFAULT_TIE_BREAKERS,
    label_col: str = "y_true",
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute decision metrics per policy and budget for one prediction table. Tie-breakers sort ascending."""
    for k_frac in k_fracs:
        require_fraction(k_frac, "the budget")
    scores = Scores(
        {score_col: select_scores(predictions_df, score_col, ties, label_col)}
    )
    return budget_table(scores, k_fracs, policies, costs).drop("series")


def budget_threshold(
    predictions_df: DataFrame, score_col: str, k_frac: float = FINAL_BUDGET
) -> float:
    """Return a budget's cutoff score, for use as a fixed threshold on later data."""
    budget = Budget(score_col, WITH_TIES, k_frac)
    return spend_budgets(
        Scores({score_col: select_scores(predictions_df, score_col)}), [budget]
    )[budget].threshold


class _TieAllocation(NamedTuple):
    """The first ``taken`` rows, in review order, among the rows tied at one score."""

    series: int
    ties: Bin
    taken: int

    @property
    def depends_on_order(self) -> bool:
        return self.taken < self.ties.rows and 0 < self.ties.marked < self.ties.rows

    @property
    def is_tied(self) -> str:
        """SQL predicate matching the rows of this series with the tied score."""
        return f"(series = {self.series} AND score = {literal(self.ties.low)})"


def _count_frauds_in_ties(
    scores: Scores, allocations: set[_TieAllocation]
) -> dict[_TieAllocation, int]:
    """Count the frauds in each allocation. Rows are ranked only when tie-breaking affects the count."""
    fraud_counts = {
        allocation: allocation.ties.marked * allocation.taken // allocation.ties.rows
        for allocation in allocations
    }
    order_dependent = sorted(
        allocation for allocation in allocations if allocation.depends_on_order
    )
    if order_dependent:
        sizes_by_predicate = {
            allocation.is_tied: allocation.ties.rows for allocation in order_dependent
        }
        tied_df = scores.rows.filter(" OR ".join(sizes_by_predicate))
        ranked_df = rank_rows(
            tied_df,
            scores.review_order()[1:],
            by=["series", "score"],
            at_most=sum(sizes_by_predicate.values()),
        )
        count_exprs = [
            f"count_if({allocation.is_tied} AND rank <= {allocation.taken})"
            for allocation in order_dependent
        ]
        fraud_counts.update(
            zip(
                order_dependent,
                collect_single_row(
                    ranked_df.filter("y_true = 1").selectExpr(*count_exprs)
                ),
                strict=True,
            )
        )
    return fraud_counts


def _build_outcome(
    scores: Scores, name: Hashable, threshold: float, num_flagged: int, tp: int
) -> ReviewOutcome:
    fn = scores.frauds(name) - tp
    return ReviewOutcome(
        threshold, tp, num_flagged - tp, fn, scores.size(name) - num_flagged - fn
    )
