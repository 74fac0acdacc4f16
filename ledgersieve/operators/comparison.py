"""Comparisons across models and cost assumptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgersieve.operators.budgets import apply_thresholds, budget_table
from ledgersieve.operators.curves import (
    find_min_cost_thresholds,
    score_levels,
    score_summary,
)
from ledgersieve.operators.decisions import (
    CONFUSION_SCHEMA,
    Costs,
    with_decision_metrics,
)
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.sources.predictions import RAW_SCORE, SCORE_COLUMNS
from ledgersieve.sources.storage import create_local_df


def compare_quality(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Summarise scores per ``model``, ``score_col`` and ``split``. ``tables`` is keyed by model, then split."""
    scores = combine_scores(tables)
    return quality_table(scores, score_levels(scores))


def combine_scores(tables: Mapping[str, Mapping[str, DataFrame]]) -> Scores:
    """Combine prediction tables into score series keyed by model, score column and split."""
    return Scores(
        {
            (model, score_col, split): select_scores(df, score_col)
            for model, splits in tables.items()
            for score_col in SCORE_COLUMNS[model]
            for split, df in splits.items()
        }
    )


def quality_table(scores: Scores, levels_df: DataFrame) -> DataFrame:
    """Build the :func:`compare_quality` result from the output of :func:`combine_scores` and its score levels."""
    summary_df = scores.with_names(
        score_summary(levels_df), "model", "score_col", "split"
    )
    brier = when(col("score_col") != RAW_SCORE, col("brier"))
    return summary_df.withColumns({"fraud_rate": expr("frauds / n"), "brier": brier})


def compare_at_budgets(
    models: Mapping[str, tuple[DataFrame, str]],
    k_fracs: Sequence[float],
    costs: Costs = Costs(),
) -> DataFrame:
    """Compare models at the same strict top-k budgets. ``models`` maps names to (predictions, score column).

    ``extra_cost`` is a model's cost minus the lowest cost of any model at that budget.
    """
    scores = Scores(
        {
            name: select_scores(df, score_col, DEFAULT_TIE_BREAKERS)
            for name, (df, score_col) in models.items()
        }
    )
    outcomes_df = scores.with_names(budget_table(scores, k_fracs, costs=costs), "model")
    return outcomes_df.withColumn(
        "extra_cost", col("cost") - F.min("cost").over(Window.partitionBy("k_frac"))
    )


def compare_missed_fraud_costs(
    scores: Scores, fn_costs: Sequence[float], fp_cost: float = 1.0
) -> DataFrame:
    """For each false negative cost, find the minimum-cost threshold on series ``valid`` and evaluate it on ``test``."""
    best_points = find_min_cost_thresholds(
        scores, [("valid", Costs(fp_cost, fn_cost)) for fn_cost in fn_costs]
    )
    outcomes = apply_thresholds(
        scores, [("test", best.threshold) for best in best_points]
    )
    rows = [
        (fp_cost, fn_cost, best.cost, *outcome)
        for fn_cost, best, outcome in zip(fn_costs, best_points, outcomes, strict=True)
    ]
    schema = f"cost_fp double, cost_fn double, valid_cost double, threshold double, {CONFUSION_SCHEMA}"
    return with_decision_metrics(
        create_local_df(scores.spark, rows, schema), costs=None
    )
