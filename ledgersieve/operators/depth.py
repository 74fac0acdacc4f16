"""Review depth analysis: minimum-cost queue length and cumulative gains by percent reviewed."""

from collections.abc import Hashable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, expr, lit, struct

from ledgersieve.functions.sql import literal, literal_array, literal_at
from ledgersieve.operators.budgets import (
    STRICT,
    Budget,
    budget_size,
    outcome_table,
    spend_budgets,
)
from ledgersieve.operators.decisions import Costs
from ledgersieve.operators.histogram import Bin
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.sources.storage import create_local_df
from ledgersieve.tuning import task_rows

DEPTH_PERCENTS = range(1, 101)


def tune_budget(
    validation_df: DataFrame, test_df: DataFrame, score_col: str, costs: Costs = Costs()
) -> DataFrame:
    """Return the minimum-cost strict budget on the validation set, its test cost and the optimal test cost."""
    scores = Scores(
        {
            "valid": select_scores(validation_df, score_col, DEFAULT_TIE_BREAKERS),
            "test": select_scores(test_df, score_col, DEFAULT_TIE_BREAKERS),
        }
    )
    optimal_queues = find_optimal_queue_lengths(scores, costs)
    (valid_cost, valid_k), (best_test_cost, _) = (
        optimal_queues["valid"],
        optimal_queues["test"],
    )
    budget = Budget("test", STRICT, Fraction(valid_k, scores.size("valid")))
    return outcome_table(scores, spend_budgets(scores, [budget]), costs).select(
        lit(valid_k).cast("long").alias("valid_k"),
        lit(valid_cost).alias("valid_cost"),
        "k_frac",
        col("k").alias("test_k"),
        col("cost").alias("test_cost"),
        lit(best_test_cost).alias("best_test_cost"),
    )


def find_optimal_queue_lengths(
    scores: Scores, costs: Costs = Costs()
) -> dict[Hashable, tuple[float, int]]:
    """Return the cost and length of each series' minimum-cost strict queue, preferring the shortest on ties.

    Most bins are pruned because their best-case cost (frauds ranked first) exceeds the cost at the
    end of another bin. Only the score range of the remaining bins is ranked. The optimal queue ends
    on a fraud, unless it has the minimum length and contains a single false positive.
    """
    if costs.false_alarm <= 0 or costs.missed_fraud <= 0:
        raise ValueError(f"both costs must be positive, got {costs}")
    max_bin_rows = task_rows(scores.spark)
    scores.histogram.refine(
        lambda series: [
            bin_
            for bin_ in _find_candidate_bins(scores, scores.names[series], costs)
            if bin_.rows > max_bin_rows
        ]
    )
    candidate_queues = _evaluate_candidate_queues(
        scores,
        {name: _find_candidate_bins(scores, name, costs) for name in scores.names},
    )
    cost_and_length = struct(costs.of(col("fp"), col("fn")).alias("cost"), "k")
    best_by_series = dict(
        candidate_queues.groupBy("series").agg(F.min(cost_and_length)).collect()
    )

    optimal_queues = {}
    for name in scores.names:
        single_fp_queue = (costs.of(1, scores.frauds(name)), 1)
        optimal_queues[name] = min(
            single_fp_queue,
            tuple(best_by_series.get(scores.series(name), single_fp_queue)),
        )
    return optimal_queues


def _find_candidate_bins(scores: Scores, name: Hashable, costs: Costs) -> list[Bin]:
    """Return the bins that could contain the optimal cutoff, in ascending order."""
    negatives = scores.size(name) - scores.frauds(name)

    def cost_at_bin_end(bin_: Bin, excluded_negatives: int = 0) -> float:
        false_positives = (
            negatives - (bin_.rows_below - bin_.marked_below) - excluded_negatives
        )
        return costs.of(false_positives, bin_.marked_below)

    best_boundary_cost = min(map(cost_at_bin_end, scores.bins(name)))
    return [
        bin_
        for bin_ in scores.bins(name)
        if cost_at_bin_end(bin_, excluded_negatives=bin_.rows - bin_.marked)
        <= best_boundary_cost
    ]


def _evaluate_candidate_queues(
    scores: Scores, candidate_bins: dict[Hashable, list[Bin]]
) -> DataFrame:
    """Return length ``k``, ``fp`` and ``fn`` for each queue ending on a fraud in the candidate bins' score range."""
    range_filters, offsets, row_count = [], [], 0
    for name, bins in candidate_bins.items():
        lowest, highest = bins[0], bins[-1]
        in_range = f"score BETWEEN {literal(lowest.low)} AND {literal(highest.high)}"
        range_filters.append(f"(series = {scores.series(name)} AND {in_range})")
        offsets.append(
            (scores.series(name), scores.frauds(name), *scores.above(name, highest))
        )
        row_count += highest.rows_below + highest.rows - lowest.rows_below
    offsets_df = create_local_df(
        scores.spark,
        offsets,
        "series int, frauds bigint, rows_above bigint, frauds_above bigint",
    )

    ranked = rank_rows(
        scores.rows.filter(" OR ".join(range_filters)),
        scores.review_order(),
        ["series"],
        at_most=row_count,
    )
    frauds = ranked.filter("y_true = 1").select("series", "rank")
    return (
        rank_rows(frauds, [asc("rank")], ["series"], name="caught", at_most=row_count)
        .join(broadcast(offsets_df), "series")
        .selectExpr(
            "series", "frauds", "rows_above + rank AS k", "frauds_above + caught AS tp"
        )
        .selectExpr("series", "k", "k - tp AS fp", "frauds - tp AS fn")
    )


def compute_cumulative_gains(predictions: DataFrame, score_col: str) -> DataFrame:
    """Compute the fraud count and amount captured by a strict queue at each whole percent of the rows.

    Only rows in the narrow score bins that contain a cutoff are ranked. All rows between two such
    bins enter the queue at the same depth, so they are assigned the last rank in that interval.
    """
    scores = Scores(
        {
            score_col: select_scores(
                predictions, score_col, (*DEFAULT_TIE_BREAKERS, "amount")
            )
        }
    )
    row_count = scores.size(score_col)
    queue_sizes = [
        budget_size(Fraction(percent, 100), row_count) for percent in DEPTH_PERCENTS
    ]

    def find_cutoff_bins() -> list[Bin]:
        return list(
            dict.fromkeys(scores.bin_at_rank(score_col, k) for k in queue_sizes)
        )

    scores.histogram.refine(
        lambda _: [
            bin_
            for bin_ in find_cutoff_bins()
            if bin_.rows * len(queue_sizes) > task_rows(scores.spark)
        ]
    )
    cutoff_bins = find_cutoff_bins()
    binned = scores.rows.selectExpr(
        "*",
        " + ".join(f"int(score < {literal(bin_.low)})" for bin_ in cutoff_bins)
        + " AS next_end",
        f"score <= {literal_at([bin_.high for bin_ in cutoff_bins], 'next_end')} AS in_end_bin",
        f"{literal_at([scores.above(score_col, bin_)[0] for bin_ in cutoff_bins], 'next_end')} AS rows_above",
    )
    cutoff_row_count = sum(bin_.rows for bin_ in cutoff_bins)
    ranked = rank_rows(
        binned.filter("in_end_bin"),
        scores.review_order(),
        ["next_end"],
        at_most=cutoff_row_count,
    )
    frauds = ranked.unionByName(
        binned.filter("NOT in_end_bin").withColumn("rank", lit(0))
    ).filter("y_true = 1")
    first_depth_sql = (
        f"1 + size(filter({literal_array(queue_sizes)}, k -> k < rows_above + rank))"
    )
    amount_sql = f"double(tie_{len(DEFAULT_TIE_BREAKERS)}) AS amount"
    fraud_depths = frauds.selectExpr(
        f"{first_depth_sql} AS depth_pct", "1L AS frauds", amount_sql
    )
    depth_spine = create_local_df(
        predictions.sparkSession,
        [(percent, 0, 0.0) for percent in DEPTH_PERCENTS],
        "depth_pct int, frauds bigint, amount double",
    )

    cumulative_window = Window.orderBy("depth_pct")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fraud_depths.unionByName(depth_spine)
        .groupBy("depth_pct")
        .agg(F.sum("frauds").alias("new_frauds"), F.sum("amount").alias("new_amount"))
        .select(
            "depth_pct",
            expr(f"{literal_at(queue_sizes, 'depth_pct - 1')} AS k"),
            F.sum("new_frauds").over(cumulative_window).alias("frauds"),
            F.sum("new_amount").over(cumulative_window).alias("fraud_amount"),
            F.sum("new_frauds").over(total_window).alias("all_frauds"),
            F.sum("new_amount").over(total_window).alias("all_amount"),
        )
        .selectExpr(
            "* EXCEPT (all_frauds, all_amount)",
            "frauds / k AS precision",
            "coalesce(try_divide(frauds, all_frauds), 0D) AS recall",
            "coalesce(try_divide(fraud_amount, all_amount), 0D) AS amount_recall",
        )
    )
