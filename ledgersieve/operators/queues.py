"""Review queues: the ranked top-k rows selected for analyst review under a strict budget.

Queue size grows with the input, so ``limit`` would bottleneck on a single task. Instead, a histogram
gives a lower bound on the top-k scores, and only rows at or above that bound are ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    expr,
    greatest,
    isnan,
    lit,
    rint,
)

from ledgersieve.functions.sql import literal, quoted
from ledgersieve.operators.budgets import (
    FINAL_BUDGET,
    WITH_TIES,
    Budget,
    budget_size,
    spend_budgets,
)
from ledgersieve.operators.decisions import meets_threshold_sql
from ledgersieve.operators.histogram import MAGNITUDE_BIN_SQL
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.operators.skew import join_lookup
from ledgersieve.sources.storage import collect_single_row, checkpoint_df
from ledgersieve.tuning import task_rows
from ledgersieve.validation import require_columns, require_fraction


def review_order(predictions: DataFrame, score_col: str) -> list[Column]:
    """Return the sort order: score descending, then time, id, label and, for determinism, all other columns."""
    require_columns(
        predictions, [score_col, *DEFAULT_TIE_BREAKERS], "the prediction table"
    )
    columns = predictions.columns
    tie_breakers = dict.fromkeys(
        name for name in (*DEFAULT_TIE_BREAKERS, "y_true", *columns) if name in columns
    )
    return [
        desc(quoted(score_col)),
        *[asc_nulls_last(quoted(name)) for name in tie_breakers if name != score_col],
    ]


def build_review_queue(
    predictions: DataFrame,
    score_col: str,
    k_frac: float = FINAL_BUDGET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exactly the top ``k_frac`` of rows, overall or per ``by`` group, with a 1-based ``rank``."""
    candidates, _ = _split_queue_candidates(predictions, score_col, k_frac, by)
    return candidates.filter("rank <= _k").select(
        "rank", *map(quoted, predictions.columns)
    )


def flag_top_k(
    predictions: DataFrame,
    score_col: str,
    k_frac: float = FINAL_BUDGET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``flagged`` and ``rank``: 1 and the rank for rows in the review queue, otherwise 0 and null."""
    candidates, non_candidates = _split_queue_candidates(
        predictions, score_col, k_frac, by
    )
    return candidates.unionByName(non_candidates, allowMissingColumns=True).selectExpr(
        *map(quoted, predictions.columns),
        "if(rank <= _k, 1, 0) AS flagged",
        "if(rank <= _k, rank, NULL) AS rank",
    )


def rank_for_review(
    predictions: DataFrame, score_col: str, k_frac: float = FINAL_BUDGET
) -> DataFrame:
    """Return every row with its ``rank`` and its review flag under both budget policies."""
    order = review_order(predictions, score_col)
    scores = _unlabelled_scores(predictions, score_col)
    budget = Budget(score_col, WITH_TIES, k_frac)
    threshold = spend_budgets(scores, [budget])[budget].threshold
    return rank_rows(predictions, order).selectExpr(
        "rank",
        *map(quoted, predictions.columns),
        f"int(rank <= {budget_size(k_frac, scores.size(score_col))}) AS flag_strict",
        f"int({meets_threshold_sql(score_col, threshold)}) AS flag_with_ties",
    )


def queue_overlap(
    models: dict[str, tuple[DataFrame, str]], k_frac: float = FINAL_BUDGET
) -> DataFrame:
    """Return the event ids queued by any model. ``models`` maps names to (predictions, score column) pairs.

    For each model, ``<name>_rank`` is the id's best rank in the full table and ``<name>_queued``
    indicates whether it is within the budget. ``any_fraud`` is the id's maximum label across all tables.
    """
    scores = Scores(
        {
            name: select_scores(df, score_col, DEFAULT_TIE_BREAKERS)
            for name, (df, score_col) in models.items()
        }
    )
    event_id = col(f"tie_{DEFAULT_TIE_BREAKERS.index('event_id')}").alias("event_id")
    best_ranks = [
        expr(f"min(if(series = {scores.series(name)}, rank, NULL)) AS {name}_rank")
        for name in models
    ]
    queued_flags = {
        f"{name}_queued": expr(
            f"coalesce({name}_rank <= {budget_size(k_frac, scores.size(name))}, false)"
        )
        for name in models
    }
    return (
        rank_rows(scores.rows, scores.review_order(), by=["series"])
        .groupBy(event_id)
        .agg(*best_ranks, F.max("y_true").alias("any_fraud"))
        .withColumns(queued_flags)
        .filter(" OR ".join(queued_flags))
    )


def _unlabelled_scores(predictions: DataFrame, score_col: str) -> Scores:
    return Scores(
        {score_col: select_scores(predictions.withColumn("y_true", lit(0)), score_col)}
    )


def _split_queue_candidates(
    predictions: DataFrame, score_col: str, k_frac: float, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked queue candidates and the remaining rows. ``_k`` is the queue size for the row's group."""
    require_fraction(k_frac, "the budget")
    order = review_order(predictions, score_col)
    if by:
        df, candidate_count = _with_group_lower_bounds(
            predictions, score_col, k_frac, by
        )
    else:
        df, candidate_count = _with_score_lower_bound(predictions, score_col, k_frac)
    is_candidate = expr(f"{quoted(score_col)} >= _floor")
    return rank_rows(
        df.filter(is_candidate), order, by, at_most=candidate_count
    ), df.filter(~is_candidate)


def _with_score_lower_bound(
    predictions: DataFrame, score_col: str, k_frac: float
) -> tuple[DataFrame, int]:
    """Add the queue size ``_k`` and top-k score lower bound ``_floor``; also return the candidate count."""
    scores = _unlabelled_scores(predictions, score_col)
    k = budget_size(k_frac, scores.size(score_col))
    max_bin_rows = max(k, task_rows(scores.spark))
    scores.histogram.refine(
        lambda _: [
            bin_
            for bin_ in [scores.bin_at_rank(score_col, k)]
            if bin_.rows > max_bin_rows
        ]
    )
    cutoff_bin = scores.bin_at_rank(score_col, k)
    candidate_count = scores.size(score_col) - cutoff_bin.rows_below
    return (
        predictions.selectExpr(
            "*", f"{literal(k)} AS _k", f"{literal(cutoff_bin.low)} AS _floor"
        ),
        candidate_count,
    )


def _with_group_lower_bounds(
    predictions: DataFrame, score_col: str, k_frac: float, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Like :func:`_with_score_lower_bound`, but for any number of groups; histograms stay on the executors."""
    score_sql = f"coalesce(double({quoted(score_col)}), double('NaN'))"
    group_window = Window.partitionBy(*by)
    lower_bounds = checkpoint_df(
        predictions.groupBy(*by, expr(MAGNITUDE_BIN_SQL.format(value=score_sql)))
        .agg(expr(f"min({score_sql}) AS _floor"), expr("count(*) AS _rows"))
        .select(
            *by,
            "_floor",
            F.sum("_rows")
            .over(group_window.orderBy(desc("_floor")))
            .alias("_contenders"),
            greatest(
                rint(F.sum("_rows").over(group_window) * k_frac).cast("long"), lit(1)
            ).alias("_k"),
            bool_or(isnan("_floor")).over(group_window).alias("_broken"),
        )
        .filter("_contenders >= _k")
        .groupBy(*by, "_k", "_broken")
        .agg(F.max("_floor").alias("_floor"), F.min("_contenders").alias("_contenders"))
    )
    candidate_count, has_invalid_scores = collect_single_row(
        lower_bounds.selectExpr("coalesce(sum(_contenders), 0)", "bool_or(_broken)")
    )
    if has_invalid_scores:
        raise ValueError(f"the predictions {score_col!r} need finite scores")
    return (
        join_lookup(predictions, lower_bounds.drop("_contenders", "_broken"), by),
        candidate_count,
    )
