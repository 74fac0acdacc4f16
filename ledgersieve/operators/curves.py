"""Quality and cost metrics for a score across all thresholds.

Most functions read the score levels table: one row per distinct score, with running totals in descending
score order. Every result has a ``series`` column, which ``Scores.with_names`` maps to names.
"""

import math
from collections.abc import Collection, Hashable, Sequence
from dataclasses import astuple
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, row_number, struct

from ledgersieve.functions.sql import literal_at
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    Costs,
    with_decision_metrics,
)
from ledgersieve.operators.ranking import sample_range_bounds, running_totals_in_blocks
from ledgersieve.operators.scores import Scores
from ledgersieve.sources.storage import create_local_df
from ledgersieve.tuning import task_rows

FINE_GRID_STEPS = 2000
COARSE_GRID_STEPS = 100
RELIABILITY_BINS = 20


def score_levels(
    scores: Scores, names: Collection[Hashable] | None = None
) -> DataFrame:
    """Aggregate to one row per series and distinct ``score``, for all series or only those in ``names``.

    ``rows`` and ``hits`` count the rows and frauds with that score, ``flagged`` and ``tp`` count those
    at or above it, and ``n`` and ``frauds`` are the series totals.

    Ties are aggregated before the shuffle, and running totals are computed in blocks by score range.
    """
    names = names or scores.names
    scores_df = scores.only(names)
    levels_df = scores_df.groupBy("series", "score").agg(
        count("*").alias("rows"), F.sum("y_true").alias("hits")
    )
    sizes = [scores.size(name) for name in names]
    block = None
    if max(sizes) > task_rows(scores.spark) and (
        range_bounds := sample_range_bounds(scores_df, "score", sum(sizes))
    ):
        bucketizer = Bucketizer(
            splits=[-math.inf, *range_bounds, math.inf],
            inputCol="score",
            outputCol="band",
        )
        levels_df = bucketizer.transform(levels_df)
        block = -col("band").cast("int")
    sum_cols = {"flagged": "rows", "tp": "hits"}
    return running_totals_in_blocks(
        levels_df, desc("score"), block, sum_cols, by=["series"], few_groups=True
    ).selectExpr(
        "series",
        "score",
        "rows",
        "hits",
        *sum_cols,
        f"{literal_at(map(scores.size, scores.names), 'series')} AS n",
        f"{literal_at(map(scores.frauds, scores.names), 'series')} AS frauds",
    )


def score_summary(levels_df: DataFrame) -> DataFrame:
    """Compute the row count, average precision, Brier score and mean, p95, p99 and maximum score per series.

    Average precision is a step-wise sum that treats tied rows as one threshold, unlike the
    trapezoidal area that MLlib reports. The Brier score is only meaningful for probabilities.
    """
    return levels_df.groupBy("series", "n", "frauds").agg(
        expr(
            "coalesce(try_divide(sum(hits * (tp / flagged)), frauds), 0D) AS average_precision"
        ),
        expr(
            "sum(hits * (1 - score) * (1 - score) + (rows - hits) * score * score) / n AS brier"
        ),
        expr("sum(rows * score) / n AS p_mean"),
        _percentile(95).alias("p_p95"),
        _percentile(99).alias("p_p99"),
        expr("max(score) AS p_max"),
    )


def _percentile(percent: int) -> Column:
    """Build an interpolated percentile aggregate over levels, each starting at ascending position ``n - flagged``."""
    position = f"{percent} * (n - 1)"
    lower = f"max(if((n - flagged) * 100 <= {position}, score, NULL))"
    upper = f"min(if((n - flagged + rows - 1) * 100 >= {position}, score, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} % 100 / 100)")


def pr_curve(scores: Scores, levels_df: DataFrame) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the endpoint where nothing is flagged."""
    points_df = levels_df.selectExpr(
        "series",
        "score AS threshold",
        "tp",
        "flagged - tp AS fp",
        "tp / flagged AS precision",
        "coalesce(try_divide(tp, frauds), 1D) AS recall",
    )
    series_df = scores.spark.range(len(scores.names), numPartitions=1)
    return points_df.union(
        series_df.selectExpr("int(id)", "double('inf')", "0L", "0L", "1D", "0D")
    )


def threshold_grid(
    levels_df: DataFrame, steps: int = FINE_GRID_STEPS, interior: bool = False
) -> DataFrame:
    """Compute confusion counts at the distinct score quantiles 0, 1/steps, ..., 1 and at -inf and +inf.

    With ``interior``, only the quantiles strictly between 0 and 1 are used. The counts come from the
    running totals, which avoids a pass per threshold.
    """
    weight = f"(point * (n - 1) % {steps} / {steps})"
    points_df = (
        _quantile_bounding_levels(levels_df, steps)
        .withColumn(
            "quantile", expr(f"lower.score + (upper.score - lower.score) * {weight}")
        )
        .withColumn("first_flagged", expr("if(quantile <= lower.score, lower, upper)"))
    )
    candidates = [
        "struct(quantile AS threshold, first_flagged.flagged, first_flagged.tp)"
    ]
    if interior:
        points_df = points_df.filter(f"point > 0 AND point < {steps}")
    else:
        candidates.append(
            "struct(double('-inf') AS threshold, n AS flagged, frauds AS tp)"
        )
        candidates.append("struct(double('inf') AS threshold, 0L AS flagged, 0L AS tp)")
    count_exprs = (
        "tp",
        "flagged - tp AS fp",
        "frauds - tp AS fn",
        "n - flagged - frauds + tp AS tn",
    )
    return (
        points_df.selectExpr(
            "series", "n", "frauds", f"inline(array({', '.join(candidates)}))"
        )
        .selectExpr("series", "threshold", *count_exprs)
        .distinct()
    )


def _quantile_bounding_levels(levels_df: DataFrame, steps: int) -> DataFrame:
    """Find the ``lower`` and ``upper`` levels that bound each ``point`` from 0 to ``steps``.

    Point i lies at position i * (n - 1) / steps. A level emits only the points that are less than
    one position away from its own rows, so at most two rows per point and series are shuffled.
    """
    span = "greatest(n - 1, 1)"
    level = struct("score", "flagged", "tp")
    return (
        levels_df.selectExpr(
            "*",
            f"if(n = flagged, 0, (n - flagged - 1) * {steps} div {span} + 1) AS first_point",
            f"if(rows = flagged, {steps}, ((n - flagged + rows) * {steps} - 1) div {span}) AS last_point",
        )
        .filter("first_point <= last_point")
        .selectExpr("*", "explode(sequence(first_point, last_point)) AS point")
        .repartition("series")
        .groupBy("series", "point", "n", "frauds")
        .agg(F.min(level).alias("lower"), F.max(level).alias("upper"))
    )


def cost_curve(grid_df: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Compute the cost at each grid threshold. ``is_best`` marks the minimum, with ties going to the lowest threshold."""
    series_window = Window.partitionBy("series")
    return grid_df.withColumn("cost", costs.of(col("fp"), col("fn"))).select(
        "series",
        row_number().over(series_window.orderBy("threshold")).alias("point"),
        "threshold",
        *CONFUSION_COLUMNS,
        "cost",
        (row_number().over(series_window.orderBy("cost", "threshold")) == 1).alias(
            "is_best"
        ),
    )


def find_min_cost_thresholds(
    scores: Scores, cases: Sequence[tuple[Hashable, Costs]]
) -> list[Row]:
    """Return the minimum ``cost`` on the cost curve and its ``threshold`` for each (series name, costs) pair."""
    costs_df = create_local_df(
        scores.spark,
        [
            (case_no, scores.series(name), *astuple(costs))
            for case_no, (name, costs) in enumerate(cases)
        ],
        "case_no int, series int, cost_fp double, cost_fn double",
    )
    grid_df = threshold_grid(score_levels(scores, {name for name, _ in cases}))
    metrics_df = with_decision_metrics(
        grid_df.join(broadcast(costs_df), "series"), costs=None
    )
    min_cost_df = metrics_df.groupBy("case_no", "series").agg(
        F.min(struct("cost", "threshold")).alias("best")
    )
    return [row.best for row in sorted(min_cost_df.collect())]


def reliability_curve(probabilities: Scores, bins: int = RELIABILITY_BINS) -> DataFrame:
    """Compute the mean prediction and observed fraud rate per quantile bin, binning each series separately."""
    binned_df = _with_quantile_bin(probabilities, probabilities.names, bins)
    aggregates = "count(*) AS n", "avg(score) AS mean_pred", "avg(y_true) AS frac_pos"
    return binned_df.groupBy("series", "bin").agg(*map(expr, aggregates))


def compare_score_bins(
    scores: Scores, baseline: str, bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the row count, share and fraud rate per quantile bin of ``baseline``, pivoted by series."""
    series_filters = {
        name: f"FILTER (WHERE series = {scores.series(name)})" for name in scores.names
    }
    aggregates = [
        *[f"count(*) {clause} AS n_{name}" for name, clause in series_filters.items()],
        *[
            f"count(*) {clause} / {scores.size(name)} AS share_{name}"
            for name, clause in series_filters.items()
        ],
        *[
            f"avg(y_true) {clause} AS fraud_rate_{name}"
            for name, clause in series_filters.items()
        ],
    ]
    binned_df = _with_quantile_bin(scores, [baseline] * len(scores.names), bins)
    return binned_df.groupBy("bin").agg(*map(expr, aggregates))


def _with_quantile_bin(
    scores: Scores, reference_names: Sequence[Hashable], bins: int
) -> DataFrame:
    """Add ``bin``, the number of quantile edges strictly below the score, so tied scores share a bin.

    ``reference_names`` gives, for each series in order, the series whose quantiles define its bin edges.
    """
    fractions = [Fraction(edge, bins) for edge in range(1, bins)]
    quantiles = scores.histogram.quantiles(
        fractions, of={scores.series(name) for name in reference_names}
    )
    edge_columns = [f"edge_{i}" for i in range(1, bins)]
    edges_df = create_local_df(
        scores.spark,
        [
            (series, *quantiles[scores.series(name)])
            for series, name in enumerate(reference_names)
        ],
        ", ".join(["series int", *[f"{edge} double" for edge in edge_columns]]),
    )
    bin_expr = " + ".join(["0", *[f"int(score > {edge})" for edge in edge_columns]])
    return scores.rows.join(broadcast(edges_df), "series").withColumn(
        "bin", expr(bin_expr)
    )
