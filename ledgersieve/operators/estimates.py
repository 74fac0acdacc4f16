"""Approximate statistics with a known error, for monitoring tables where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_union_agg, lit

from ledgersieve.functions.clock import (
    MICROS_PER_STEP,
    event_date,
    from_micros,
    to_micros,
)
from ledgersieve.functions.sql import content_hash, numeric
from ledgersieve.operators.budgets import budget_size
from ledgersieve.operators.features import feature_columns
from ledgersieve.operators.histogram import Bin, ColumnHistogram, Histogram
from ledgersieve.operators.history import PAIR, RECEIVER, SENDER
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.sources.storage import create_local_df

# 2^14 registers per sketch give a standard error of 0.8%.
_REGISTER_BITS = 14
# Input tasks per first-level sketch merge. A million tasks reduce to about 2,000 sketches per day.
MERGE_FAN_IN = 512


def estimate_time_quantiles(
    events: DataFrame, quantiles: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Estimate a ``cutoff`` for each quantile ``q``: an observed event time within ``rank_error`` of its rank."""
    times = events.select(
        lit(0).alias("series"), to_micros(col("event_time")).alias("value")
    )
    histogram = Histogram(times, first_bins=f"value div {MICROS_PER_STEP}")
    (estimates,) = _estimate_quantiles(histogram, 1, quantiles, rank_error)
    cutoffs = create_local_df(
        events.sparkSession, estimates, "q double, n bigint, cutoff bigint"
    )
    return cutoffs.withColumn("cutoff", from_micros(col("cutoff")))


def estimate_feature_quantiles(
    table: DataFrame, quantiles: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of all features in shared passes. Each is an observed value within ``rank_error``."""
    features = feature_columns(table)
    feature_estimates = _estimate_quantiles(
        ColumnHistogram(table, list(map(numeric, features))),
        len(features),
        quantiles,
        rank_error,
    )
    rows = [
        (name, *estimate)
        for name, estimates in zip(features, feature_estimates, strict=True)
        for estimate in estimates
    ]
    return create_local_df(
        table.sparkSession, rows, "feature string, q double, n bigint, estimate double"
    )


def _estimate_quantiles(
    histogram: Histogram, num_series: int, quantiles: Sequence[float], rank_error: float
) -> list[list]:
    """Return ``(q, n, estimate)`` tuples per series, splitting bins only until an edge is within ``rank_error``."""

    def locate_quantile(series: int, q: float) -> tuple[Bin, int, int]:
        position = int(q * (histogram.rows(series) - 1))
        bin_ = histogram.bin_at(series, position)
        return (
            bin_,
            position - bin_.rows_below,
            bin_.rows_below + bin_.rows - 1 - position,
        )

    def find_bins_to_split(series: int) -> list[Bin]:
        locations = [
            locate_quantile(series, q) for q in quantiles if histogram.rows(series)
        ]
        return [
            bin_
            for bin_, *distances in locations
            if min(distances) > rank_error * histogram.rows(series)
        ]

    def estimate_quantile(series: int, q: float) -> float | None:
        if not histogram.rows(series):
            return None
        bin_, distance_to_low, distance_to_high = locate_quantile(series, q)
        return bin_.low if distance_to_low <= distance_to_high else bin_.high

    histogram.refine(find_bins_to_split)
    return [
        [
            (float(q), histogram.rows(series), estimate_quantile(series, q))
            for q in quantiles
        ]
        for series in range(num_series)
    ]


def estimate_budget_thresholds(
    predictions: DataFrame,
    score_col: str,
    k_fracs: Sequence[float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate each budget's threshold within ``rank_error``, with exact ``flagged`` and ``tp`` counts at that score."""
    scores = Scores({score_col: select_scores(predictions, score_col)})
    row_count = scores.size(score_col)
    fraud_count = scores.frauds(score_col)
    queue_sizes = {k_frac: budget_size(k_frac, row_count) for k_frac in k_fracs}

    def find_cutoff_bins() -> list[Bin]:
        return [scores.bin_at_rank(score_col, k) for k in queue_sizes.values()]

    scores.histogram.refine(
        lambda _: [
            bin_
            for bin_ in find_cutoff_bins()
            if bin_.rows > rank_error * row_count + 1
        ]
    )
    estimates = [
        (
            k_frac,
            k,
            bin_.low,
            row_count - bin_.rows_below,
            fraud_count - bin_.marked_below,
        )
        for (k_frac, k), bin_ in zip(
            queue_sizes.items(), find_cutoff_bins(), strict=True
        )
    ]
    return create_local_df(
        scores.spark,
        estimates,
        "k_frac double, k bigint, threshold double, flagged bigint, tp bigint",
    )


def estimate_average_precision(scores: Scores, tolerance: float = 0.01) -> DataFrame:
    """Estimate average precision per series to within ``tolerance``, using only score histograms.

    The only unknown is the row order within each bin. The bins that contribute the most uncertainty
    are split until the upper and lower bounds are within tolerance, and their midpoint is returned.
    """

    def find_bins_to_split(series: int) -> list[Bin]:
        bounds = _precision_bounds(scores, series)
        if sum(high - low for low, high in bounds.values()) <= tolerance:
            return []
        return [
            bin_
            for bin_, (low, high) in bounds.items()
            if high - low > tolerance / len(bounds)
        ]

    scores.histogram.refine(find_bins_to_split)
    estimates = []
    for series, name in enumerate(scores.names):
        midpoint = (
            sum(low + high for low, high in _precision_bounds(scores, series).values())
            / 2
        )
        estimates.append(
            (series, scores.size(name), scores.frauds(name), min(1.0, midpoint))
        )
    return create_local_df(
        scores.spark,
        estimates,
        "series int, n bigint, frauds bigint, ap_estimate double",
    )


def _precision_bounds(scores: Scores, series: int) -> dict[Bin, tuple[float, float]]:
    """Return lower and upper bounds on the average precision contribution of each bin that contains fraud."""
    row_count = scores.histogram.rows(series)
    fraud_count = scores.histogram.marked(series)
    bounds = {}
    for bin_ in scores.histogram.bins(series):
        if bin_.marked:
            flagged = row_count - bin_.rows_below
            tp = fraud_count - bin_.marked_below
            weight = bin_.marked / fraud_count
            min_precision = max_precision = tp / flagged
            if bin_.low < bin_.high:
                min_precision = (tp - bin_.marked + 1) / (flagged - bin_.marked + 1)
                max_precision = tp / (flagged - bin_.rows + bin_.marked)
            bounds[bin_] = weight * min_precision, weight * max_precision
    return bounds


def estimate_active_accounts(events: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers and pairs per day, plus a grand total row with a null date.

    Sketches are merged by groups of input tasks, then by day, then overall, so the events are read once.
    """
    keys = {"senders": SENDER.key, "receivers": RECEIVER.key, "pairs": PAIR.key}
    sketches = [
        f"hll_sketch_agg({content_hash(key)}, {_REGISTER_BITS}) AS {name}"
        for name, key in keys.items()
    ]
    # Merging a sketch with itself drops its running estimate, which depends on the order of the rows.
    estimates = [
        f"hll_sketch_estimate(hll_union_agg(hll_union({name}, {name}))) AS {name}"
        for name in keys
    ]
    grand_total_placeholder = create_local_df(events.sparkSession, [(0,)], "n bigint")
    return (
        events.filter("step IS NOT NULL")
        .withColumn("lane", expr(f"spark_partition_id() div {MERGE_FAN_IN}"))
        .groupBy(event_date().alias("day"), "lane")
        .agg(expr("count(*) AS n"), *map(expr, sketches))
        .groupBy("day")
        .agg(expr("sum(n) AS n"), *[hll_union_agg(name).alias(name) for name in keys])
        .withColumn("event_date", expr("explode(array(day, NULL))"))
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(expr("sum(n) AS n"), *map(expr, estimates))
    )
