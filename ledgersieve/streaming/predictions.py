"""Streaming jobs that produce or monitor predictions. Late rows are never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, row_number, window

from ledgersieve.models.saved import load_model
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    Costs,
    confusion_counts,
    meets_threshold_sql,
    with_decision_metrics,
)
from ledgersieve.operators.queues import review_order
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.plans.scoring import score_rows
from ledgersieve.sources.predictions import ROW_COLUMNS
from ledgersieve.streaming.repeats import drop_repeats
from ledgersieve.streaming.runtime import StreamJob, prediction_schema
from ledgersieve.streaming.sinks import (
    UpsertTable,
    append_rows,
    revise_table,
    upsert_rows,
)

HOURLY_CAPACITY = 5


def score_stream(
    features_df: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamJob:
    """Score incoming feature rows with a saved model and append the results."""
    return append_rows(
        score_rows(load_model(features_df.sparkSession, model_dir), features_df),
        output_dir,
        every,
    )


def emit_alerts(
    predictions_df: DataFrame,
    score_col: str,
    threshold: float,
    output_dir: str,
    every: str | None = None,
) -> StreamJob:
    """Append one alert per event ID and event time, using the first score that meets ``threshold``."""
    dedup_keys = ["event_id", "event_time"]
    flagged_df = predictions_df.filter(
        meets_threshold_sql(score_col, threshold)
    ).select(*dedup_keys, score_col)
    return append_rows(
        drop_repeats(flagged_df, dedup_keys).withColumn(
            "threshold", lit(float(threshold))
        ),
        output_dir,
        every,
    )


def maintain_hourly_queues(
    predictions_df: DataFrame,
    score_col: str,
    output_dir: str,
    capacity: int = HOURLY_CAPACITY,
    every: str | None = None,
) -> StreamJob:
    """Maintain the top ``capacity`` rows by risk per hour. A higher-ranked row can evict a queued one at any time."""
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, got {capacity}")
    hour_start = expr(
        "event_time - make_dt_interval(0, 0, minute(event_time), extract(SECOND FROM event_time))"
    )
    candidates_df = predictions_df.select(
        hour_start.alias("hour_start"), *ROW_COLUMNS, score_col
    )

    def rerank_queues(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id:
            affected_df = table.read(batch_id).join(
                batch_df.select("hour_start").distinct(), "hour_start", "left_semi"
            )
            batch_df = batch_df.unionByName(affected_df.drop("rank"))
        return _top_k_per_hour(batch_df, score_col, capacity)

    schema = f"hour_start timestamp_ntz, {prediction_schema(score_col)}, rank int"
    table = UpsertTable(
        predictions_df.sparkSession,
        f"{output_dir}/table",
        schema,
        ["hour_start", "rank"],
    )
    return revise_table(candidates_df, table, rerank_queues, output_dir, every)


def _top_k_per_hour(df: DataFrame, score_col: str, capacity: int) -> DataFrame:
    """Return the top rows per hour. Up to the window group limit threshold, Spark prunes rows before the shuffle."""
    sort_order = review_order(df, score_col)
    if capacity <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank",
            row_number().over(Window.partitionBy("hour_start").orderBy(*sort_order)),
        )
    else:
        ranked_df = rank_rows(df, sort_order, by=["hour_start"])
    return ranked_df.filter(col("rank") <= capacity).withColumn(
        "rank", expr("int(rank)")
    )


def monitor_policy_cost(
    predictions_df: DataFrame,
    score_col: str,
    output_dir: str,
    costs: Costs = Costs(),
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    every: str | None = None,
) -> StreamJob:
    """Track cost and Brier score per sliding window, flagging rows at or above the break-even probability."""
    brier = avg(F.pow(col(score_col) - col("y_true"), 2)).alias("brier")
    windowed_df = predictions_df.groupBy(
        window("event_time", window_duration, slide_duration)
    ).agg(*confusion_counts(meets_threshold_sql(score_col, costs.break_even)), brier)
    metrics_df = with_decision_metrics(windowed_df, costs).selectExpr(
        "window.start AS window_start",
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "cost",
        "brier",
    )
    return upsert_rows(metrics_df, ["window_start"], output_dir, every)
