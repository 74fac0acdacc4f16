"""Data quality checks for events, features and predictions. Findings are returned as rows, not raised."""

import logging
from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgersieve.operators.history import LOOKBACK_HOURS, SENDER, hourly_totals, past
from ledgersieve.sources.predictions import HELD_OUT_SPLITS, ROW_COLUMNS, SCORE_COLUMNS
from ledgersieve.sources.storage import (
    create_local_df,
    collect_single_row,
    materialize_summary,
)
from ledgersieve.validation import require_columns

log = logging.getLogger(__name__)

# Summed window sizes grow quadratically with an account's row count, so they can overflow 64 bits.
_WIDE_COUNT = "decimal(18)"


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Return duplicate event IDs and flag those with conflicting labels."""
    return (
        events.groupBy("event_id")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(label = 1) AS frauds"),
            F.expr("count_if(label = 0) AS non_frauds"),
            F.expr("count_if(label IS NULL) AS unlabelled"),
        )
        .filter("copies > 1")
        .withColumn("label_conflict", F.expr("frauds > 0 AND non_frauds > 0"))
    )


def audit_leakage(events: DataFrame) -> DataFrame:
    """Check for leakage by comparing the sender feature window with one that includes the current step.

    ``bad_rows_timestamp`` counts rows whose lookback window includes their own step and should be 0.
    ``bad_rows_window_boundary`` counts rows where both windows are equal, which is expected only for
    a null step. Rows with the same sender and step share their windows, so the audit runs on hourly
    totals. A total that overflows 64 bits is reported as null and a warning is logged.
    """
    strict_window = past(SENDER.key, LOOKBACK_HOURS)
    windowed_df = hourly_totals(events, SENDER.key).select(
        "step",
        col("n").cast(_WIDE_COUNT).alias("events"),
        F.max("step").over(strict_window).alias("latest_seen"),
        coalesce(F.sum("n").over(strict_window), lit(0)).alias("strict"),
        F.sum("n")
        .over(strict_window.rangeBetween(-LOOKBACK_HOURS, 0))
        .alias("inclusive"),
    )
    sum_exprs = {
        "n": "sum(events)",
        "bad_rows_timestamp": "sum(events) FILTER (WHERE latest_seen >= step)",
        "bad_rows_window_boundary": "sum(events) FILTER (WHERE strict = inclusive)",
        "strict_total": "sum(events * strict)",
        "inclusive_total": "sum(events * inclusive)",
    }
    aggregates = [
        zeroifnull(F.expr(expr)).try_cast("long").alias(name)
        for name, expr in sum_exprs.items()
    ]
    findings_df = materialize_summary(windowed_df.agg(*aggregates))
    if overflowed_cols := [
        name
        for name, total in collect_single_row(findings_df).asDict().items()
        if total is None
    ]:
        log.warning(
            "the totals %s pass 64 bits and are reported as null", overflowed_cols
        )
    return findings_df


def check_prediction_tables(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Report row counts, time ranges and ID consistency for prediction tables keyed by model, then split.

    ``unmatched_ids`` counts IDs missing from another model's table for the same split, and
    ``splits_overlap`` indicates whether a model's validation period overlaps its test period.
    """
    table_keys = list(product(tables, HELD_OUT_SPLITS))
    dfs = []
    for model, split in table_keys:
        df = tables[model][split]
        require_columns(
            df, [*ROW_COLUMNS, *SCORE_COLUMNS[model]], f"the {model} {split} table"
        )
        dfs.append(
            df.select(
                lit(model).alias("model"), lit(split).alias("split"), *ROW_COLUMNS
            )
        )

    # Aggregate all models' totals into one row per split and ID, which takes one shuffle and no joins.
    per_id_df = (
        reduce(DataFrame.union, dfs)
        .groupBy("split", "event_id")
        .agg(array(*map(_model_summary_struct, tables)).alias("models"))
        .selectExpr(
            "split", "array_min(models.n) = 0 AS is_unmatched", "inline(models)"
        )
    )
    table_keys_df = create_local_df(
        per_id_df.sparkSession, table_keys, "model string, split string"
    )
    findings_df = (
        per_id_df.unionByName(table_keys_df, allowMissingColumns=True)
        .groupBy("model", "split")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("coalesce(sum(frauds), 0) AS frauds"),
            F.expr("count_if(n > 0) AS distinct_ids"),
            F.expr("min(tmin) AS tmin"),
            F.expr("max(tmax) AS tmax"),
            F.expr("count_if(n > 0 AND is_unmatched) AS unmatched_ids"),
        )
    )
    valid_end = F.expr("max(if(split = 'valid', tmax, NULL))").over(
        Window.partitionBy("model")
    )
    test_start = F.expr("min(if(split = 'test', tmin, NULL))").over(
        Window.partitionBy("model")
    )
    return findings_df.withColumn(
        "splits_overlap", coalesce(valid_end >= test_start, lit(False))
    )


def _model_summary_struct(model: str) -> Column:
    is_model = col("model") == model
    model_event_time = when(is_model, col("event_time"))
    return struct(
        lit(model).alias("model"),
        count_if(is_model).alias("n"),
        count_if(is_model & (col("y_true") == 1)).alias("frauds"),
        F.min(model_event_time).alias("tmin"),
        F.max(model_event_time).alias("tmax"),
    )
