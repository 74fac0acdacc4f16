"""Row-level reconciliation of a stored model table against its source events.

Expected values are computed as differences of running totals. They share no window logic with the feature
build, so the audit detects bugs in that build as well as stale or corrupt tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, struct

from ledgersieve.functions.clock import SECONDS_PER_STEP
from ledgersieve.operators.history import (
    LOOKBACK_HOURS,
    PAIR,
    RECEIVER,
    SENDER,
    History,
)
from ledgersieve.operators.skew import join_lookup
from ledgersieve.sources.storage import checkpoint_df
from ledgersieve.validation import require_columns

_HISTORIES = (SENDER, RECEIVER, PAIR)
_ROW_KEY = ("event_id", "step")
# Absolute tolerance for amounts, plus a relative tolerance for rounding error in the underlying running total.
_AMOUNT_TOLERANCE, _ROUNDING = 1e-6, 1e-12


def audit_stored_features(model_table: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per ``event_id``, ``step`` and ``finding``, with the affected row count in ``rows``.

    A finding is the name of a history feature whose stored value is incorrect, null or NaN, or ``missing_row``
    or ``surplus_row`` if the table has fewer or more rows than the events. Among an account's events in one
    step, one with the lowest id must have the time since the previous step as its recency, and the others 0.
    """
    features = [name for history in _HISTORIES for name in history.columns]
    require_columns(model_table, [*_ROW_KEY, *features], "the model table")
    require_columns(events, [*_ROW_KEY, *PAIR.key, "amount"], "the events table")
    event_totals = events.groupBy(*_ROW_KEY, *PAIR.key).agg(
        count("*").alias("copies"), F.sum("amount").alias("amount")
    )
    expected = event_totals = checkpoint_df(event_totals)
    for history in _HISTORIES:
        expected = join_lookup(
            expected,
            _expected_hourly_features(event_totals, history),
            [*history.key, "step"],
        )
    # Id generation skips nulls, so events with different accounts can share an id. A stored row may match any of them.
    variants = collect_list(
        struct(*expected.drop(*_ROW_KEY, "copies", "amount").columns)
    ).alias("variants")
    expected = checkpoint_df(
        expected.groupBy(*_ROW_KEY).agg(F.sum("copies").alias("copies"), variants)
    )

    stored = join_lookup(
        model_table.select(*_ROW_KEY, *features, lit(True).alias("stored")),
        expected,
        _ROW_KEY,
    )
    row_count_diff = "count_if(stored) - coalesce(max(copies), 0)"
    finding_exprs = {
        "missing_row": f"-({row_count_diff})",
        "surplus_row": row_count_diff,
    }
    for history in _HISTORIES:
        finding_exprs |= _mismatch_count_exprs(history)
    return (
        stored.unionByName(expected.drop("variants"), allowMissingColumns=True)
        .groupBy(*_ROW_KEY)
        .agg(
            *[expr(sql).cast("long").alias(name) for name, sql in finding_exprs.items()]
        )
        .unpivot(list(_ROW_KEY), list(finding_exprs), "finding", "rows")
        .filter("rows > 0")
    )


def _expected_hourly_features(event_totals: DataFrame, history: History) -> DataFrame:
    """Compute features per key and hour from running totals ``back`` steps earlier. Null steps are window peers."""
    agg_exprs = (
        "sum(copies) AS n",
        "coalesce(sum(amount), 0D) AS amount",
        "min(event_id) AS first_id",
    )
    hourly_totals = event_totals.groupBy(*history.key, "step").agg(
        *map(expr, agg_exprs)
    )
    lookbacks = hourly_totals.withColumn(
        "back", explode(lit([0, 1, *[hours + 1 for hours in history.hours]]))
    )
    running_window = Window.partitionBy(*history.key).orderBy(
        col("step").cast("long") - col("back")
    )
    running_exprs = {
        "n_so_far": "sum(if(back = 0, n, NULL))",
        "amount_so_far": "sum(if(back = 0, amount, NULL))",
        "turnover_so_far": "sum(if(back = 0, abs(amount), NULL))",
        "step_so_far": "max(if(back = 0, step, NULL))",
    }
    lookbacks = lookbacks.withColumns(
        {name: expr(sql).over(running_window) for name, sql in running_exprs.items()}
    )

    def lagged_sql(name: str, lag: int) -> str:
        return f"max(if(back = {lag}, {name}_so_far, NULL))"

    def rolling_sum_sql(name: str, hours: int) -> str:
        return f"if(step IS NULL, max({name}), coalesce({lagged_sql(name, 1)}, 0) - coalesce({lagged_sql(name, hours + 1)}, 0))"

    feature_exprs = {
        name: rolling_sum_sql("n", hours)
        for name, hours in history.count_columns.items()
    }
    if history.amount:
        feature_exprs[history.amount_column] = rolling_sum_sql("amount", LOOKBACK_HOURS)
        feature_exprs[f"{history.prefix}tolerance"] = (
            f"{_AMOUNT_TOLERANCE}D + {_ROUNDING}D * {lagged_sql('turnover', 0)}"
        )
    if history.recency:
        feature_exprs[history.recency_column] = (
            f"coalesce((bigint(step) - {lagged_sql('step', 1)}) * {SECONDS_PER_STEP}D, -1D)"
        )
        feature_exprs[f"{history.prefix}first_id"] = (
            "if(step IS NULL, NULL, max(first_id))"
        )
    return lookbacks.groupBy(*history.key, "step").agg(
        *[expr(sql).alias(name) for name, sql in feature_exprs.items()]
    )


def _mismatch_count_exprs(history: History) -> dict[str, str]:
    """Return a SQL aggregate per feature that counts an event's mismatched rows."""

    def count_sql(condition: str, negation: str = "") -> str:
        return f"count_if({negation} exists(variants, event -> coalesce({condition}, false)))"

    mismatch_exprs = {
        name: count_sql(f"{name} = event.{name}", "NOT")
        for name in history.count_columns
    }
    if history.amount:
        name = history.amount_column
        mismatch_exprs[name] = count_sql(
            f"abs({name} - event.{name}) <= event.{history.prefix}tolerance", "NOT"
        )
    if history.recency:
        name, is_first = (
            history.recency_column,
            f"event.{history.prefix}first_id = event_id",
        )
        matches_first = f"{is_first} AND {name} = event.{name}"
        matches_later = f"{name} = if(step IS NULL, -1, 0)"
        first_count = f"max(array_size(array_distinct(filter(variants, event -> {is_first}).{history.key[0]})))"
        matched_count = f"least({count_sql(matches_first)}, {first_count}) + least({count_sql(matches_later)}, max(copies) - {first_count})"
        matches_either = f"{matches_first} OR {matches_later}"
        mismatch_exprs[name] = (
            f"{count_sql(matches_either, 'NOT')} + least({count_sql(matches_either)}, max(copies)) - ({matched_count})"
        )
    return mismatch_exprs
