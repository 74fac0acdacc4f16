"""Velocity and recency features for each event's sender, receiver and sender-receiver pair.

An N-hour window covers the rows 1 to N steps earlier and excludes the current step. Rows with a null
step are windowed only with each other. Account names match exactly, and null counts as one account.

Non-skewed accounts use plain windows: one shuffle for senders and pairs, one for receivers. A hot
key would put too many rows into one window partition, so its features are computed from hourly
aggregates and joined back, and its rows are salted for the shuffles. This uses two helper columns:

- ``_piece`` is the input partition id of a hot key's row. It can separate even identical rows.
- A shard is a hash prepended to the window partition key. It is constant for a non-skewed account,
  so it has no effect there, and varies across the rows of a hot key to spread them over partitions.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lag,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgersieve.functions.clock import STEPS_PER_DAY, idle_seconds
from ledgersieve.operators.skew import HotKeys, find_hot_keys, join_lookup
from ledgersieve.sources.storage import checkpoint_df

LOOKBACK_HOURS = 24


@dataclass(frozen=True)
class History:
    """The feature specification for one key: rolling counts, 24-hour amount and recency."""

    prefix: str
    key: tuple[str, ...]
    hours: tuple[int, ...] = (1, 6, LOOKBACK_HOURS)
    amount: bool = True
    recency: bool = True

    @property
    def count_columns(self) -> dict[str, int]:
        """Rolling count column names, mapped to their window lengths in hours."""
        return {f"{self.prefix}cnt_{hours}h": hours for hours in self.hours}

    @property
    def amount_column(self) -> str:
        return f"{self.prefix}amt_sum_{LOOKBACK_HOURS}h"

    @property
    def recency_column(self) -> str:
        return f"{self.prefix}time_since_last_s"

    @property
    def columns(self) -> list[str]:
        """The feature column names, in schema order."""
        optional = {self.amount_column: self.amount, self.recency_column: self.recency}
        return [
            *self.count_columns,
            *[name for name, enabled in optional.items() if enabled],
        ]

    def without_recency(self) -> "History":
        """Return a copy with recency disabled. Counts and amounts need no ordering within a step."""
        return replace(self, recency=False)


SENDER = History("orig_", ("entity_orig",))
RECEIVER = History("dest_", ("entity_dest",))
PAIR = History(
    "pair_",
    ("entity_orig", "entity_dest"),
    (LOOKBACK_HOURS,),
    amount=False,
    recency=False,
)
ACCOUNT = History("", ("side", "account"))


def explode_by_side(events: DataFrame, *columns: str) -> DataFrame:
    """Explode each event into two ``(side, account)`` rows: ``orig`` for the sender and ``dest`` for the receiver."""
    return events.selectExpr(
        "stack(2, 'orig', entity_orig, 'dest', entity_dest) AS (side, account)",
        *columns,
    )


def last_seen(account_events: DataFrame, daily: bool = False) -> DataFrame:
    """Return the latest ``step`` per ``side`` and ``account``, and also per day if ``daily`` is set."""
    day_key = [expr(f"floor(step / {STEPS_PER_DAY}) AS day")] if daily else []
    return (
        account_events.filter("step IS NOT NULL")
        .groupBy(*ACCOUNT.key, *day_key)
        .agg(F.max("step").alias("step"))
        .drop("day")
    )


def past(group: Sequence[str], hours: int) -> WindowSpec:
    """Return a lookback window, partitioned by ``group``, over the rows 1 to ``hours`` steps earlier."""
    return Window.partitionBy(*group).orderBy("step").rangeBetween(-hours, -1)


def velocity_features(
    history: History, group: Sequence[str], rows: str = "1"
) -> dict[str, Column]:
    """Return the rolling count and amount features. ``rows`` is a SQL expression for each row's event count.

    The input needs ``amount`` and a 64-bit ``step``, so that window frame bounds cannot overflow.
    """
    features = {
        name: coalesce(expr(f"sum({rows})").over(past(group, hours)), lit(0))
        for name, hours in history.count_columns.items()
    }
    if history.amount:
        rolling_amount = F.sum("amount").over(past(group, LOOKBACK_HOURS))
        features[history.amount_column] = coalesce(rolling_amount, lit(0.0))
    return features


def hourly_totals(
    events: DataFrame, key: Sequence[str], *extra_aggs: Column, rows: str = "1"
) -> DataFrame:
    """Aggregate the event count ``n`` per key and step, plus the total ``amount`` if that column exists.

    A key has at most one output row per hour of history, so it always fits in one window partition.
    """
    totals = [
        f"sum({rows}) AS n",
        *(["sum(amount) AS amount"] if "amount" in events.columns else []),
    ]
    return events.groupBy(*key, expr("bigint(step) AS step")).agg(
        *map(expr, totals), *extra_aggs
    )


def with_history(
    events: DataFrame,
    histories: Sequence[History] = (SENDER, PAIR, RECEIVER),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the features specified by ``histories`` to every event.

    When an account has several events in one step, the first by ``tie_break`` gets the time since the
    account's previous step as its recency, and the others get 0.
    """
    hot_keys = find_hot_keys(
        events, {history.prefix: history.key for history in histories}
    )
    df = events.withColumn("step", expr("bigint(step)"))
    order = [asc("step"), *map(asc_nulls_last, tie_break)]
    if hot_keys:
        df = _shard_skewed_accounts(df, histories, hot_keys, tie_break)
        order.append(asc("_piece"))

    for history in histories:
        partition_cols = (
            [_shard_column(history), *history.key] if hot_keys else history.key
        )
        features = _window_features(history, partition_cols, order)
        if history.prefix in hot_keys:
            features = _coalesce_lookup_features(history, features)
        df = df.withColumns(features)
        if history.recency:
            # Order duplicates consistently: the row ranked first for this key also ranks first for the next.
            order.append(expr(f"{history.recency_column} = 0"))

    feature_names = [name for history in histories for name in history.columns]
    step = col("step").cast(events.schema["step"].dataType)
    return df.withColumn("step", step).selectExpr(
        *[f"`{name}`" for name in (*events.columns, *feature_names)]
    )


def _window_features(
    history: History,
    group: Sequence[str],
    order: Sequence[Column | str],
    rows: str = "1",
) -> dict[str, Column]:
    """Return the window features. Recency comes first so the other windows reuse its finer order without a second sort."""
    features = {}
    if history.recency:
        previous_step = lag("step").over(Window.partitionBy(*group).orderBy(*order))
        features[history.recency_column] = idle_seconds(col("step"), previous_step)
    return features | velocity_features(history, group, rows)


def _shard_column(history: History) -> str:
    """Return the shard column name. Keys with the same leading column share it, and therefore share a shuffle."""
    return f"_{history.key[0]}_shard"


def _shard_skewed_accounts(
    rows: DataFrame,
    histories: Sequence[History],
    hot_keys: Mapping[str, HotKeys],
    tie_break: Sequence[str],
) -> DataFrame:
    """Add shard columns to all rows, and join precomputed features, prefixed with ``_``, to hot-key rows.

    Rows are sharded by their shortest non-hot key: a non-skewed sender stays in one shard, a hot
    sender is split by receiver, and a hot pair by step and ``_piece``. Hot-key rows are checkpointed
    so that the hourly aggregates and the rows see the same ``_piece`` values.
    """
    shards = {}
    for history in sorted(histories, key=lambda history: -len(history.key)):
        salted_hash = shards.get(_shard_column(history), xxhash64("_piece", "step"))
        key_hash = xxhash64(*history.key)
        is_hot = (
            hot_keys[history.prefix].holds()
            if history.prefix in hot_keys
            else lit(False)
        )
        shards[_shard_column(history)] = when(is_hot, salted_hash).otherwise(key_hash)

    has_hot_key = reduce(operator.or_, [keys.holds() for keys in hot_keys.values()])
    non_skewed_df = (
        rows.filter(~has_hot_key).withColumn("_piece", lit(0)).withColumns(shards)
    )
    skewed_df = checkpoint_df(
        rows.filter(has_hot_key).withColumn("_piece", spark_partition_id())
    ).withColumns(shards)
    enriched_df = skewed_df
    for history in histories:
        if history.prefix in hot_keys:
            hourly_df = _hourly_features(
                skewed_df.filter(hot_keys[history.prefix].holds()), history, tie_break
            )
            enriched_df = join_lookup(enriched_df, hourly_df, [*history.key, "step"])
    return enriched_df.unionByName(non_skewed_df, allowMissingColumns=True)


def _hourly_features(
    skewed_df: DataFrame, history: History, tie_break: Sequence[str]
) -> DataFrame:
    """Compute the features per key and step and, for recency, the shard containing the step's first event."""
    extra_aggs = []
    if history.recency:
        shard_col = _shard_column(history)
        order = [
            *[f"isnull({name}), {name}" for name in tie_break],
            "_piece",
            shard_col,
        ]
        extra_aggs.append(
            expr(
                f"min(struct({', '.join(order)})).{shard_col} AS _{history.prefix}first_shard"
            )
        )
    features = _window_features(history, history.key, ["step"], rows="n")
    hourly_df = hourly_totals(skewed_df, history.key, *extra_aggs)
    return hourly_df.withColumns(
        {f"_{name}": value for name, value in features.items()}
    ).drop("n", "amount")


def _coalesce_lookup_features(
    history: History, shard_features: Mapping[str, Column]
) -> dict[str, Column]:
    """Prefer lookup features over per-shard values, since a shard contains only some of a hot key's rows."""
    lookup_features = {name: col(f"_{name}") for name in shard_features}
    if history.recency:
        name = history.recency_column
        first_in_other_shard = expr(
            f"step IS NOT NULL AND _{history.prefix}first_shard != {_shard_column(history)}"
        )
        lookup_features[name] = when(
            first_in_other_shard | (shard_features[name] == 0), 0.0
        ).otherwise(lookup_features[name])
    return {
        name: coalesce(lookup_features[name], value)
        for name, value in shard_features.items()
    }
