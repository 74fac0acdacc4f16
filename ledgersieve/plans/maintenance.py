"""Incremental table updates from the feed. Only the date partitions that change are rewritten."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lag,
    lit,
    substring_index,
)

from ledgersieve.functions.clock import step_to_timestamp, to_day_number
from ledgersieve.functions.fingerprint import IDENTITY_COLUMNS, concat_identity_fields
from ledgersieve.functions.sql import content_hash
from ledgersieve.operators.events import EVENT_COLUMNS
from ledgersieve.operators.features import build_features
from ledgersieve.operators.feed import latest_versions, merge_versions, new_transactions
from ledgersieve.operators.history import (
    ACCOUNT,
    LOOKBACK_HOURS,
    History,
    explode_by_side,
    hourly_totals,
    past,
    velocity_features,
)
from ledgersieve.operators.skew import (
    join_lookup,
    narrow_to_keys,
    split_by_bloom_filter,
)
from ledgersieve.plans.features import write_feature_days
from ledgersieve.sources.daily_table import (
    DailyTable,
    Day,
    day_sizes,
    distinct_days,
    events_between,
    events_on,
    gather_days,
    gather_small_days,
    on_days,
    with_event_date,
    with_neighbours,
)
from ledgersieve.sources.storage import checkpoint_df, read_marker, write_json

_STORED_HISTORY = History("", ACCOUNT.key, hours=(LOOKBACK_HOURS,), recency=False)


def write_events(events: DataFrame, path: str) -> DailyTable:
    """Overwrite the events table that :func:`merge_feed` maintains."""
    table = DailyTable(events.sparkSession, path)
    table.create(gather_days(with_event_date(events), day_sizes(events)))
    return table


def merge_feed(table: DailyTable, messages: DataFrame) -> DataFrame:
    """Insert new transactions and update existing labels; return the full table with each row's ``change``.

    The upsert is idempotent and can be retried after an interruption.
    """
    changes = _find_changes(table, messages)
    staged_df = _upsert_changes(table, changes)
    return staged_df.unionByName(
        table.read().filter(~on_days(changes.days)).withColumn("change", lit("kept"))
    )


@dataclass(frozen=True)
class _Changes:
    """A change set: incoming versions that differ from the table, inserted rows, and changed row counts per day.

    ``named`` is a superset of the stored rows whose id matches an incoming version.
    """

    versions: DataFrame
    inserted: DataFrame
    named: DataFrame
    sizes: dict[Day, int]

    @property
    def days(self) -> list[Day]:
        return list(self.sizes)


def _find_changes(table: DailyTable, messages: DataFrame) -> _Changes:
    table.recover()
    latest_df = checkpoint_df(latest_versions(messages))
    # The id is a hash of a string that starts with the step, so matching stored rows are either in
    # that step's date partition or have a null step.
    leading_step = coalesce(
        "step", substring_index(concat_identity_fields(), "|", 1).try_cast("int")
    )
    partition_filter = on_days(
        [
            *distinct_days(
                latest_df.select(step_to_timestamp(leading_step).alias("event_time"))
            ),
            None,
        ]
    )
    candidates_df = checkpoint_df(
        split_by_bloom_filter(
            table.read().filter(partition_filter), latest_df, ["event_id"]
        )[0]
    )
    changed_df = checkpoint_df(
        merge_versions(candidates_df, latest_df).filter("change != 'kept'")
    )
    versions = checkpoint_df(
        latest_df.join(
            changed_df.select("event_id").distinct(), "event_id", "left_semi"
        )
    )
    return _Changes(
        versions,
        changed_df.filter("change = 'inserted'"),
        candidates_df,
        day_sizes(changed_df),
    )


def _upsert_changes(table: DailyTable, changes: _Changes) -> DataFrame:
    """Upsert a change set, joining only rows that pass the Bloom filter. The rest are copied without a shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        events_on(table.read(), changes.days), changes.versions, ["event_id"]
    )
    merged_df = gather_days(
        with_event_date(merge_versions(checkpoint_df(candidates_df), changes.versions)),
        changes.sizes,
    )
    return table.rewrite(
        merged_df.unionByName(unmatched_df.withColumn("change", lit("kept"))),
        changed="change != 'kept'",
    )


@dataclass(frozen=True)
class FeatureStore:
    """Date-partitioned ``events`` and ``features`` tables that :meth:`apply` keeps identical to a full rebuild."""

    spark: SparkSession
    folder: str

    @property
    def events(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.folder}/events")

    @property
    def features(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.folder}/features")

    def create(self, events: DataFrame) -> None:
        """Overwrite both tables with a full build from ``events``."""
        stored_events = write_events(events, self.events.path).read()
        self.features.create(
            gather_small_days(
                with_event_date(build_features(stored_events)), day_sizes(stored_events)
            )
        )

    def apply(self, messages: DataFrame) -> list[Day]:
        """Merge a feed into the events, rewrite the affected feature partitions and return their days.

        Partitions with only label changes keep their features; the rest are rebuilt. All are marked pending from
        before the merge until they are written, so the next run rebuilds them if this one is interrupted.
        """
        marker_path = f"{self.features.path}/_pending.json"
        changes = _find_changes(self.events, messages)
        pending_days = read_marker(self.spark, marker_path).get("days", [])
        stale_days = _find_stale_days(changes.inserted, self.events.read())
        days_to_rebuild = {
            *pending_days,
            *distinct_days(changes.inserted),
            *stale_days,
            *_find_reordered_days(changes),
        }
        affected_days = list({*days_to_rebuild, *changes.days})
        if changes.days:
            write_json(self.spark, marker_path, {"days": affected_days})
            _upsert_changes(self.events, changes)
        if days_to_relabel := set(affected_days) - days_to_rebuild:
            _update_labels(self.features, changes, days_to_relabel)
        if days_to_rebuild:
            merged_events = self.events.read()
            write_feature_days(
                merged_events, self.features, days_to_rebuild, day_sizes(merged_events)
            )
        if affected_days:
            write_json(self.spark, marker_path, {})
        return affected_days

    def apply_daily(self, messages: DataFrame) -> None:
        """Backfill a feed by running :meth:`apply` once per ``received_at`` date, oldest first."""
        for day in distinct_days(
            messages.select(col("received_at").alias("event_time"))
        ):
            self.apply(
                messages.filter(
                    to_day_number(col("received_at").cast("date")).eqNullSafe(day)
                )
            )


def _update_labels(
    feature_table: DailyTable, changes: _Changes, days: set[Day]
) -> None:
    """Apply the incoming labels to the given date partitions of the feature table."""
    labels = changes.versions.selectExpr("event_id", "struct(label) AS sent")
    candidates_df, unmatched_df = split_by_bloom_filter(
        events_on(feature_table.read(), days), labels, ["event_id"]
    )
    joined_df = join_lookup(checkpoint_df(candidates_df), labels, ["event_id"])
    relabelled_df = joined_df.withColumn(
        "label", expr("if(sent IS NULL, label, sent.label)")
    ).drop("sent")
    feature_table.replace_days(
        unmatched_df.unionByName(gather_days(relabelled_df, changes.sizes))
    )
    feature_table.mark_finished(days)


def _find_reordered_days(changes: _Changes) -> list[Day]:
    """Return the days on which distinct transactions share a relabelled id, since labels determine their sort order."""
    hash_expr = content_hash(IDENTITY_COLUMNS)
    ids = changes.named.groupBy("event_id", "event_date").agg(
        expr(f"min({hash_expr}) < max({hash_expr}) AS shared")
    )
    collision_days = distinct_days(
        ids.filter("shared").join(changes.versions, "event_id", "left_semi")
    )
    return [day for day in collision_days if day in changes.sizes]


def _find_stale_days(inserted_events: DataFrame, stored_events: DataFrame) -> list[Day]:
    """Return the days with an event whose 24-hour lookback window or previous event is changed by an insert."""
    days = [day for day in distinct_days(inserted_events) if day is not None]
    if not days:
        return []
    new_entries = explode_by_side(
        inserted_events.filter("step IS NOT NULL"),
        "bigint(step) AS step",
        "true AS is_new",
    )
    stored_entries = explode_by_side(
        events_between(stored_events, days[0]), "bigint(step)", "false"
    )
    hourly = new_entries.union(
        narrow_to_keys(stored_entries, new_entries, ACCOUNT.key)
    ).groupBy(*ACCOUNT.key, "step")
    hourly = hourly.agg(
        bool_or("is_new").alias("has_new"), bool_and("is_new").alias("is_new")
    )
    has_new_in_lookback = bool_or("has_new").over(past(ACCOUNT.key, LOOKBACK_HOURS))
    follows_new_hour = lag("is_new").over(
        Window.partitionBy(*ACCOUNT.key).orderBy("step")
    )
    stale_hours = hourly.withColumn(
        "revised", has_new_in_lookback | follows_new_hour
    ).filter("revised")
    return distinct_days(
        stale_hours.select(step_to_timestamp(col("step")).alias("event_time"))
    )


def write_history(events: DataFrame, path: str) -> DailyTable:
    """Overwrite the table of 24-hour history per ``side``, ``account`` and ``step``."""
    table = DailyTable(events.sparkSession, path)
    table.create(gather_days(_aggregate_history(_to_account_entries(events))))
    _applied_transactions_table(table).create(
        with_event_date(events.select(*EVENT_COLUMNS).limit(0))
    )
    return table


def _applied_transactions_table(history_table: DailyTable) -> DailyTable:
    """Return the table of feed transactions applied by refreshes, which may not be in the events table yet."""
    return DailyTable(history_table.spark, f"{history_table.path}/_feeds/applied")


def refresh_history(
    table: DailyTable, events: DataFrame, messages: DataFrame
) -> DataFrame:
    """Refresh the history table from ``events`` plus the transactions in this feed and all earlier feeds.

    The result is the same whether or not a feed is already merged into ``events``. A transaction affects its own
    day and the next, so only those partitions are recomputed, and rewritten only if their hourly counts differ.
    Returns the stored rows that were stale, with their old and new values.
    """
    table.recover()
    applied_table = _applied_transactions_table(table)
    days = set(distinct_days(messages)) - {None}
    known_events = events_on(events, days).unionByName(
        events_on(applied_table.read(), days), allowMissingColumns=True
    )
    applied_table.append(
        gather_days(
            with_event_date(checkpoint_df(new_transactions(known_events, messages)))
        )
    )
    affected_days = with_neighbours(days, 1)
    context_days = with_neighbours(days, -1, 1)
    context_events = events_on(events, context_days)
    new_events = new_transactions(
        context_events, events_on(applied_table.read(), context_days)
    )

    # Union the stored rows into the aggregation with zero weight to avoid a join.
    old_columns = {name: f"old_{name}" for name in ("n", *_STORED_HISTORY.columns)}
    stored_df = (
        table.read()
        .filter(on_days(affected_days))
        .withColumnsRenamed(old_columns)
        .withColumn("weight", lit(0))
    )
    entries = (
        _to_account_entries(context_events)
        .union(_to_account_entries(new_events))
        .unionByName(stored_df, allowMissingColumns=True)
    )
    rebuilt_df = _aggregate_history(
        entries, *[F.max(name).alias(name) for name in old_columns.values()]
    ).filter(on_days(affected_days))

    staged_df = table.rewrite(
        gather_days(rebuilt_df), changed="NOT (n <=> old_n AND cnt_24h <=> old_cnt_24h)"
    )
    return staged_df.filter("cnt_24h != old_cnt_24h").selectExpr(
        *ACCOUNT.key,
        "step",
        "old_cnt_24h",
        "cnt_24h AS new_cnt_24h",
        "old_amt_sum_24h",
        "amt_sum_24h AS new_amt_sum_24h",
    )


def _to_account_entries(events: DataFrame) -> DataFrame:
    return explode_by_side(
        events.filter("step IS NOT NULL"), "step", "amount", "1 AS weight"
    )


def _aggregate_history(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    hourly = hourly_totals(entries, ACCOUNT.key, *extra_aggs, rows="weight")
    time_columns = {
        "step": expr("int(step)"),
        "event_date": step_to_timestamp(col("step")).cast("date"),
    }
    return (
        hourly.withColumns(velocity_features(_STORED_HISTORY, ACCOUNT.key, "n"))
        .drop("amount")
        .withColumns(time_columns)
    )
