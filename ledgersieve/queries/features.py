"""Queries that build, serve and audit features."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions import transaction
from ledgersieve.operators import accounts, audits, profiles
from ledgersieve.operators.features import FEATURE_COLUMNS, build_features
from ledgersieve.operators.history import (
    PAIR,
    RECEIVER,
    SENDER,
    History,
    explode_by_side,
    with_history,
)
from ledgersieve.operators.reconciliation import audit_stored_features
from ledgersieve.plans.features import (
    backfill_features,
    daily_totals,
    store_features,
    store_snapshot,
)
from ledgersieve.plans.maintenance import FeatureStore, refresh_history, write_history
from ledgersieve.queries.tables import daily_events, load, load_events, load_messages
from ledgersieve.sources.daily_table import DailyTable
from ledgersieve.sources.storage import scratch_folder

RAW_NAMES = {"entity_orig": "name_orig", "entity_dest": "name_dest"}


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table, with 24 point-in-time correct features per transaction."""
    return store_features(
        load_events(spark, data_dir), scratch_folder(spark, "features")
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-level features, which need no history and therefore no shuffle."""
    features_df = load_events(spark, data_dir).withColumns(
        transaction.transaction_features()
    )
    return features_df.select(
        "event_id", "event_time", *transaction.TRANSACTION_FEATURES
    )


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling counts and amounts sent by each transaction's sender."""
    return _compute_velocity(spark, data_dir, SENDER, "amount")


def receiver_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling counts and amounts received by each transaction's receiver."""
    return _compute_velocity(spark, data_dir, RECEIVER, "amount")


def pair_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments from each transaction's sender to the same receiver in the preceding 24 hours."""
    return _compute_velocity(spark, data_dir, PAIR)


def _compute_velocity(
    spark: SparkSession, data_dir: str, history: History, *columns: str
) -> DataFrame:
    events_df = load_events(spark, data_dir).select(*history.key, "step", *columns)
    return with_history(events_df, [history.without_recency()]).withColumnsRenamed(
        RAW_NAMES
    )


def account_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since each transaction's sender and receiver last transacted in the same role."""
    recency = History("", ("account", "side"), hours=(), amount=False)
    return with_history(
        explode_by_side(load_events(spark, data_dir), "step"), [recency]
    )


def account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a snapshot of each account's current history for feature lookup on its next transaction."""
    return store_snapshot(
        load_events(spark, data_dir), scratch_folder(spark, "snapshot")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored history for each feed message as of its event hour."""
    return accounts.history_as_of(
        load_events(spark, data_dir), load_messages(spark, data_dir)
    )


def refresh_history_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute history rows made stale by late-arriving transactions and return their old and new values."""
    events_df = daily_events(spark, data_dir)
    history_table = write_history(events_df, scratch_folder(spark, "history"))
    return refresh_history(history_table, events_df, load_messages(spark, data_dir))


def maintain_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in daily increments and return the updated feature table."""
    store = FeatureStore(spark, scratch_folder(spark, "store"))
    store.create(load_events(spark, data_dir))
    store.apply_daily(load_messages(spark, data_dir))
    return store.features.read().drop("event_date")


def backfill_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table into daily partitions and return its daily totals."""
    path = scratch_folder(spark, "features")
    backfill_features(daily_events(spark, data_dir), path)
    return daily_totals(DailyTable(spark, path).read())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, range and mean of the label and every feature."""
    # Event order within an hour does not affect any column's distribution, so skip computing tie-breaker ids.
    features_df = build_features(load_events(spark, data_dir), tie_break=())
    return profiles.profile_columns(features_df, ["label", *FEATURE_COLUMNS])


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transaction's sender history excludes the transaction itself and simultaneous ones."""
    return audits.audit_leakage(load_events(spark, data_dir))


def stored_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leaking, stale, missing and extra rows in an archived feature table, with the affected feature."""
    return audit_stored_features(
        load(spark, data_dir, "archive_features"),
        load(spark, data_dir, "archive_events"),
    )
