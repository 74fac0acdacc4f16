"""Queries that ingest and profile transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import audits, events, monitoring, profiles
from ledgersieve.plans.ingest import ingest_lines, ingest_table, quarantine
from ledgersieve.plans.maintenance import merge_feed, write_events
from ledgersieve.queries.tables import load, load_events, load_messages, table_path
from ledgersieve.sources.csv_exports import parse_lines, resolve_headers
from ledgersieve.sources.storage import scratch_folder


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw transactions into the canonical events table."""
    return ingest_table(
        spark, table_path(data_dir, "raw_txns"), scratch_folder(spark, "ingest")
    )


def ingest_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a deterministic 10% sample of the transactions for quick development runs."""
    sample_df = ingest_table(
        spark,
        table_path(data_dir, "raw_txns"),
        scratch_folder(spark, "sample"),
        fraction=0.1,
    )
    return sample_df.select("event_id", "event_time", "event_type", "amount", "label")


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events from all valid CSV exports, handling differences in column order and header names."""
    return ingest_lines(
        load(spark, data_dir, "csv_lines"), scratch_folder(spark, "ingest")
    )


def csv_header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-to-field mapping for each CSV export."""
    return resolve_headers(load(spark, data_dir, "csv_lines"))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every line that causes a CSV export to be rejected."""
    return quarantine(
        parse_lines(load(spark, data_dir, "csv_lines")), scratch_folder(spark, "csv")
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven transaction fields from the feed by name, dropping all other columns."""
    return events.conform_columns(load(spark, data_dir, "txn_deliveries"))


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the events table and return each row with its change type."""
    events_table = write_events(
        load_events(spark, data_dir), scratch_folder(spark, "events")
    )
    merged_df = merge_feed(events_table, load_messages(spark, data_dir))
    return merged_df.select(
        "event_id", "event_time", "amount", *events.FLAG_COLUMNS, "change"
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, fraud rate, time range and missing values of a load."""
    return load_events(spark, data_dir).agg(*profiles.event_profile_metrics())


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent transaction types, including misspelled ones."""
    return profiles.top_event_types(load_events(spark, data_dir))


def ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a sequence number for replay, ordered by time and id."""
    keys_df = load_events(spark, data_dir).select("event_id", "event_time")
    return events.with_event_position(keys_df).select(
        "position", "event_id", "event_time"
    )


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events, ordered by time and id."""
    return events.preview(load_events(spark, data_dir).drop(*events.FLAG_COLUMNS))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, which inflate history counts, and report whether their labels conflict."""
    return audits.find_duplicate_event_ids(load_events(spark, data_dir))


def rule_flag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the existing fraud rule as a review policy to establish a baseline cost for the models."""
    return monitoring.rule_flag_baseline(load_events(spark, data_dir))
