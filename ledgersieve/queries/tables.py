"""Loaders for the standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.events import to_events
from ledgersieve.operators.feed import to_messages
from ledgersieve.plans.maintenance import write_events
from ledgersieve.sources.storage import read_table, scratch_folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table without transforming it. Raises if the table is missing."""
    return read_table(spark, table_path(data_dir, name))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``raw_txns`` as canonical events. Columns that a query does not use are pruned."""
    return to_events(load(spark, data_dir, "raw_txns"))


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by day and read them back, enabling partition pruning in incremental jobs."""
    return write_events(
        load_events(spark, data_dir), scratch_folder(spark, "events")
    ).read()


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``txn_deliveries`` as canonical events with their message id and arrival time."""
    return to_messages(load(spark, data_dir, "txn_deliveries"))
