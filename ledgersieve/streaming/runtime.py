"""Read file streams and start streaming queries that checkpoint alongside their output."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgersieve.operators.events import RAW_FIELDS
from ledgersieve.sources.storage import exists, is_file

RAW_SCHEMA = ", ".join(
    f"{field.name} {'bigint' if field.type == 'int' else field.type}"
    for field in RAW_FIELDS
)
DELIVERY_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {RAW_SCHEMA}"

# Late rows are always accepted, so no watermark evicts state. RocksDB keeps it on disk instead of the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def prediction_schema(score_col: str) -> str:
    """Return the DDL schema of the prediction columns read by the monitoring jobs."""
    return (
        f"event_id string, event_time timestamp_ntz, y_true bigint, {score_col} double"
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet data from a directory of incoming files or from a single file."""
    if not exists(spark, path):
        raise FileNotFoundError(f"nothing to stream at {path}")
    # The file source only accepts directories and globs, so pass a single file as a glob that matches only itself.
    pattern = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class StreamJob:
    """A running query and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to ``output_dir/checkpoint``.

    ``every`` is the trigger interval, such as ``"1 minute"``. With ``None``, the query processes the
    available files and stops. State store settings already set on the session take precedence.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
