"""Size thresholds at which operators switch plans. They are session settings and never affect exact results."""

import math

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.ledgersieve.taskRows"
BROADCAST_BYTES_KEY = "spark.ledgersieve.broadcastBytes"

# Blocks are hash-partitioned, so several are needed per task to balance the load.
_BLOCKS_PER_TASK = 8
_MAX_BLOCKS = 50_000


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "50000"))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_rows: int, fill_ratio: float = 0.25) -> int:
    """Return a task count targeting ``fill_ratio`` of :func:`task_rows` each, capped at the shuffle partition count."""
    return max(
        1,
        min(
            num_shuffle_partitions(spark),
            math.ceil(num_rows / (fill_ratio * task_rows(spark))),
        ),
    )


def block_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the rows per block for splitting a sorted table. The block count stays bounded as the table grows."""
    max_blocks = min(_MAX_BLOCKS, _BLOCKS_PER_TASK * num_shuffle_partitions(spark))
    return max(task_rows(spark), math.ceil(num_rows / max_blocks))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured in-memory size at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))
