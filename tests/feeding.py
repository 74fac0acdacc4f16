"""Streaming test helpers for simulating job restarts and corrupt partitions."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.streaming.runtime import StreamJob, read_stream


def run_with_restart(
    spark: SparkSession,
    folder: Path,
    batches: list[pa.Table],
    schema: str,
    job: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    """Run one micro-batch per input table, restarting after the second batch is written but not yet committed."""
    input_dir = folder / "inbox"
    output_dir = folder / "job"
    input_dir.mkdir()

    def write_and_process(batch_ids: range) -> DataFrame:
        for batch_id in batch_ids:
            pq.write_table(batches[batch_id], input_dir / f"{batch_id}.parquet")
            os.utime(
                input_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
            )
        return job(
            read_stream(spark, str(input_dir), schema, files_per_batch=1),
            str(output_dir),
        ).finish()

    write_and_process(range(2))
    for name in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()
    return write_and_process(range(2, len(batches)))


@contextmanager
def unreadable(folder: str, partition: str) -> Iterator[None]:
    """Temporarily corrupt a partition of every table under ``folder`` so that reading it fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).rglob(f"{partition}/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
