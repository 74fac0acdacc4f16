"""Test that streaming output matches the batch SQL after out-of-order input, a restart and a micro-batch replay."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ledgersieve.operators.budgets import budget_threshold
from ledgersieve.queries.statements import render_statement
from ledgersieve.queries.tables import load
from ledgersieve.streaming import predictions
from ledgersieve.streaming.runtime import (
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    prediction_schema,
    read_stream,
)
from ledgersieve.streaming.velocity import track_receiver_velocity
from tests.building import Txn, settings, write_parquet
from tests.comparing import assert_same_rows, run_sql
from tests.feeding import run_with_restart, unreadable

SCHEMAS = {
    "txn_deliveries": DELIVERY_SCHEMA,
    "raw_txns": RAW_SCHEMA,
    "tree_preds_test": prediction_schema("s_raw"),
    "logit_preds_test": prediction_schema("p_cal"),
}


def create_shuffled_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table into four batches of randomly ordered rows, leaving the third batch empty."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(3).sample(range(table.num_rows), table.num_rows)
    first, second, last = (table.take(indices[start::3]) for start in range(3))
    return [first, second, table.slice(0, 0), last]


def assert_streaming_job_output(
    spark, data_dir: str, folder: Path, query_name: str, table_name: str, job
) -> None:
    actual_df = run_with_restart(
        spark,
        folder,
        create_shuffled_batches(data_dir, table_name),
        SCHEMAS[table_name],
        job,
    )
    expected = run_sql(render_statement(query_name), data_dir)
    if "name_dest" in expected.column_names:
        actual_df = actual_df.withColumnRenamed("entity_dest", "name_dest")
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_late_event_reads_only_nearby_date_partitions(spark, tmp_path, out):
    def process_batch(batch_id: int, txns: list[Txn]) -> DataFrame:
        write_parquet(tmp_path / f"{batch_id}.parquet", txns, RAW_SCHEMA)
        return track_receiver_velocity(
            read_stream(spark, f"{tmp_path}/*.parquet", RAW_SCHEMA), out
        ).finish()

    process_batch(0, [Txn(30), Txn(130), Txn(230)])
    with unreadable(out, "event_date=2020-01-06"):
        velocity_df = process_batch(1, [Txn(20), Txn(245)])
    assert_same_rows(
        velocity_df.select("step", "dest_cnt_24h"),
        [(20, 0), (30, 1), (130, 0), (230, 0), (245, 1)],
    )
