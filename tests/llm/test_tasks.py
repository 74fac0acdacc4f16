"""Tests for batch size limits within tasks, hot-key skew handling and recovery from lost shuffle outputs."""

import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgersieve.llm import queries
from ledgersieve.llm.hashing import byte_run_hashes
from ledgersieve.llm.tasks import iter_groups, map_groups, split_batches
from ledgersieve.llm.winnowing import runs_of, find_shared_runs
from tests.building import settings
from tests.comparing import assert_same_rows
from tests.llm.building import generate_text


def test_batch_size_is_bounded_with_consecutive_large_rows():
    texts = [*["x" * 900] * 10, None, *["y"] * 500]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert (
        sum(batches, []) == texts
        and max(len("".join(filter(None, batch))) for batch in batches) <= 1900
    )


def test_groups_are_not_split_across_batches(spark):
    def count_rows_per_group(batch):
        return (
            ([group["key"][0]], [len(group)]) for group in iter_groups(batch, "key")
        )

    df = spark.range(5000).selectExpr("bigint(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_sizes_df = map_groups(
            df, "key", count_rows_per_group, "key long, n long", batch_bytes=99
        )
        assert_same_rows(group_sizes_df, df.groupBy("key").count())


def test_hot_anchor_key_is_distributed_across_partitions(spark):
    duplicates_df = spark.range(20_000).select(
        col("id").alias("doc_id"),
        lit(generate_text(random.Random(19), 30).encode()[:100]),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        runs_df = find_shared_runs(
            duplicates_df, partial(runs_of, hashes=byte_run_hashes, seed=32, length=100)
        )
        partition_sizes = [
            size for _, size in runs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000


@pytest.mark.parametrize("query", [queries.repeated_bytes, queries.stored_tokens])
def test_lost_shuffle_outputs_do_not_affect_results(spark, tiny_dir, request, query):
    baseline = query(spark, tiny_dir).toArrow()
    request.getfixturevalue("lost_shuffle_outputs")
    assert_same_rows(query(spark, tiny_dir), baseline)
