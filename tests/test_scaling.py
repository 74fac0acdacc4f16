"""Test physical plans for shuffles, broadcasts and partition skew."""

import contextlib
import io

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from ledgersieve.operators import features
from ledgersieve.operators.curves import score_levels
from ledgersieve.operators.features import (
    build_features,
    build_features_for_new_events,
    build_features_for_days,
)
from ledgersieve.operators.history import PAIR, RECEIVER, SENDER, with_history
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.operators.scores import Scores
from ledgersieve.operators.skew import (
    find_hot_keys,
    join_lookup,
    narrow_to_keys,
    split_by_bloom_filter,
)
from ledgersieve.operators.splits import Cutoffs
from ledgersieve.queries.features import build_feature_table, pair_velocity
from ledgersieve.queries.loading import ingest_transactions
from ledgersieve.queries.tables import daily_events, load_events
from ledgersieve.sources.storage import create_local_df
from ledgersieve.tuning import BROADCAST_BYTES_KEY
from tests.building import Txn, make_events, settings
from tests.comparing import assert_same_rows

NUM_ROWS = 160_000
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
    return buffer.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, forcing evaluation of every column."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.fixture
def half_copies(spark) -> DataFrame:
    """Return skewed events in which half of the rows are identical."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 5, int(id % 701)) AS step",
        "if(id % 2 = 0, NULL, string(id % 997)) AS entity_orig",
        "if(id % 2 = 0, 'shop', string(id % 991)) AS entity_dest",
        "1D AS amount",
    )


def test_find_hot_keys_returns_only_skewed_keys(half_copies):
    with_id_df = half_copies.withColumn("id", monotonically_increasing_id())
    hot_keys = find_hot_keys(with_id_df, {"pair": PAIR.key, "id": ["id"]})
    assert list(hot_keys) == ["pair"]
    assert half_copies.filter(hot_keys["pair"].holds()).count() == NUM_ROWS // 2


@pytest.mark.parametrize(
    "histories", [[SENDER, PAIR], [RECEIVER]], ids=["sender", "receiver"]
)
def test_history_windows_avoid_skew_on_duplicate_rows(spark, half_copies, histories):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert get_max_partition_fraction(with_history(half_copies, histories)) < 0.25


def test_rank_rows_avoids_skew_on_duplicate_rows(half_copies):
    assert get_max_partition_fraction(rank_rows(half_copies, [asc("step")])) < 0.2


def test_score_levels_avoid_skew_on_clustered_scores(spark):
    scores_df = spark.range(10 * NUM_ROWS).selectExpr(
        "0.5D + id / 1e12 AS score", "id % 2 AS y_true"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert (
            get_max_partition_fraction(score_levels(Scores({"close": scores_df}))) < 0.3
        )


def test_join_lookup_avoids_skew_when_lookup_exceeds_broadcast_limit(
    spark, half_copies
):
    lookup_df = half_copies.groupBy("entity_orig").agg(count("*").alias("sent"))
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(half_copies, lookup_df, ["entity_orig"])
    )
    with settings(spark, NO_COALESCE_SETTINGS | {BROADCAST_BYTES_KEY: "1000"}):
        joined_df = join_lookup(half_copies, lookup_df, ["entity_orig"])
        assert "Broadcast" not in get_query_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.3
        assert joined_df.filter(f"sent = {NUM_ROWS // 2}").count() == NUM_ROWS // 2
        assert joined_df.count() == NUM_ROWS


@pytest.mark.parametrize(
    ("how", "expected"),
    [("left", [("a", 1)] * 9 + [(None, 2), ("b", None)]), ("left_anti", [("b",)])],
)
def test_join_lookup_is_null_safe(spark, both_plans, how, expected):
    df = create_local_df(spark, [("a",)] * 9 + [(None,), ("b",)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), (None, 2), ("c", 3)], "key string, value int"
    )
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected)


def test_narrow_to_keys_filters_only_within_broadcast_limit(spark):
    assert narrow_to_keys(spark.range(100), spark.range(3), ["id"]).count() == 3
    with settings(spark, {BROADCAST_BYTES_KEY: "10"}):
        assert narrow_to_keys(spark.range(100), spark.range(3), ["id"]).count() == 100


@pytest.mark.parametrize(("limit", "most"), [("10000", 700), ("0", 5000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, limit, most
):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS id")
    with settings(spark, {BROADCAST_BYTES_KEY: limit}):
        candidates_df, unmatched_df = split_by_bloom_filter(
            df, df.filter("id < 500 OR id IS NULL"), ["id"]
        )
    assert (
        unmatched_df.filter("id < 500 OR id IS NULL").count() == 0
        and candidates_df.count() <= most
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_build_features_uses_two_shuffles_and_no_python_udfs(spark, tiny_dir):
    plan = get_query_plan(build_features(load_events(spark, tiny_dir)))
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_hot_keys_add_no_extra_shuffle(half_copies):
    assert (
        get_query_plan(with_history(half_copies)).count("Exchange hashpartitioning")
        == 2
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_query_plan(pair_velocity(spark, tiny_dir))
    assert "ReadSchema: struct<step:bigint,name_orig:string,name_dest:string>" in plan
    features_df = build_feature_table(spark, tiny_dir)
    assert "LessThan(step" in get_query_plan(
        Cutoffs.of(features_df).labelled(features_df, "train")
    )


def test_single_day_build_pushes_filters_to_event_scan(spark, tiny_dir):
    plan = get_query_plan(
        build_features_for_days(ingest_transactions(spark, tiny_dir), [10])
    )
    assert "GreaterThanOrEqual(step,216), LessThan(step,264)" in plan
    plan = get_query_plan(build_features_for_days(daily_events(spark, tiny_dir), [10]))
    assert (
        "2020-01-11"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_incremental_build_processes_only_affected_accounts_and_days(
    spark, monkeypatch
):
    unrelated_txns = [Txn(step, name_orig="B", name_dest="Y") for step in range(300)]
    captured_dfs = []

    def build_features_spy(df, keep):
        captured_dfs.append(df)
        return build_features(df, keep)

    monkeypatch.setattr(features, "build_features", build_features_spy)
    build_features_for_new_events(
        make_events(spark, [Txn(50), Txn(290)]),
        make_events(spark, [*unrelated_txns, Txn(100), Txn(101), Txn(280)]),
    )
    assert sorted(row.step for row in captured_dfs[0].collect()) == [
        50,
        101,
        101,
        280,
        290,
    ]
