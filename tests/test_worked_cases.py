"""Small cases with hand-calculated results for queries that are otherwise only tested against their reference SQL."""

import datetime
import math

import pytest

from ledgersieve.queries.catalog import all_queries
from ledgersieve.streaming.runtime import DELIVERY_SCHEMA, RAW_SCHEMA, prediction_schema
from tests.building import Txn, step_to_timestamp, write_parquet
from tests.comparing import assert_same_rows

SCHEMAS = {
    "raw": RAW_SCHEMA,
    "txn": DELIVERY_SCHEMA,
    "custom": "event_id string, event_time timestamp_ntz, label int, x double",
    "tree": f"{prediction_schema('s_raw')}, amount double",
    "logit": prediction_schema("p_cal"),
}
TXNS = [
    Txn(5, amount=1.0),
    Txn(6, amount=2.0),
    Txn(25, amount=None, name_dest="Y"),
    Txn(30, amount=4.0),
    Txn(None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list[tuple]):
        for name, rows in tables.items():
            write_parquet(
                tmp_path / f"{name}.parquet", rows, SCHEMAS[name.split("_")[0]]
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_point_in_time_features_use_preceding_24_hours(run):
    messages = [
        (1, step_to_timestamp(99), *Txn(30)),
        (2, step_to_timestamp(99), *Txn(80, name_orig=None, name_dest="Y")),
        (3, step_to_timestamp(99), *Txn(None)),
    ]
    expected = [
        (1, 2, 2.0, 5 * 3600.0, 1, 2.0, 24 * 3600.0, 1),
        (2, 0, 0.0, -1.0, 0, 0.0, 55 * 3600.0, 0),
    ]
    assert_same_rows(
        run("point_in_time_features", raw_txns=TXNS, txn_deliveries=messages * 2),
        expected,
    )


def test_account_snapshot_is_as_of_one_hour_after_latest_event(run):
    expected = [
        ("orig", "A", 1, 2, 2, 4.0, 3600.0),
        ("dest", "X", 1, 1, 1, 4.0, 3600.0),
        ("dest", "Y", 0, 1, 1, 0.0, 6 * 3600.0),
    ]
    assert_same_rows(run("account_snapshot", raw_txns=TXNS), expected)


def test_feature_drift_is_scaled_by_training_stddev(run):
    values = [1.0, 1.0, 1.0, 5.0, 5.0, 5.0, math.nan, 9.0, None, 2.0]
    actual_df = run(
        "feature_drift",
        custom_features=[
            ("e", step_to_timestamp(step), 0, x) for step, x in enumerate(values)
        ],
    )
    expected = [
        ("train", "x", 1 / 7, 3.0, 2.0, 3.0, 0.0),
        ("valid", "x", 0.0, 9.0, 0.0, 9.0, 3.0),
        ("test", "x", 0.5, 2.0, 0.0, 2.0, -0.5),
    ]
    assert_same_rows(actual_df, expected)


def test_queue_overlap_reports_best_rank_per_event_for_both_models(run):
    tree_rows = [
        ("a", step_to_timestamp(0), 0, 3.0, 1.0),
        ("b", step_to_timestamp(0), 0, 2.0, 1.0),
        ("a", step_to_timestamp(0), 1, 2.0, 1.0),
    ]
    logistic_rows = [
        ("a", step_to_timestamp(0), 0, 0.2),
        ("b", step_to_timestamp(0), 0, 0.9),
    ]
    actual_df = run(
        "queue_overlap", tree_preds_test=tree_rows, logit_preds_test=logistic_rows
    )
    assert_same_rows(actual_df, [("a", 1, 2, "hgb", 1), ("b", 3, 1, "logistic", 0)])


def test_review_depth_gains_round_half_to_even_and_accumulate_fraud_counts_and_amounts(
    run,
):
    fraud_amounts = {0: 30.0, 2: None, 9: 10.0}
    rows = [
        (
            "e",
            step_to_timestamp(0),
            int(rank in fraud_amounts),
            -float(rank),
            fraud_amounts.get(rank, 5.0),
        )
        for rank in range(10)
    ]
    actual_df = run("review_depth_gains", tree_preds_test=rows).filter(
        "depth_pct IN (1, 25, 35, 100)"
    )
    expected = [
        (1, 1, 1, 30.0, 1.0, 1 / 3, 0.75),
        (25, 2, 1, 30.0, 0.5, 1 / 3, 0.75),
        (35, 4, 2, 30.0, 0.5, 2 / 3, 0.75),
        (100, 10, 3, 40.0, 0.3, 1.0, 1.0),
    ]
    assert_same_rows(actual_df, expected)


def test_policy_monitor_reports_daily_cost_at_fixed_threshold(run):
    validation_rows = [
        ("e", step_to_timestamp(0), 0, score, 1.0) for score in (2.0, 1.0)
    ]
    test_rows = [
        ("e", step_to_timestamp(step), label, score, 1.0)
        for step, label, score in [(24, 1, 2.0), (47, 1, 1.9), (48, 0, 5.0)]
    ]
    expected = [
        (
            datetime.date(2020, 1, 2),
            2.0,
            2,
            0.5,
            1,
            0,
            1,
            0,
            1.0,
            0.5,
            20.0,
            20.0,
            20.0,
        ),
        (datetime.date(2020, 1, 3), 2.0, 1, 1.0, 0, 1, 0, 0, 0.0, 0.0, 1.0, -1.0, 19.0),
    ]
    assert_same_rows(
        run(
            "daily_policy_monitor",
            tree_preds_valid=validation_rows,
            tree_preds_test=test_rows,
        ),
        expected,
    )


def test_score_drift_uses_right_closed_bins_from_validation_split(run):
    validation_rows = [
        ("e", step_to_timestamp(0), label, score)
        for label, score in [(0, 0.0), (0, 0.5), (1, 1.0)]
    ]
    test_rows = [
        ("e", step_to_timestamp(0), label, score)
        for label, score in [(0, 0.5), (1, 0.5), (1, 0.52), (1, 1.0)]
    ]
    expected = [
        (0, 1, 0, 1 / 3, 0.0, 0.0, None),
        (9, 1, 2, 1 / 3, 0.5, 0.0, 0.5),
        (10, 0, 1, 0.0, 0.25, None, 1.0),
        (19, 1, 1, 1 / 3, 0.25, 1.0, 1.0),
    ]
    assert_same_rows(
        run(
            "score_drift", logit_preds_valid=validation_rows, logit_preds_test=test_rows
        ),
        expected,
    )


def test_rule_flag_baseline_reports_cost_per_type_and_overall(run):
    cases = [("A", 1, 1), ("A", 0, 1), ("A", None, 1), (None, 1, None), (None, 0, 0)]
    txns = [
        Txn(type=txn_type, is_fraud=label, is_flagged_fraud=flag)
        for txn_type, label, flag in cases
    ]
    expected = [
        ("type", "A", 1, 1, 0, 0, 0.5, 1.0, 1.0, 19.0),
        ("type", None, 0, 0, 1, 1, 0.0, 0.0, 20.0, 0.0),
        ("all", None, 1, 1, 1, 1, 0.5, 0.5, 21.0, 19.0),
    ]
    assert_same_rows(run("rule_flag_baseline", raw_txns=txns), expected)
