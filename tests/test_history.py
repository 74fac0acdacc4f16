"""Tests for history features at window boundaries."""

import random

from ledgersieve.operators.features import build_features, build_features_for_days
from ledgersieve.operators.history import PAIR, RECEIVER, SENDER, with_history
from ledgersieve.sources.storage import create_local_df
from tests.building import Txn, make_edge_case_txns, make_events
from tests.comparing import assert_same_rows

SCHEMA = (
    "event_id string, step int, entity_orig string, entity_dest string, amount double"
)
RECENCY_COLUMNS = (SENDER.recency_column, RECEIVER.recency_column)


def compute_history_by_event_id(spark, rows) -> dict:
    results = with_history(
        create_local_df(spark, rows, SCHEMA), tie_break=["event_id"]
    ).collect()
    histories = (SENDER, RECEIVER, PAIR)
    return {
        row.event_id: tuple(
            [row[name] for name in history.columns] for history in histories
        )
        for row in results
    }


def test_windows_include_oldest_hour_and_exclude_current_hour(spark, both_plans):
    rows = [
        ("a", 1, "A", "X", 10.0),
        ("b", 2, "A", "X", 20.0),
        ("c", 2, "A", "Y", 30.0),
        ("d", 8, "A", "X", 40.0),
        ("e", 25, "A", "X", 50.0),
        ("f", 26, "B", "X", 60.0),
        ("g", 50, "A", "Y", 70.0),
    ]
    assert compute_history_by_event_id(spark, rows) == {
        "a": ([0, 0, 0, 0, -1], [0, 0, 0, 0, -1], [0]),
        "b": ([1, 1, 1, 10, 3600], [1, 1, 1, 10, 3600], [1]),
        "c": ([1, 1, 1, 10, 0], [0, 0, 0, 0, -1], [0]),
        "d": ([0, 2, 3, 60, 21600], [0, 1, 2, 30, 21600], [2]),
        "e": ([0, 0, 4, 100, 61200], [0, 0, 3, 70, 61200], [3]),
        "f": ([0, 0, 0, 0, -1], [1, 1, 3, 110, 3600], [0]),
        "g": ([0, 0, 0, 0, 90000], [0, 0, 0, 0, 172800], [0]),
    }


def test_null_step_rows_share_a_separate_window_frame(spark, both_plans):
    rows = [
        ("a", None, None, None, 1.0),
        ("b", None, None, None, None),
        ("c", 5, None, None, 4.0),
    ]
    null_step_history = [2, 2, 2, 1, -1]
    assert compute_history_by_event_id(spark, rows) == {
        "a": (null_step_history, null_step_history, [2]),
        "b": (null_step_history, null_step_history, [2]),
        "c": ([0, 0, 0, 0, -1], [0, 0, 0, 0, -1], [0]),
    }


def test_extreme_steps_do_not_overflow(spark, both_plans):
    rows = [
        (event_id, step, "A", "X", 1.0)
        for event_id, step in (("a", -(2**31)), ("b", 1 - 2**31), ("c", 2**31 - 1))
    ]
    actual = compute_history_by_event_id(spark, rows)
    assert actual["b"][0] == [1, 1, 1, 1, 3600]
    assert actual["c"][0] == [0, 0, 0, 0, 3600 * (2**32 - 2)]


def test_exactly_one_duplicate_row_gets_both_nonzero_recency_values(spark, both_plans):
    features = build_features(make_events(spark, [Txn(1)] + [Txn(4)] * 300)).filter(
        "step = 4"
    )
    assert_same_rows(
        features.groupBy(*RECENCY_COLUMNS).count(),
        [(10800.0, 10800.0, 1), (0.0, 0.0, 299)],
    )


def test_distinct_rows_with_same_event_id_are_ordered_deterministically(spark):
    txns = [
        Txn(oldbalance_dest=None, newbalance_dest=5.0),
        Txn(oldbalance_dest=5.0, newbalance_dest=None),
    ]
    assert make_events(spark, txns).select("event_id").distinct().count() == 1
    assert_same_rows(
        build_features(make_events(spark, txns)),
        build_features(make_events(spark, txns[::-1])),
    )


def test_later_events_never_change_earlier_features(spark):
    txns = [
        txn
        for txn in make_edge_case_txns(random.Random(2), 300, range(100))
        if txn.step is not None
    ]
    expected = build_features(
        make_events(spark, [txn for txn in txns if txn.step < 60])
    )
    assert_same_rows(
        build_features(make_events(spark, txns)).filter("step < 60"), expected
    )


def test_build_for_selected_days_matches_full_build(spark, both_plans):
    events = make_events(spark, make_edge_case_txns(random.Random(3), 300, range(300)))
    expected = build_features(events).filter("step IS NULL OR step div 24 IN (3, 8, 9)")
    assert_same_rows(build_features_for_days(events, [3, 8, 9, None]), expected)
