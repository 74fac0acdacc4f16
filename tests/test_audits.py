"""Tests that the audits detect leakage, incorrect stored features and invalid prediction tables."""

import pytest
from pyspark.sql.functions import expr

from ledgersieve.operators import audits, history
from ledgersieve.operators.features import build_features
from ledgersieve.operators.reconciliation import audit_stored_features
from ledgersieve.queries.tables import load_events
from ledgersieve.sources.predictions import LOGISTIC, TREES, PredictionFolder
from tests.building import Txn, make_events
from tests.comparing import assert_same_rows

TXNS = [Txn(1), Txn(2), Txn(2, amount=3.0), Txn(20, name_orig="B"), Txn(None)]


def test_leakage_audit_fails_when_window_includes_current_hour(spark, monkeypatch):
    original_past = audits.past
    monkeypatch.setattr(
        audits,
        "past",
        lambda key, hours: original_past(key, hours).rangeBetween(-hours, 0),
    )
    result = audits.audit_leakage(make_events(spark, TXNS)).first()
    assert (result.n, result.bad_rows_timestamp, result.bad_rows_window_boundary) == (
        5,
        4,
        5,
    )


def summarize_audit_findings(features_df, events):
    return (
        audit_stored_features(features_df, events)
        .groupBy("step", "finding")
        .sum("rows")
    )


def test_correct_feature_table_has_no_findings(spark, awkward_dir, both_plans):
    same_id = make_events(
        spark,
        [
            Txn(5, name_orig=None, name_dest="busy"),
            Txn(5, name_orig="busy", name_dest=None),
        ],
    )
    events = load_events(spark, awkward_dir).union(same_id)
    assert_same_rows(summarize_audit_findings(build_features(events), events), [])


def test_audit_detects_look_ahead_window(spark, monkeypatch):
    original_past = history.past
    events = make_events(spark, [Txn(1), Txn(4, name_dest="Y")])
    monkeypatch.setattr(
        history, "past", lambda key, hours: original_past(key, hours).rangeBetween(1, 3)
    )
    findings_df = summarize_audit_findings(build_features(events), events).filter(
        "step = 1"
    )
    assert_same_rows(
        findings_df, [(1, name, 1) for name in history.SENDER.without_recency().columns]
    )


def test_audit_reports_amount_leakage_incorrect_recency_and_offsetting_errors(spark):
    events = make_events(spark, [*TXNS, Txn(20, name_orig="C", name_dest="Y")])
    faults = {
        "dest_amt_sum_24h": "dest_amt_sum_24h + if(step = 1, amount, 0)",
        "orig_time_since_last_s": "if(step = 2, 3600, orig_time_since_last_s)",
        "dest_time_since_last_s": "if(step = 2, 0, dest_time_since_last_s)",
        "dest_cnt_24h": "if(step = 20, 3 - dest_cnt_24h, dest_cnt_24h)",
    }
    corrupt_df = build_features(events).withColumns(
        {name: expr(value) for name, value in faults.items()}
    )
    assert_same_rows(
        summarize_audit_findings(corrupt_df, events),
        list(zip([1, 2, 2, 20], faults, [1, 1, 1, 2], strict=True)),
    )


def test_late_event_is_reported_as_missing_row_and_stale_features(spark):
    stale_df = build_features(
        make_events(spark, [*TXNS, Txn(99, name_orig="D", name_dest="Z")])
    )
    findings_df = summarize_audit_findings(
        stale_df, make_events(spark, [*TXNS, Txn(10, name_orig="B", name_dest="Y")])
    )
    stale_findings = [
        (20, f"orig_{name}", 1)
        for name in ("cnt_24h", "amt_sum_24h", "time_since_last_s")
    ]
    assert_same_rows(
        findings_df, [(10, "missing_row", 1), (99, "surplus_row", 1), *stale_findings]
    )


def test_prediction_check_reports_empty_table_but_raises_on_missing_column(
    spark, tiny_dir
):
    tables = PredictionFolder(spark, tiny_dir).read_all()
    tables[TREES]["test"] = tables[TREES]["test"].limit(0)
    findings = {
        (row.model, row.split): row
        for row in audits.check_prediction_tables(tables).collect()
    }
    assert findings[TREES, "test"].n == 0
    assert (
        findings[LOGISTIC, "test"].unmatched_ids
        == findings[LOGISTIC, "test"].distinct_ids
        > 0
    )
    tables[TREES]["valid"] = tables[TREES]["valid"].drop("s_raw")
    with pytest.raises(ValueError, match="s_raw"):
        audits.check_prediction_tables(tables)


def test_prediction_check_reports_overlapping_splits_for_affected_model_only(
    spark, tiny_dir
):
    tables = PredictionFolder(spark, tiny_dir).read_all()
    tables[TREES]["test"] = tables[TREES]["valid"]
    findings_df = audits.check_prediction_tables(tables).select(
        "model", "splits_overlap"
    )
    assert_same_rows(findings_df, [(TREES, True), (LOGISTIC, False)] * 2)
