"""Tests for the outputs and input validation of the evaluation and release jobs."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgersieve.operators.budgets import WITH_TIES
from ledgersieve.operators.decisions import Costs
from ledgersieve.plans import requests
from ledgersieve.plans.evaluation import COST_THRESHOLD, Policy, evaluate
from ledgersieve.plans.release import (
    REPORT_SECTIONS,
    run_release,
    write_daily_queues,
    write_queue,
    write_report,
)
from ledgersieve.sources.predictions import LOGISTIC, TREES, PredictionFolder
from ledgersieve.sources.storage import (
    exists,
    create_local_df,
    read_json,
    read_table,
    write_table,
)
from tests.building import SETTINGS_SCHEMA, make_predictions
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "settings",
    [
        {"name": "best_guess"},
        {"k_frac": 0.0},
        {"score_col": "s_raw", "adjust_prior": True},
        {"adjust_prior": True, "pi_train": 0.0},
        {"adjust_prior": True, "pi_deploy": 1.0},
    ],
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Policy(**settings)


def test_evaluate_rejects_empty_input_and_missing_score_column(spark, out):
    predictions = make_predictions(spark, [0.1, 0.9], [0, 1], "p_cal")
    with pytest.raises(ValueError, match="empty"):
        evaluate(predictions, predictions.limit(0), Policy(), out)
    with pytest.raises(ValueError, match="p_cal"):
        evaluate(predictions.drop("p_cal"), predictions, Policy(), out)
    assert not exists(spark, out)


def test_prior_adjustment_uses_configured_deploy_rate_and_observed_train_rate(
    spark, out
):
    predictions = make_predictions(spark, [0.5, 0.2], [1, 0], "p_cal")
    result = evaluate(
        predictions,
        predictions,
        Policy(adjust_prior=True, pi_deploy=0.1),
        out,
        with_curves=False,
    )
    assert_same_rows(
        result.select("pi_train", "pi_deploy", "threshold"), [(0.5, 0.1, 0.1)]
    )
    assert read_json(spark, f"{out}/policy.json")["pi_train"] == 0.5


def test_policy_that_flags_nothing_is_written_as_valid_json(spark, out):
    predictions = make_predictions(spark, [0.1, 0.9], [1, 0], "p_cal").select(
        "p_cal", "y_true"
    )
    assert (
        evaluate(
            predictions, predictions, Policy(COST_THRESHOLD, costs=Costs(5, 1)), out
        )
        .first()
        .flagged
        == 0
    )
    assert read_json(spark, f"{out}/policy.json")["threshold"] == "Infinity"


def test_release_writes_both_evaluations_queue_and_report(
    spark, tiny_dir, small_dir, out
):
    run_release(PredictionFolder(spark, small_dir), out)
    results = {
        row.model: row
        for row in run_release(PredictionFolder(spark, tiny_dir), out).collect()
    }
    for model, result in results.items():
        folder = f"{out}/evaluation/{model}"
        assert (
            read_json(spark, f"{folder}/policy.json")["threshold"] == result.threshold
        )
        assert (
            read_table(spark, f"{folder}/pr_curve").select("split").distinct().count()
            == 2
        )
        assert (
            read_table(spark, f"{folder}/reliability")
            .filter("split = 'test'")
            .agg(F.sum("n"))
            .first()[0]
            == result.n
        )
        assert read_table(spark, f"{folder}/cost_curve").filter("is_best").count() == 1
    assert (
        len(read_json(spark, f"{out}/evaluation/{TREES}/metrics.json")["budgets"]) == 7
    )

    report = read_json(spark, f"{out}/final_report.json")
    queue = read_table(spark, f"{out}/review_queue")
    assert {
        section: list(fields) for section, fields in report.items()
    } == REPORT_SECTIONS
    assert report["final_policy"]["k"] == queue.count() == results[TREES].k
    assert (
        report["test_metrics"]["tp"]
        == queue.filter("y_true = 1").count()
        == results[TREES].tp
    )


def test_release_writes_nothing_if_prediction_tables_are_missing(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError):
        run_release(PredictionFolder(spark, str(tmp_path)), out)
    assert not exists(spark, out)


def test_report_has_null_fp_per_tp_without_true_positives(spark, out):
    write_report(make_predictions(spark, [2.0, 1.0], [0, 1]), out)
    assert read_json(spark, out)["test_metrics"]["fp_per_tp"] is None


@pytest.mark.parametrize("write", [write_queue, write_report])
def test_packaging_rejects_unsupported_policies_and_invalid_tables(spark, out, write):
    predictions = make_predictions(spark, [2.0, 1.0], [0, 1])
    with pytest.raises(ValueError, match="topk_strict"):
        write(predictions, out, Policy(WITH_TIES, "s_raw"))
    with pytest.raises(ValueError, match="y_true"):
        write(predictions.drop("y_true"), out)
    with pytest.raises(ValueError, match="empty"):
        write(predictions.limit(0), out)


def test_overwriting_one_daily_queue_preserves_other_partitions(spark, out):
    first_day = make_predictions(spark, [2.0, 1.0], [0, 1])
    second_day = first_day.withColumn("event_time", expr("event_time + INTERVAL 1 DAY"))
    write_daily_queues(first_day.union(second_day), out)
    files = set(Path(out, "event_date=2020-01-01").iterdir())
    queues = write_daily_queues(second_day.withColumn("s_raw", -col("s_raw")), out)
    expected = [(datetime.date(2020, 1, 1), 2.0), (datetime.date(2020, 1, 2), -1.0)]
    assert_same_rows(queues.select("event_date", "s_raw"), expected)
    assert set(Path(out, "event_date=2020-01-01").iterdir()) == files


def test_requests_are_paginated_and_rejections_do_not_block_others(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(requests, "REQUESTS_PER_PAGE", 2)
    folder = PredictionFolder(spark, str(tmp_path))
    write_table(
        make_predictions(spark, [0.9, 0.1], [0, 0], "p_cal"),
        folder.path(LOGISTIC, "valid"),
    )
    write_table(
        make_predictions(spark, [0.9, 0.1], [0, 1], "p_cal"),
        folder.path(LOGISTIC, "test"),
    )
    cases = [
        (1, None, 0.5, None),
        (2, "forest", 0.5, None),
        (3, None, 0.5, True),
        (4, None, 1.0, None),
    ]
    rows = [
        (key, model, None, None, k_frac, None, None, adjust, None, None)
        for key, model, k_frac, adjust in cases
    ]
    results = requests.evaluate_requests(
        create_local_df(spark, rows, SETTINGS_SCHEMA), folder, out
    )
    assert_same_rows(
        results.select("setting_id", "cost"), [(1, 21.0), (3, 21.0), (4, 1.0)]
    )
    rejected_df = read_table(spark, f"{out}/refused").select("setting_id", "status")
    assert_same_rows(rejected_df, [(2, "bad_model")])


def test_prior_adjusted_scores_are_zero_when_test_split_has_no_fraud(
    spark, tmp_path, out
):
    folder = PredictionFolder(spark, str(tmp_path))
    write_table(
        make_predictions(spark, [0.9, 0.1], [1, 0], "p_cal"),
        folder.path(LOGISTIC, "valid"),
    )
    write_table(
        make_predictions(spark, [0.9, 0.1], [0, 0], "p_cal"),
        folder.path(LOGISTIC, "test"),
    )
    requests_df = create_local_df(
        spark,
        [{"setting_id": 1, "policy": "topk", "adjust_prior": True}],
        SETTINGS_SCHEMA,
    )
    assert_same_rows(
        requests.evaluate_requests(requests_df, folder, out),
        [(1, 0.0, 0, 2, 0, 0, 2.0, -2.0)],
    )
