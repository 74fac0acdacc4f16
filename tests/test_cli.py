"""Smoke tests for every CLI command, run in workflow order on the smallest dataset."""

import shlex
from collections.abc import Callable

import pandas as pd
import pytest

from ledgersieve import cli
from ledgersieve.sources.storage import read_json, read_table

SINGLE_TREE_ARGS = "--max-trees 1"


@pytest.fixture(scope="module")
def work(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("cli"))


@pytest.fixture(scope="module")
def run(spark, tiny_dir, work) -> Callable[[str], None]:
    """Build the events, features and models that most commands need, then return a command runner."""

    def run_command(line: str) -> None:
        cli.main([arg.format(data=tiny_dir, work=work) for arg in shlex.split(line)])

    raw = pd.read_parquet(f"{tiny_dir}/raw_txns.parquet", dtype_backend="pyarrow")
    raw.to_csv(f"{work}/export.csv", index=False)
    run_command("ingest {work}/*.csv {work}")
    run_command("backfill {work}/events {work}/features")
    run_command(
        "train {work}/features {work} --c 0.5 --calibration isotonic "
        + SINGLE_TREE_ARGS
    )
    return run_command


def test_train_applies_options_and_excludes_partition_column_from_features(
    spark, run, work
):
    training = read_json(spark, f"{work}/training.json")
    assert (training["c"], training["calibration"], training["trees"]["max_trees"]) == (
        0.5,
        "isotonic",
        1,
    )
    assert len(training["features"]) == 24


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("ingest {work}/export.csv {work}/checked --quarantine", "PAYMENT"),
        ("inspect {work}/events", "event_time: timestamp_ntz"),
        ("features {work}/events {work}/whole", "fraud_rate"),
        ("snapshot {work}/events {work}/snapshot", "orig"),
        ("audit {work}/events", "bad_rows_timestamp"),
        ("audit {work}/events --features {work}/features", "finding"),
        (
            "merge {data}/txn_deliveries.parquet {work}/merged --create-from {work}/events",
            "inserted",
        ),
        (
            "maintain {data}/txn_deliveries.parquet {work}/store --create-from {work}/events",
            "2020-02-01",
        ),
        (
            "refresh {work}/events {data}/txn_deliveries.parquet {work}/history --create",
            "new_cnt_24h",
        ),
        (
            "experiment {data}/custom_features.parquet {work}/log " + SINGLE_TREE_ARGS,
            "valid_cost",
        ),
        (
            "learning-curve {work}/features {work}/traced --rows-per-class 500 "
            + SINGLE_TREE_ARGS,
            "plateau",
        ),
        ("importance {work}/features {work}/models/hgb", "ap_drop"),
        ("calibrate {work} {work}/calibrated --method isotonic", "p_cal"),
        ("search {data}/custom_features.parquet {work}/searched --cs 0.25", "0.25"),
        ("backtest {data}/custom_features.parquet {work}/backtest", "fold"),
        ("score {work}/features {work}/models/logistic {work}/scores", "p_cal"),
        (
            "score-feed {work}/events {data}/txn_deliveries.parquet {work}/models/hgb {work}/feed",
            "rank",
        ),
        (
            "evaluate {work} {work}/evaluation --model hgb --policy cost_threshold",
            "cost_threshold",
        ),
        (
            "evaluate-many {data}/eval_settings.parquet {data} {work}/requests",
            "savings",
        ),
        ("sweep {work} --k-fracs 0.25 --adjust-prior --pi-deploy 0.1", "0.25"),
        ("sweep {data} --test tree_preds_valid.parquet --score s_raw", "0.0275"),
        ("package {work} {work}/package", "rank"),
        ("daily-queues {work}/tree_preds_test.parquet {work}/queues", "event_date"),
        ("release {work} {work}/release", "topk_strict"),
        (
            "stream-feed labels {data}/txn_deliveries.parquet {work}/labels",
            "first_label",
        ),
        ("stream-velocity {data}/raw_txns.parquet {work}/velocity", "dest_cnt_24h"),
        ("stream-score {work}/features {work}/models/hgb {work}/streamed", "p_uncal"),
        (
            "stream-alerts {work}/tree_preds_test.parquet {work}/alerts --threshold -9",
            "-9.0",
        ),
        (
            "stream-queue {work}/tree_preds_test.parquet {work}/hourly --capacity 2",
            "hour_start",
        ),
        ("stream-cost {work}/logit_preds_test.parquet {work}/cost", "brier"),
        (
            "stream-triage {work}/events {data}/txn_d*.parquet {work}/models/hgb {work}/live --threshold -9",
            "review",
        ),
        ("query top_event_types {data}", "PAYMENT"),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_runs_job_and_prints_summary(run, capsys, line, printed):
    capsys.readouterr()
    run(line)
    assert printed in capsys.readouterr().out


def test_triage_builds_review_queue_from_csv_with_configured_budget(spark, run, work):
    run(
        "triage {work}/*.csv {work}/triage --separator , --k-frac 0.5 --cost-fn 7 "
        + SINGLE_TREE_ARGS
    )
    report = read_json(spark, f"{work}/triage/final_report.json")
    assert report["final_policy"]["cost_fn"] == 7
    assert read_table(spark, f"{work}/triage/review_queue").count() == round(
        report["test_metrics"]["n"] / 2
    )


@pytest.mark.parametrize(
    ("line", "status"),
    [("--help", 0), ("--list-queries", 0), ("", 2), ("query none here", 2)],
)
def test_help_and_usage_errors_do_not_start_spark_session(monkeypatch, line, status):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == status
