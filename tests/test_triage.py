"""Test the pipeline from raw transactions to the review queue, and scoring new deliveries with the trained model."""

import os
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from ledgersieve.operators.events import to_events
from ledgersieve.operators.features import build_features
from ledgersieve.plans import triage
from ledgersieve.plans.scoring import score_deliveries
from ledgersieve.plans.training import model_folder
from ledgersieve.queries.statements import render_statement
from ledgersieve.queries.tables import load, load_events, load_messages, table_path
from ledgersieve.sources.predictions import TREES, PredictionFolder
from ledgersieve.sources.storage import exists, create_local_df, read_json, read_table
from ledgersieve.streaming.runtime import RAW_SCHEMA
from tests import by_hand
from tests.building import Txn
from tests.comparing import assert_same_rows, run_sql

STAGES = ("ingest", "features", "train", "package")


@pytest.fixture(scope="module")
def finished_run(spark, small_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("triage"))
    triage.run_triage(spark, table_path(small_dir, "raw_txns"), output_dir)
    return output_dir


def test_triage_scores_all_labelled_holdout_rows_and_meets_min_average_precision(
    spark, small_dir, finished_run
):
    events_pdf = by_hand.add_split_column(
        run_sql(render_statement("ingest_transactions"), small_dir).to_pandas()
    )
    for split, predictions_df in (
        PredictionFolder(spark, finished_run).read_splits(TREES).items()
    ):
        actual = predictions_df.toPandas()
        expected = events_pdf[events_pdf.split == split]
        assert Counter(zip(actual.event_id, actual.y_true)) == Counter(
            zip(expected.event_id, expected.label)
        )
        np.testing.assert_allclose(actual.p_uncal, by_hand.sigmoid(actual.s_raw))
        assert by_hand.average_precision(actual.y_true, actual.s_raw) >= 0.5


def test_review_queue_matches_top_predictions_and_meets_min_precision(
    spark, finished_run
):
    test_rows = PredictionFolder(spark, finished_run).read(TREES, "test").collect()
    ranked_rows = sorted(
        test_rows,
        key=lambda row: (-row.s_raw, row.event_time, row.event_id, row.y_true),
    )
    top_rows = ranked_rows[: round(0.015 * len(test_rows))]
    queue_df = read_table(spark, f"{finished_run}/review_queue")
    assert_same_rows(queue_df, [(rank, *row) for rank, row in enumerate(top_rows, 1)])
    precision = read_json(spark, f"{finished_run}/final_report.json")["test_metrics"][
        "precision"
    ]
    assert precision == sum(row.y_true for row in top_rows) / len(top_rows) >= 0.55


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_incremental_scoring_matches_full_rebuild(
    spark, request, finished_run, out, folder
):
    data_dir = request.getfixturevalue(folder)
    stored_txns = [Txn(*row) for row in load(spark, data_dir, "raw_txns").collect()]
    delivered_payloads = {
        row[2:-2]
        for row in load(spark, data_dir, "txn_deliveries").collect()
        if row.step is not None
    }
    new_txns = [
        Txn(*fields, None, None)
        for fields in delivered_payloads - {txn[:-2] for txn in stored_txns}
    ]
    rows = [(*txn, False) for txn in stored_txns] + [(*txn, True) for txn in new_txns]
    all_events_df = to_events(
        create_local_df(spark, rows, f"{RAW_SCHEMA}, is_new boolean"), keep=["is_new"]
    )

    events_df = load_events(spark, data_dir)
    messages_df = load_messages(spark, data_dir)
    scored_df = score_deliveries(
        events_df, messages_df, model_folder(finished_run, TREES), out
    )
    features_df = scored_df.drop("s_raw", "flagged", "rank")
    assert_same_rows(
        features_df,
        build_features(all_events_df, keep=["is_new"])
        .where("is_new")
        .select(features_df.columns),
    )

    k = max(1, round(0.015 * len(new_txns)))
    ranked_rows = sorted(
        scored_df.collect(), key=lambda row: (-row.s_raw, row.event_time, row.event_id)
    )
    assert [row.flagged for row in ranked_rows] == [1] * k + [0] * (len(new_txns) - k)
    assert read_table(spark, f"{out}/review_queue").count() == k


def test_missing_source_raises_without_writing_output(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError):
        triage.run_triage(spark, str(tmp_path / "*.csv"), out, csv=True)
    assert not exists(spark, out)
