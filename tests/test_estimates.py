"""Tests that each estimate stays within its documented error bound."""

import numpy as np
import pandas as pd
import pytest

from ledgersieve.operators.estimates import (
    estimate_active_accounts,
    estimate_average_precision,
    estimate_feature_quantiles,
)
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.queries import estimates
from ledgersieve.queries.statements import render_statement
from ledgersieve.sources.storage import create_local_df
from tests import by_hand
from tests.building import make_predictions
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_tolerance(values: pd.Series, q: float, estimate) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_time_cutoffs(spark, data_dir):
    times = (
        run_sql(render_statement("ingest_transactions"), data_dir)
        .to_pandas()
        .event_time.dropna()
    )
    actual = estimates.approx_time_cutoffs(spark, data_dir).collect()
    assert [(row.q, row.n) for row in actual] == [(0.7, len(times)), (0.85, len(times))]
    for row in actual:
        assert_within_rank_tolerance(times, row.q, row.cutoff)


def test_feature_quantiles(spark, data_dir):
    table = pd.read_parquet(f"{data_dir}/custom_features.parquet")
    actual = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(actual) == 50
    for row in actual:
        assert row.n == table[row.feature].count()
        assert_within_rank_tolerance(table[row.feature].dropna(), row.q, row.estimate)


def test_feature_with_only_missing_values_has_null_quantiles(spark):
    df = create_local_df(spark, [(None,), (float("nan"),)], "x double")
    assert_same_rows(
        estimate_feature_quantiles(df, [0.1, 0.9]),
        [("x", 0.1, 0, None), ("x", 0.9, 0, None)],
    )


def test_budget_thresholds(spark, data_dir):
    table = pd.read_parquet(f"{data_dir}/tree_preds_test.parquet")
    actual = sorted(estimates.approx_budget_thresholds(spark, data_dir).collect())
    assert [row.threshold for row in actual] == sorted(
        (row.threshold for row in actual), reverse=True
    )
    tolerance = 0.0002 * len(table) + 1
    for row in actual:
        flagged = table[table.s_raw >= row.threshold]
        assert (row.flagged, row.tp, row.threshold) == (
            len(flagged),
            flagged.y_true.sum(),
            flagged.s_raw.min(),
        )
        assert (
            table.s_raw > row.threshold
        ).sum() < row.k + tolerance and row.flagged >= row.k - tolerance


def test_average_precision(spark, data_dir):
    exact = (
        run_sql(render_statement("model_quality"), data_dir)
        .to_pandas()
        .query("score_col != 'p_uncal'")
    )
    joined = (
        estimates.approx_average_precision(spark, data_dir)
        .toPandas()
        .merge(exact, on=["model", "split", "n"])
    )
    assert len(joined) == 4
    np.testing.assert_allclose(joined.ap_estimate, joined.average_precision, atol=0.01)


def test_average_precision_with_nearly_identical_scores(spark):
    values = (0.5 + np.arange(2000) * 1e-15).tolist()
    labels = [int(i > 1900 and i % 3 > 0) for i in range(2000)]
    cases = {
        "close": ([*values, 0.51], [*labels, 0]),
        "no frauds": (values, [0] * 2000),
        "tied": ([0.5] * 2000, labels),
    }
    scores = Scores(
        {
            name: select_scores(make_predictions(spark, *case), "s_raw")
            for name, case in cases.items()
        }
    )
    actual = estimate_average_precision(scores).collect()
    for row, (case_values, case_labels) in zip(actual, cases.values(), strict=True):
        assert row.ap_estimate == pytest.approx(
            by_hand.average_precision(case_labels, case_values), abs=0.01
        )


def test_active_accounts(spark, data_dir):
    exact_sql = f"""
        SELECT event_time::DATE AS day, count(*), count(DISTINCT [entity_orig]), count(DISTINCT [entity_dest]),
          count(DISTINCT [entity_orig, entity_dest])
        FROM ({render_statement("ingest_transactions")}) WHERE step IS NOT NULL GROUP BY ROLLUP (day)"""
    expected = {
        day: counts
        for day, *counts in map(dict.values, run_sql(exact_sql, data_dir).to_pylist())
    }
    actual = {
        day: counts
        for day, *counts in estimates.approx_active_accounts(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for day, counts in expected.items():
        assert actual[day][0] == counts[0]
        np.testing.assert_allclose(actual[day], counts, rtol=0.05, atol=2)


def test_account_estimates_are_invariant_to_duplicates_row_order_and_merge_depth(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgersieve.operators.estimates.MERGE_FAN_IN", 2)
    events = spark.range(60_000, numPartitions=1).selectExpr(
        "1 AS step",
        "TIMESTAMP_NTZ '2020-01-01' AS event_time",
        "string(id) AS entity_orig",
        "string(id % 900) AS entity_dest",
    )
    duplicated_df = events.union(events).repartition(5)
    assert_same_rows(
        estimate_active_accounts(duplicated_df).drop("n"),
        estimate_active_accounts(events).drop("n"),
    )
