"""Test quantiles, ranks and running totals against in-memory reference results."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc_nulls_last

from ledgersieve.operators.histogram import Histogram
from ledgersieve.operators.ranking import rank_rows, running_totals
from ledgersieve.operators.splits import (
    SPLITS,
    Cutoffs,
    validate_splits,
    summarize_splits,
    time_quantiles,
)
from ledgersieve.sources.storage import create_local_df
from ledgersieve.tuning import block_rows
from tests.building import step_to_timestamp
from tests.comparing import assert_same_rows

EVENT_TIME_SCHEMA = "event_time timestamp_ntz, label int"


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(1)
    distributions = [
        rng.normal(size=5000),
        rng.lognormal(0, 30, 3001) * rng.choice([-1, 1], 3001),
        np.r_[1 + np.arange(3000) * 2.0**-52, 1.04],
        np.r_[np.zeros(900), -0.0, rng.integers(-2, 3, 100)],
        np.array([5e-324, 1e-320, 1.7e308]),
        np.array([42.0]),
    ]
    rows = [
        (series, float(value))
        for series, values in enumerate(distributions)
        for value in values
    ]
    histogram = Histogram(
        create_local_df(
            spark, [*rows, (0, None), (9, None)], "series int, value double"
        )
    )
    probabilities = [0, 0.001, 0.25, 0.5, 0.7, 0.99, 1]
    actual = histogram.quantiles(probabilities)
    assert set(actual) == set(range(len(distributions)))
    for series, values in enumerate(distributions):
        assert actual[series] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-9, abs=0
        )
    assert actual[2][3] == 1 + 1500 * 2.0**-52


def test_histogram_ignores_overly_granular_initial_bins(spark):
    df = spark.range(300_001).selectExpr("0 AS series", "id AS value")
    histogram = Histogram(df, first_bins="value")
    assert len(histogram.bins(0)) < 400
    assert histogram.quantiles([0.5]) == {0: [150_000]}


def test_time_quantiles_interpolate_with_microsecond_precision(spark):
    df = create_local_df(
        spark,
        [
            (step_to_timestamp(0), 0),
            (step_to_timestamp(0).replace(microsecond=10), 0),
            (None, 0),
        ],
        EVENT_TIME_SCHEMA,
    )
    row_count, (lower, upper) = time_quantiles(df, [0.0, 0.66])
    assert (row_count, upper - lower) == (2, 7)


@pytest.mark.parametrize("times", [[step_to_timestamp(1)] * 9, [None], []])
def test_non_increasing_cutoffs_fail_validation_but_can_be_summarized(spark, times):
    df = create_local_df(spark, [(time, None) for time in times], EVENT_TIME_SCHEMA)
    cutoffs = Cutoffs.of(df)
    with pytest.raises(ValueError, match="must start before"):
        cutoffs.require_increasing()
    summary = validate_splits(summarize_splits(cutoffs.assign(df)))
    assert summary["valid"] == {
        "name": "valid",
        "n": 0,
        "fraud_rate": 0.0,
        "tmin": None,
        "tmax": None,
    }


@pytest.mark.parametrize(
    "quantiles", [(0.5, 0.75), (0.55, 0.8)], ids=["on an hour", "between hours"]
)
def test_splitting_by_step_equals_splitting_by_time(spark, quantiles):
    rows = [(step_to_timestamp(step), 0, step) for step in range(-8, 9, 2)] + [
        (None, 0, 1)
    ]
    df = create_local_df(spark, rows, f"{EVENT_TIME_SCHEMA}, step int")
    by_step = Cutoffs.of(df, quantiles)
    by_time = Cutoffs.of(df.withColumn("step", -col("step")), quantiles)
    assert by_step.by_step and not by_time.by_step
    for split in SPLITS:
        assert_same_rows(by_step.labelled(df, split), by_time.labelled(df, split))


def test_validate_splits_rejects_overlap(spark):
    splits_df = create_local_df(
        spark,
        [("train", step_to_timestamp(2), 0), ("valid", step_to_timestamp(2), 1)],
        f"split string, {EVENT_TIME_SCHEMA}",
    )
    with pytest.raises(ValueError, match="overlap"):
        validate_splits(summarize_splits(splits_df))


def test_ranks_are_consecutive_within_groups_with_duplicates(spark, both_plans):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, *range(20)]))
        for _ in range(400)
    ] + [("a", 7)] * 400
    rng.shuffle(rows)
    ranked_df = rank_rows(
        create_local_df(spark, rows, "key string, value int"),
        [desc_nulls_last("value")],
        ["key"],
    )
    sorted_rows = sorted(rows, key=lambda row: 1 if row[1] is None else -row[1])
    expected = [
        (*row, rank)
        for key in ("a", "b", None)
        for rank, row in enumerate((row for row in sorted_rows if row[0] == key), 1)
    ]
    assert_same_rows(ranked_df, expected)


def test_rank_rows_handles_empty_input(spark):
    assert rank_rows(spark.range(0), [asc("id")]).count() == 0


@pytest.mark.parametrize(
    ("function", "step"), [("sum", int.__add__), ("min", min), ("max", max)]
)
def test_running_totals_accumulate_across_blocks(
    spark, large_table_plans, function, step
):
    values = [round(index * math.sin(index)) for index in range(300)]
    rows = [(index % 2, index, value) for index, value in enumerate(values)]
    df = create_local_df(spark, rows, "key int, place int, value bigint")
    assert len(rows) / block_rows(spark, len(rows)) > 10
    totals = [list(itertools.accumulate(values[key::2], step)) for key in (0, 1)]
    expected = [
        (key, index, value, totals[key][index // 2]) for key, index, value in rows
    ]
    assert_same_rows(
        running_totals(df, "place", len(rows), {"total": "value"}, ["key"], function),
        expected,
    )
