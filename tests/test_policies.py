"""Test review budgets, queues and evaluation curves on small, manually verifiable inputs."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from ledgersieve.functions.probability import shift_prior, sigmoid
from ledgersieve.operators import curves
from ledgersieve.operators.budgets import (
    STRICT,
    WITH_TIES,
    budget_size,
    evaluate_budgets,
)
from ledgersieve.operators.decisions import Costs
from ledgersieve.operators.depth import find_optimal_queue_lengths
from ledgersieve.operators.queues import flag_top_k, build_review_queue
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from tests.building import make_predictions
from tests.comparing import assert_same_rows

SCORES = [0.9, 0.8, 0.8, 0.8, 0.6, 0.4, 0.4, 0.2, 0.1, 0.1]
LABELS = [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]


def create_scores(spark, values=SCORES, labels=LABELS) -> Scores:
    return Scores(
        {
            "only": select_scores(
                make_predictions(spark, values, labels), "s_raw", DEFAULT_TIE_BREAKERS
            )
        }
    )


def test_budget_size_rounds_half_to_even_and_is_at_least_one():
    assert [budget_size(0.015, row_count) for row_count in (10, 100, 300, 1500)] == [
        1,
        2,
        4,
        22,
    ]


@pytest.mark.parametrize("k_frac", [0.0, -1.0, 1.5, math.nan])
def test_rejects_out_of_range_budget(spark, k_frac):
    with pytest.raises(ValueError, match="budget"):
        evaluate_budgets(make_predictions(spark, SCORES, LABELS), "s_raw", [k_frac])


def test_only_with_ties_policy_exceeds_budget_on_tied_scores(spark, both_plans):
    outcomes_df = evaluate_budgets(
        make_predictions(spark, SCORES, LABELS), "s_raw", [0.2], [STRICT, WITH_TIES]
    )
    assert_same_rows(
        outcomes_df.select(
            "policy", "threshold", "tp", "fp", "fn", "tn", "cost", "savings"
        ),
        [
            (STRICT, 0.8, 1, 1, 3, 5, 61.0, 19.0),
            (WITH_TIES, 0.8, 2, 2, 2, 4, 42.0, 38.0),
        ],
    )


def test_supports_custom_score_label_and_tie_breaker_columns(spark):
    df = make_predictions(spark, SCORES, LABELS).selectExpr(
        "s_raw AS `my.score`", "y_true AS bad", "-y_true AS urge"
    )
    assert (
        evaluate_budgets(df, "my.score", [0.2], ties=["urge"], label_col="bad")
        .first()
        .tp
        == 2
    )


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        ([], []),
        ([1.0, math.nan], [0, 1]),
        ([1.0, None], [0, 1]),
        ([-math.inf], [0]),
        ([1.0], [2]),
        ([1.0], [None]),
    ],
)
def test_rejects_invalid_predictions(spark, values, labels):
    with pytest.raises(ValueError, match="predictions"):
        create_scores(spark, values, labels)


@pytest.mark.parametrize("by", [(), ("event_time",)])
def test_build_review_queue_rejects_nan_scores(spark, by):
    with pytest.raises(ValueError, match="finite"):
        build_review_queue(
            make_predictions(spark, [0.5, math.nan], [0, 1]), "s_raw", by=by
        )


def test_flag_top_k_flags_exactly_k_when_all_rows_are_identical(spark, both_plans):
    duplicates_df = make_predictions(spark, [0.5] * 200, [0] * 200).withColumn(
        "event_id", lit("same")
    )
    flagged_df = flag_top_k(duplicates_df, "s_raw", 0.1)
    assert_same_rows(
        flagged_df.select("flagged", "rank"),
        [(1, rank) for rank in range(1, 21)] + [(0, None)] * 180,
    )


def test_optimal_queue_lengths_match_brute_force_search(spark, both_plans):
    rng = random.Random(5)
    costs = Costs(1, 3)
    cases = {}
    for rate in (0.0, 0.05, 0.25, 0.5, 1.0):
        values = sorted((round(rng.gauss(0, 1), 1) for _ in range(150)), reverse=True)
        cases[rate] = values, [int(rng.random() < rate) for _ in values]
    scores = Scores(
        {
            rate: select_scores(
                make_predictions(spark, *case), "s_raw", DEFAULT_TIE_BREAKERS
            )
            for rate, case in cases.items()
        }
    )
    assert find_optimal_queue_lengths(scores, costs) == {
        rate: min((k - sum(labels[:k]) + 3 * sum(labels[k:]), k) for k in range(1, 151))
        for rate, (_, labels) in cases.items()
    }


def test_score_summary_returns_expected_metrics(spark, both_plans):
    summary_df = curves.score_summary(curves.score_levels(create_scores(spark))).drop(
        "series"
    )
    assert_same_rows(summary_df, [(10, 4, 0.65, 0.247, 0.51, 0.855, 0.891, 0.9)])


def test_average_precision_is_zero_and_recall_is_one_without_positives(spark):
    scores = create_scores(spark, [0.2, 0.7], [0, 0])
    levels_df = curves.score_levels(scores)
    assert curves.score_summary(levels_df).first().average_precision == 0
    recall_df = curves.pr_curve(scores, levels_df).select("threshold", "recall")
    assert_same_rows(recall_df, [(0.2, 1.0), (0.7, 1.0), (math.inf, 0.0)])


def test_score_levels_accumulate_counts_across_blocks(spark, both_plans):
    rng = random.Random(6)
    values = [
        rng.choice([-0.0, 0.0, 1 + rng.random() * 1e-12, rng.gauss(0, 1)])
        for _ in range(400)
    ]
    labels = [int(rng.random() < 0.3) for _ in values]
    flagged_by_threshold = {
        score: [label for value, label in zip(values, labels) if value >= score]
        for score in values
    }
    levels_df = curves.score_levels(create_scores(spark, values, labels)).select(
        "score", "flagged", "tp"
    )
    assert_same_rows(
        levels_df,
        [
            (score, len(flagged), sum(flagged))
            for score, flagged in flagged_by_threshold.items()
        ],
    )


@pytest.mark.parametrize(
    ("steps", "interior", "threshold"), [(100, True, 0.108), (2000, False, 0.10035)]
)
def test_cost_curve_breaks_ties_by_lowest_threshold(spark, steps, interior, threshold):
    grid_df = curves.threshold_grid(
        curves.score_levels(create_scores(spark)), steps, interior
    )
    assert_same_rows(
        curves.cost_curve(grid_df).filter("is_best").select("threshold", "cost"),
        [(threshold, 4.0)],
    )


def test_threshold_grid_has_three_thresholds_for_single_row(spark):
    grid_df = curves.threshold_grid(
        curves.score_levels(create_scores(spark, [0.3], [1]))
    ).select("threshold", "tp")
    assert_same_rows(grid_df, [(-math.inf, 1), (0.3, 1), (math.inf, 0)])


def test_tied_scores_share_a_reliability_bin(spark):
    expected = [
        (0, 3, 0.4 / 3, 1 / 3),
        (1, 2, 0.4, 0.0),
        (2, 4, 0.75, 0.5),
        (3, 1, 0.9, 1.0),
    ]
    assert_same_rows(
        curves.reliability_curve(create_scores(spark), bins=4).drop("series"), expected
    )


def test_probability_conversions_handle_extreme_values(spark):
    converted_df = spark.range(1).select(
        *[sigmoid(lit(value)) for value in (-1000.0, 0.0, 1000.0)],
        shift_prior(lit(0.5), 0.5, 0.1),
        *[shift_prior(lit(value), 0.3, 0.3) for value in (0.0, 0.25, 1.0, math.nan)],
    )
    expected = (0, 0.5, 1, 0.1, 1e-12, 0.25, 1 - 1e-12, math.nan)
    assert tuple(converted_df.first()) == pytest.approx(
        expected, rel=1e-14, abs=0, nan_ok=True
    )
