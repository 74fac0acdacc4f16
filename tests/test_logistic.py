"""Tests for logistic regression and calibration against single-machine reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from ledgersieve.models import logistic, newton
from ledgersieve.models.calibration import fit_calibrator
from ledgersieve.models.logistic import fit_logistic
from ledgersieve.models.newton import SolverState, minimise_log_loss
from ledgersieve.operators.features import (
    FEATURE_COLUMNS,
    NON_FEATURE_COLUMNS,
    feature_columns,
)
from ledgersieve.plans.selection import FOLD_QUANTILES, run_walk_forward
from ledgersieve.queries import modelling
from ledgersieve.queries.statements import render_statement
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import create_local_df, read_json
from tests import by_hand
from tests.building import make_predictions
from tests.comparing import assert_same_rows, run_sql


def assert_same_scores(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    actual, expected = (
        df.sort_values(["event_id", *columns]) for df in (actual, expected)
    )
    assert list(actual.event_id) == list(expected.event_id)
    np.testing.assert_allclose(actual[columns], expected[columns], atol=1e-6)


@pytest.fixture(scope="module")
def custom(small_dir) -> tuple[pd.DataFrame, list[str]]:
    table = pd.read_parquet(f"{small_dir}/custom_features.parquet")
    return by_hand.add_split_column(table), [
        name for name in table if name not in NON_FEATURE_COLUMNS
    ]


def test_coefficients_match_mllib(spark, small_dir, custom):
    table, features = custom
    is_train = table.split == "train"
    inputs = by_hand.standardize_features(table, features, is_train)[is_train]
    labels = table.label[is_train]
    weights = 0.5 / labels.map(labels.value_counts(normalize=True))
    train_df = spark.createDataFrame(inputs.assign(label=labels, weight=weights))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / len(labels), standardization=False, tol=1e-12
    )
    model = estimator.fit(
        train_df.withColumn(
            "features", array_to_vector(array(*inputs.columns))
        ).coalesce(1)
    )
    expected = dict(
        zip(inputs.columns, model.coefficients.toArray(), strict=True),
        intercept=model.intercept,
    )
    actual = dict(modelling.logistic_coefficients(spark, small_dir).collect())
    assert actual == pytest.approx(expected, abs=1e-5)
    assert actual["extract_version"] == 0 and "sim_age_days" not in actual


@pytest.mark.parametrize(
    ("query", "calibrate"),
    [
        (modelling.train_logistic_sigmoid, by_hand.platt),
        (modelling.train_logistic_isotonic, by_hand.isotonic),
    ],
)
def test_training_on_transactions_converges_to_optimum(
    spark, tiny_dir, query, calibrate
):
    table = by_hand.add_split_column(
        run_sql(render_statement("build_feature_table"), tiny_dir).to_pandas()
    )
    log_odds, _ = by_hand.fit_balanced_logistic_regression(
        table, list(FEATURE_COLUMNS), table.split == "train"
    )
    is_validation = table.split == "valid"
    calibrated = calibrate(
        log_odds[is_validation], table.label[is_validation], log_odds
    )
    table = table.assign(p_uncal=by_hand.sigmoid(log_odds), p_cal=calibrated)
    assert_same_scores(
        query(spark, tiny_dir).toPandas(),
        table[is_validation | (table.split == "test")],
        ["p_uncal", "p_cal"],
    )


@pytest.mark.parametrize(
    ("query", "calibrate"),
    [
        (modelling.platt_calibration, by_hand.platt),
        (modelling.isotonic_calibration, by_hand.isotonic),
    ],
)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_calibration_of_stored_scores(spark, request, folder, query, calibrate):
    data_dir = request.getfixturevalue(folder)
    valid, test = (
        pd.read_parquet(f"{data_dir}/tree_preds_{split}.parquet")
        for split in ("valid", "test")
    )
    expected = test.assign(p_cal=calibrate(valid.s_raw, valid.y_true, test.s_raw))
    assert_same_scores(query(spark, data_dir).toPandas(), expected, ["s_raw", "p_cal"])


@pytest.mark.parametrize(
    ("method", "expected"), [("sigmoid", (3 / 5 + 2 / 3) / 4), ("isotonic", 1 / 4)]
)
def test_equal_validation_scores_calibrate_to_a_constant(spark, method, expected):
    calibrator = fit_calibrator(
        make_predictions(spark, [1.5] * 4, [0, 0, 0, 1]), method
    )
    calibrated = calibrator.transform(make_predictions(spark, [-9.0, 9.0], [0, 0]))
    assert_same_rows(calibrated.select("p_cal"), [(expected,)] * 2)


def test_each_fold_is_scored_by_model_trained_on_earlier_data(
    spark, small_dir, custom, out
):
    table, features = custom
    predictions = run_walk_forward(
        load(spark, small_dir, "custom_features"), out
    ).toPandas()
    starts = [*table.event_time.quantile(FOLD_QUANTILES), pd.Timestamp("2100-01-01")]
    labelled = table[table.label.notna()]
    for fold, report in enumerate(read_json(spark, f"{out}/folds.json"), 1):
        log_odds, _ = by_hand.fit_balanced_logistic_regression(
            labelled, features, labelled.event_time < starts[fold - 1]
        )
        in_fold = labelled.event_time.between(
            starts[fold - 1], starts[fold], inclusive="left"
        )
        rows = predictions[predictions.fold == fold]
        assert_same_scores(
            rows,
            labelled.assign(p_uncal=by_hand.sigmoid(log_odds))[in_fold],
            ["p_uncal"],
        )
        flagged = rows.flagged == 1
        assert (
            flagged.sum() == round(0.015 * len(rows))
            and rows.p_uncal[flagged].min() >= rows.p_uncal[~flagged].max()
        )
        assert (
            report["cost"]
            == (1 - rows.y_true[flagged]).sum() + 20 * rows.y_true[~flagged].sum()
        )
        assert report["average_precision"] == pytest.approx(
            by_hand.average_precision(rows.y_true, rows.p_uncal)
        )
    assert fold == 4


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(
            create_local_df(spark, [(0, 1.0), (0, 2.0)], "label int, x double"), ["x"]
        )


def test_solver_halves_step_on_overshoot():
    state = SolverState(0.0, weights=np.zeros(1), step=np.array([8.0]), objective=1.0)
    state.advance(2.0, np.ones(1), np.ones((1, 1)))
    assert (state.weights[0], state.step[0], state.objective) == (0, 4, 1)


def test_solver_warns_when_max_iterations_is_reached(spark):
    examples = create_local_df(
        spark,
        [(0.0, 1.0, -1.0), (1.0, 1.0, 1.0)],
        "target double, weight double, x double",
    )
    with pytest.warns(UserWarning, match="not converged"):
        minimise_log_loss(examples, max_iterations=2)


def test_warm_start_reaches_same_optimum_in_fewer_full_passes(spark, monkeypatch):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "sin(id) AS x", "cos(3 * id) AS y", "sin(id * id) AS noise"
    )
    df = df.withColumn("label", expr("int(x + y + noise / 2 > 1.8)"))
    pass_counts, original_search = [], newton._search

    def search_spy(*args):
        pass_counts.append(original_search(*args))
        return pass_counts[-1]

    monkeypatch.setattr(newton, "_search", search_spy)
    cold_start_model = fit_logistic(df, ["x", "y"])
    monkeypatch.setattr(logistic, "_THIN_FROM_ROWS", 1000)
    warm_start_model = fit_logistic(df, ["x", "y"])
    assert warm_start_model.coefficients == pytest.approx(
        cold_start_model.coefficients, rel=1e-7
    )
    assert warm_start_model.intercept == pytest.approx(
        cold_start_model.intercept, rel=1e-7
    )
    assert len(pass_counts) == 3 and pass_counts[2] < pass_counts[0]
