"""Regularization search and walk-forward validation for the logistic model."""

from collections.abc import Hashable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersieve.functions.clock import timestamp_literal
from ledgersieve.models.logistic import fit_logistic, fit_logistic_path
from ledgersieve.operators.budgets import FINAL_BUDGET
from ledgersieve.operators.curves import score_levels, score_summary
from ledgersieve.operators.decisions import (
    Costs,
    confusion_counts,
    with_decision_metrics,
)
from ledgersieve.operators.features import feature_columns
from ledgersieve.operators.queues import flag_top_k
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.operators.splits import SPLIT_QUANTILES, Cutoffs, time_quantiles
from ledgersieve.session import run_concurrently
from ledgersieve.sources.predictions import RAW_SCORE
from ledgersieve.sources.storage import (
    create_local_df,
    checkpoint_df,
    write_json,
    write_table,
)

C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
FOLD_QUANTILES = (0.40, 0.55, 0.70, 0.85)


def search_regularization(
    features_df: DataFrame,
    model_dir: str,
    c_values: Sequence[float] = C_GRID,
    quantiles: tuple[float, float] = SPLIT_QUANTILES,
) -> DataFrame:
    """Fit one model per ``c`` and save the one with the best validation average precision.

    Ties are broken by the smallest ``c`` (strongest regularization).
    """
    spark = features_df.sparkSession
    cutoffs = Cutoffs.of(features_df, quantiles).require_increasing()
    fitted_models = fit_logistic_path(
        cutoffs.labelled(features_df, "train"), feature_columns(features_df), c_values
    )
    models = dict(zip(c_values, fitted_models, strict=True))
    valid_df = cutoffs.labelled(features_df, "valid")
    avg_precision = _average_precision(
        {
            c: select_scores(model.score(valid_df), RAW_SCORE, label_col="label")
            for c, model in models.items()
        }
    )
    best_c = min(models, key=lambda c: (-avg_precision[c], c))
    models[best_c].save(spark, model_dir)
    rows = [
        (float(c), model.objective, avg_precision[c], c == best_c)
        for c, model in models.items()
    ]
    return create_local_df(
        spark, rows, "c double, objective double, valid_ap double, chosen boolean"
    )


def run_walk_forward(
    features_df: DataFrame,
    out: str,
    fold_quantiles: Sequence[float] = FOLD_QUANTILES,
    k_frac: float = FINAL_BUDGET,
    costs: Costs = Costs(),
) -> DataFrame:
    """Run walk-forward validation, scoring each fold with a model trained on all earlier data.

    Folds start at the given event-time quantiles and are numbered from 1. Writes and returns
    ``predictions``, and writes each fold's average precision, cost and savings to ``folds.json``.
    """
    spark = features_df.sparkSession
    feature_cols = feature_columns(features_df)
    _, fold_starts = time_quantiles(features_df, sorted(fold_quantiles))
    labelled_df = features_df.filter("label IS NOT NULL")
    event_time = col("event_time").cast("timestamp_ntz")

    def predict_fold(fold: int) -> DataFrame:
        start = timestamp_literal(fold_starts[fold - 1])
        model = fit_logistic(labelled_df.filter(event_time < start), feature_cols)
        fold_df = labelled_df.filter(event_time >= start)
        if fold < len(fold_starts):
            fold_df = fold_df.filter(event_time < timestamp_literal(fold_starts[fold]))
        columns = (
            f"{fold} AS fold",
            "event_id",
            "event_time",
            "bigint(label) AS y_true",
            "p_uncal",
        )
        return model.score(fold_df).selectExpr(*columns)

    fold_predictions = run_concurrently(
        spark, [partial(predict_fold, fold) for fold in range(1, len(fold_starts) + 1)]
    )
    flagged_df = flag_top_k(
        checkpoint_df(reduce(DataFrame.union, fold_predictions)),
        "p_uncal",
        k_frac,
        by=["fold"],
    )
    predictions = write_table(flagged_df.drop("rank"), f"{out}/predictions")
    _write_fold_report(predictions, costs, f"{out}/folds.json")
    return predictions


def _write_fold_report(predictions: DataFrame, costs: Costs, path: str) -> None:
    counts = predictions.groupBy("fold").agg(*confusion_counts("flagged = 1"))
    metrics_by_fold = {
        row.fold: row.asDict()
        for row in sorted(with_decision_metrics(counts, costs).collect())
    }
    avg_precision = _average_precision(
        {
            fold: select_scores(predictions.filter(f"fold = {fold}"), "p_uncal")
            for fold in metrics_by_fold
        }
    )
    report = [
        metrics | {"average_precision": avg_precision[fold]}
        for fold, metrics in metrics_by_fold.items()
    ]
    write_json(predictions.sparkSession, path, report)


def _average_precision(
    scores_by_series: Mapping[Hashable, DataFrame],
) -> dict[Hashable, float]:
    scores = Scores(scores_by_series)
    rows = (
        score_summary(score_levels(scores))
        .select("series", "average_precision")
        .collect()
    )
    # Round so that floating-point error from summation order cannot break a tie.
    return {scores.names[series]: round(value, 12) for series, value in rows}
