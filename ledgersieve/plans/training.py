"""Train the logistic and tree models on a chronological split of any feature table.

A run writes to its output directory:

- ``training.json`` with its features, options and cutoffs, and ``split_summary.json``
- ``logit_preds_<split>.parquet`` and ``tree_preds_<split>.parquet`` for validation and test
- ``models/logistic`` and ``models/hgb``
- ``metrics.json``, and ``threshold.json`` for the calibrated logistic model
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersieve.functions.clock import format_micros
from ledgersieve.models.calibration import CALIBRATORS, fit_calibrator
from ledgersieve.models.logistic import fit_logistic
from ledgersieve.models.newton import MAX_ITERATIONS
from ledgersieve.models.saved import Model
from ledgersieve.models.trees import TreeModel, TreeOptions
from ledgersieve.operators.comparison import combine_scores, quality_table
from ledgersieve.operators.curves import (
    COARSE_GRID_STEPS,
    cost_curve,
    score_levels,
    threshold_grid,
)
from ledgersieve.operators.decisions import Costs
from ledgersieve.operators.features import feature_columns
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.operators.splits import (
    SPLIT_QUANTILES,
    Cutoffs,
    validate_splits,
    summarize_splits,
)
from ledgersieve.session import run_concurrently
from ledgersieve.sources.predictions import (
    CONTEXT_COLUMNS,
    HELD_OUT_SPLITS,
    LOGISTIC,
    TREES,
    PredictionFolder,
)
from ledgersieve.sources.storage import (
    collect_single_row,
    checkpoint_df,
    materialize_summary,
    write_json,
    write_table,
)
from ledgersieve.validation import require_choice, require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingOptions:
    """Split quantiles, logistic settings (inverse regularization strength ``c``, calibration) and tree hyperparameters."""

    quantiles: tuple[float, float] = SPLIT_QUANTILES
    c: float = 1.0
    max_iterations: int = MAX_ITERATIONS
    calibration: str = "sigmoid"
    trees: TreeOptions = TreeOptions()
    costs: Costs = Costs()

    def __post_init__(self) -> None:
        require_choice(self.calibration, CALIBRATORS, "the calibration")


def model_folder(out: str, model_name: str) -> str:
    """Return a model's path under the training output directory ``out``."""
    return f"{out}/models/{model_name}"


def train_models(
    features_df: DataFrame,
    out: str,
    models: Sequence[str] = (LOGISTIC, TREES),
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Fit and save ``models``, write their held-out predictions, and return quality metrics for those predictions."""
    spark = features_df.sparkSession
    for model_name in models:
        require_choice(model_name, (LOGISTIC, TREES), "the model")
    feature_cols = feature_columns(features_df)
    context_cols = CONTEXT_COLUMNS if TREES in models else ()
    require_columns(
        features_df,
        ["event_id", "event_time", "label", *context_cols],
        "the feature table",
    )
    cutoffs = Cutoffs.of(features_df, options.quantiles).require_increasing()
    write_split_summary(features_df, cutoffs, f"{out}/split_summary.json")
    settings = {
        "models": list(models),
        "features": feature_cols,
        "cutoffs": asdict(cutoffs),
        **asdict(options),
    }
    write_json(
        spark,
        f"{out}/training.json",
        settings | {"t1": format_micros(cutoffs.t1), "t2": format_micros(cutoffs.t2)},
    )
    predictions = PredictionFolder(spark, out)

    def train_model(model_name: str) -> None:
        log.info("fitting the %s model on %d features", model_name, len(feature_cols))
        model = fit_model(features_df, cutoffs, model_name, options)

        def write_predictions(split: str) -> None:
            predictions.write(
                model.score(cutoffs.labelled(features_df, split)), model_name, split
            )

        save_model = partial(model.save, spark, model_folder(out, model_name))
        run_concurrently(
            spark,
            [
                save_model,
                *[partial(write_predictions, split) for split in HELD_OUT_SPLITS],
            ],
        )

    run_concurrently(
        spark,
        [partial(train_model, model_name) for model_name in dict.fromkeys(models)],
    )

    scores = combine_scores(
        {model_name: predictions.read_splits(model_name) for model_name in models}
    )
    levels = checkpoint_df(score_levels(scores))
    report_writers = [
        partial(_write_quality_metrics, scores, levels, f"{out}/metrics.json")
    ]
    if LOGISTIC in models:
        valid_levels = levels.filter(
            col("series") == scores.series((LOGISTIC, "p_cal", "valid"))
        )
        report_writers.append(
            partial(
                _write_best_percentile_threshold,
                valid_levels,
                f"{out}/threshold.json",
                options.costs,
            )
        )
    metrics, *_ = run_concurrently(spark, report_writers)
    return metrics


def fit_model(
    features_df: DataFrame,
    cutoffs: Cutoffs,
    model_name: str,
    options: TrainingOptions = TrainingOptions(),
) -> Model:
    """Fit one model on the training split. The logistic model is then calibrated on the validation split."""
    require_choice(model_name, (LOGISTIC, TREES), "the model")
    feature_cols = feature_columns(features_df)
    train_df = cutoffs.labelled(features_df, "train")
    if model_name == TREES:
        return TreeModel.fit(train_df, feature_cols, options.trees)
    model = fit_logistic(train_df, feature_cols, options.c, options.max_iterations)
    return model.calibrated(cutoffs.labelled(features_df, "valid"), options.calibration)


def calibrate_predictions(
    valid_df: DataFrame, test_df: DataFrame, method: str, calibrator_dir: str
) -> DataFrame:
    """Fit a calibrator on the raw scores of ``valid_df``, save it, and return ``test_df`` with ``p_cal``."""
    calibrator = fit_calibrator(valid_df, method)
    calibrator.save(valid_df.sparkSession, calibrator_dir)
    return calibrator.transform(test_df)


def write_splits(
    df: DataFrame, path: str, quantiles: tuple[float, float] = SPLIT_QUANTILES
) -> DataFrame:
    """Write ``df`` with all its columns, partitioned by chronological split (``split=<name>``)."""
    cutoffs = Cutoffs.of(df, quantiles).require_increasing()
    return write_table(cutoffs.assign(df), path, partition_by="split")


def write_split_summary(df: DataFrame, cutoffs: Cutoffs, path: str) -> DataFrame:
    """Write the split summary as JSON and return it. Raises if the splits overlap in time."""
    summary = materialize_summary(summarize_splits(cutoffs.assign(df)))
    write_json(df.sparkSession, path, validate_splits(summary))
    return summary


def write_coarse_threshold(
    valid_df: DataFrame, path: str, costs: Costs = Costs(), score_col: str = "p_cal"
) -> DataFrame:
    """Write the minimum-cost threshold among the 1st to 99th percentiles as JSON, and return it as one row."""
    return _write_best_percentile_threshold(
        score_levels(Scores({"valid": select_scores(valid_df, score_col)})), path, costs
    )


def _write_best_percentile_threshold(
    levels: DataFrame, path: str, costs: Costs
) -> DataFrame:
    grid = threshold_grid(levels, COARSE_GRID_STEPS, interior=True)
    best_df = materialize_summary(
        cost_curve(grid, costs)
        .filter("is_best")
        .select("threshold", "fp", "fn", "cost")
    )
    write_json(levels.sparkSession, path, collect_single_row(best_df).asDict())
    return best_df


def _write_quality_metrics(scores: Scores, levels: DataFrame, path: str) -> DataFrame:
    metrics = materialize_summary(quality_table(scores, levels))
    write_json(scores.spark, path, [row.asDict() for row in sorted(metrics.collect())])
    return metrics
