"""Diagnostics for fitted models: boosting learning curves and permutation feature importance."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    xxhash64,
)

from ledgersieve.functions.sql import numeric, quoted
from ledgersieve.models.boosting import log_odds, to_bins
from ledgersieve.models.saved import Model
from ledgersieve.models.trees import TreeModel, tree_inputs
from ledgersieve.operators.curves import score_levels, score_summary
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.sources.predictions import RAW_SCORE
from ledgersieve.sources.storage import ScratchSpace, create_local_df, write_table
from ledgersieve.tuning import num_shuffle_partitions
from ledgersieve.validation import require_columns

PLATEAU_ROUNDS = 10
PLATEAU_MIN_DELTA = 1e-7

_CURVE_SCHEMA = """
    round int, train_fraud_rate double, train_mean_p double, train_log_loss double,
    valid_log_loss double, valid_brier double, baseline_log_loss double, plateau boolean"""
_IMPORTANCE_SCHEMA = "feature string, n bigint, base_ap double, shuffled_ap double, ap_drop double, rank int"


def learning_curve(
    model: TreeModel, train_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Compute probability metrics per boosting round, in one pass over each DataFrame's labelled rows.

    The baseline always predicts the training fraud rate. ``plateau`` is true when the validation loss
    has not improved in the last ``PLATEAU_ROUNDS`` rounds.
    """
    train_rates, mean_p, train_loss, _ = _mean_metrics_by_round(model, train_df)
    valid_rates, _, valid_loss, valid_brier = _mean_metrics_by_round(model, valid_df)
    baseline = -valid_rates[0] * math.log(train_rates[0]) - (
        1 - valid_rates[0]
    ) * math.log1p(-train_rates[0])
    metrics = zip(train_rates, mean_p, train_loss, valid_loss, valid_brier, strict=True)
    rows = [
        (round_num, *row, baseline, is_plateau(valid_loss[:round_num]))
        for round_num, row in enumerate(metrics, 1)
    ]
    return create_local_df(train_df.sparkSession, rows, _CURVE_SCHEMA)


def is_plateau(losses: Sequence[float]) -> bool:
    """Return whether the last ``PLATEAU_ROUNDS`` losses improve on the preceding one by at most ``PLATEAU_MIN_DELTA``."""
    return (
        len(losses) > PLATEAU_ROUNDS
        and losses[-PLATEAU_ROUNDS - 1] - min(losses[-PLATEAU_ROUNDS:])
        <= PLATEAU_MIN_DELTA
    )


def _mean_metrics_by_round(model: TreeModel, df: DataFrame) -> list[list[float]]:
    """Return the mean label, probability, log loss and squared error after each boosting round."""
    require_columns(df, model.features, "the table to score")
    edges, trees = model.edges, model.trees

    def sum_partition_metrics(batches):
        sums, count = np.zeros((4, len(trees))), 0
        for batch in batches:
            label, bins, margin = (
                batch["label"].to_numpy(),
                to_bins(edges, batch.columns[1:]),
                0.0,
            )
            for totals, tree in zip(sums.T, trees, strict=True):
                margin = log_odds([tree], bins, margin)
                softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
                p = np.exp(margin - softplus)
                totals += [
                    values.sum()
                    for values in (
                        label,
                        p,
                        softplus - label * margin,
                        (p - label) ** 2,
                    )
                ]
            count += len(batch)
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "part": sums.ravel(),
                "n": np.full(sums.size, count),
            }
        )

    partial_sums_df = df.select("label", *tree_inputs(model.features)).mapInArrow(
        sum_partition_metrics, "cell bigint, part double, n bigint"
    )
    means = (
        partial_sums_df.filter("n > 0")
        .groupBy("cell")
        .agg(expr("sum(part) / sum(n)"))
        .toArrow()
        .sort_by("cell")
    )
    if not means.num_rows:
        raise ValueError("a learning curve needs labelled training and validation rows")
    return means.column(1).to_numpy().reshape(4, -1).tolist()


def permutation_importance(model: Model, df: DataFrame, seed: int = 0) -> DataFrame:
    """Rank the model's features by the drop in average precision when each one is permuted.

    All features share one permutation of the labelled rows, so the original and permuted rows are joined
    once and all variants are scored in one pass.
    """
    spark, features = df.sparkSession, model.features
    require_columns(df, ["label", *features], "the feature table")
    labelled_df = df.filter("label IS NOT NULL").selectExpr(
        "label", f"array({', '.join(map(numeric, features))}) AS own"
    )
    with ScratchSpace(spark, "importance") as scratch:
        labelled_df = scratch.stage(
            rank_rows(
                labelled_df, [xxhash64("own"), col("own"), col("label")], name="place"
            ),
            "rows",
        )
        permuted_df = rank_rows(labelled_df, [xxhash64("place", lit(seed))]).selectExpr(
            "rank AS place", "own AS donated"
        )
        scores_df = _score_variants(
            model,
            labelled_df.join(permuted_df, "place").repartition(
                num_shuffle_partitions(spark), "place"
            ),
        )
        n, ap_by_variant = _average_precisions(
            write_table(scores_df, scratch.path("scores"), partition_by="variant")
        )
    base_ap = ap_by_variant[-1]
    ranked = sorted(
        (ap_by_variant[i] - base_ap, name, ap_by_variant[i])
        for i, name in enumerate(features)
    )
    rows = [
        (name, n, base_ap, shuffled_ap, base_ap - shuffled_ap, rank)
        for rank, (_, name, shuffled_ap) in enumerate(ranked, 1)
    ]
    return create_local_df(spark, rows, _IMPORTANCE_SCHEMA)


def _score_variants(model: Model, joined_df: DataFrame) -> DataFrame:
    """Score each row on its original features (``variant`` -1), then with each feature permuted in turn."""
    if isinstance(model, TreeModel):
        # Use an outer explode: otherwise Spark scores every row again just to check that the array is non-empty.
        scores_df = joined_df.select(
            "label", model.swapped_log_odds("own", "donated").alias("scores")
        )
        scores_df = scores_df.select("label", posexplode_outer("scores"))
        return scores_df.selectExpr(
            "label", f"col AS {RAW_SCORE}", "pos - 1 AS variant"
        )
    features = model.features
    feature_exprs = [
        f"if(_variant = {i}, donated[{i}], own[{i}]) AS {quoted(name)}"
        for i, name in enumerate(features)
    ]
    variants_df = joined_df.withColumn(
        "_variant", explode(sequence(lit(-1), lit(len(features) - 1)))
    )
    scores_df = model.score(variants_df.selectExpr("label", "_variant", *feature_exprs))
    return scores_df.selectExpr("label", RAW_SCORE, "_variant AS variant")


def _average_precisions(scores_df: DataFrame) -> tuple[int, dict[int, float]]:
    """Return the row count and average precision per variant. Variants with identical scores are evaluated once."""
    checksum = F.sum(xxhash64("label", RAW_SCORE).cast("decimal(20)"))
    checksums = dict(scores_df.groupBy("variant").agg(checksum).collect())
    if not checksums:
        raise ValueError("the feature table has no labelled row")
    distinct_scores = Scores(
        {
            checksum: select_scores(
                scores_df.filter(col("variant") == variant),
                RAW_SCORE,
                label_col="label",
            )
            for variant, checksum in checksums.items()
        }
    )
    summaries = {
        distinct_scores.names[row.series]: row
        for row in score_summary(score_levels(distinct_scores)).collect()
    }
    ap_by_variant = {
        variant: summaries[checksum].average_precision
        for variant, checksum in checksums.items()
    }
    return summaries[checksums[-1]].n, ap_by_variant
