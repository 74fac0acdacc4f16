"""Inference with a saved model. These jobs do not fit models or read labels."""

from pyspark.sql import DataFrame

from ledgersieve.models.saved import Model, load_model
from ledgersieve.operators.budgets import FINAL_BUDGET
from ledgersieve.operators.features import build_features_for_new_events
from ledgersieve.operators.feed import new_transactions
from ledgersieve.operators.queues import flag_top_k
from ledgersieve.sources.daily_table import distinct_days, events_on
from ledgersieve.sources.predictions import RAW_SCORE
from ledgersieve.sources.storage import checkpoint_df, write_table

_SCORE_COLUMNS = (RAW_SCORE, "p_uncal", "p_cal")
_DELIVERY_CONTEXT_COLUMNS = ("amount", "orig_cnt_24h", "dest_cnt_24h", "pair_cnt_24h")


def score_rows(model: Model, features_df: DataFrame) -> DataFrame:
    """Return the event id, event time and all model scores for a batch or streaming DataFrame of features."""
    scores = model.score(features_df)
    return scores.select(
        "event_id",
        "event_time",
        *[name for name in _SCORE_COLUMNS if name in scores.columns],
    )


def score_table(features_df: DataFrame, model_dir: str, path: str) -> DataFrame:
    """Score every row of a feature table and write the scores. Raises if a required feature is missing."""
    return write_table(
        score_rows(load_model(features_df.sparkSession, model_dir), features_df), path
    )


def score_deliveries(
    events: DataFrame,
    messages: DataFrame,
    model_dir: str,
    out: str,
    k_frac: float = FINAL_BUDGET,
) -> DataFrame:
    """Score the transactions that are in ``messages`` but not in ``events``, and flag the top ``k_frac``.

    History features cover both ``events`` and the new transactions. Writes ``scores`` and ``review_queue``
    under ``out`` and returns the scores.
    """
    model = load_model(events.sparkSession, model_dir)
    new_events = checkpoint_df(
        new_transactions(events_on(events, distinct_days(messages)), messages)
    )
    features_df = build_features_for_new_events(new_events, events)
    scores = model.score(features_df).select(
        "event_id", "event_time", *_DELIVERY_CONTEXT_COLUMNS, RAW_SCORE
    )
    if not new_events.isEmpty():
        flagged_df = flag_top_k(checkpoint_df(scores), RAW_SCORE, k_frac)
    else:
        flagged_df = scores.filter("false").selectExpr(
            "*", "0 AS flagged", "bigint(NULL) AS rank"
        )
    stored_scores = write_table(flagged_df, f"{out}/scores")
    write_table(
        stored_scores.filter("flagged = 1").select("rank", *scores.columns),
        f"{out}/review_queue",
    )
    return stored_scores
