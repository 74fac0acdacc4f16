"""Rolling counts and amounts per receiver and hour, updated when late rows arrive.

The output table serves as the state, because a state store is read by key and a late row needs the
surrounding 48 hours. Each micro-batch therefore reads the affected days and their adjacent days.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from ledgersieve.functions.clock import step_to_timestamp
from ledgersieve.operators.events import to_events
from ledgersieve.operators.history import (
    LOOKBACK_HOURS,
    RECEIVER,
    hourly_totals,
    past,
    velocity_features,
)
from ledgersieve.operators.skew import narrow_to_keys
from ledgersieve.sources.daily_table import distinct_days, with_neighbours
from ledgersieve.sources.storage import checkpoint_df
from ledgersieve.streaming.runtime import StreamJob
from ledgersieve.streaming.sinks import UpsertTable, revise_table

_SCHEMA = """
    entity_dest string, step bigint, n bigint, amount double,
    dest_cnt_1h bigint, dest_cnt_6h bigint, dest_cnt_24h bigint, dest_amt_sum_24h double"""


def track_receiver_velocity(
    raw_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Maintain one row per receiver and step, with that hour's ``n`` and ``amount`` and its history features."""
    events = (
        to_events(raw_df)
        .filter("step IS NOT NULL")
        .select(*RECEIVER.key, "step", "amount")
    )
    table = UpsertTable(
        raw_df.sparkSession,
        f"{output_dir}/table",
        _SCHEMA,
        [*RECEIVER.key, "step"],
        by_day=True,
    )
    return revise_table(events, table, partial(revised_hours, table), output_dir, every)


def revised_hours(table: UpsertTable, events: DataFrame, batch_id: int) -> DataFrame:
    """Recompute the rows affected by new events: each event's own hour and the following 24 hours."""
    hourly_df = hourly_totals(events, RECEIVER.key).withColumn("is_new", lit(True))
    if batch_id:
        incoming_df = checkpoint_df(hourly_df)
        days = with_neighbours(
            distinct_days(
                incoming_df.withColumn("event_time", step_to_timestamp(col("step")))
            ),
            -1,
            1,
        )
        existing_df = table.read(
            batch_id,
            days,
            partial(narrow_to_keys, wanted=incoming_df, keys=RECEIVER.key),
        )
        combined_df = incoming_df.union(
            existing_df.selectExpr(*RECEIVER.key, "step", "n", "amount", "false")
        )
        hourly_df = hourly_totals(
            combined_df, RECEIVER.key, expr("bool_or(is_new) AS is_new"), rows="n"
        )
    is_changed = bool_or("is_new").over(
        past(RECEIVER.key, LOOKBACK_HOURS).rangeBetween(-LOOKBACK_HOURS, 0)
    )
    features = velocity_features(RECEIVER, RECEIVER.key, rows="n")
    return (
        hourly_df.withColumns({**features, "changed": is_changed})
        .filter("changed")
        .drop("is_new", "changed")
    )
