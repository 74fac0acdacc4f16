"""Build the feature table: one row of 24 features per event."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from ledgersieve.functions.fingerprint import IDENTITY_COLUMNS
from ledgersieve.functions.sql import content_hash, numeric
from ledgersieve.functions.transaction import TRANSACTION_FEATURES, transaction_features
from ledgersieve.operators.history import (
    ACCOUNT,
    PAIR,
    RECEIVER,
    SENDER,
    explode_by_side,
    last_seen,
    with_history,
)
from ledgersieve.operators.skew import join_lookup, narrow_to_keys
from ledgersieve.sources.daily_table import (
    Day,
    distinct_days,
    events_between,
    events_on,
    on_days,
    with_event_date,
    with_neighbours,
)
from ledgersieve.sources.storage import checkpoint_df

KEY_COLUMNS = ("event_id", "event_time", "step", "label")
FEATURE_COLUMNS = (
    "amount",
    *TRANSACTION_FEATURES,
    *SENDER.columns,
    *RECEIVER.columns,
    *PAIR.columns,
)

# Identifier and label columns of a feature table, which are never used as model inputs.
NON_FEATURE_COLUMNS = (
    "event_id",
    "event_time",
    "label",
    "step",
    "event_type",
    "entity_orig",
    "entity_dest",
)

# The id skips nulls, so distinct rows can collide. A content hash keeps their order deterministic.
_TIE_BREAK_COLUMNS = ("event_id", "label", "_content")


def build_features(
    events: DataFrame,
    keep: Sequence[str] = (),
    tie_break: Sequence[str] = _TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Build the 28-column feature table, followed by the event columns in ``keep``.

    ``tie_break`` orders an account's events within one step, for the recency features.
    """
    return (
        with_history(
            events.withColumn("_content", expr(content_hash(IDENTITY_COLUMNS))),
            tie_break=tie_break,
        )
        .withColumns(transaction_features())
        .selectExpr(*KEY_COLUMNS, *FEATURE_COLUMNS, *keep)
    )


def build_features_for_days(
    events: DataFrame, days: Collection[Day], last_seen_df: DataFrame | None = None
) -> DataFrame:
    """Compute the :func:`build_features` rows for ``days``, windowing only those days and the day before each.

    Other events affect only recency. ``last_seen_df``, if given, holds each account's :func:`last_seen` step
    before the first windowed day, which avoids reading any older events.
    """
    context = events_on(events, with_neighbours(days, -1)).drop("event_date")
    features = build_features(
        _add_recency_placeholders(context, events, days, context, last_seen_df)
    )
    return events_on(features, days)


def build_features_for_new_events(
    new_events: DataFrame, events: DataFrame
) -> DataFrame:
    """Build features for ``new_events`` as a full build with ``events`` would, windowing only the affected accounts."""
    days = distinct_days(new_events)
    recent_events = events_on(events, with_neighbours(days, -1))
    for key in PAIR.key:
        recent_events = join_lookup(
            recent_events,
            new_events.select(key, lit(True).alias(f"_{key}")).distinct(),
            [key],
        )
    context = recent_events.filter("_entity_orig OR _entity_dest").selectExpr(
        *new_events.columns, "false AS _new"
    )
    context = context.union(new_events.withColumn("_new", lit(True)))
    return (
        build_features(
            _add_recency_placeholders(checkpoint_df(context), events, days, new_events),
            ["_new"],
        )
        .filter("_new")
        .drop("_new")
    )


def _add_recency_placeholders(
    context: DataFrame,
    events: DataFrame,
    days: Collection[Day],
    wanted: DataFrame,
    last_seen_df: DataFrame | None = None,
) -> DataFrame:
    """Add placeholder rows for the ``wanted`` accounts' last-seen steps before and between the context days.

    Each placeholder has a synthetic counterparty that matches no real account, so it affects only one side's history.
    """
    context_days = with_neighbours(days, -1) - {None}
    if not context_days:
        return context
    if last_seen_df is None:
        last_seen_df = last_seen(
            explode_by_side(events_between(events, end_day=min(context_days)), "step")
        )
    if len(context_days) <= max(context_days) - min(context_days):
        gap_events = with_event_date(
            events_between(events, min(context_days), max(context_days))
        ).filter(~on_days(context_days))
        last_seen_df = last_seen_df.union(
            last_seen(explode_by_side(gap_events, "step"), daily=True)
        )
    synthetic_account_sql = f"concat_ws(':', '{uuid.uuid4()}', account)"
    entity_exprs = [
        f"if(side = '{side}', account, {synthetic_account_sql}) AS entity_{side}"
        for side in ("orig", "dest")
    ]
    placeholders = checkpoint_df(
        narrow_to_keys(last_seen_df, explode_by_side(wanted), ACCOUNT.key).selectExpr(
            "step", *entity_exprs
        )
    )
    return context.unionByName(placeholders, allowMissingColumns=True)


def feature_columns(table: DataFrame) -> list[str]:
    """Return the model input columns in schema order. Raises if there are none or any is not numeric or boolean."""
    features = [
        field
        for field in table.schema
        if field.name not in NON_FEATURE_COLUMNS and not _is_partition_column(field)
    ]
    if not features:
        raise ValueError(f"the table has no feature column, only {table.columns}")
    unsupported_columns = [
        field.name
        for field in features
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if unsupported_columns:
        raise ValueError(
            f"features must be numeric or boolean, but {unsupported_columns} are not"
        )
    return [field.name for field in features]


def _is_partition_column(field: StructField) -> bool:
    """Return whether ``field`` is the date partition column added by daily feature builds."""
    return field.name == "event_date" and isinstance(field.dataType, DateType)


def feature_matrix(table: DataFrame) -> DataFrame:
    """Select the id, time, label and a ``features`` array of doubles, with null for missing values."""
    features_sql = ", ".join(map(numeric, feature_columns(table)))
    return table.selectExpr(
        "event_id", "event_time", "label", f"array({features_sql}) AS features"
    )
