"""Normalize raw transactions with any supported column names to the canonical event schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, struct

from ledgersieve.functions.clock import step_to_timestamp
from ledgersieve.functions.fingerprint import IDENTITY_COLUMNS, event_fingerprint
from ledgersieve.functions.probability import uniform_hash
from ledgersieve.functions.sql import quoted
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.validation import require_fraction


class RawField(NamedTuple):
    """A required input field: its raw name, event column name, data type and accepted header aliases."""

    name: str
    event_column: str
    type: str
    spellings: tuple[str, ...]


# The eleven fields of a transaction export. Aliases are case-insensitive and listed in priority order.
RAW_FIELDS = (
    RawField("step", "step", "int", ("step",)),
    RawField("type", "event_type", "string", ("type",)),
    RawField("amount", "amount", "double", ("amount",)),
    RawField("name_orig", "entity_orig", "string", ("nameOrig", "name_orig")),
    RawField(
        "oldbalance_org",
        "oldbalance_orig",
        "double",
        ("oldbalanceOrg", "oldbalanceOrig", "oldbalance_org"),
    ),
    RawField(
        "newbalance_org",
        "newbalance_orig",
        "double",
        ("newbalanceOrig", "newbalance_org"),
    ),
    RawField("name_dest", "entity_dest", "string", ("nameDest", "name_dest")),
    RawField(
        "oldbalance_dest",
        "oldbalance_dest",
        "double",
        ("oldbalanceDest", "oldbalance_dest"),
    ),
    RawField(
        "newbalance_dest",
        "newbalance_dest",
        "double",
        ("newbalanceDest", "newbalance_dest"),
    ),
    RawField("is_fraud", "label", "int", ("isFraud", "is_fraud")),
    RawField(
        "is_flagged_fraud",
        "is_flagged_fraud",
        "int",
        ("isFlaggedFraud", "is_flagged_fraud"),
    ),
)

SAMPLE_SEED = 0.42

FLAG_COLUMNS = ("label", "is_flagged_fraud")
EVENT_COLUMNS = ("event_id", *IDENTITY_COLUMNS, *FLAG_COLUMNS, "event_time")


def resolve_fields(columns: Sequence[str]) -> dict[str, str]:
    """Map each required field to its source column, using the leftmost duplicate. Raises if a field is missing."""
    by_normalized_name = {
        column.strip().lower(): column for column in reversed(columns)
    }
    matches_by_field = {
        field.name: [
            by_normalized_name[alias.lower()]
            for alias in field.spellings
            if alias.lower() in by_normalized_name
        ]
        for field in RAW_FIELDS
    }
    missing = [name for name, matches in matches_by_field.items() if not matches]
    if missing:
        raise ValueError(
            f"the transactions lack the fields {missing}; they have {list(columns)}"
        )
    return {name: matches[0] for name, matches in matches_by_field.items()}


def conform_columns(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the required fields aliased to their raw names."""
    return raw_df.selectExpr(
        *keep,
        *[
            f"{quoted(column)} AS {name}"
            for name, column in resolve_fields(raw_df.columns).items()
        ],
    )


def to_events(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each row of a batch or stream to a canonical event, with the ``keep`` columns first.

    Rows are not filtered or deduplicated. Identical transactions share an ``event_id``, so it is not a unique key.
    """
    typed_df = conform_columns(raw_df, keep).selectExpr(
        *keep,
        *[
            f"CAST({field.name} AS {field.type}) AS {field.event_column}"
            for field in RAW_FIELDS
        ],
    )
    return with_id_and_time(typed_df).selectExpr(*keep, *EVENT_COLUMNS)


def with_id_and_time(transactions: DataFrame) -> DataFrame:
    """Derive ``event_id`` and ``event_time`` from the other event columns."""
    return transactions.withColumns(
        {"event_id": event_fingerprint(), "event_time": step_to_timestamp(col("step"))}
    )


def sample_rows(df: DataFrame, fraction: float, seed: float = SAMPLE_SEED) -> DataFrame:
    """Sample each row with probability ``fraction``.

    Sampling uses a hash of the seed and the row, so it is deterministic across repartitioning and
    retries. Identical rows are kept or dropped together.
    """
    require_fraction(fraction, "the sample fraction")
    return (
        df if fraction == 1 else df.filter(uniform_hash(seed, struct("*")) < fraction)
    )


def _event_order() -> list[Column]:
    return [asc_nulls_last("event_time"), asc("event_id")]


def sort_by_time(events: DataFrame) -> DataFrame:
    """Sort events or feature rows by time, then id."""
    return events.orderBy(*_event_order())


def preview(events: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` events or feature rows, ordered by time, then id."""
    return sort_by_time(events).limit(num_rows)


def with_event_position(events: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number ordered by time, then id."""
    return rank_rows(events, _event_order(), name="position")
