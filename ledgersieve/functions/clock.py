"""Conversions between steps, days, timezone-naive timestamps and epoch microseconds.

All conversions use interval arithmetic, so results are independent of the session time zone. A step is
any 32-bit hour offset, which can far exceed Python's maximum year of 9999. Days are therefore
represented as integer offsets from 2020-01-01, the same origin as steps.
"""

import datetime
import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    translate,
)

SECONDS_PER_STEP = 3600.0
MICROS_PER_STEP = 3_600_000_000
STEPS_PER_DAY = 24

_BASE_DATE = datetime.date(2020, 1, 1)
_BASE_TIMESTAMP = f"TIMESTAMP_NTZ '{_BASE_DATE}'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_DAYS_IN_400_YEARS = 146_097


def step_to_timestamp(step: Column) -> Column:
    """Convert ``step`` to the timestamp at the start of its hour."""
    return expr(_BASE_TIMESTAMP) + expr("INTERVAL '1' HOUR") * step


def idle_seconds(step: Column, previous_step: Column) -> Column:
    """Return the seconds elapsed from ``previous_step`` to ``step``, or -1 if either is null."""
    return coalesce((step.cast("long") - previous_step) * SECONDS_PER_STEP, lit(-1.0))


def to_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp.cast("timestamp_ntz") - expr(_EPOCH), expr(_MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros.cast("long")


def timestamp_literal(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp constant that supports predicate pushdown."""
    return from_micros(lit(micros))


def first_step_at_or_after(micros: int) -> int:
    """Return the first step that starts at or after ``micros`` (epoch microseconds)."""
    return (
        math.ceil(Fraction(micros, MICROS_PER_STEP))
        + day_number(datetime.date(1970, 1, 1)) * STEPS_PER_DAY
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string."""
    return translate(timestamp.cast("string"), " ", "T")


def event_date() -> Column:
    """Return the calendar date of the ``event_time`` column."""
    return col("event_time").cast("date")


def to_day_number(date: Column) -> Column:
    """Convert a date column to days since 2020-01-01."""
    return datediff(date, expr(f"DATE '{_BASE_DATE}'"))


def day_number(date: datetime.date) -> int:
    """Convert a Python date to days since 2020-01-01."""
    return (date - _BASE_DATE).days


def format_day(day: int) -> str:
    """Format a day number as an ISO 8601 date, matching Spark. Relies on the 400-year Gregorian cycle."""
    cycles, remaining_days = divmod(day, _DAYS_IN_400_YEARS)
    date = _BASE_DATE + datetime.timedelta(days=remaining_days)
    year = date.year + 400 * cycles
    return (
        f"{year:04d}-{date:%m-%d}" if 0 <= year <= 9999 else f"{year:+05d}-{date:%m-%d}"
    )


def format_micros(micros: int) -> str:
    """Format epoch microseconds as an ISO 8601 timestamp."""
    days, micros_of_day = divmod(micros, STEPS_PER_DAY * MICROS_PER_STEP)
    time = (
        datetime.datetime.min + datetime.timedelta(microseconds=micros_of_day)
    ).time()
    return (
        f"{format_day(days + day_number(datetime.date(1970, 1, 1)))}T{time.isoformat()}"
    )
