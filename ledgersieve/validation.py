"""Argument and schema checks that fail before any data is scanned."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise unless ``df`` has every column in ``required_cols``. ``description`` identifies it in the error message."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{description} lacks the columns {missing_cols}; it has {actual_cols}"
        )


def require_fraction(value: float, description: str) -> None:
    """Raise unless ``value`` is in (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{description} must be in (0, 1], got {value}")


def require_rate(value: float, description: str) -> None:
    """Raise unless ``value`` is in (0, 1), where its odds are finite and positive."""
    if not 0 < value < 1:
        raise ValueError(f"{description} must be in (0, 1), got {value}")


def require_choice(value: str, choices: Iterable[str], description: str) -> None:
    """Raise unless ``value`` is one of ``choices``."""
    choices = list(choices)
    if value not in choices:
        raise ValueError(f"{description} must be one of {choices}, got {value!r}")
