"""Helpers for building SQL expression strings.

Each ``Column`` operation is a call into the JVM, which adds up to seconds for an expression over
dozens of features. A SQL string needs only one call, so long or repeated expressions use SQL.
"""

from collections.abc import Iterable


def literal(value: float | int | str | None) -> str:
    """Format a value as a SQL literal. Doubles round-trip exactly, including infinities."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"{value}L"


def literal_array(values: Iterable) -> str:
    """Format values as a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def content_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of ``columns``. Unlike plain ``xxhash64``, it is sensitive to null positions."""
    return f"xxhash64({', '.join(f'isnull({column}), {column}' for column in map(quoted, columns))})"


def literal_at(values: Iterable, index: str) -> str:
    """Return SQL that selects a literal from ``values`` by the zero-based ``index`` column."""
    return f"{literal_array(values)}[{index}]"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def numeric(name: str) -> str:
    """Return SQL that casts a feature column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), double(NULL))"
