"""Helpers for comparing tables regardless of row order and running SQL over a data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def get_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows in a deterministic order. Doubles are compared last so rounding errors don't reorder rows."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = get_sorted_rows(actual)
    expected = get_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(actual, expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
