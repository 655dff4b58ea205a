"""Compare a query's result with DuckDB's, regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, within floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by exact-valued columns first so floating-point error cannot change the order."""
    is_inexact = [
        pa.types.is_floating(dtype) or pa.types.is_list(dtype)
        for dtype in table.schema.types
    ]
    column_order = sorted(range(table.num_columns), key=is_inexact.__getitem__)
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [_sort_key(row[column]) for column in column_order]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
