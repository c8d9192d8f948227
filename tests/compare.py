"""Helpers for comparing results regardless of row order and for running the library's SQL statements."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.sources.schemas import INPUT_SCHEMAS
from oddsmith.statements import build_statement


def run_statement(input_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dictionaries."""
    return _as_arrow(result).to_pylist()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    rows = (
        [row.values() for row in records(result)]
        if isinstance(result, DataFrame | pa.Table)
        else result
    )

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_strip_timezone, row)) for row in rows), key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert the rows match in any order, including duplicates. Floats may differ by the relative ``tolerance``."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_statement(
    actual: DataFrame | pa.Table, input_dir: str | Path, name: str
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of the named SQL statement."""
    actual_table = _as_arrow(actual)
    expected_table = run_statement(input_dir, name)
    assert [(field.name, field.type.id) for field in actual_table.schema] == [
        (field.name, field.type.id) for field in expected_table.schema
    ]
    assert_same_rows(actual_table, expected_table)
