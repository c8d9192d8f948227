"""Quoting helpers for generated SQL expressions.

A long ``CASE`` costs one JVM call when written as a SQL string, but several calls per branch when
built from ``Column`` objects. Parsers and bin lookups are therefore generated as SQL strings.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

Scalar = str | int | float | datetime.date

_CHARS_TO_ESCAPE = frozenset("'\\$")


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_literal(value: Scalar) -> str:
    """Format a string, bigint, double or date literal. Strings the parser might interpret are hex-encoded."""
    if isinstance(value, str):
        if _CHARS_TO_ESCAPE.isdisjoint(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return f"{value:d}L"


def sql_literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)
