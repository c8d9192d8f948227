"""Strict parsers for raw text fields. Invalid input becomes null instead of raising an error.

Spark's built-in casts are too lenient here (they accept exponents and control characters) and its
``trim`` only removes spaces. Most fields are clean and trimming Unicode whitespace is expensive,
so every parser except :func:`code` tries the untrimmed value first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from oddsmith.functions.literals import sql_literal, quote_identifier

# Characters with the Unicode White_Space property.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# In Java regular expressions, \d matches only ASCII digits.
_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_MONTH = r"(?!0000)\d{4}(?:0[1-9]|1[0-2])"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {sql_literal(_WHITE_SPACE)})"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^{pattern}\z'"


def _trimmed_if_matches_sql(column: str, pattern: str) -> str:
    """Build SQL that returns the trimmed text if it matches the pattern, and null otherwise."""
    raw = quote_identifier(column)
    branches = " ".join(
        f"WHEN {_full_match_sql(expr, pattern)} THEN {expr}"
        for expr in (raw, _trim_sql(raw))
    )
    return f"CASE {branches} END"


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    raw = quote_identifier(column)
    last_byte = f"substring(BINARY({raw}), -1)"
    ends_are_visible_ascii = (
        f"{raw} >= '!' AND {raw} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    )
    return F.expr(f"IF({ends_are_visible_ascii}, {raw}, {_trim_sql(raw)})")


def trim_to_null(column: str) -> Column:
    """Trim text of any length, returning null if the result is empty."""
    return nullif(trim_whitespace(column), lit(""))


def code(column: str, not_available: str = "") -> Column:
    """Trim a short code, mapping the ``not_available`` sentinel to null."""
    return F.expr(
        f"nullif({_trim_sql(quote_identifier(column))}, {sql_literal(not_available)})"
    )


def integer(column: str, not_available: str | None = None) -> Column:
    """Parse optionally signed ASCII digits as a bigint, mapping the ``not_available`` sentinel to null."""
    sentinel_lookahead = rf"(?!{not_available}\z)" if not_available else ""
    return F.expr(
        f"try_cast({_trimmed_if_matches_sql(column, sentinel_lookahead + _INTEGER)} AS BIGINT)"
    )


def parse_decimal(column: str, precision: int) -> Column:
    """Parse digits with an optional sign and decimal point, rounding to nine decimal places."""
    return F.expr(
        f"try_cast({_trimmed_if_matches_sql(column, _DECIMAL)} AS DECIMAL({precision}, 9))"
    )


def month(column: str) -> Column:
    """Parse ``YYYYMM`` as the first day of that month."""
    return F.expr(
        f"DATE(overlay({_trimmed_if_matches_sql(column, _MONTH)} PLACING '-' FROM 5 FOR 0))"
    )


def is_valid_month(column: str) -> Column:
    """Return whether :func:`month` can parse the text, or null for null input."""
    raw = quote_identifier(column)
    return F.expr(
        f"{_full_match_sql(raw, _MONTH)} OR {_full_match_sql(_trim_sql(raw), _MONTH)}"
    )
