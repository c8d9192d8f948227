"""Label formatting for reports and charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    pmod,
    substr,
    substring,
    upper,
    when,
)


def map_labels(column: str, labels: Mapping[str, str], otherwise: Column) -> Column:
    """Map values to their labels, falling back to ``otherwise`` for unmapped values."""
    return coalesce(
        *[when(col(column) == value, label) for value, label in labels.items()],
        otherwise,
    )


def strip_sort_prefix(column: str) -> Column:
    """Remove the sort prefix (a digit and a space) from a label such as ``1 Train``."""
    return substr(column, lit(3))


def capitalise_first(column: str) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return concat(upper(substring(column, 1, 1)), substr(column, lit(2)))


def format_short_year(column: str) -> Column:
    """Format a year with two digits, e.g. 2006 as ``'06``."""
    return format_string("'%02d", pmod(column, lit(100)))
