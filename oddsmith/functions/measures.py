"""Aggregates and ratios shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(values), lit(0))


def totals(*columns: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def outcome_counts(target: str) -> list[Column]:
    """Return the ``loans``, ``labeled`` and ``bads`` aggregates for a nullable 0/1 target."""
    return [
        F.count("*").alias("loans"),
        F.count(target).alias("labeled"),
        total(target).alias("bads"),
    ]


def weighted_mean(values: Column | str, weights: Column | str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    values = _to_column(values)
    weights = _to_column(weights)
    return try_divide(
        F.sum(values.cast("double") * weights), F.sum(when(values.isNotNull(), weights))
    )


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio as a percentage, rounded half up, or null if ``denominator`` is 0."""
    return F.round(try_divide(_to_column(numerator) * 100.0, denominator), decimals)


def decimal_mean(value_total: Column | str, count: Column | str) -> Column:
    """Divide a decimal total by a count to 15 decimal places, so that later rounding handles exact ties correctly."""
    return try_divide(
        _to_column(value_total).try_cast("decimal(32,9)"),
        _to_column(count).cast("decimal(20,0)"),
    )


def concat_sorted_distinct(values: Column | str) -> Column:
    """Return the distinct values of a low-cardinality column as a sorted, comma-separated string."""
    return array_join(sort_array(collect_set(values)).cast("array<string>"), ",")
