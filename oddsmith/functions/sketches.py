"""Mergeable sketches for approximate percentiles and distinct counts.

Every scan task yields one sketch per group, so with many thousands of tasks a single merge would be a
bottleneck. Aggregate in two stages: add :func:`task_group` to the grouping keys, then merge again without it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

from oddsmith.functions.literals import sql_literal_list

TASKS_PER_MERGE = 256
# Percentiles are exact up to this many values; beyond that, the typical rank error is 0.01%.
PERCENTILE_SKETCH_SIZE = 4000
# Distinct counts are exact up to 2**14 values; beyond that, the standard error is 0.8%.
DISTINCT_SKETCH_SIZE_LOG2 = 14


def task_group() -> Column:
    """Return a grouping key shared by the rows of ``TASKS_PER_MERGE`` consecutive input partitions."""
    return expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}").alias("task_group")


def percentile_sketch(values: Column) -> Column:
    """Aggregate function: build a KLL sketch of the non-null values."""
    return kll_sketch_agg_double(values.cast("double"), PERCENTILE_SKETCH_SIZE)


def merge_percentile_sketches(
    sketches: Column, probabilities: Sequence[float]
) -> Column:
    """Aggregate function: merge KLL sketches and return an array of quantiles, or null if there are no values."""
    merged = kll_merge_agg_double(sketches, PERCENTILE_SKETCH_SIZE)
    percentiles = kll_sketch_get_quantile_double(
        merged, expr(f"array({sql_literal_list(probabilities)})")
    )
    return when(kll_sketch_get_n_double(merged) > 0, percentiles)


def distinct_sketch(values: Column) -> Column:
    """Aggregate function: build a theta sketch of the non-null values, unaffected by duplicates or row order."""
    # Hash the values first, because the sketch would ignore empty strings.
    return theta_sketch_agg(
        when(values.isNotNull(), xxhash64(values)), DISTINCT_SKETCH_SIZE_LOG2
    )


def merge_distinct_sketches(sketches: Column) -> Column:
    """Aggregate function: return the union of theta sketches."""
    return theta_union_agg(sketches, DISTINCT_SKETCH_SIZE_LOG2)
