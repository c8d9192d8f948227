"""Exact distributed ranking for data too large to sort in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from oddsmith.operators.skew import get_shuffle_partitions
from oddsmith.runtime import materialize


def with_cumulative_counts(
    value_counts: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add ``below`` (the group's count of rows with a smaller value) and ``group_rows`` (its total count).

    ``value_counts`` has one row per group and distinct value, for a fixed set of groups. The values
    are range-partitioned, and the running sum within each partition is offset by the total of the
    preceding partitions. Range boundaries are sampled, so a checkpoint keeps the partitioning stable.
    """
    partitioned = materialize(
        value_counts.repartitionByRange(group_col, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    # Each partition is a range of (group, value), so there are fewer offsets than partitions plus groups.
    offsets = (
        partitioned.groupBy(group_col, "slice")
        .agg(F.sum(count_col).alias("slice_rows"))
        .select(
            group_col,
            "slice",
            (
                F.sum("slice_rows").over(group_window.orderBy("slice"))
                - col("slice_rows")
            ).alias("offset"),
            F.sum("slice_rows").over(group_window).alias("group_rows"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # Hash partitioning would send several ranges to one task and leave other tasks idle.
        partitioned.repartitionById(get_shuffle_partitions(partitioned), "slice")
        .withColumn(
            "below_in_slice", F.sum(count_col).over(running_window) - col(count_col)
        )
        .join(broadcast(offsets), [group_col, "slice"])
        .select(
            *value_counts.columns,
            (col("offset") + col("below_in_slice")).alias("below"),
            "group_rows",
        )
    )
