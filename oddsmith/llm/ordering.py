"""Distributed ordering: exact global ranks, positions within groups, and digests of groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmith.llm.frames import stored
from oddsmith.operators.skew import filter_by_keys
from oddsmith.runtime import broadcast_if_small, create_local_df, materialize

EMPTY_SHA256 = hashlib.sha256().hexdigest()
# monotonically_increasing_id() puts the row index in the lower bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_global_rank(df: DataFrame, *order_cols: str) -> DataFrame:
    """Materialize the rows and add ``rank``, their zero-based position in the global sort order.

    Each task sorts and numbers one range partition, and the sizes of the preceding partitions give its offset.
    Ties are broken by source partition ID, so even heavily duplicated rows are spread across tasks.
    """
    sorted_df = df.withColumn("rank", spark_partition_id()).orderBy(*order_cols, "rank")
    indexed_df = stored(sorted_df.withColumn("rank", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("sort_range", shiftright("rank", _ROW_BITS))
    # Collects only one row per sort partition.
    partition_sizes = dict(sorted(indexed_df.groupBy("sort_range").count().collect()))
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets_df = broadcast(
        create_local_df(
            df.sparkSession, partition_offsets, "sort_range long, range_start long"
        )
    )
    rank = col("range_start") + col("rank") % (1 << _ROW_BITS)
    return indexed_df.join(offsets_df, "sort_range").select(
        *df.columns, rank.alias("rank")
    )


def split_by_group_size(
    df: DataFrame, key: str, order_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``limit`` rows and larger groups (``None`` if there are none).

    ``key`` must not be null. Both outputs include each row's zero-based ``position`` in its group and the
    ``group_size``. A small group is numbered in one task; a large group is ranked across many.
    """
    hot_keys_df = materialize(
        df.groupBy(key).count().where(col("count") > limit).select(key)
    )
    num_hot_keys = hot_keys_df.count()
    window = Window.partitionBy(key).orderBy(*order_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "position": row_number().over(window).cast("long") - 1,
        "group_size": count("*").over(unbounded_window),
    }
    if not num_hot_keys:
        return df.withColumns(position_cols), None
    ranked_df = with_global_rank(
        filter_by_keys(df, hot_keys_df, num_hot_keys, "left_semi"), key, *order_cols
    )
    group_stats_df = materialize(
        ranked_df.groupBy(key).agg(
            F.min("rank").alias("first_rank"), count("*").alias("group_size")
        )
    )
    position = (col("rank") - col("first_rank")).alias("position")
    large_df = ranked_df.join(
        broadcast_if_small(group_stats_df, num_hot_keys), key
    ).select(*df.columns, position, "group_size")
    return (
        filter_by_keys(df, hot_keys_df, num_hot_keys, "left_anti").withColumns(
            position_cols
        ),
        large_df,
    )


def with_group_positions(
    df: DataFrame, key: str, order_cols: Sequence[str], limit: int = 10_000
) -> DataFrame:
    """Add the columns from :func:`split_by_group_size` to all rows. ``limit`` affects the query plan, not the result."""
    small_df, large_df = split_by_group_size(df, key, order_cols, limit)
    return small_df if large_df is None else small_df.unionByName(large_df)


def ordered_sha256(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    text_col: Column,
    separator: str,
) -> DataFrame:
    """Compute the ``sha256`` of each group's texts, concatenated in order. Texts must not be null.

    Partial SHA-256 digests cannot be merged, so each group is streamed row by row and never held in memory whole.
    """
    schema = df.select(*keys, lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_group_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1])
            for row in group:
                digest.update(separator.encode() + row[-1])
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_group_digests(batches), 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    partitioned_df = df.select(
        *keys, order_col.alias("place"), text_col.cast("binary").alias("part")
    ).repartition(*keys)
    return (
        partitioned_df.sortWithinPartitions(*keys, "place")
        .drop("place")
        .mapInArrow(hash_partition, schema)
    )
