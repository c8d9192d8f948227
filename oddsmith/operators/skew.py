"""Helpers for keeping joins and writes balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from oddsmith.functions.literals import Scalar, sql_literal_list, quote_identifier
from oddsmith.runtime import fits_broadcast

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ballast() -> Column:
    """Return 8 bytes of incompressible padding. Spark splits tasks by compressed size, which is tiny for duplicates."""
    return xxhash64(monotonically_increasing_id())


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` to the materialized ``keys_df``, using all of its columns as the join key.

    Small key sets are broadcast to avoid shuffling ``df``. Otherwise, rows are padded with :func:`ballast` so that
    Spark can split even partitions of identical rows, without an extra pass to detect hot keys.
    """
    if fits_broadcast(key_count):
        return df.join(broadcast(keys_df), keys_df.columns, how)
    renamed_keys_df = keys_df.toDF(*[f"listed_{name}" for name in keys_df.columns])
    join_conditions = [
        col(left) == col(right)
        for left, right in zip(keys_df.columns, renamed_keys_df.columns)
    ]
    # Always true. Referencing both sides stops the optimizer from pruning the padding column before the shuffle.
    pruning_guard = xxhash64("ballast", *renamed_keys_df.columns).bitwiseOR(1) != 0
    return (
        df.withColumn("ballast", ballast())
        .join(renamed_keys_df, [*join_conditions, pruning_guard], how)
        .drop("ballast")
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key column and their row counts, including null if it is frequent."""

    key: str
    counts: Mapping[Scalar | None, int]

    @classmethod
    def find(cls, df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> HotKeys:
        """Detect hot keys by row count. Any value cut off by ``MAX_HOT_KEYS`` accounts for under 0.1% of the rows."""
        frequent_keys_df = df.groupBy(key).count().filter(col("count") >= min_rows)
        return cls(
            key, dict(frequent_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS))
        )

    def at_least(self, min_rows: float) -> HotKeys:
        """Return the hot keys that have at least ``min_rows`` rows."""
        return HotKeys(
            self.key,
            {value: count for value, count in self.counts.items() if count >= min_rows},
        )

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        non_null_values = [value for value in self.counts if value is not None]
        in_predicate = (
            f"{quote_identifier(self.key)} IN ({sql_literal_list(non_null_values)})"
            if non_null_values
            else "false"
        )
        return expr(
            f"IF({quote_identifier(self.key)} IS NULL, {None in self.counts}, {in_predicate})"
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Inner- or left-join ``df`` to ``lookup_df``, which must have at most a few rows per key.

        Spark's skew join optimization only applies when both sides come directly from a shuffle. The
        lookup is usually an aggregate, so hot keys are salted explicitly.
        """
        if not self.counts:
            return df.join(lookup_df, self.key, how)
        num_salts = get_shuffle_partitions(df)
        is_hot = self.is_hot()
        # Salting by input partition ID also spreads identical rows, and is stable across task retries.
        salted_df = df.withColumn(
            "salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        )
        max_salt = when(is_hot, num_salts - 1).otherwise(0)
        replicated_lookup_df = lookup_df.withColumn(
            "salt", explode(sequence(lit(0), max_salt))
        )
        return salted_df.join(replicated_lookup_df, [self.key, "salt"], how).drop(
            "salt"
        )
