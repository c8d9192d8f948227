"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

from oddsmith.runtime import materialize, new_scratch_dir

ID_COLUMNS = ("doc_id",)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that special characters are taken literally."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    keep: Iterable[str], result_columns: Iterable[str]
) -> list[Column]:
    """Return the columns in ``keep`` whose names do not collide with a result column, ignoring case."""
    reserved_names = {name.lower() for name in result_columns}
    return [quoted_col(name) for name in keep if name.lower() not in reserved_names]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. Unlike a checkpoint, Parquet allows column pruning."""
    spark = df.sparkSession
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the result of a large shuffle and have Spark delete the shuffle files immediately.

    Spark would otherwise keep them until a garbage collection. A DataFrame captures the cleanup setting when it
    is created, so the session config is overridden only for that step.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on a join key that may be heavily skewed.

    Spark splits a hot key across tasks only if neither side of the join comes directly from an aggregation,
    so the aggregate is materialized first.
    """
    return df.join(materialize(aggregate_df), key, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Hash the salt and column values to a uniform number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used repeatedly or in nested expressions."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def doubles(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from one string literal, which is much faster than one literal per value."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (split(lit(serialized), ",") if serialized else array()).cast(
        "array<double>"
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null input gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+"), 0)
