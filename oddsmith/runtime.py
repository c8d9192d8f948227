"""Spark execution helpers for checkpointing, collecting, broadcasting and running actions concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, wraps
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

_checkpoint_dir_lock = threading.Lock()


class TooManyRowsError(RuntimeError):
    """Raised when a result collected to the driver exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, on storage accessible to all executors.

    The directory is under ``spark.checkpoint.dir``. In local mode, a temporary directory is used if
    that setting is unset; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmith-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` overridden, so the overrides do not affect other sessions' queries."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Above ``limit`` rows, raise ``TooManyRowsError`` rather than truncate."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}.")
    return rows


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow DataFrame with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` allows; otherwise leave it for a shuffle join."""
    return broadcast(keys_df) if fits_broadcast(row_count) else keys_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Using Arrow avoids Python workers in downstream plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group. Exceptions are raised only after all actions have
    finished, so no write is still in progress when the caller handles the failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def computed_once(method: Callable[[Any], Any]) -> cached_property:
    """Create a thread-safe cached property. Concurrent readers block instead of each running the Spark job."""
    name = method.__name__

    @wraps(method)
    def compute(instance: Any) -> Any:
        instance_dict = vars(instance)
        with instance_dict.setdefault(f"_{name}_lock", threading.Lock()):
            if name not in instance_dict:
                instance_dict[name] = method(instance)
        return instance_dict[name]

    return cached_property(compute)
