"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from oddsmith.runtime import create_local_df
from oddsmith.sources.warehouse import Warehouse

_FAILURE_CHECK_SECONDS = 5


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run every ``interval`` until stopped or, if unset, process the available files and exit."""

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Pace()


def build_append_writer(
    store: Warehouse, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends to a table exactly once. Readers see only files in the sink's metadata log."""
    return stream_df.writeStream.format("parquet").option("path", store.path(name))


def build_snapshot_writer(
    store: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that atomically replaces a table with a small, optionally transformed aggregate on each batch."""

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        store.publish(
            [store.live_draft(name, transform(batch_df) if transform else batch_df)]
        )

    return aggregate_df.writeStream.outputMode("complete").foreachBatch(
        publish_snapshot
    )


def run_streams(
    store: Warehouse, writers: Mapping[str, DataStreamWriter], trigger_config: Pace
) -> None:
    """Run each query from its checkpoint in the output directory until all terminate or one fails."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = store.path(f"_checkpoints/{name}")
            active_queries.append(
                writer.trigger(**trigger_kwargs)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def read_stream_result(store: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if nothing has been written yet."""
    return (
        store.read(name, schema)
        if store.exists(name)
        else create_local_df(store.spark, [], schema)
    )
