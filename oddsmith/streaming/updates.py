"""Maintain the latest version of every loan month from a stream of late, restated and redelivered records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from oddsmith.operators.cleaning import clean_updates
from oddsmith.operators.updates import LOAN_MONTH_KEY, latest_versions
from oddsmith.runtime import create_local_df
from oddsmith.sources.inputs import stream_input
from oddsmith.sources.layers import LayeredTable
from oddsmith.sources.schemas import INPUT_SCHEMAS
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_append_writer,
    run_streams,
)

VERSION_COLUMNS = (
    "update_id",
    "received_at",
    "current_upb",
    "dq_status_raw",
    "loan_age",
    "zero_balance_code",
    "borrower_assistance_code",
    "servicer_name",
)


def _parse_messages(raw_df: DataFrame) -> DataFrame:
    return clean_updates(raw_df).typed.select(*LOAN_MONTH_KEY, *VERSION_COLUMNS)


def message_table(store: Warehouse) -> LayeredTable:
    """Return the underlying ``latest_updates`` table, which has one row per distinct message.

    A message can be redelivered at any time, so every ID must be retained for deduplication. An array of IDs per
    loan month would grow without bound under repeated restatements, whereas rows are distributed across tasks.
    """
    schema = _parse_messages(
        create_local_df(store.spark, [], INPUT_SCHEMAS["perf_updates"])
    ).schema
    return LayeredTable(
        store,
        "latest_updates",
        schema,
        partial(latest_versions, key=[*LOAN_MONTH_KEY, "update_id"]),
    )


def read_latest_updates(store: Warehouse) -> DataFrame:
    """Return the latest version of every loan month the stream has processed, with its ``versions`` count."""
    return latest_versions(message_table(store).read(), versions=count("update_id"))


def stream_update_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert messages into ``latest_updates`` and return each loan month's latest version and version count."""
    store = Warehouse(spark, output)
    stream_df = stream_input(spark, data_dir, "perf_updates", pace.files_per_batch)
    table = message_table(store)
    writers = {
        "latest_updates": _parse_messages(stream_df).writeStream.foreachBatch(
            lambda batch_df, _: table.add(batch_df)
        ),
        "latest_updates_rejected": build_append_writer(
            store, "latest_updates_rejected", clean_updates(stream_df).rejected
        ),
    }
    run_streams(store, writers, pace)
    return read_latest_updates(store)
