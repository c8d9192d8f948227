"""Streaming ingestion of monthly performance records and incremental tracking of each loan's default status."""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, expr, when

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.operators.cleaning import clean_performance
from oddsmith.operators.labels import MonthlyPredicates
from oddsmith.operators.rules import panel_error_aggregates
from oddsmith.plans.ingest import draft_typed
from oddsmith.runtime import create_local_df
from oddsmith.sources.inputs import stream_input
from oddsmith.sources.layers import LayeredTable
from oddsmith.sources.layouts import get_layout
from oddsmith.sources.schemas import INPUT_SCHEMAS
from oddsmith.sources.warehouse import APPEND, TableChange, Warehouse
from oddsmith.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_streams,
    read_stream_result,
)

LOADED_DOCUMENT = "_checkpoints/performance/loaded.json"
# The ages reported for a loan are stored as a bitmask in a single bigint.
MAX_TRACKED_AGE = 63


def _load_batch(store: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Append a micro-batch and update the running quality counts, atomically and exactly once across restarts.

    The batch is parsed once and cached for both outputs after being repartitioned for writing. Cached partition
    sizes therefore follow Spark's advisory partition size rather than the decompressed size of a source split.
    """
    store.finish_publishing()
    if (
        store.exists(LOADED_DOCUMENT)
        and store.read_document(LOADED_DOCUMENT)["batch"] == batch_id
    ):
        return
    # Without this, AQE does not rebalance the partitions of a cached plan. The session is private to this stream.
    raw.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )
    cleaned = clean_performance(raw)
    partitioned_df = (
        get_layout("performance").spread(cleaned.routed).persist(StorageLevel.DISK_ONLY)
    )
    try:
        drafts = draft_typed(store, "performance", cleaned, partitioned_df)
        changes = [TableChange(draft, name, APPEND) for name, draft in drafts.items()]
        counts_df = _quality_counts(partitioned_df.filter(~col("is_rejected")))
        sum_exprs = [F.sum(name).alias(name) for name in counts_df.columns[1:]]
        totals_df = (
            counts_df.union(
                read_stream_result(store, "monthly_quality", counts_df.schema)
            )
            .groupBy("period_month")
            .agg(*sum_exprs)
        )
        store.publish(
            [*changes, store.live_draft("monthly_quality", totals_df)],
            {LOADED_DOCUMENT: {"batch": batch_id}},
        )
    finally:
        partitioned_df.unpersist()


def _quality_counts(typed_df: DataFrame) -> DataFrame:
    return typed_df.groupBy("period_month").agg(
        *panel_error_aggregates(), F.sum("current_upb").alias("total_upb")
    )


def stream_performance_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append typed monthly records to ``performance`` and return the running data quality counts by month."""
    store = Warehouse(spark, output)
    stream_df = stream_input(spark, data_dir, "perf_raw", pace.files_per_batch)
    run_streams(
        store,
        {
            "performance": stream_df.writeStream.foreachBatch(
                partial(_load_batch, store)
            )
        },
        pace,
    )
    return read_stream_result(
        store,
        "monthly_quality",
        _quality_counts(clean_performance(stream_df).typed).schema,
    )


def _derive_statuses(raw: DataFrame, policy: LabelPolicy) -> DataFrame:
    """Derive a partial loan status from each record in the outcome window."""
    predicates = MonthlyPredicates(policy)
    return (
        clean_performance(raw)
        .typed.filter(predicates.in_window & col("loan_id").isNotNull())
        .select(
            "loan_id",
            col("loan_age").alias("max_age_observed"),
            expr("shiftleft(1L, INT(loan_age)) AS age_bits"),
            predicates.raw_default.eqNullSafe(True).alias("bad_event_raw"),
            when(predicates.default, col("loan_age")).alias("months_to_default"),
        )
    )


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    """Aggregate statuses per loan using only max, min and OR, so ordering and duplicates cannot affect the result."""
    return statuses.groupBy("loan_id").agg(
        F.max("max_age_observed").alias("max_age_observed"),
        bit_or("age_bits").alias("age_bits"),
        bool_or("bad_event_raw").alias("bad_event_raw"),
        F.min("months_to_default").alias("months_to_default"),
    )


def status_table(store: Warehouse) -> LayeredTable:
    """Return the underlying ``loan_status`` table."""
    schema = _derive_statuses(
        create_local_df(store.spark, [], INPUT_SCHEMAS["perf_raw"]), DEFAULT_POLICY
    ).schema
    return LayeredTable(store, "loan_status", schema, _combine_statuses)


def read_current_statuses(store: Warehouse) -> DataFrame:
    """Return the current default status of every loan the stream has processed."""
    statuses = status_table(store).read()
    return statuses.select(
        "loan_id",
        "max_age_observed",
        bit_count("age_bits").cast("bigint").alias("ages_seen"),
        col("months_to_default").isNotNull().alias("bad_event"),
        "bad_event_raw",
        "months_to_default",
    )


def stream_window_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Update each loan's default status in ``loan_status`` as records arrive, in any order."""
    if policy.horizon_months > MAX_TRACKED_AGE:
        raise ValueError(
            f"The status stream tracks outcome windows of up to {MAX_TRACKED_AGE} months."
        )
    store = Warehouse(spark, output)
    stream_df = stream_input(spark, data_dir, "perf_raw", pace.files_per_batch)
    table = status_table(store)
    writer = _derive_statuses(stream_df, policy).writeStream.foreachBatch(
        lambda batch_df, _: table.add(batch_df)
    )
    run_streams(store, {"loan_status": writer}, pace)
    return read_current_statuses(store)
