"""Jobs that upsert new, late-arriving and restated monthly records into the performance table and refresh labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.operators import updates
from oddsmith.operators.cleaning import clean_performance, clean_updates
from oddsmith.operators.labels import latest_month
from oddsmith.plans.books import RawPortfolio
from oddsmith.plans.ingest import store_typed_tables
from oddsmith.runtime import collect_bounded, run_concurrently, materialize
from oddsmith.sources.inputs import input_fingerprint, read_input
from oddsmith.sources.progress import Stage, run_stages
from oddsmith.sources.warehouse import (
    MAX_PARTITIONS,
    REWRITE,
    TableChange,
    Warehouse,
    filter_partitions,
)


def upsert_performance(store: Warehouse, typed_updates: DataFrame) -> None:
    """Upsert the latest update for each key into ``performance``, rewriting each affected month partition once.

    Months are rewritten in batches whose keys are small enough to broadcast, so base rows are copied without a shuffle.
    Only a month that exceeds the broadcast limit on its own uses a shuffle join. A month's updates, including earlier
    ones, are compacted alongside its base rows, so small files do not accumulate. When an interrupted run is retried,
    completed batches have no pending updates.
    """
    table_name = "performance"
    schema = typed_updates.schema
    pending_df = materialize(
        updates.select_pending_updates(
            store.read_touched(table_name, typed_updates), typed_updates
        )
    )
    month_batches = updates.batch_months_for_broadcast(
        collect_bounded(
            updates.count_updates_by_month(pending_df), MAX_PARTITIONS, "months"
        )
    )
    if len(month_batches) > 1:
        # Stage the updates partitioned by month, so each batch prunes partitions instead of doing a full scan.
        pending_df = store.read(store.draft("winning_updates", pending_df), schema)
    performance_df = store.read_for_rewrite(table_name, schema)
    is_base_row = col("update_id").isNull()
    for month_batch in month_batches:
        stored_df, incoming_df = (
            filter_partitions(df, table_name, list(month_batch))
            for df in (performance_df, pending_df)
        )
        update_count = sum(month_batch.values())
        unchanged_df = updates.get_unchanged_rows(
            stored_df.filter(is_base_row), incoming_df, update_count
        )
        store.rewrite(
            table_name,
            updates.overlay(stored_df.filter(~is_base_row), incoming_df, update_count),
            unchanged_df,
        )


def _distinct_union(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.unionByName(incoming).distinct()


def apply_updates(store: Warehouse, raw_updates: DataFrame) -> DataFrame:
    """Upsert a batch into the stored ``performance`` table and return the table.

    Only month partitions with changes are rewritten. Updated rows include their ``update_id`` and
    ``received_at``; invalid updates are merged into ``updates_rejected``.
    """
    cleaned = clean_updates(raw_updates)
    run_concurrently(
        store.spark,
        lambda: upsert_performance(store, cleaned.typed),
        lambda: store.merge(
            "updates_rejected", cleaned.rejected.distinct(), _distinct_union
        ),
    )
    return store.read("performance", cleaned.typed.schema)


def merge_performance_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the updates into the stored ``performance`` table and return all its rows.

    If another job loaded the table into ``output``, it is used as is. Otherwise the base table is loaded
    from ``perf_raw`` first, and reloaded only when those files change.
    """
    store = Warehouse(spark, output)
    job_name = "merge_performance_updates"

    def write_base_table() -> None:
        store_typed_tables(
            store,
            {"performance": clean_performance(read_input(spark, data_dir, "perf_raw"))},
        )

    store.finish_publishing()
    if not store.exists("performance") or store.builder("performance") == job_name:
        base_stage = Stage(
            "base",
            write_base_table,
            input_fingerprint(spark, data_dir, "perf_raw"),
            ("performance",),
        )
        run_stages(store, job_name, [base_stage])
    return apply_updates(store, read_input(spark, data_dir, "perf_updates")).drop(
        "received_at"
    )


def refresh_outcomes(
    store: Warehouse,
    performance: DataFrame,
    typed_updates: DataFrame,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally refresh the stored ``loan_outcomes``, then write and return ``outcome_changes``.

    ``typed_updates`` must contain all updates received since the ``performance`` snapshot was taken.
    Only the histories of the affected loans are re-aggregated.
    """
    latest_updates_df = materialize(updates.latest_versions(typed_updates))
    affected_loans_df = latest_updates_df.select("loan_id").distinct()
    history_df = updates.updated_histories(
        performance, latest_updates_df, updates.size_weighted_count(latest_updates_df)
    )
    outcomes_df = store.read_for_update("loan_outcomes")
    # Updates insert or replace a month but never delete one, so the as-of month cannot decrease.
    as_of = greatest("as_of_month", latest_month(latest_updates_df))
    relabeled_df = materialize(
        updates.relabel_outcomes(
            outcomes_df, affected_loans_df, history_df, as_of, policy
        )
    )
    tables = {
        "outcome_changes": updates.detect_label_changes(relabeled_df),
        "loan_outcomes": relabeled_df.drop("old"),
    }
    store.publish(
        [
            TableChange(store.draft(name, df), name, REWRITE)
            for name, df in tables.items()
        ]
    )
    return store.read("outcome_changes")


def relabel_after_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the outcomes of the base performance data, refresh them with the updates and return the changes.

    A rerun on the same ``output`` starts from the refreshed outcomes. If there are new updates, it returns
    the changes they cause; otherwise it returns the previous result and writes nothing.
    """
    portfolio = RawPortfolio(spark, data_dir, policy)
    store = Warehouse(spark, output)

    def refresh() -> None:
        typed_updates = clean_updates(read_input(spark, data_dir, "perf_updates")).typed
        refresh_outcomes(store, portfolio.performance, typed_updates, policy)

    base_fingerprint = (
        f"{input_fingerprint(spark, data_dir, 'orig_raw', 'perf_raw')}, {policy!r}"
    )
    stages = [
        Stage(
            "base",
            lambda: store.replace("loan_outcomes", portfolio.outcomes),
            base_fingerprint,
            ("loan_outcomes",),
        ),
        Stage(
            "refresh",
            refresh,
            input_fingerprint(spark, data_dir, "perf_updates"),
            ("outcome_changes",),
        ),
    ]
    run_stages(store, "relabel_after_updates", stages)
    return store.read("outcome_changes")
