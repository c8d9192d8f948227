"""Ingest delivered files and raw records into the ``loans`` and ``performance`` tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import deliveries, profiling
from oddsmith.operators.cleaning import CleaningResult, clean_loans, clean_performance
from oddsmith.runtime import run_concurrently
from oddsmith.sources.inputs import read_input
from oddsmith.sources.staging import StagingArea
from oddsmith.sources.warehouse import REPLACE, TableChange, Warehouse


class RejectedRowsError(RuntimeError):
    """Raised when a strict load finds rows that cannot be cast to the table schema."""


def draft_typed(
    store: Warehouse,
    name: str,
    cleaned: CleaningResult,
    spread: DataFrame | None = None,
) -> dict[str, str]:
    """Write drafts of a typed table and ``<name>_rejected`` in one pass, and return their paths by table name.

    If the routed rows are already repartitioned for the table's layout, pass them as ``spread`` to skip the shuffle.
    """
    draft_path = store.draft(
        name,
        cleaned.routed if spread is None else spread,
        "is_rejected",
        shuffle=spread is None,
    )
    valid_path = f"{draft_path}/is_rejected=false"
    rejected_path = f"{draft_path}/is_rejected=true"
    rejected_df = cleaned.rejected.limit(0)
    if store.exists(rejected_path):
        rejected_df = cleaned.unpack(store.read(rejected_path, cleaned.typed.schema))
    return {
        f"{name}_rejected": store.draft(f"{name}_rejected", rejected_df),
        name: (
            valid_path
            if store.exists(valid_path)
            else store.draft(name, cleaned.typed.limit(0))
        ),
    }


def store_typed_tables(
    store: Warehouse, tables: Mapping[str, CleaningResult], strict: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the typed tables and return them. Rejected rows are written to ``<name>_rejected``.

    With ``strict``, any rejected row fails the job before a typed table is modified.
    """
    draft_results = run_concurrently(
        store.spark, *[partial(draft_typed, store, *item) for item in tables.items()]
    )
    changes = [
        TableChange(draft_path, name, REPLACE)
        for drafts in draft_results
        for name, draft_path in drafts.items()
    ]
    store.publish([change for change in changes if change.table not in tables])
    for name in tables if strict else ():
        if rejected_count := store.read(f"{name}_rejected").count():
            raise RejectedRowsError(
                f"{rejected_count:,} rows were rejected; they are in {store.path(f'{name}_rejected')}."
            )
    store.publish([change for change in changes if change.table in tables])
    return {
        name: store.read(name, cleaned.typed.schema) for name, cleaned in tables.items()
    }


def typed_loans(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse raw origination records into the ``loans`` table, clustered by year and state."""
    cleaned = clean_loans(read_input(spark, data_dir, "orig_raw"))
    return store_typed_tables(Warehouse(spark, output), {"loans": cleaned}, strict)[
        "loans"
    ]


def typed_performance(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse raw monthly records into the ``performance`` table, partitioned by month."""
    cleaned = clean_performance(read_input(spark, data_dir, "perf_raw"))
    return store_typed_tables(
        Warehouse(spark, output), {"performance": cleaned}, strict
    )["performance"]


def layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives would be staged and why, without writing anything."""
    lines = deliveries.with_chunk_numbers(read_input(spark, data_dir, "file_lines"))
    return deliveries.validate_archives(deliveries.compute_chunk_stats(lines))


def stage_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the field count of every delivered line and stage the valid archives as gzip text."""
    return StagingArea(spark, output).stage(read_input(spark, data_dir, "file_lines"))


def _get_staging_area(
    spark: SparkSession, data_dir: str, staging: str | None
) -> StagingArea:
    staging_area = StagingArea(spark, staging)
    staging_area.stage(read_input(spark, data_dir, "file_lines"))
    return staging_area


def scan_origination(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Read origination records from the accepted archives' gzip files as 31 string columns."""
    return _get_staging_area(spark, data_dir, staging).records("orig")


def scan_performance(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Read monthly performance records from the accepted archives' gzip files as 35 string columns."""
    return _get_staging_area(spark, data_dir, staging).records("perf")


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    staging: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the deliveries, load the accepted ones into both typed tables and return control totals.

    Also writes the ``vintage_sanity`` and ``panel_sanity`` reports for the new tables.
    """
    store = Warehouse(spark, output)
    staging_area = _get_staging_area(spark, data_dir, staging or store.path("staging"))
    cleaned = {
        "loans": clean_loans(staging_area.records("orig")),
        "performance": clean_performance(staging_area.records("perf")),
    }
    stored_tables = store_typed_tables(store, cleaned, strict)
    loans = stored_tables["loans"]
    performance = stored_tables["performance"]
    store.replace_all(
        {
            "vintage_sanity": profiling.vintage_sanity(loans),
            "panel_sanity": profiling.panel_sanity(performance),
        }
    )
    return profiling.compute_load_totals(loans, performance)
