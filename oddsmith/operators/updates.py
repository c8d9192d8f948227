"""Deduplicate and upsert late-arriving and restated monthly records, and update the affected labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    max_by,
    octet_length,
    struct,
    when,
)

from oddsmith.config import DEFAULT_POLICY, TARGET, LabelPolicy
from oddsmith.functions.measures import total
from oddsmith.operators.labels import (
    EVENT_COLUMNS,
    apply_labels,
    aggregate_window_events,
)
from oddsmith.operators.skew import HotKeys, filter_by_keys
from oddsmith.runtime import fits_broadcast

LOAN_MONTH_KEY = ["loan_id", "period_month"]
TYPICAL_ID_BYTES = 32

# Outcome columns tracked for changes, mapped to their names in the change report.
_TRACKED_COLUMNS = {
    TARGET: "target",
    "sample_role": "role",
    "months_to_default": "months_to_default",
}


def latest_versions(
    updates: DataFrame, key: Sequence[str] = LOAN_MONTH_KEY, **aggregates: Column
) -> DataFrame:
    """Return the latest update per ``key`` by ``received_at``, breaking ties by the highest ``update_id``.

    ``aggregates`` are computed over all versions and added as columns, replacing any with the same name. Uses an
    aggregation instead of a ranking window so that heavily restated months are reduced before the shuffle.
    """
    passthrough_cols = [name for name in updates.columns if name not in aggregates]
    version_struct = struct(*[name for name in passthrough_cols if name not in key])
    winners = updates.groupBy(*key).agg(
        max_by(version_struct, struct("received_at", "update_id")).alias("version"),
        *[column.alias(name) for name, column in aggregates.items()],
    )
    return winners.select(*key, "version.*", *aggregates).select(
        *passthrough_cols, *aggregates
    )


def select_pending_updates(performance: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per loan and month, unless it is already applied to ``performance``.

    Applied updates are included in the deduplication, so an out-of-order batch cannot overwrite newer data.
    """
    applied_df = performance.filter(col("update_id").isNotNull()).select(
        *LOAN_MONTH_KEY,
        "received_at",
        "update_id",
        col("update_id").alias("applied_id"),
    )
    winners = latest_versions(
        updates.unionByName(applied_df, allowMissingColumns=True),
        applied_id=F.max("applied_id"),
    )
    return winners.filter(~col("update_id").eqNullSafe(col("applied_id"))).drop(
        "applied_id"
    )


def _size_weighted_count_expr() -> Column:
    return total(1 + floor(octet_length("loan_id") / TYPICAL_ID_BYTES))


def size_weighted_count(winners: DataFrame) -> int:
    """Count rows, weighting long loan IDs as multiple rows so that the result also bounds the key size in bytes."""
    return winners.agg(_size_weighted_count_expr()).first()[0]


def count_updates_by_month(winners: DataFrame) -> DataFrame:
    """Compute the :func:`size_weighted_count` for each month."""
    return winners.groupBy("period_month").agg(
        _size_weighted_count_expr().alias("winner_count")
    )


def batch_months_for_broadcast(
    monthly_counts: Iterable[tuple[date, int]],
) -> list[dict[date, int]]:
    """Group monthly counts into batches whose keys fit in a broadcast. An oversized month gets its own batch."""
    batches, batch_size = [], 0
    for month, count in sorted(monthly_counts):
        if not batches or not fits_broadcast(batch_size + count):
            batches.append({})
            batch_size = 0
        batches[-1][month] = count
        batch_size += count
    return batches


def get_unchanged_rows(
    performance: DataFrame, winners: DataFrame, winner_count: int
) -> DataFrame:
    """Return the performance rows whose loan and month have no update in ``winners``."""
    return filter_by_keys(
        performance, winners.select(LOAN_MONTH_KEY), winner_count, "left_anti"
    )


def overlay(performance: DataFrame, winners: DataFrame, winner_count: int) -> DataFrame:
    """Upsert ``winners`` into ``performance``, replacing all existing rows with the same loan and month."""
    return get_unchanged_rows(performance, winners, winner_count).unionByName(
        winners, allowMissingColumns=True
    )


def updated_histories(
    performance: DataFrame, winners: DataFrame, winner_count: int
) -> DataFrame:
    """Return the result of :func:`overlay` for only the loans that have an update in ``winners``."""
    affected_history_df = filter_by_keys(
        performance, winners.select("loan_id"), winner_count, "left_semi"
    )
    return overlay(affected_history_df, winners, winner_count)


def relabel_outcomes(
    outcomes_df: DataFrame,
    affected_loans_df: DataFrame,
    affected_history_df: DataFrame,
    as_of: Column,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update stored outcomes, keeping the tracked columns' previous values in the struct ``old``.

    Events are recomputed only for ``affected_loans_df``, using ``affected_history_df``. All other loans
    keep their stored events, and change only if the new ``as_of`` completes their outcome window.
    """
    recomputed_events_df = affected_loans_df.join(
        aggregate_window_events(affected_history_df, policy), "loan_id", "left"
    ).select("loan_id", struct(*EVENT_COLUMNS).alias("fresh"))
    events = coalesce(col("fresh"), struct(*EVENT_COLUMNS))
    updated_df = (
        HotKeys.find(outcomes_df, "loan_id")
        .join(outcomes_df, recomputed_events_df, "left")
        .withColumns(
            {
                "old": struct(*_TRACKED_COLUMNS),
                **{name: events[name] for name in EVENT_COLUMNS},
            }
        )
    )
    return apply_labels(updated_df, as_of, policy, keep=["old"])


def detect_label_changes(relabelled_df: DataFrame) -> DataFrame:
    """Return the loans whose target, sample role or months to default changed, with the change type."""
    old_target = col("old")[TARGET]
    new_target = col(TARGET)
    change_type = (
        when(old_target.isNull() & new_target.isNotNull(), "matured")
        .when(new_target > old_target, "to_bad")
        .when(new_target < old_target, "to_good")
        .otherwise("timing")
    )
    old_new_cols = [
        column
        for source_col, report_name in _TRACKED_COLUMNS.items()
        for column in (
            col("old")[source_col].alias(f"old_{report_name}"),
            col(source_col).alias(f"new_{report_name}"),
        )
    ]
    changed_df = relabelled_df.filter(~col("old").eqNullSafe(struct(*_TRACKED_COLUMNS)))
    return changed_df.select(
        "loan_id", "orig_year", *old_new_cols, change_type.alias("change")
    )
