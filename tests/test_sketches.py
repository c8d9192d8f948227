"""Tests that approximate queries stay within their error bounds and keep non-approximate columns exact."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from oddsmith.config import NUMERIC_CANDIDATES, TARGET
from oddsmith.functions import sketches
from oddsmith.operators import profiling
from oddsmith.plans import binning, quality
from oddsmith.runtime import create_local_df
from tests.compare import assert_same_rows, records, run_statement


def assert_near_rank(sorted_values: list[float], value: float, quantile: float) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the percentile is no value of the group"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_profile(
    profile: list[dict],
    rows: list[dict],
    group_col: str,
    fields,
    mean_places: str | None = None,
) -> None:
    groups = defaultdict(list)
    for row in rows:
        groups[row[group_col]].append(row)
    assert len(profile) == len(groups) * len(fields)
    for stats in profile:
        group = groups[stats[group_col]]
        exact_values = sorted(
            row[stats["field"]] for row in group if row[stats["field"]] is not None
        )
        assert (stats["n"], stats["n_missing"]) == (
            len(group),
            len(group) - len(exact_values),
        )
        if not exact_values:
            assert {
                stats[name]
                for name in (
                    "min_value",
                    "max_value",
                    "mean_value",
                    *profiling.PERCENTILES,
                )
            } == {None}
            continue
        values = [float(value) for value in exact_values]
        mean = Decimal(sum(exact_values)) / len(exact_values)
        mean = (
            mean.quantize(Decimal(mean_places), ROUND_HALF_UP) if mean_places else mean
        )
        assert (stats["min_value"], stats["max_value"]) == (values[0], values[-1])
        assert stats["mean_value"] == pytest.approx(float(mean), rel=1e-13)
        for name, quantile in profiling.PERCENTILES.items():
            assert_near_rank(values, stats[name], quantile)


def test_numeric_profile(spark, data_dir):
    profile = records(quality.numeric_profile(spark, data_dir))
    loans = records(run_statement(data_dir, "typed_loans"))
    assert_profile(
        profile, loans, "orig_year", profiling.LOAN_NUMERIC_FIELDS, mean_places="0.001"
    )


def test_servicer_profile(spark, data_dir):
    profile = records(quality.approx_servicer_profile(spark, data_dir))
    panel = records(run_statement(data_dir, "typed_performance"))
    assert_profile(profile, panel, "servicer_name", profiling.PANEL_NUMERIC_FIELDS)


def test_percentiles_stay_accurate_for_groups_exceeding_sketch_size(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "id % 3 = 0 AS hot", "pmod(id * id, 1000003) AS x"
    )
    assert_profile(
        records(profiling.profile_numeric_fields(df, "hot", ["x"])),
        records(df),
        "hot",
        ["x"],
    )


def test_profile_handles_very_large_decimals(spark):
    df = create_local_df(
        spark, [(1, Decimal(9 * 10**28))] * 3, "group int, amount decimal(38,9)"
    )
    assert profiling.profile_numeric_fields(
        df, "group", ["amount"], 3
    ).first().mean_value == pytest.approx(9e28)


def test_approximate_cut_points(spark, data_dir, sample):
    cuts = sorted(
        records(binning.approx_fine_bins(spark, data_dir)),
        key=lambda row: row["cut_no"],
    )
    for feature in NUMERIC_CANDIDATES:
        pairs = sorted(
            (loan[feature], loan[TARGET])
            for loan in sample
            if loan[feature] is not None
        )
        values, feature_cuts = [value for value, _ in pairs], [
            row for row in cuts if row["feature"] == feature
        ]
        assert [row["cut_no"] for row in feature_cuts] == list(range(1, 20))
        assert [row["cut"] for row in feature_cuts] == sorted(
            row["cut"] for row in feature_cuts
        )
        for row in feature_cuts:
            assert_near_rank(values, row["cut"], row["cut_no"] / 20)
            targets_at_or_below = [
                target for value, target in pairs if value <= row["cut"]
            ]
            counts = (row["n_values"], row["n_at_or_below"], row["bads_at_or_below"])
            assert counts == (
                len(pairs),
                len(targets_at_or_below),
                sum(targets_at_or_below),
            )


def test_panel_coverage_is_exact_for_small_counts(spark, data_dir):
    loan_ids_by_segment = defaultdict(list)
    for row in records(run_statement(data_dir, "typed_performance")):
        month = row["period_month"] and row["period_month"].strftime("%Y-%m")
        for segment in (
            ("all", "all"),
            ("month", month),
            ("servicer", row["servicer_name"]),
        ):
            loan_ids_by_segment[segment].append(row["loan_id"])
    expected = [
        (*segment, len(ids), len(set(ids) - {None}))
        for segment, ids in loan_ids_by_segment.items()
    ]
    assert_same_rows(quality.approx_panel_coverage(spark, data_dir), expected)


def test_high_cardinality_panel_coverage_is_within_tolerance_and_ignores_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    panel_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "STRING(id) AS loan_id",
        "make_date(2020, INT(id % 2) + 1, 1) AS period_month",
        "'one' AS servicer_name",
    )
    counts, counts_with_duplicates = (
        {
            row.segment: row.approx_loans
            for row in profiling.compute_panel_coverage(df).collect()
        }
        for df in (panel_df, panel_df.union(panel_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert counts == pytest.approx(
        {"all": 200_000, "one": 200_000, "2020-01": 100_000, "2020-02": 100_000},
        rel=0.05,
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.numeric_profile,
        quality.approx_servicer_profile,
        quality.approx_panel_coverage,
        binning.approx_fine_bins,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
