"""Tests for fitting and applying bins."""

from __future__ import annotations

import math
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.config import NUMERIC_CANDIDATES, TrainingSettings
from oddsmith.model.bins import CategoricalBins, NumericBins, format_edge
from oddsmith.operators import binning, evidence
from oddsmith.operators.binning import DECREASING, INCREASING, Classing, Interval
from oddsmith.operators.ranks import with_cumulative_counts
from oddsmith.plans.binning import coarse_bins, monotonic_bins
from oddsmith.runtime import create_local_df
from tests import brute_force
from tests.compare import assert_same_rows

BIN_COUNTS = st.lists(
    st.tuples(st.integers(0, 40), st.integers(0, 400)).filter(sum),
    min_size=1,
    max_size=20,
)


def make_classing(trend: str, *counts: tuple[int, int]) -> Classing:
    """Build a Classing with bin edges 0, 1, 2, ... from (loan count, bad count) pairs."""
    edges = [*map(float, range(len(counts) - 1)), None]
    return Classing(
        "x",
        trend,
        tuple(Interval(edge, *pair) for edge, pair in zip(edges, counts, strict=True)),
    )


def to_bin_rows(feature: str, groups: dict[float, list[int]]) -> list[tuple]:
    return [
        (
            feature,
            bin_no,
            None if edge == math.inf else edge,
            len(outcomes),
            sum(outcomes),
        )
        for bin_no, (edge, outcomes) in enumerate(groups.items())
    ]


@pytest.mark.parametrize(
    ("query", "grouper"),
    [
        (monotonic_bins, brute_force.monotonic_groups),
        (coarse_bins, brute_force.coarse_groups),
    ],
)
def test_merged_bins_match_brute_force(spark, data_dir, sample, query, grouper):
    expected = [
        row
        for feature in NUMERIC_CANDIDATES
        for row in to_bin_rows(feature, grouper(sample, feature))
    ]
    assert_same_rows(
        query(spark, data_dir).select("feature", "bin_no", "upper_edge", "n", "bads"),
        expected,
    )


def test_fine_bins_handle_degenerate_and_sparse_features(spark):
    columns = {
        "constant": [7.0] * 23,
        "empty": [None] * 23,
        "single": [1.5, *[None] * 22],
        "pair": [-1.0, 3.0, *[None] * 21],
        "distinct": [i**2 / 7 for i in range(23)],
        "top_heavy": [0.0, -0.0, *[9.0] * 21],
    }
    loans = [
        dict(zip(columns, values), y=i % 2)
        for i, values in enumerate(zip(*columns.values()))
    ]
    schema = ", ".join([*(f"`{name}` double" for name in columns), "y bigint"])
    sample_df = create_local_df(spark, [loan.values() for loan in loans], schema)
    fine_bins_df = binning.fine_bins(
        sample_df, TrainingSettings(target="y", numeric=tuple(columns))
    )
    expected = [
        row
        for name in columns
        for row in to_bin_rows(name, brute_force.fine_bin_outcomes(loans, name, "y"))
    ]
    assert_same_rows(fine_bins_df.drop("spearman"), expected)
    trends = {
        row.feature: row[1:]
        for row in binning.compute_feature_trends(fine_bins_df, list(columns)).collect()
    }
    assert trends["constant"] == (23, None, INCREASING)
    assert trends["empty"] == (0, None, INCREASING)
    assert trends["pair"] == (2, 1.0, INCREASING)


def test_cumulative_counts_are_exact_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts_df = session.range(3000).selectExpr(
        "id % 3 AS part", "id DIV 3 AS value", "part + 1 AS n"
    )
    cumulative_df = with_cumulative_counts(counts_df, "part", "value", "n")
    assert (
        cumulative_df.filter("below = value * n AND group_rows = 1000 * n").count()
        == 3000
    )


def test_smallest_monotonicity_violation_merges_first_with_ties_to_lowest_bin():
    # Smoothed rates are 0.15, 0.35, 0.25 and 0.15: both decreases are exactly 0.1, but differ in floating point.
    tied = make_classing(INCREASING, (9, 1), (9, 3), (9, 2), (999, 149))
    assert tied.monotonic().to_bins().edges == (0.0,)
    assert make_classing(INCREASING, (9, 1), (9, 1)).monotonic().to_bins().edges == (
        0.0,
    )


def test_small_bin_merges_into_closest_rate_neighbour_with_ties_to_lower_bin():
    assert make_classing(INCREASING, (99, 10), (4, 1), (99, 31)).sturdy(
        0.05
    ).to_bins().edges == (0.0,)
    assert make_classing(INCREASING, (99, 19), (4, 1), (99, 40)).sturdy(
        0.05
    ).to_bins().edges == (1.0,)
    at_min_share = make_classing(INCREASING, (57, 10), (3, 1))
    assert at_min_share.sturdy(0.05) == at_min_share


@settings(deadline=None, database=None)
@given(BIN_COUNTS, st.sampled_from([INCREASING, DECREASING]))
def test_merging_preserves_totals_and_satisfies_constraints(counts, trend):
    fine = make_classing(trend, *[(bads + goods, bads) for bads, goods in counts])
    monotonic = fine.monotonic()
    coarse = monotonic.sturdy(0.05).intervals
    direction = 1 if trend == INCREASING else -1
    assert all(
        (upper.rate - lower.rate) * direction >= 0
        for lower, upper in pairwise(monotonic.intervals)
    )
    assert {interval.upper_edge for interval in coarse} <= {
        interval.upper_edge for interval in fine.intervals
    }
    total_loans = sum(map(sum, counts))
    assert (
        sum(interval.n for interval in coarse),
        sum(interval.bads for interval in coarse),
    ) == (total_loans, sum(b for b, _ in counts))
    assert len(coarse) == 1 or all(
        20 * interval.n >= total_loans and 0 < interval.bads < interval.n
        for interval in coarse
    )


def test_rare_levels_are_pooled_or_merged_into_largest_level(spark):
    pooled_levels = ["a"] * 193 + ["b"] * 3 + ["c"] * 3 + [None]
    merged_levels = ["z"] * 97 + ["y"] * 97 + ["just enough"] * 4 + ["rare"] * 2
    train_df = create_local_df(
        spark,
        zip(pooled_levels, merged_levels, [0] * 200),
        "pooled string, folded string, y bigint",
    )
    fitted = binning.fit_bins(
        train_df,
        TrainingSettings(target="y", numeric=(), categorical=("pooled", "folded")),
    )
    test_df = create_local_df(
        spark,
        [("b", "rare"), ("new", "new"), (None, None), ("a", "just enough")],
        train_df.schema[:2],
    )
    assert test_df.select(*[bins.label() for bins in fitted.bins]).collect() == [
        ("OTHER", "y"),
        ("OTHER", "__UNSEEN__"),
        ("MISSING", "__UNSEEN__"),
        ("a", "just enough"),
    ]


def test_upper_bin_edge_is_inclusive(spark):
    df = create_local_df(
        spark,
        [(647.0,), (647.0000001,), (-math.inf,), (math.nan,), (None,)],
        "x double",
    )
    labels = [row[0] for row in df.select(NumericBins("x", (647.0,)).label()).collect()]
    assert labels == [
        "00: (-inf, 647]",
        "01: (647, inf]",
        "00: (-inf, 647]",
        "MISSING",
        "MISSING",
    ]


def test_categorical_levels_support_arbitrary_strings(spark):
    levels = ["it's", "back\\slash", "${spark.master}", "line\nbreak", "", "é住"]
    df = create_local_df(spark, [(level,) for level in levels], "`odd name` string")
    bins = CategoricalBins("odd name", {level: level for level in levels})
    assert [row[0] for row in df.select(bins.label()).collect()] == levels


def test_edges_are_formatted_to_six_significant_digits_without_exponent():
    edges = [640.0, -0.35, 1234567.0, 0.00001234, -0.0, 2 / 3]
    assert [format_edge(edge) for edge in edges] == [
        "640",
        "-0.35",
        "1234570",
        "0.00001234",
        "0",
        "0.666667",
    ]


def test_woe_is_zero_for_bins_under_500_loans(spark):
    counts_df = create_local_df(
        spark,
        [("x", "small", 499, 99), ("x", "large", 500, 20)],
        "feature string, bin string, labeled long, bads long",
    )
    woe_by_bin = dict(evidence.woe_table(counts_df).select("bin", "woe").collect())
    assert woe_by_bin == pytest.approx(
        {"small": 0.0, "large": math.log((480.5 / 881) / (20.5 / 120))}
    )
