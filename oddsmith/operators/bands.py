"""Score bands cut at the deciles of the training scores, and band-level reports."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from oddsmith.config import ROLES, TRAIN
from oddsmith.functions.literals import sql_literal_list, sql_literal
from oddsmith.functions.measures import (
    concat_sorted_distinct,
    total,
    totals,
    weighted_mean,
)
from oddsmith.functions.risk import drift_status, stability_index
from oddsmith.model.baseline import Baseline
from oddsmith.runtime import collect_bounded, create_local_df

MAX_DISTINCT_SCORES = 1_000_000


def collect_training_scores(histogram: DataFrame, score: str = "score") -> list[Row]:
    """Collect each distinct ``score`` of the training sample with its ``loans`` count, in ascending order."""
    train_by_score = histogram.filter(col("sample_role") == TRAIN).groupBy(
        col(score).alias("score")
    )
    return sorted(
        collect_bounded(
            train_by_score.agg(F.sum("loans").alias("loans")),
            MAX_DISTINCT_SCORES,
            "different scores",
        )
    )


def score_quantiles(rows: Sequence[Row], n_buckets: int = 10) -> list[float]:
    """Compute exact, interpolated quantiles of the rows from :func:`collect_training_scores`, keeping duplicates."""
    cumulative_loans = list(accumulate(row.loans for row in rows))

    def get_score_at(position: int) -> int:
        return rows[bisect_right(cumulative_loans, position)].score

    def compute_quantile(cut_no: int) -> float:
        position, remainder = divmod((cumulative_loans[-1] - 1) * cut_no, n_buckets)
        low = get_score_at(position)
        high = get_score_at(position + bool(remainder))
        return (low * n_buckets + (high - low) * remainder) / n_buckets

    return [compute_quantile(cut_no) for cut_no in range(1, n_buckets)] if rows else []


@dataclass(frozen=True)
class ScoreBands:
    """Right-closed score bands and their training loan counts. ``B01`` is the riskiest band."""

    cuts: Sequence[float]
    train_loans: Sequence[int]

    @classmethod
    def of(cls, baseline: Baseline) -> ScoreBands:
        """Create bands from a scorecard's saved baseline."""
        return cls(baseline.cuts, baseline.band_loans)

    @classmethod
    def fit(cls, histogram: DataFrame, n_bands: int = 10) -> ScoreBands:
        """Fit bands at the exact, interpolated quantiles of the training scores, deduplicating cut points."""
        rows = collect_training_scores(histogram)
        cuts = sorted(set(score_quantiles(rows, n_bands)))
        train_loans = [0] * (len(cuts) + 1)
        for row in rows:
            train_loans[bisect_left(cuts, row.score)] += row.loans
        return cls(cuts, train_loans)

    @property
    def names(self) -> list[str]:
        """The band names: ``B01``, ``B02`` and so on."""
        return [f"B{number:02d}" for number in range(1, len(self.cuts) + 2)]

    @property
    def ranges(self) -> list[str]:
        """The integer score range of each band, such as ``541-556``."""
        lows = ["min", *(int(cut) + 1 for cut in self.cuts)]
        highs = [*(int(cut) for cut in self.cuts), "max"]
        return [f"{low}-{high}" for low, high in zip(lows, highs, strict=True)]

    def assign(self, scores: DataFrame) -> DataFrame:
        """Add the zero-based ``band_no``, the ``band`` and the ``score_range`` for each row's score."""
        band_no_sql = " + ".join(
            ["0", *[f"INT(score > {sql_literal(cut)})" for cut in self.cuts]]
        )
        return scores.withColumn("band_no", expr(band_no_sql)).selectExpr(
            "*",
            f"array({sql_literal_list(self.names)})[band_no] AS band",
            f"array({sql_literal_list(self.ranges)})[band_no] AS score_range",
        )

    def band_loans(self) -> Column:
        """Return an aggregate that sums ``loans`` per band into the array ``band_loans``. Requires :meth:`assign`."""
        band_sums_sql = ", ".join(
            f"sum(IF(band_no = {band_no}, loans, 0))"
            for band_no in range(len(self.train_loans))
        )
        return expr(f"array({band_sums_sql})").alias("band_loans")

    def with_psi(self, df: DataFrame) -> DataFrame:
        """Replace ``band_loans`` with the population stability index ``psi`` and its drift ``status``."""
        psi = stability_index(
            f"array({sql_literal_list(self.train_loans)})", "band_loans"
        )
        return (
            df.withColumn("psi", psi)
            .withColumn("status", drift_status(col("psi")))
            .drop("band_loans")
        )


def band_definitions(histogram: DataFrame, bands: ScoreBands) -> DataFrame:
    """Return every band, including empty ones, with its cut points and its training and portfolio loan counts."""
    definitions_df = create_local_df(
        histogram.sparkSession,
        zip(
            bands.names,
            [None, *bands.cuts],
            [*bands.cuts, None],
            bands.ranges,
            bands.train_loans,
            strict=True,
        ),
        "band string, lower_cut double, upper_cut double, score_range string, train_loans bigint",
    )
    counts_df = bands.assign(histogram).groupBy("band").agg(*totals("loans"))
    return definitions_df.join(counts_df, "band", "left").fillna({"loans": 0})


def band_outcomes(histogram: DataFrame, bands: ScoreBands) -> DataFrame:
    """Aggregate loans, defaults and mean PD by sample role and band, to show how well the score rank-orders risk."""
    band_stats_df = (
        bands.assign(histogram)
        .groupBy("sample_role", "band", "score_range")
        .agg(
            *totals("loans", "bads", "labeled"),
            weighted_mean("pd", "loans").alias("mean_pd"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    return band_stats_df.select(
        *[name for name in band_stats_df.columns if name != "score_range"],
        try_divide("bads", "labeled").alias("bad_rate"),
        (col("loans") / F.sum("loans").over(Window.partitionBy("sample_role"))).alias(
            "pct_of_role"
        ),
        "score_range",
    )


def pivot_by_role(
    band_stats_df: DataFrame, value_col: Column, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Pivot ``value_col`` of a table keyed by role and band into one row per band and one column per role."""
    return (
        band_stats_df.groupBy("band")
        .pivot("sample_role", list(roles))
        .agg(F.max(value_col))
    )


def score_psi(histogram: DataFrame, bands: ScoreBands) -> DataFrame:
    """Compute the score PSI of each vintage against the training sample, including unlabelled loans."""
    vintages_df = (
        bands.assign(histogram)
        .groupBy("orig_year")
        .agg(
            total("loans").alias("loans"),
            concat_sorted_distinct("sample_role").alias("roles"),
            bands.band_loans(),
        )
    )
    return bands.with_psi(vintages_df)
