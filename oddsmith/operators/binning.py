"""Supervised binning of a labelled sample. The number of Spark jobs does not grow with the feature count.

Numeric features are cut at exact quantiles, and adjacent bins are then merged using only their
counts. Categorical features keep their frequent levels and pool the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lead,
    min_by,
    posexplode,
    row_number,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from oddsmith.config import DEFAULT_TRAINING, TrainingSettings
from oddsmith.functions import sketches
from oddsmith.functions.literals import sql_literal_list, quote_identifier
from oddsmith.functions.measures import total
from oddsmith.model.bins import (
    MISSING,
    OTHER,
    CategoricalBins,
    NumericBins,
    RareLevels,
    collect_levels_by_feature,
    level_sql,
)
from oddsmith.operators.evidence import count_bins
from oddsmith.operators.ranks import with_cumulative_counts
from oddsmith.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_df,
    materialize,
)

INCREASING = "increasing"
DECREASING = "decreasing"
MAX_BINS = 100_000


def _numeric_value(feature: str) -> Column:
    return expr(f"nanvl(try_cast({quote_identifier(feature)} AS DOUBLE), NULL)")


def _count_values(
    sample_df: DataFrame, feature_exprs: dict[str, Column], target: str
) -> DataFrame:
    """Count ``n`` and ``bads`` per feature and non-null value. Features are shuffled as indices rather than names."""
    feature_name = expr(f"array({sql_literal_list(feature_exprs)})[position]")
    return (
        sample_df.select(
            target,
            posexplode(array(*feature_exprs.values())).alias("position", "value"),
        )
        .filter(col("value").isNotNull())
        .groupBy("position", "value")
        .agg(count("*").alias("n"), F.sum(target).alias("bads"))
        .select(feature_name.alias("feature"), "value", "n", "bads")
    )


def fine_bins(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Compute exact quantile bins for each numeric feature, along with its rank correlation with the target.

    For N sorted values, quantile i of K is at position ``(N - 1) * i / K``. The number of quantiles below
    a value therefore follows from its rank by integer arithmetic, and values with the same number form a
    bin. The same ranks give Spearman's coefficient, so the sample is scanned only once.
    """
    n_bins = settings.fine_bins
    counts_df = _count_values(
        sample_df,
        {name: _numeric_value(name) for name in settings.numeric},
        settings.target,
    )
    ranked_df = with_cumulative_counts(counts_df, "feature", "value", "n").selectExpr(
        "*",
        f"IF(below = 0, 0, ({n_bins} * below - 1) DIV (group_rows - 1)) AS quantiles_below",
        # Twice the signed distance between the value's average rank and the middle rank.
        "2 * below + n - group_rows AS centred_rank",
    )
    bins_df = ranked_df.groupBy("feature", "group_rows", "quantiles_below").agg(
        F.sum("n").alias("n"),
        F.sum("bads").alias("bads"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        expr("max(below + n - 1) AS last_position"),
        expr("sum(CAST(bads AS DECIMAL(17, 0)) * centred_rank) AS rank_products"),
        expr("sum(n * pow(centred_rank, 2)) AS rank_squares"),
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("quantiles_below")
    # Interpolation weight, in units of 1/K, between this bin's maximum and the next bin's minimum.
    interp_weight = expr(
        f"greatest((group_rows - 1) * (quantiles_below + 1) - {n_bins} * last_position, 0)"
    )
    bin_max = col("highest")
    next_bin_min = lead("lowest").over(ordered_window)
    edge = bin_max + (next_bin_min - bin_max) * interp_weight / n_bins
    total_bads = F.sum("bads").over(feature_window)
    total_rows = col("group_rows")
    denominator = sqrt(
        F.sum("rank_squares").over(feature_window)
        * total_bads
        * ((total_rows - total_bads) / total_rows)
    )
    return bins_df.select(
        "feature",
        (row_number().over(ordered_window) - 1).cast("bigint").alias("bin_no"),
        # Between adjacent doubles, the interpolated edge could round up to the next bin's minimum.
        when(edge >= next_bin_min, bin_max).otherwise(edge).alias("upper_edge"),
        "n",
        "bads",
        try_divide(
            F.sum("rank_products").over(feature_window).cast("double"), denominator
        ).alias("spearman"),
    )


def compute_feature_trends(
    fine_bins_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Determine whether risk increases or decreases with each feature. A zero or null correlation counts as increasing."""
    features_df = create_local_df(
        fine_bins_df.sparkSession, [(name,) for name in features], "feature string"
    )
    # Union in the feature list so that all-null features, which have no bins, still get a row.
    return (
        fine_bins_df.unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(total("n").alias("n"), F.max("spearman").alias("spearman"))
        .withColumn(
            "trend", when(col("spearman") < 0, DECREASING).otherwise(INCREASING)
        )
    )


@dataclass(frozen=True)
class Interval:
    """The counts of one numeric bin. An ``upper_edge`` of None means infinity."""

    upper_edge: float | None
    n: int
    bads: int

    @property
    def rate(self) -> Fraction:
        """The smoothed default rate, as a fraction so that rate differences compare exactly."""
        return Fraction(2 * self.bads + 1, 2 * self.n + 2)


@dataclass(frozen=True)
class Classing:
    """The bins of one numeric feature in ascending order, and the expected trend of their default rates."""

    feature: str
    trend: str
    intervals: tuple[Interval, ...]

    def monotonic(self) -> Classing:
        """Merge adjacent bins whose default rates violate the trend, starting with the smallest violation."""
        direction = 1 if self.trend == INCREASING else -1
        violations = [
            (abs(delta), boundary)
            for boundary, delta in self._steps().items()
            if delta * direction < 0
        ]
        return self._without(min(violations)[1]).monotonic() if violations else self

    def sturdy(self, min_share: float) -> Classing:
        """Merge undersized or single-class bins, smallest first, into the neighbour with the closest default rate."""
        total_rows = sum(interval.n for interval in self.intervals)
        rate_deltas = self._steps()
        merge_candidates = [
            (interval.n, index)
            for index, interval in enumerate(self.intervals)
            if interval.n / total_rows < min_share or interval.bads in (0, interval.n)
        ]
        if not merge_candidates or not rate_deltas:
            return self
        _, index = min(merge_candidates)
        _, boundary = min(
            (abs(rate_deltas[boundary]), boundary)
            for boundary in (index - 1, index)
            if boundary in rate_deltas
        )
        return self._without(boundary).sturdy(min_share)

    def to_bins(self) -> NumericBins:
        """Convert the intervals to a bin definition."""
        return NumericBins(
            self.feature, tuple(interval.upper_edge for interval in self.intervals[:-1])
        )

    def _steps(self) -> dict[int, Fraction]:
        """Return the change in default rate across each boundary. Boundary i separates bins i and i + 1."""
        return {
            boundary: upper.rate - lower.rate
            for boundary, (lower, upper) in enumerate(pairwise(self.intervals))
        }

    def _without(self, boundary: int) -> Classing:
        lower, upper = self.intervals[boundary : boundary + 2]
        merged = Interval(upper.upper_edge, lower.n + upper.n, lower.bads + upper.bads)
        return Classing(
            self.feature,
            self.trend,
            (*self.intervals[:boundary], merged, *self.intervals[boundary + 2 :]),
        )


def fit_fine_classings(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> list[Classing]:
    """Collect the fine bins of every numeric feature to the driver for merging. An all-null feature has no bins."""
    if not settings.numeric:
        return []
    max_rows = len(settings.numeric) * settings.fine_bins
    rows = sorted(
        collect_bounded(fine_bins(sample_df, settings), max_rows, "fine bins"),
        key=lambda row: row.bin_no,
    )
    decreasing_features = {
        row.feature for row in rows if row.spearman is not None and row.spearman < 0
    }
    return [
        Classing(
            feature,
            DECREASING if feature in decreasing_features else INCREASING,
            tuple(
                Interval(row.upper_edge, row.n, row.bads)
                for row in rows
                if row.feature == feature
            ),
        )
        for feature in settings.numeric
    ]


def fit_coarse_classings(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> list[Classing]:
    """Fit the final numeric bins by enforcing monotonicity, then merging undersized and single-class bins."""
    return [
        classing.monotonic().sturdy(settings.min_bin_share)
        for classing in fit_fine_classings(sample_df, settings)
    ]


def fit_categorical_bins(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Return the bin and counts for every level of every categorical feature.

    Rare levels are pooled into ``OTHER``. If that pool is itself rare, they are merged into the most frequent level.
    ``MISSING`` is never pooled.
    """
    level_exprs = {name: expr(level_sql(name)) for name in settings.categorical}
    counts_df = materialize(
        _count_values(sample_df, level_exprs, settings.target).withColumnRenamed(
            "value", "level"
        )
    )
    sample_size = counts_df.agg(F.sum("n") / len(level_exprs)).scalar()
    level, n = col("level"), col("n")
    flagged_df = counts_df.withColumn(
        "rare", (n / sample_size < settings.min_level_share) & (level != MISSING)
    )
    pool_is_rare = F.sum(when(col("rare"), n)) / F.sum(n) < settings.min_level_share
    pools_df = flagged_df.groupBy("feature").agg(
        when(pool_is_rare, min_by(level, struct(-n, level)))
        .otherwise(OTHER)
        .alias("pool")
    )
    # Safe to broadcast: there is one row per feature, regardless of level cardinality.
    return flagged_df.join(broadcast(pools_df), "feature").select(
        "feature",
        level,
        when(col("rare"), col("pool")).otherwise(level).alias("bin"),
        n,
        "bads",
    )


def _categorical_definitions(
    sample_df: DataFrame, settings: TrainingSettings
) -> list[CategoricalBins]:
    if not settings.categorical:
        return []
    # Unlisted levels fall back to OTHER anyway, so a single entry covers all levels of that bin.
    level = when(col("bin") == OTHER, OTHER).otherwise(col("level"))
    level_bins_df = materialize(
        fit_categorical_bins(sample_df, settings).select(
            "feature", level.alias("level"), "bin"
        )
    )
    # Few levels get their own bin, since each must hold a minimum share of the loans.
    is_rare = col("level") != col("bin")
    bin_rows = sorted(
        collect_bounded(
            level_bins_df.groupBy("feature", "bin").agg(bool_or(is_rare)),
            MAX_BINS,
            "bins",
        )
    )
    merge_targets = {
        feature: label
        for feature, label, has_rare_levels in bin_rows
        if has_rare_levels
    }
    rare_levels = collect_levels_by_feature(
        level_bins_df.filter(is_rare), merge_targets
    )
    return [
        CategoricalBins(
            name,
            {label: label for feature, label, _ in bin_rows if feature == name},
            (
                RareLevels(merge_targets[name], rare_levels[name])
                if name in merge_targets
                else None
            ),
        )
        for name in settings.categorical
    ]


@dataclass(frozen=True)
class Binning:
    """The fitted bins of all candidate features, and the trend of each numeric feature."""

    bins: list[NumericBins | CategoricalBins]
    trends: dict[str, str]


def fit_bins(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> Binning:
    """Fit bins for every candidate feature. Every row of the sample must have a non-null target."""
    numeric_classings, categorical_bins = run_concurrently(
        sample_df.sparkSession,
        lambda: fit_coarse_classings(sample_df, settings),
        lambda: _categorical_definitions(sample_df, settings),
    )
    return Binning(
        bins=[
            *(classing.to_bins() for classing in numeric_classings),
            *categorical_bins,
        ],
        trends={classing.feature: classing.trend for classing in numeric_classings},
    )


def compute_approximate_cuts(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Compute approximate fine-bin cuts and exact cumulative counts at each, in two passes that shuffle no raw values."""
    probabilities = [i / settings.fine_bins for i in range(1, settings.fine_bins)]
    quantiles_df = (
        sample_df.select(*settings.numeric, sketches.task_group())
        .groupBy("task_group")
        .agg(
            *[
                sketches.percentile_sketch(_numeric_value(name)).alias(name)
                for name in settings.numeric
            ]
        )
        .agg(
            *[
                sketches.merge_percentile_sketches(col(name), probabilities).alias(name)
                for name in settings.numeric
            ]
        )
    )
    cuts = {
        name: quantiles or []
        for name, quantiles in quantiles_df.first().asDict().items()
    }
    bins = [
        NumericBins(name, tuple(sorted(set(quantiles))))
        for name, quantiles in cuts.items()
    ]
    cuts_df = create_local_df(
        sample_df.sparkSession,
        [
            (
                definition.feature,
                cut_no,
                cut,
                definition.interval_labels[definition.edges.index(cut)],
            )
            for definition in bins
            for cut_no, cut in enumerate(cuts[definition.feature], start=1)
        ],
        "feature string, cut_no bigint, cut double, bin string",
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy(substring_index("bin", ":", 1).cast("int"))
    cumulative_df = (
        count_bins(sample_df, bins, by=(), target=settings.target)
        .filter(col("bin") != MISSING)
        .select(
            "feature",
            "bin",
            F.sum("loans").over(feature_window).alias("n_values"),
            F.sum("loans").over(ordered_window).alias("n_at_or_below"),
            F.sum("bads").over(ordered_window).alias("bads_at_or_below"),
        )
    )
    return cumulative_df.join(cuts_df, ["feature", "bin"]).select(
        "feature", "cut_no", "n_values", "cut", "n_at_or_below", "bads_at_or_below"
    )
