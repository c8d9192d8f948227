"""Weight of evidence (WoE), information value (IV) and stability of binned features.

Loans are counted by feature, bin and vintage in a single pass. All statistics are derived from those counts,
whose size is bounded by the bin definitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    median,
    row_number,
    when,
)

from oddsmith.config import DEFAULT_TRAINING, TARGET
from oddsmith.functions.literals import sql_literal_list
from oddsmith.functions.measures import outcome_counts, total
from oddsmith.functions.risk import iv_strength
from oddsmith.model.bins import Bins, mark_rare_levels
from oddsmith.operators.drift import compute_csi
from oddsmith.runtime import collect_bounded, create_local_df

# Additive smoothing applied to each bin's good and bad counts to keep the WoE finite.
PSEUDO_COUNT = 0.5


def count_bins(
    loans: DataFrame,
    bins: Sequence[Bins],
    by: Sequence[str] = ("orig_year",),
    target: str = TARGET,
) -> DataFrame:
    """Count ``loans``, ``labeled`` and ``bads`` per ``feature``, ``bin`` and group, for all features in one pass.

    Each (feature, bin) pair is encoded as an integer key, which hashes about twice as fast as two
    strings, and is decoded after the aggregation.
    """
    cells, cell_id_cols = [], {}
    for binning in bins:
        cell_id_cols[f"cell_{binning.feature}"] = binning.position() + len(cells)
        cells += [(binning.feature, label) for label in binning.labels]

    def decode_cell(index: int) -> Column:
        return expr(
            f"CAST(array({sql_literal_list(cell[index] for cell in cells)}) AS ARRAY<STRING>)[cell]"
        )

    return (
        mark_rare_levels(loans, bins)
        .withColumns(cell_id_cols)
        .select(
            *by,
            target,
            explode(array(*cell_id_cols or [lit(None).cast("int")])).alias("cell"),
        )
        .groupBy("cell", *by)
        .agg(*outcome_counts(target))
        .select(
            decode_cell(0).alias("feature"),
            decode_cell(1).alias("bin"),
            *by,
            "loans",
            "labeled",
            "bads",
        )
    )


def woe_table(
    counts: DataFrame, min_rows: int = DEFAULT_TRAINING.min_woe_rows
) -> DataFrame:
    """Compute each bin's weight of evidence, ``ln(share of goods / share of bads)``, and information value.

    ``counts`` is the output of :func:`count_bins` on the training sample. Bins with fewer than ``min_rows``
    labelled loans are too small for a reliable estimate and get a neutral WoE of 0.
    """
    per_bin = (
        counts.filter(col("labeled") > 0)
        .groupBy("feature", "bin")
        .agg(F.sum("labeled").alias("n"), F.sum("bads").alias("bads"))
        .withColumn("goods", col("n") - col("bads"))
    )
    feature_window = Window.partitionBy("feature")
    n = col("n")
    goods = col("goods") + PSEUDO_COUNT
    bads = col("bads") + PSEUDO_COUNT
    good_share = goods / F.sum(goods).over(feature_window)
    bad_share = bads / F.sum(bads).over(feature_window)
    woe = log(good_share / bad_share)
    has_min_rows = n >= min_rows
    return per_bin.withColumns(
        {
            "pct_pop": n / F.sum(n).over(feature_window),
            "bad_rate": col("bads") / n,
            "woe": when(has_min_rows, woe).otherwise(0.0),
            "iv": when(has_min_rows, (good_share - bad_share) * woe).otherwise(0.0),
        }
    )


def _add_feature_placeholders(df: DataFrame, bins: Sequence[Bins]) -> DataFrame:
    """Append a placeholder row per feature so that features with no data still appear after grouping."""
    feature_types = [(binning.feature, binning.kind) for binning in bins]
    placeholder_df = create_local_df(
        df.sparkSession, feature_types, "feature string, type string"
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)


def information_values(woe_df: DataFrame, bins: Sequence[Bins]) -> DataFrame:
    """Return each feature's information value (rounded to four decimal places), strength and rank."""
    per_feature = (
        _add_feature_placeholders(woe_df, bins)
        .groupBy("feature")
        .agg(
            F.max("type").alias("type"),
            count("bin").alias("n_bins"),
            F.round(total("iv"), 4).alias("iv"),
        )
    )
    rank = row_number().over(Window.orderBy(desc("iv"), "feature"))
    return per_feature.withColumns(
        {"strength": iv_strength(col("iv")), "iv_rank": rank.cast("bigint")}
    )


def compute_yearly_stability(counts: DataFrame, bins: Sequence[Bins]) -> DataFrame:
    """Compute each feature's median CSI across training vintages, using the whole sample as the baseline.

    A feature whose distribution varies widely by year reflects economic conditions rather than borrower risk.
    ``median_yearly_csi`` is ``exact_median`` rounded to three decimal places.
    """
    labeled = col("labeled")
    yearly_csi = compute_csi(
        counts.filter(labeled > 0), expected=labeled, actual=labeled
    )
    return (
        _add_feature_placeholders(yearly_csi, bins)
        .groupBy("feature")
        .agg(count("csi").alias("years"), median("csi").alias("exact_median"))
        .withColumn("median_yearly_csi", F.round("exact_median", 3))
    )


@dataclass(frozen=True)
class WoeEncoder:
    """Encodes a feature as the weight of evidence of its bin. ``rows`` holds the feature's WoE table rows."""

    bins: Bins
    rows: tuple[Row, ...]

    @property
    def feature(self) -> str:
        """The name of the column to encode."""
        return self.bins.feature

    @property
    def weights(self) -> dict[str, float]:
        """The WoE of each bin seen in training."""
        return {row.bin: row.woe for row in self.rows}

    @property
    def sample_rows(self) -> int:
        """The number of training rows."""
        return sum(row.n for row in self.rows)

    @property
    def mean(self) -> float:
        """The mean WoE over the training rows."""
        return sum(row.pct_pop * row.woe for row in self.rows)

    @property
    def is_constant(self) -> bool:
        """Whether all training rows have the same WoE."""
        return len({row.woe for row in self.rows}) <= 1

    def column(self) -> Column:
        """Return the WoE-encoded column. Bins not seen in training map to 0."""
        return self.bins.lookup(self.weights, 0.0)


def build_woe_encoders(
    woe_df: DataFrame, bins: Sequence[Bins]
) -> dict[str, WoeEncoder]:
    """Collect a WoE table (at most one row per defined bin) and build one encoder per feature."""
    rows = sorted(
        collect_bounded(woe_df, sum(len(binning.labels) for binning in bins), "bins")
    )
    return {
        binning.feature: WoeEncoder(
            binning, tuple(row for row in rows if row.feature == binning.feature)
        )
        for binning in bins
    }
