"""Features known at origination, and the modelling table that joins them to outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, when

from oddsmith.config import CATEGORICAL_CANDIDATES, NUMERIC_CANDIDATES, TARGET
from oddsmith.functions.measures import decimal_mean, percent, total
from oddsmith.operators.skew import HotKeys, get_shuffle_partitions

log = logging.getLogger(__name__)

PEER_KEYS = ["orig_year", "orig_quarter", "term_bucket"]
MODEL_BASE_COLUMNS = (
    "loan_id",
    "orig_year",
    "orig_quarter",
    "sample_role",
    TARGET,
    *NUMERIC_CANDIDATES,
    *CATEGORICAL_CANDIDATES,
    "vantage_score4",
    "property_state",
)


def _yes_no_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def derive_features(loans: DataFrame) -> DataFrame:
    """Add row-level derived features to typed loans."""
    term = col("orig_loan_term")
    term_bucket = (
        when(term <= 180, "TERM_15Y_OR_LESS")
        .when(term <= 240, "TERM_16_20Y")
        .otherwise("TERM_OVER_20Y")
    )
    return loans.withColumns(
        {
            "term_bucket": term_bucket,
            "relief_refi_flag": _yes_no_flag(col("relief_refinance_indicator") == "Y"),
            "has_secondary_financing": _yes_no_flag(col("orig_cltv") > col("orig_ltv")),
            "num_units": col("num_units").cast("string"),
            "orig_upb": col("orig_upb").cast("double"),
        }
    )


def recode_channel(loans: DataFrame) -> DataFrame:
    """Recode ``channel`` as retail or third party. Must be applied to every sample before binning.

    Usage of the detailed codes changed over the years, so they would partly act as a proxy for vintage.
    """
    channel = col("channel")
    return loans.withColumn(
        "channel",
        when(channel == "R", "RETAIL").when(channel.isNotNull(), "THIRD_PARTY"),
    )


def _with_rate_spread(loans: DataFrame, peer_totals: DataFrame) -> DataFrame:
    # Safe to broadcast: loan IDs allow 100 years and 10 quarter digits, so 3 term buckets give at most 3,000 rows.
    peer_rates = broadcast(
        peer_totals.select(
            *PEER_KEYS, decimal_mean("rate_total", "rates").alias("peer_rate")
        )
    )
    spread = F.round(
        col("orig_interest_rate") - col("peer_rate").cast("decimal(25,15)"), 4
    )
    joined_df = loans.join(peer_rates, PEER_KEYS, "left")
    return joined_df.select(
        *loans.columns, spread.try_cast("decimal(18,9)").alias("rate_spread")
    )


def _aggregate_rate_totals(features: DataFrame, keys: list[str]) -> DataFrame:
    return features.groupBy(keys).agg(
        F.sum("orig_interest_rate").alias("rate_total"),
        F.count("orig_interest_rate").alias("rates"),
        F.count("*").alias("loan_rows"),
    )


def build_origination_features(loans: DataFrame) -> DataFrame:
    """Build all model features, with one row per typed loan that has a non-null ID.

    ``rate_spread`` is the note rate minus the mean rate of loans in the same quarter and term bucket. It
    captures the lender's risk-based pricing while removing the market rate level.
    """
    features = derive_features(loans.filter(col("loan_id").isNotNull()))
    return _with_rate_spread(features, _aggregate_rate_totals(features, PEER_KEYS))


def build_weighted_model_base(
    loans: DataFrame, outcomes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build the rows of :func:`model_base`, with a ``copies`` weight instead of repeated rows.

    An ID that occurs n times matches n outcome rows. These are counted before the join to avoid row
    explosion, so the cost stays linear in the number of loans.
    """
    features = derive_features(loans.filter(col("loan_id").isNotNull()))
    totals_by_id = _aggregate_rate_totals(features, ["loan_id", *PEER_KEYS]).withColumn(
        "weight",
        F.sum("loan_rows").over(Window.partitionBy("loan_id")).cast("decimal(12,0)"),
    )
    peer_totals = totals_by_id.groupBy(PEER_KEYS).agg(
        F.sum(col("rate_total").cast("decimal(25,9)") * col("weight")).alias(
            "rate_total"
        ),
        F.sum(col("rates") * col("weight")).alias("rates"),
    )
    labels = outcomes.groupBy("loan_id", "sample_role", TARGET).agg(
        F.count("*").alias("copies")
    )
    candidate_features = _with_rate_spread(features, peer_totals)
    return hot_keys.join(candidate_features, labels, "inner").select(
        *MODEL_BASE_COLUMNS, "copies"
    )


def model_base(
    loans: DataFrame, outcomes: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each loan row to the sample role and target of every outcome row with the same ID."""
    hot_keys = hot_keys or HotKeys.find(loans, "loan_id")
    weighted_df = build_weighted_model_base(loans, outcomes, hot_keys)
    if hot_counts := [
        count for key, count in hot_keys.counts.items() if key is not None
    ]:
        log.warning(
            "%d much repeated ids will make %d rows.",
            len(hot_counts),
            sum(count**2 for count in hot_counts),
        )
        # The explode multiplies hot-key rows, so repartition first to spread them across all tasks.
        weighted_df = weighted_df.repartition(get_shuffle_partitions(weighted_df))
    return weighted_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *MODEL_BASE_COLUMNS
    )


def model_base_summary(base_df: DataFrame, copies: str | None = None) -> DataFrame:
    """Summarise loans, defaults, mean spread and VantageScore coverage by role. ``copies`` names a weight column."""
    weight = col(copies) if copies else lit(1)
    spread = col("rate_spread")
    mean_spread = decimal_mean(
        F.sum(spread * weight.cast("decimal(12,0)")),
        F.sum(when(spread.isNotNull(), weight)),
    )
    vantage_count = total(when(col("vantage_score4").isNotNull(), weight))
    return base_df.groupBy("sample_role").agg(
        F.sum(weight).alias("loans"),
        total(col(TARGET) * weight).alias("bads"),
        F.round(mean_spread, 4).cast("double").alias("avg_spread"),
        percent(vantage_count, F.sum(weight), 2).alias("pct_with_vantage"),
    )
