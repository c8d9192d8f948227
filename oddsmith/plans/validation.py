"""Validation jobs that measure discrimination, rank ordering and drift on a scored portfolio.

They use the stored champion scorecard unless ``model`` is the directory of a saved one. A saved scorecard includes
the score bands and bin distributions of its training sample, so it can be validated on a different portfolio.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from oddsmith.config import TARGET
from oddsmith.functions.risk import SIGNIFICANT_SHIFT
from oddsmith.operators import (
    backtests,
    bands,
    discrimination,
    drift,
    features,
    scoring,
    shifts,
)
from oddsmith.plans.books import (
    ModelingPortfolio,
    RawPortfolio,
    ScoredPortfolio,
    score_champion_portfolio,
)
from oddsmith.runtime import collect_bounded, run_concurrently, create_local_df
from oddsmith.sources.cards import CHAMPION, has_matching_card, load_catalogue
from oddsmith.sources.progress import VALIDATE, card_step
from oddsmith.sources.warehouse import Warehouse

SUMMARY_DOCUMENT = "validation_summary.json"
SUMMARY_RATES = ("bad_rate", "mean_pd", "auc", "gini", "ks", "gini_credit_score_only")
BUREAU_SCORES = ("credit_score", "vantage_score4")
MAX_ROLES = 10_000


def store_validation_summary(
    store: Warehouse,
    metrics_df: DataFrame,
    psi_df: DataFrame,
    card_features: Sequence[str],
) -> dict[str, Any]:
    """Write a JSON summary of a validation run for model governance, and return it."""
    role_metrics_df = metrics_df.filter(col("level") == "sample_role").select(
        "segment",
        struct("n", "bads", *[bround(name, 4).alias(name) for name in SUMMARY_RATES]),
    )
    year = col("orig_year")
    shifted_year = when(col("status") == SIGNIFICANT_SHIFT, year)
    psi_summary_df = psi_df.agg(
        concat(F.min(year), lit("-"), F.max(year)).alias("as_of_vintages"),
        bround(F.max("psi"), 4).alias("max_score_psi"),
        sort_array(collect_list(shifted_year)).alias("vintages_with_score_shift"),
    )
    role_rows, psi_summary = run_concurrently(
        store.spark,
        lambda: collect_bounded(role_metrics_df, MAX_ROLES, "sample roles"),
        psi_summary_df.first,
    )
    document = {
        **psi_summary.asDict(),
        "features": list(card_features),
        "roles": {role: metrics.asDict() for role, metrics in sorted(role_rows)},
    }
    store.write_document(SUMMARY_DOCUMENT, document)
    return document


def store_validation(store: Warehouse, portfolio: ScoredPortfolio) -> DataFrame:
    """Overwrite the four validation tables, their CSV copies and the summary, and return the metrics.

    Raises ``FileExistsError`` if the output directory contains a different scorecard.
    """
    has_matching_card(store, portfolio.card)
    portfolio.count_together("score", "bureau_score")
    tables = {
        "validation_metrics": portfolio.validation_metrics,
        "score_bands": portfolio.score_bands,
        "psi_by_vintage": portfolio.psi_by_vintage,
        "csi_by_vintage": portfolio.csi_by_vintage,
    }
    with card_step(store, VALIDATE):
        stored_tables = store.replace_all(tables, csv_copies=True)
        store_validation_summary(
            store,
            stored_tables["validation_metrics"],
            stored_tables["psi_by_vintage"],
            portfolio.card.features,
        )
    return stored_tables["validation_metrics"]


def validate_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Validate the champion, or the scorecard saved in ``model``, on the full portfolio and write the results."""
    return store_validation(
        Warehouse(spark, output), ModelingPortfolio(spark, data_dir).scored(model)
    )


def validation_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the champion's governance summary, and return it with one row per sample role."""
    portfolio = score_champion_portfolio(spark, data_dir)
    metrics_df, psi_df = run_concurrently(
        spark, portfolio.validation_metrics, portfolio.psi_by_vintage
    )
    summary = store_validation_summary(
        Warehouse(spark, output), metrics_df, psi_df, portfolio.card.features
    )
    common_fields = (
        summary["as_of_vintages"],
        ",".join(summary["features"]),
        summary["max_score_psi"],
        ",".join(map(str, summary["vintages_with_score_shift"])),
    )
    return create_local_df(
        spark,
        [
            (role, *metrics.values(), *common_fields)
            for role, metrics in summary["roles"].items()
        ],
        f"""sample_role string, n bigint, bads bigint, {", ".join(f"{name} double" for name in SUMMARY_RATES)},
        as_of_vintages string, features string, max_score_psi double, vintages_with_score_shift string""",
    )


def score_deciles(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Define score bands from the exact deciles of the training scores, and count the loans in each band."""
    portfolio = ModelingPortfolio(spark, data_dir).scored(model)
    return bands.band_definitions(portfolio.histogram, portfolio.bands)


def score_bands(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute default rates by score band and sample role to check rank ordering."""
    return ModelingPortfolio(spark, data_dir).scored(model).score_bands()


def band_bad_rate_pivot(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Pivot default rates to one row per score band and one column per sample role."""
    return bands.pivot_by_role(
        score_bands(spark, data_dir, model), bround("bad_rate", 4)
    )


def score_psi(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the population stability index (PSI) of each vintage's scores against the training sample."""
    return ModelingPortfolio(spark, data_dir).scored(model).psi_by_vintage()


def feature_csi(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the characteristic stability index (CSI) of each scorecard feature by vintage."""
    return ModelingPortfolio(spark, data_dir).scored(model).csi_by_vintage()


def top_csi_shifts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the ten feature and vintage pairs with the highest CSI."""
    return drift.get_top_csi_shifts(feature_csi(spark, data_dir, model))


def score_shift_attribution(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Attribute each vintage's change in mean score to features, in points, to help explain a drift alert."""
    return ModelingPortfolio(spark, data_dir).scored(model).shift_attribution()


def drift_by_bin(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Break down each vintage's score and feature drift by score band and feature bin."""
    portfolio = ModelingPortfolio(spark, data_dir).scored(model)
    group_cols = ["orig_year"]
    baseline = portfolio.baseline()
    return shifts.compute_bin_drift(
        shifts.count_monitored_bins(
            portfolio.scores, portfolio.card, baseline, group_cols
        ),
        baseline,
        group_cols,
    )


def drift_significance(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    false_alarm_rate: float = shifts.FALSE_ALARM_RATE,
) -> DataFrame:
    """Test each vintage's score and feature drift for statistical significance, to limit false alarms on small vintages."""
    return shifts.compute_drift_significance(
        drift_by_bin(spark, data_dir, model), ["orig_year"], false_alarm_rate
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored scorecards and both bureau scores on the same loans in each sample."""
    portfolio = ModelingPortfolio(spark, data_dir)
    score_exprs = {
        name: scoring.total_points(card)
        for name, card in portfolio.catalogue.cards.items()
    }
    score_exprs |= {name: col(name) for name in BUREAU_SCORES}
    comparable_df = portfolio.loans.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (TARGET, *BUREAU_SCORES))
    )
    return discrimination.compare_scores(comparable_df, score_exprs, benchmark=CHAMPION)


def state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the champion by state and vintage, to find underperforming segments that overall metrics hide."""
    portfolio = score_champion_portfolio(spark, data_dir)
    segment_cols = ["property_state", "orig_year"]
    counts = scoring.count_by_grouping_sets(
        portfolio.scores,
        {"role": ["sample_role", "score"], "state": [*segment_cols, "score"]},
    )
    state_counts_df = (
        counts["state"]
        .dropna(subset="property_state")
        .withColumn("pd", scoring.rounded_pd(portfolio.card))
    )
    return backtests.validate_segments(
        state_counts_df,
        segment_cols,
        portfolio.card,
        bands.ScoreBands.fit(counts["role"]),
    )


def servicer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual with predicted defaults for each servicer, starting from raw records."""
    portfolio = RawPortfolio(spark, data_dir)
    card = load_catalogue(spark, data_dir).cards[CHAMPION]
    scored_df = scoring.apply_scorecard(
        features.recode_channel(features.build_origination_features(portfolio.loans)),
        card,
    )
    return backtests.backtest_servicers(
        scored_df, portfolio.performance, portfolio.as_of
    )
