"""Credit decisioning with a scorecard: reason codes, cutoff strategies and champion/challenger swap set analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from oddsmith.functions.literals import sql_literal_list
from oddsmith.functions.measures import outcome_counts, total, totals
from oddsmith.functions.risk import wilson_upper_bound
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators.bands import (
    MAX_DISTINCT_SCORES,
    ScoreBands,
    score_quantiles,
    collect_training_scores,
)
from oddsmith.operators.scoring import apply_scorecard
from oddsmith.runtime import collect_bounded, materialize

COUNT_COLUMNS = ("loans", "labeled", "bads")
# Maps each swap set to (champion approves, challenger approves).
SWAP_SETS = {
    "both_approve": (True, True),
    "both_decline": (False, False),
    "swap_in": (False, True),
    "swap_out": (True, False),
}


def _array_literal(values: Sequence[str | int | float], element_type: str) -> Column:
    return expr(f"CAST(array({sql_literal_list(values)}) AS ARRAY<{element_type}>)")


def with_reason_codes(loans: DataFrame, card: Scorecard, places: int = 4) -> DataFrame:
    """Score loans and add ``reason_<n>`` and ``shortfall_<n>`` for each loan's top ``places`` point shortfalls.

    A shortfall is measured from the feature's maximum listed points, so features with no listed points are skipped.
    Ties are broken by feature name, and unused positions are null. A scorecard has only a few possible
    (feature, shortfall) pairs, so they are ranked once on the driver and each row only sorts the ranks of its bins.
    This avoids a shuffle and works on both streaming and batch DataFrames.
    """
    shortfalls = {
        characteristic.feature: {
            label: max(characteristic.points.values())
            - characteristic.points.get(label, card.neutral_points)
            for label in characteristic.bins.labels
        }
        for characteristic in card.characteristics
        if characteristic.points
    }
    reasons = sorted(
        {
            (-shortfall, name)
            for name, by_bin in shortfalls.items()
            for shortfall in by_bin.values()
            if shortfall > 0
        }
    )
    rank_by_reason = {reason: rank for rank, reason in enumerate(reasons)}
    no_reason_rank = len(reasons)
    ranks = [lit(no_reason_rank)]
    for bins in card.bins:
        shortfall_by_bin = shortfalls.get(bins.feature, {})
        rank_by_bin = {
            label: rank_by_reason[-shortfall, bins.feature]
            for label, shortfall in shortfall_by_bin.items()
            if shortfall > 0
        }
        ranks.append(bins.lookup(rank_by_bin, no_reason_rank))
    feature_names = _array_literal([name for _, name in reasons], "STRING")
    shortfall_points = _array_literal(
        [-neg_shortfall for neg_shortfall, _ in reasons], "BIGINT"
    )
    sorted_ranks = sort_array(array(*ranks))
    reason_columns = {}
    for position in range(places):
        rank = get("reason_ranks", position).cast("int")
        reason_columns |= {
            f"reason_{position + 1}": get(feature_names, rank),
            f"shortfall_{position + 1}": get(shortfall_points, rank),
        }
    return (
        apply_scorecard(loans, card)
        .withColumn("reason_ranks", sorted_ranks)
        .withColumns(reason_columns)
        .drop("reason_ranks")
    )


def summarize_reason_codes(
    loans: DataFrame,
    card: Scorecard,
    bands: ScoreBands,
    num_declined_bands: int = 2,
    places: int = 4,
) -> DataFrame:
    """Count, per vintage, how often each feature is the top decline reason (``first``) or any reason (``cited``).

    All loans in the ``num_declined_bands`` riskiest bands count as ``declined``, including those with no reason
    code. A feature that is never cited in a vintage has no row for that vintage.
    """
    declined = bands.assign(with_reason_codes(loans, card, places)).filter(
        col("band_no") < num_declined_bands
    )
    stack_args = ", ".join(
        f"{position}, reason_{position}, shortfall_{position}"
        for position in range(1, places + 1)
    )
    return (
        declined.selectExpr(
            "orig_year", f"stack({places}, {stack_args}) AS (place, feature, shortfall)"
        )
        .groupBy("orig_year", "feature")
        .agg(
            count_if(col("place") == 1).alias("first"),
            count("*").alias("cited"),
            avg("shortfall").alias("mean_shortfall"),
        )
        .withColumn("declined", F.sum("first").over(Window.partitionBy("orig_year")))
        .withColumns(
            {
                f"{count_col}_share": col(count_col) / col("declined")
                for count_col in ("first", "cited")
            }
        )
        .dropna(subset="feature")
    )


def build_cutoff_strategy(histogram: DataFrame, card: Scorecard) -> DataFrame:
    """Compute approval and default rates per sample role, using each score in the portfolio as an inclusive cutoff.

    ``histogram`` is grouped by ``sample_role`` and is read more than once, so it should be materialized. Each role is
    padded with an empty row per score; cumulative sums in descending score order then give the approved totals.
    """
    scores = collect_bounded(
        histogram.select("score").distinct(), MAX_DISTINCT_SCORES, "different scores"
    )
    exploded_scores = explode(_array_literal([row.score for row in scores], "BIGINT"))
    grid = (
        histogram.select("sample_role").distinct().withColumn("score", exploded_scores)
    )
    dense_histogram = (
        histogram.withColumn("expected", card.point_in_time(col("pd")) * col("loans"))
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("sample_role", col("score").alias("cutoff"))
        .agg(*totals(*COUNT_COLUMNS), F.sum("expected").alias("expected"))
        .withColumn("goods", col("labeled") - col("bads"))
    )
    role_window = Window.partitionBy("sample_role")

    def sum_approved(count_col: str) -> Column:
        return F.sum(count_col).over(role_window.orderBy(desc("cutoff")))

    def declined_share(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col).over(role_window) - sum_approved(count_col),
            F.sum(count_col).over(role_window),
        )

    return dense_histogram.select(
        "sample_role",
        "cutoff",
        sum_approved("loans").alias("approved"),
        (sum_approved("loans") / F.sum("loans").over(role_window)).alias(
            "approval_rate"
        ),
        sum_approved("labeled").alias("approved_labeled"),
        sum_approved("bads").alias("approved_bads"),
        try_divide(sum_approved("bads"), sum_approved("labeled")).alias("bad_rate"),
        try_divide(sum_approved("expected"), sum_approved("loans")).alias(
            "predicted_bad_rate"
        ),
        declined_share("bads").alias("bads_declined_share"),
        declined_share("goods").alias("goods_declined_share"),
    )


def select_appetite_cutoffs(
    strategy: DataFrame, appetites: Sequence[float], confidence: float
) -> dict[float, int | None]:
    """Return the lowest cutoff that meets each risk appetite (maximum default rate), or None if no cutoff does.

    ``strategy`` is the :func:`build_cutoff_strategy` output for one sample role. The default rate's Wilson upper
    bound at the given ``confidence`` must meet the appetite, so a small sample cannot qualify by chance alone.
    """
    bad_rate_upper_bound = wilson_upper_bound(
        col("approved_bads"), col("approved_labeled"), confidence
    )
    min_cutoffs = strategy.agg(
        *[
            F.min(when(bad_rate_upper_bound <= appetite, col("cutoff")))
            for appetite in appetites
        ]
    )
    return dict(zip(appetites, min_cutoffs.first(), strict=True))


def backtest_risk_appetites(
    histogram: DataFrame, cutoffs: Mapping[float, int | None], confidence: float
) -> DataFrame:
    """Compute each vintage's approvals and defaults at each risk appetite's cutoff. A None cutoff approves nothing.

    ``breached`` is true if the default rate exceeds the appetite with the given ``confidence``, and null if
    no approved loan is labeled.
    """
    policies = [
        struct(
            lit(appetite).alias("appetite"), lit(cutoff).cast("bigint").alias("cutoff")
        )
        for appetite, cutoff in cutoffs.items()
    ]
    loans, labeled, bads = (
        total(when(col("score") >= col("cutoff"), col(count_col)))
        for count_col in COUNT_COLUMNS
    )
    return (
        histogram.select("*", inline(array(*policies)))
        .groupBy("appetite", "cutoff", "orig_year")
        .agg(
            loans.alias("approved"),
            (loans / F.sum("loans")).alias("approval_rate"),
            labeled.alias("approved_labeled"),
            bads.alias("approved_bads"),
            try_divide(bads, labeled).alias("bad_rate"),
            (wilson_upper_bound(bads, labeled, 1 - confidence) > col("appetite")).alias(
                "breached"
            ),
        )
    )


def build_joint_histogram(
    loans: DataFrame, champion: Scorecard, challenger: Scorecard
) -> DataFrame:
    """Materialize outcome counts by sample role, ``champion`` score and ``challenger`` score in a single scan."""
    scored = loans
    for name, card in (("champion", champion), ("challenger", challenger)):
        scored = apply_scorecard(scored, card).select(
            *scored.columns, col("score").alias(name)
        )
    return materialize(
        scored.groupBy("sample_role", "champion", "challenger").agg(
            *outcome_counts(champion.target)
        )
    )


def compute_swap_sets(joint_histogram: DataFrame) -> DataFrame:
    """Count the loans and defaults in each swap set, given the output of :func:`build_joint_histogram`.

    At each ``decile`` of its own training scores, a scorecard approves the loans strictly above it, so the two
    are compared at about the same approval rate. The result is empty if there are no training loans.
    """
    score_cols = ("champion", "challenger")
    cutoff_arrays = [
        _array_literal(
            score_quantiles(collect_training_scores(joint_histogram, name)), "DOUBLE"
        ).alias(f"{name}_cut")
        for name in score_cols
    ]
    with_cutoffs = joint_histogram.select(
        "*", posexplode(arrays_zip(*cutoff_arrays)).alias("place", "cuts")
    ).select("*", "cuts.*")

    def aggregate_swap_set(name: str, decisions: tuple[bool, bool]) -> Column:
        champion_matches, challenger_matches = (
            (col(score_col) > col(f"{score_col}_cut")) == approves
            for score_col, approves in zip(score_cols, decisions)
        )
        counts = [
            total(when(champion_matches & challenger_matches, col(count_col))).alias(
                count_col
            )
            for count_col in COUNT_COLUMNS
        ]
        return struct(lit(name).alias("swap_set"), *counts)

    decile = (col("place") + 1).cast("bigint").alias("decile")
    by_decile = with_cutoffs.groupBy(
        "sample_role", decile, "champion_cut", "challenger_cut"
    ).agg(
        F.sum("loans").alias("role_loans"),
        array(*[aggregate_swap_set(*entry) for entry in SWAP_SETS.items()]).alias(
            "sets"
        ),
    )
    return by_decile.select("*", inline("sets")).select(
        "sample_role",
        "decile",
        "swap_set",
        "champion_cut",
        "challenger_cut",
        *COUNT_COLUMNS,
        try_divide("bads", "labeled").alias("bad_rate"),
        (col("loans") / col("role_loans")).alias("share_of_role"),
    )
