"""Discrimination metrics (AUC, Gini and KS), computed from score histograms to avoid sorting loans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, try_divide, when

from oddsmith.config import TARGET
from oddsmith.functions.measures import weighted_mean
from oddsmith.operators.scoring import build_score_histogram

SEGMENT_LEVELS = ("sample_role", "orig_year")


def compute_discrimination(
    histogram: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``bads``, ``auc``, ``gini`` and ``ks`` over the labelled loans in each group.

    The histogram may have a finer grain than ``by``. Scores are integers, and higher means lower risk.
    Tied pairs count as 0.5 and KS is evaluated only between distinct scores, so tie order does not affect
    the result. AUC, Gini and KS are null for a group with no bads or no goods. ``extra_aggs`` are
    additional aggregate expressions to evaluate in the same pass.
    """
    group_window = Window.partitionBy(*by)
    score_window = group_window.orderBy("score")
    bads = col("bads")
    goods = col("labeled") - col("bads")
    total_bads = F.sum(bads).over(group_window)
    total_goods = F.sum(goods).over(group_window)
    cum_goods = F.sum(goods).over(score_window)
    tied_goods = F.sum(goods).over(score_window.rangeBetween(0, 0))
    cumulative_df = histogram.withColumns(
        {
            "goods_above": total_goods - cum_goods + tied_goods / 2,
            "gap": try_divide(F.sum(bads).over(score_window), total_bads)
            - try_divide(cum_goods, total_goods),
        }
    )
    auc = try_divide(
        F.sum(bads * col("goods_above")), F.sum(bads).cast("double") * F.sum(goods)
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum("labeled").alias("n"),
        F.sum(bads).alias("bads"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max(F.abs("gap")).alias("ks"),
        *extra_aggs,
    )


def _explode_segments(histogram: DataFrame) -> DataFrame:
    """Explode each labelled histogram row into two segments: its sample role and its vintage."""
    map_args = [
        arg
        for level in SEGMENT_LEVELS
        for arg in (lit(level), col(level).cast("string"))
    ]
    labeled_df = histogram.filter((col("labeled") > 0) & col("score").isNotNull())
    return labeled_df.select(
        "*", explode(create_map(*map_args)).alias("level", "segment")
    )


def validation_metrics(histogram: DataFrame, bureau_histogram: DataFrame) -> DataFrame:
    """Compute discrimination by sample role and by vintage, with the bureau score's Gini as a benchmark.

    Both histograms must be grouped by role and vintage. Segments with no bads or no goods are excluded.
    """
    keys = ["level", "segment"]
    model_df = compute_discrimination(
        _explode_segments(histogram),
        keys,
        weighted_mean("pd", "labeled").alias("mean_pd"),
    )
    bureau_df = compute_discrimination(_explode_segments(bureau_histogram), keys)
    return (
        model_df.filter(col("auc").isNotNull())
        .join(
            bureau_df.select(*keys, col("gini").alias("gini_credit_score_only")),
            keys,
            "left",
        )
        .withColumn("bad_rate", col("bads") / col("n"))
        .select(
            *keys,
            "n",
            "bads",
            "bad_rate",
            "mean_pd",
            "auc",
            "gini",
            "ks",
            "gini_credit_score_only",
        )
    )


def compare_scores(
    loans: DataFrame, scores: Mapping[str, Column], benchmark: str
) -> DataFrame:
    """Compare the discrimination of several scores by sample role. All scores must be non-null for every loan."""
    scored_df = loans.select(
        "sample_role", TARGET, *[score.alias(name) for name, score in scores.items()]
    )
    keys = ["sample_role", "model"]
    histogram = build_score_histogram(
        scored_df.unpivot(["sample_role", TARGET], list(scores), "model", "score"), keys
    )
    gini = col("gini")
    benchmark_gini = F.max(when(col("model") == benchmark, gini)).over(
        Window.partitionBy("sample_role")
    )
    metrics_df = compute_discrimination(histogram, keys).filter(gini.isNotNull())
    return metrics_df.withColumn(f"gini_vs_{benchmark}", gini - benchmark_gini)
