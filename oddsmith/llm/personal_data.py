"""Detect personal data (PII) by bootstrapping from seeds (based on Agichtein and Gravano 2000).

Fixed rules match well-formed email addresses, IP addresses, card numbers and international phone numbers. These
seeds and all other candidate identifiers are the *instances* of a bipartite graph that links each one to the
lexical *patterns* it occurs in. Spark scores the two sides alternately: a pattern by the fraction of its
instances known to be of one kind, and an instance by the trusted patterns it occurs in. For example,
``call me at <number>`` identifies a local phone number, which in turn provides evidence for other patterns.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    product,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from oddsmith.llm.batches import map_text_blocks, make_arrow_udf
from oddsmith.llm.frames import ID_COLUMNS, passthrough_columns, stored
from oddsmith.llm.identifiers import (
    FIXED_KINDS,
    ORDINARY_KIND,
    PREFILTER_PATTERN,
    Mention,
    extract_context_patterns,
    mentions,
)
from oddsmith.operators.skew import HotKeys
from oddsmith.runtime import broadcast_if_small, materialize

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence threshold and iteration limit for bootstrapping.

    A pattern's confidence is the Wilson lower bound (Wilson 1927) on its fraction of instances of one kind, with
    ``caution`` as the z-score. By default, reaching ``min_confidence`` takes nine distinct instances, regardless
    of how often each repeats. ``generations`` caps the chain of patterns between a seed and a discovered
    instance, which limits semantic drift.
    """

    min_confidence: float = 0.5
    caution: float = 3.0
    generations: int = 4

    def confidence(self, support: Column, num_instances: Column) -> Column:
        """Return the Wilson lower bound of ``support / num_instances``."""
        z_squared = self.caution**2
        margin = self.caution * sqrt(
            greatest(support * (1 - support / num_instances), lit(0.0)) + z_squared / 4
        )
        return (support + z_squared / 2 - margin) / (num_instances + z_squared)


@dataclass(frozen=True)
class Extractor:
    """Trusted ``patterns`` and known ``instances``, each with a ``kind`` and a ``confidence``.

    Patterns are human-readable and editable; instances are stored only as hashes. Both grow with the corpus, so
    they remain DataFrames.
    """

    patterns: DataFrame
    instances: DataFrame


def _hash_identifier(value: Column) -> Column:
    """Hash an identifier, ignoring case and separators."""
    return xxhash64(translate(lower(value), " ()+/-", ""))


def _extract_mentions(documents: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Extract the ``mentions`` in each text, replacing each raw identifier with its ``instance`` hash."""

    def scan_texts(texts: pa.Array) -> list[list[list[tuple]]]:
        prefiltered_texts = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
        ).to_pylist()
        return [
            [
                [to_record(text, mention) for mention in mentions(text)] if text else []
                for text in prefiltered_texts
            ]
        ]

    def to_record(text: str, mention: Mention) -> tuple:
        return (
            mention.kind,
            mention.start,
            mention.end,
            text[mention.start : mention.end],
            extract_context_patterns(text, mention),
        )

    def hash_mention(mention: Column) -> Column:
        return mention.withField(
            "instance", _hash_identifier(mention.value)
        ).dropFields("value")

    return map_text_blocks(documents, keep, _MENTIONS_SCHEMA, scan_texts).withColumn(
        "mentions", transform("mentions", hash_mention)
    )


def _most_confident_kind(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``kind`` with the highest ``confidence`` per key. Ties go to the kind that sorts last."""
    best = F.max(struct(F.round("confidence", 9).alias("confidence"), "kind"))
    return scored_df.groupBy(*keys).agg(
        best.kind.alias("kind"), best.confidence.alias("confidence")
    )


def train_extractor(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> Extractor:
    """Bootstrap an extractor from all mentions in the corpus, until convergence or the generation limit.

    Optional ``seeds`` (``kind``, ``value``) add kinds that no fixed rule covers, such as customer numbers.
    ``ORDINARY_KIND`` marks non-personal values. Instance-pattern edges are deduplicated, so duplicate texts do
    not affect the result. Null texts and seeds are ignored, and an empty corpus yields no patterns.
    """
    mentions_df = stored(
        _extract_mentions(documents, ())
        .select(inline("mentions"))
        .select("instance", "kind", "patterns")
    )
    labels_df = mentions_df.select("instance", "kind")
    if seeds is not None:
        labels_df = labels_df.union(
            seeds.dropna(subset="value").select(_hash_identifier(col("value")), "kind")
        )
    known_df = seed_instances_df = materialize(
        _most_confident_kind(
            labels_df.dropna().withColumn("confidence", lit(1.0)), "instance"
        )
    )

    edges_df = stored(
        mentions_df.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    pattern_hot_keys = HotKeys.find(edges_df, "pattern")
    num_instances = col("instances")
    pattern_counts_df = edges_df.groupBy("pattern").agg(count("*").alias("instances"))
    # Prune early: most patterns are too rare to reach min_confidence even if all their instances were seeds.
    frequent_patterns_df = pattern_counts_df.filter(
        settings.confidence(num_instances, num_instances) >= settings.min_confidence
    )
    graph_df = materialize(
        pattern_hot_keys.join(edges_df, frequent_patterns_df, "inner")
    )
    instance_hot_keys = HotKeys.find(graph_df, "instance")

    for _ in range(max(settings.generations, 1)):
        pattern_groups = instance_hot_keys.join(graph_df, known_df, "inner").groupBy(
            "pattern", num_instances, "kind"
        )
        scored_df = pattern_groups.agg(
            settings.confidence(F.sum("confidence"), num_instances).alias("confidence")
        )
        patterns_df = materialize(
            _most_confident_kind(scored_df, "pattern").filter(
                col("confidence") >= settings.min_confidence
            )
        )
        instance_groups = pattern_hot_keys.join(graph_df, patterns_df, "inner").groupBy(
            "instance", "kind"
        )
        noisy_or_df = instance_groups.agg(
            (1 - product(1 - col("confidence"))).alias("confidence")
        )
        discovered_df = _most_confident_kind(noisy_or_df, "instance").join(
            seed_instances_df, "instance", "left_anti"
        )
        known_df, previous_df = (
            materialize(seed_instances_df.union(discovered_df)),
            known_df,
        )
        if (
            known_df.select("instance", "kind")
            .exceptAll(previous_df.select("instance", "kind"))
            .isEmpty()
        ):
            break
    return Extractor(patterns_df, known_df)


def _find_learned_spans(scanned_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Return the ``learned`` spans for each row ID (``number``), omitting rows that have none."""
    candidates_df = (
        scanned_df.select("number", inline("mentions"))
        .filter(col("kind").isNull())
        .drop("kind")
    )
    span_keys = ["number", "start", "end"]

    def match_candidates(
        join_key: str, key_expr: Column, lookup_df: DataFrame
    ) -> DataFrame:
        keyed_df = candidates_df.select(*span_keys, key_expr.alias(join_key))
        return keyed_df.join(
            broadcast_if_small(lookup_df, lookup_df.count()), join_key
        ).select(*span_keys, "kind", "confidence")

    pattern_matches_df = match_candidates(
        "pattern", explode("patterns"), extractor.patterns
    )
    classified_df = _most_confident_kind(
        pattern_matches_df.union(
            match_candidates("instance", col("instance"), extractor.instances)
        ),
        *span_keys,
    )
    span = struct(
        concat(lit("like_"), "kind").alias("kind"), "start", "end", "confidence"
    )
    return (
        classified_df.filter(col("kind") != ORDINARY_KIND)
        .groupBy("number")
        .agg(collect_list(span).alias("learned"))
    )


def find_personal_data(
    documents: DataFrame, extractor: Extractor, keep: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Return each row's personal data ``spans``: ``kind``, ``start`` and ``end`` in code points, and ``confidence``.

    Spans are sorted by start, then in ``FIXED_KINDS`` order; fixed-rule spans may overlap. A candidate outside
    those spans that matches a trusted pattern or a known instance is labelled ``like_<kind>``. Texts are scanned
    in full regardless of length, null or empty texts have no spans, and duplicate rows each get their own spans.
    """
    row = struct(
        *passthrough_columns(keep, ["spans"]), lit(None).cast("int").alias("spans")
    )
    scanned_df = _extract_mentions(documents.select(row.alias("row"), "text"), ["row"])
    scanned_df = stored(scanned_df.withColumn("number", monotonically_increasing_id()))
    has_candidates = exists("mentions", lambda mention: mention.kind.isNull())
    classified_df = scanned_df.filter(has_candidates).join(
        _find_learned_spans(scanned_df, extractor), "number", "left"
    )
    combined_df = classified_df.unionByName(
        scanned_df.filter(~has_candidates), allowMissingColumns=True
    )

    def to_fixed_span(mention: Column) -> Column:
        return mention.dropFields("patterns", "instance").withField(
            "confidence", lit(1.0)
        )

    fixed_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isin(*FIXED_KINDS)),
        to_fixed_span,
    )
    spans = concat(fixed_spans, coalesce("learned", array()))
    sorted_spans = sort_array(
        transform(
            spans, lambda span, index: struct(span.start, index, span.alias("span"))
        )
    )
    return combined_df.select(
        col("row").withField("spans", sorted_spans["span"]).alias("row")
    ).select("row.*")


def redact_personal_data(documents: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace each personal data span with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's placeholder. If an ``n_chars`` column exists, it is updated
    for redacted texts. Rows without personal data are unchanged.
    """

    def redact(text: str | None, spans: list[dict]) -> str | None:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [
                    text[position : span["start"]],
                    f"[{span['kind'].removeprefix('like_').upper()}]",
                ]
            position = max(position, span["end"])
        return "".join(parts) + text[position:] if spans else None

    spans_df = find_personal_data(
        documents.select(struct("*").alias("row"), "text"), extractor, ["row"]
    )
    text_to_redact = when(size("spans") > 0, make_valid_utf8("row.text"))
    spans_df = spans_df.withColumn(
        "redacted", make_arrow_udf(redact, "string")(text_to_redact, "spans")
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in documents.columns:
        new_length = length("redacted").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return spans_df.select(row.alias("row")).select("row.*")
