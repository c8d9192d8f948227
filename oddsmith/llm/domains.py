"""Soft domain classification with a naive Bayes model that is trained and applied using Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    desc,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from oddsmith.llm.frames import (
    ID_COLUMNS,
    passthrough_columns,
    doubles,
    deterministic_uniform,
    let,
    split_words,
)
from oddsmith.runtime import collect_bounded

OTHER_DOMAIN = "(other)"
NUM_BUCKETS = 4096

# Words are far from independent. Capping the effective word count keeps posteriors soft for mixed-domain texts.
INDEPENDENT_WORDS = 12


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes parameters: each domain's log prior and its log likelihood for each word hash bucket."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def _hash_words(text: Column) -> Column:
    return transform(
        split_words(text), lambda word: F.hash(word).bitwiseAND(NUM_BUCKETS - 1)
    )


def train_domain_model(
    labelled_df: DataFrame, examples_per_domain: int = 2_000, max_domains: int = 256
) -> DomainModel:
    """Train on the ``text`` and ``domain`` columns, sampling up to about ``examples_per_domain`` texts per domain.

    Rows with a null are dropped, and empty input gives a model with no domains. Each word costs one lookup per
    domain, so if there are more than ``max_domains``, the least frequent are merged into ``OTHER_DOMAIN``.
    """
    labelled_df = labelled_df.select(col("domain").cast("string"), "text").dropna()
    top_domains = (
        labelled_df.groupBy("domain")
        .count()
        .orderBy(desc("count"), "domain")
        .take(max_domains + 1)
    )
    if len(top_domains) > max_domains:
        is_top_domain = col("domain").isin(
            [domain for domain, _ in top_domains[: max_domains - 1]]
        )
        labelled_df = labelled_df.withColumn(
            "domain", when(is_top_domain, col("domain")).otherwise(OTHER_DOMAIN)
        )
        top_domains = collect_bounded(
            labelled_df.groupBy("domain").count(), max_domains, "domains"
        )
    domain_sizes = dict(sorted(top_domains))
    domain_index = (
        array_position(
            lit(list(domain_sizes)).cast("array<string>"), col("domain")
        ).cast("int")
        - 1
    )
    sample_df = labelled_df.filter(
        deterministic_uniform("sample", "text")
        * get(doubles(domain_sizes.values()), domain_index)
        < examples_per_domain
    )
    buckets_df = sample_df.distinct().select(
        domain_index.alias("number"), explode(_hash_words(col("text"))).alias("bucket")
    )
    counts = np.zeros((len(domain_sizes), NUM_BUCKETS))
    for domain, bucket, count in collect_bounded(
        buckets_df.groupBy("number", "bucket").count(), counts.size, "counts"
    ):
        counts[domain, bucket] = count
    # Smooth towards the global frequencies so that rare words do not all favour a domain with few examples.
    global_freqs = (counts.sum(axis=0) + 1) / (counts.sum() + NUM_BUCKETS)
    likelihoods = (
        0.9 * (counts + global_freqs) / (counts.sum(axis=1, keepdims=True) + 1)
        + 0.1 * global_freqs
    )
    doc_counts = np.array(list(domain_sizes.values()))
    return DomainModel(
        list(domain_sizes),
        np.log(doc_counts / doc_counts.sum()),
        np.log(likelihoods).round(3),
    )


def predict_domains(
    documents: DataFrame, model: DomainModel, keep: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Return each text's ``n_tokens`` (word count) and ``posteriors``, ordered like ``model.domains``.

    Long texts are not truncated. A null or empty text has zero tokens, and its posteriors equal the priors.
    """

    def softmax(logits: Column) -> Column:
        weights = let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda divisor: transform(weights, lambda weight: weight / divisor)
        )

    def classify(buckets: Column) -> Column:
        def compute_logit(log_likelihoods: Column, log_prior: Column) -> Column:
            total = aggregate(
                buckets,
                lit(0.0),
                lambda acc, bucket: acc + get(log_likelihoods, bucket),
            )
            return log_prior + total * INDEPENDENT_WORDS / greatest(
                size(buckets), lit(INDEPENDENT_WORDS)
            )

        lookup_tables = array(*map(doubles, model.log_likelihoods)).cast(
            "array<array<double>>"
        )
        posteriors = let(
            zip_with(lookup_tables, doubles(model.log_priors), compute_logit), softmax
        )
        return struct(
            size(buckets).cast("long").alias("n_tokens"), posteriors.alias("posteriors")
        )

    predictions = inline(transform(array(_hash_words(col("text"))), classify))
    return documents.select(
        *passthrough_columns(keep, ("n_tokens", "posteriors")), predictions
    )


def likeliest() -> Column:
    """Return the zero-based argmax of a row's ``posteriors``. Ties go to the first domain."""
    return array_position("posteriors", array_max("posteriors")).cast("int") - 1
