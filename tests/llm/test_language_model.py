"""Test the Bloom filter language model against a reference implementation using exact counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import bloom, language_model, queries
from oddsmith.llm.bundles import bundle_records
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, words

END = None
TRAINING_ROWS = EDGE_CASE_ROWS + [
    (seed, random_text(seed % 150, letters="abc")) for seed in range(100, 400)
]
SCORING_ROWS = TRAINING_ROWS[:60] + [
    (seed, random_text(seed, letters="abcd")) for seed in range(400, 430)
]


def ngrams(text: str | None, order: int):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END, *words(text, lower=True), END]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)
        ]


def quantise_count(count: int) -> float:
    return bloom.LEVEL_COUNTS[bloom.quantise_counts(count)]


def reference_scores(order: int) -> list[tuple]:
    counts = Counter(
        gram
        for _, text in TRAINING_ROWS
        for grams in ngrams(text, order)
        for gram in grams
    )
    masses = Counter()
    for gram, count in counts.items():
        masses[gram[:-1]] += count - 1
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    rows = []
    for doc_id, text in SCORING_ROWS:
        exact_counts, score = [], 0.0
        for unigram, *higher_order_grams in ngrams(text, order):
            exact_counts.append(counts[unigram])
            probability = (quantise_count(counts[unigram]) + 0.5) / smoothed_total
            for gram in (gram for gram in higher_order_grams if masses[gram[:-1]]):
                context_count = quantise_count(counts[gram[:-1]])
                mass = min(quantise_count(masses[gram[:-1]]), context_count - 1)
                total = max(context_count, mass / (1 - language_model.MIN_BACKOFF))
                probability = (
                    min(max(quantise_count(counts[gram]) - 1, 0), mass)
                    + (total - mass) * probability
                ) / total
            score += math.log10(probability)
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in exact_counts
        )
        rows.append(
            (
                doc_id,
                len(exact_counts),
                sum(map(bool, exact_counts)),
                sum(unigram_counts),
                base_score,
                score,
            )
        )
    return rows


def test_count_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 40_000), dtype=np.uint64)
    counts = rng.zipf(1.5, len(keys))
    counts_df = spark.createDataFrame(
        pa.table(bundle_records({"key": keys, "count": counts}, keys % np.uint64(5)))
    )
    segments = bloom.CountFilter.build(counts_df).fetch()
    level_errors = bloom.lookup_levels(segments, keys) - bloom.quantise_counts(counts)
    assert (
        len(segments) > 1
        and level_errors.min() == 0
        and (level_errors > 0).mean() < 0.01
    )
    assert (bloom.lookup_levels(segments, absent_keys) > 0).mean() < 0.01
    assert (
        np.abs(bloom.LEVEL_COUNTS[bloom.quantise_counts(counts)] / counts - 1).max()
        <= 0.21
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_when_false_positives_are_negligible(
    spark, monkeypatch, order
):
    monkeypatch.setattr(bloom, "BITS_PER_INSERTION", 2000)
    model = language_model.train_language_model(
        make_documents_df(spark, TRAINING_ROWS), order, max_common=300
    )
    assert 0 < len(model.common_keys) <= 300 < model.distinct
    scored_df = language_model.score_texts(
        make_documents_df(spark, SCORING_ROWS), model, keep=["doc_id", "score"]
    )
    actual = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert_same_rows(actual, reference_scores(order))


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_SEGMENT_BYTES", 20_000)
    model = language_model.train_language_model(make_documents_df(spark, TRAINING_ROWS))
    documents_df = make_documents_df(spark, SCORING_ROWS)
    broadcast_scores = language_model.score_texts(documents_df, model).toArrow()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.delattr(bloom.CountFilter, "fetch")
    assert_same_rows(
        language_model.score_texts(documents_df, model, max_broadcast_bytes=20_000),
        broadcast_scores,
    )


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    held_out = queries.rate_fluency(spark, corpus_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
