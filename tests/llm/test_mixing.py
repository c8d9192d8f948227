"""Test domain posteriors and the sampling rates fitted to a target mixture."""

from __future__ import annotations

from statistics import fmean

import numpy as np
import pytest

import corpus_pipeline
from oddsmith.llm import domains, mixing, queries, quotas
from oddsmith.llm.tables import read_table
from oddsmith.runtime import run_concurrently, create_local_df
from tests.llm.corpus import make_documents_df, random_text, write_tables

LETTERS = {"north": "abcde", "south": "vwxyz"}
RNG = np.random.default_rng(0)
TOKENS = RNG.integers(1, 500, 3000)
POSTERIORS = RNG.dirichlet([0.6, 0.2, 0.1], 3000)


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        *zip(range(3000), TOKENS.tolist(), POSTERIORS.tolist()),
        (3000, 0, [1.0, 0.0, 0.0]),
        (3001, None, None),
    ]
    return create_local_df(
        spark, rows, "doc_id long, n_tokens long, posteriors array<double>"
    )


def test_posteriors_are_confident_for_single_domain_texts_and_soft_for_mixed_texts(
    spark,
):
    labelled_rows = [
        (random_text(seed, letters=letters), domain)
        for domain, letters in LETTERS.items()
        for seed in range(40)
    ]
    labelled_rows += [
        (random_text(seed, letters="abcde"), "north") for seed in range(40, 60)
    ] + [(None, "east"), ("text", None)]
    model = domains.train_domain_model(
        create_local_df(spark, labelled_rows, "text string, domain string")
    )
    north, south = (random_text(99, letters=letters) for letters in LETTERS.values())
    documents_df = make_documents_df(
        spark, enumerate([north, south, f"{north} {south}", None])
    )
    predictions = sorted(domains.predict_domains(documents_df, model).collect())
    assert model.domains == ["north", "south"] and [
        row.n_tokens for row in predictions
    ] == [120, 120, 240, 0]
    assert (
        predictions[0].posteriors[0] > 0.99
        and predictions[1].posteriors[1] > 0.99
        and 0.05 < predictions[2].posteriors[0] < 0.95
    )
    assert predictions[3].posteriors == pytest.approx([0.6, 0.4])


def test_rates_meet_targets_and_match_reference_gradient_descent(members):
    tokens_by_domain = TOKENS[:, None] * POSTERIORS
    sizes = tokens_by_domain.sum(axis=0)
    targets = np.array([0.3, 0.38, 0.32]) * 0.62 * TOKENS.sum()
    mixture = mixing.fit_mixture(members, targets, max_rate=2.5)
    rows = sorted(
        mixing.with_sampling_rates(members, mixture)
        .select("doc_id", "rate", "copies")
        .collect()
    )
    _, rates, copies = np.array(rows[:3000]).T
    assert (np.abs(rates @ tokens_by_domain - targets) <= 1e-3 * sizes).all()
    assert (rates.min(), rates.max()) == (0, 2.5) and [
        row.copies for row in rows[3000:]
    ] == [0, 0]
    assert (
        copies @ tokens_by_domain == pytest.approx(targets, rel=0.05)
        and (np.abs(copies - rates) < 1).all()
    )
    expected_rates = lookahead = np.ones(3000)
    for step in range(len(mixture.steps)):
        previous = expected_rates
        expected_rates = np.clip(
            lookahead - POSTERIORS @ ((lookahead @ tokens_by_domain - targets) / sizes),
            0,
            2.5,
        )
        lookahead = expected_rates + step / (step + 3) * (expected_rates - previous)
    assert rates == pytest.approx(expected_rates)
    assert (
        mixing.explode_copies(mixing.with_sampling_rates(members, mixture)).count()
        == copies.sum()
    )


def test_infeasible_targets_return_closest_mixture_and_warn(members, caplog):
    sizes = TOKENS @ POSTERIORS
    assert mixing.fit_mixture(
        members, 10 * sizes, max_rate=2
    ).expected == pytest.approx(2 * sizes)
    assert "for targets of" in caplog.text
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_mixture(members, -sizes, max_rate=2)


def test_sample_corpus_mixture_matches_language_weights(spark, corpus_dir):
    weights = {"en": 0.4, "de": 0.3, "fr": 0.3, "absent": 0.5}
    rates_df = queries.language_rates(
        read_table(spark, corpus_dir, "documents"), 4.0, weights, ["doc_id", "lang"]
    )
    rows = rates_df.collect()
    assert fmean(row.domain == row.lang for row in rows) > 0.95
    total = sum(row.rate * row.n_tokens for row in rows)
    for language in ("en", "de", "fr", "es"):
        share = (
            sum(row.rate * row.n_tokens for row in rows if row.lang == language) / total
        )
        assert share == pytest.approx(weights.get(language, 0), abs=0.03)


def test_fit_mixture_raises_when_not_converged(members):
    with pytest.raises(mixing.ConvergenceError):
        mixing.fit_mixture(
            members,
            np.array([0.3, 0.38, 0.32]) * 0.62 * TOKENS.sum(),
            max_rate=2.5,
            max_steps=1,
        )


def test_scarce_domain_is_capped_and_shortfall_is_redistributed():
    available = np.array([1000.0, 300.0, 10.0])
    weights = np.array([2.0, 1.0, 1.0])
    allocation = quotas.allocate_quotas(
        np.diag(available), weights, max_rate=2, budget=620
    )
    assert allocation.targets == pytest.approx(
        [400, 200, 20]
    ) and allocation.shortfall.tolist() == [0, 0, 135]
    assert quotas.allocate_quotas(
        np.diag(available), weights, 2, budget=10**6
    ).targets == pytest.approx(2 * available)
    assert quotas.compute_balanced_budget(
        available, np.array([2.0, 1.0, 0.3]), max_rate=1
    ) == pytest.approx(600 + 300 + 10)
    assert (
        quotas.compute_balanced_budget(available, weights, max_rate=1)
        == available.sum() / 2
    )


def test_quotas_account_for_domain_overlap(members):
    overlap = mixing.compute_domain_overlap(members, 3)
    assert overlap == pytest.approx(
        np.eye(3)[POSTERIORS.argmax(axis=1)].T @ (TOKENS[:, None] * POSTERIORS)
    )
    targets = quotas.allocate_quotas(
        overlap, np.ones(3), max_rate=1, budget=0.7 * TOKENS.sum()
    ).targets
    assert (
        targets.sum() == pytest.approx(0.7 * TOKENS.sum())
        and (targets < overlap.sum(axis=0)).all()
    )
    assert mixing.fit_mixture(members, targets, max_rate=1).expected == pytest.approx(
        targets, rel=0.005
    )


def run_mixing(spark, directory, documents) -> list[dict]:
    """Return per-document copy counts from the mixing job (which may upsample) and from the pipeline stage."""
    directory.mkdir()
    corpus_dir = write_tables(directory, documents=documents)
    stage = corpus_pipeline.mix
    return run_concurrently(
        spark,
        lambda: dict(
            queries.mix_domains(spark, corpus_dir).select("doc_id", "copies").collect()
        ),
        lambda: dict(
            stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir)
            .groupBy("doc_id")
            .count()
            .collect()
        ),
    )


def test_one_rare_language_document_changes_output_by_under_one_percent(
    spark, corpus_dir, tmp_path, caplog
):
    rows = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    outlier_row = (10**9, random_text(0, 40, letters="αβγδε"), "el")
    for before, after in zip(
        run_mixing(spark, tmp_path / "plain", rows),
        run_mixing(spark, tmp_path / "stray", [*rows, outlier_row]),
    ):
        changed_copies = sum(
            abs(before.get(doc_id, 0) - after.get(doc_id, 0))
            for doc_id in before | after
        )
        assert after[outlier_row[0]] and changed_copies < 0.01 * sum(before.values())
    assert "'el'" in caplog.text


def test_single_language_corpus_keeps_all_non_empty_documents(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id), "en") for doc_id in range(200)]
    assert (
        run_mixing(spark, tmp_path / "corpus", rows)
        == [dict.fromkeys(range(200), 1)] * 2
    )


def test_handles_long_tail_of_rare_languages(spark, tmp_path):
    alphabets = [
        "".join(chr(0x4E00 + 3 * language + letter) for letter in range(3))
        for language in range(200)
    ]
    languages = [0] * 1000 + [*range(1, 200)]
    rows = [
        (doc_id, random_text(doc_id, 40, alphabets[language]), f"l{language}")
        for doc_id, language in enumerate(languages)
    ]
    upsampled, downsampled = run_mixing(spark, tmp_path / "corpus", rows)
    assert sum(upsampled.values()) == pytest.approx(len(rows), rel=0.05) and len(
        downsampled
    ) > 0.45 * len(rows)
    assert (
        fmean(upsampled[doc_id] for doc_id in range(1000, 1199)) > 3.8
        and len(downsampled.keys() - set(range(1000))) > 190
    )


def test_rarest_domains_are_pooled_and_ties_resolve_to_first_domain(spark):
    labelled_rows = [
        ("text", domain) for domain in ("big", "big", "large", "large", "rare", "tiny")
    ]
    model = domains.train_domain_model(
        create_local_df(spark, labelled_rows, "text string, domain string"),
        max_domains=3,
    )
    assert model.domains == [domains.OTHER_DOMAIN, "big", "large"]
    tied_df = domains.predict_domains(make_documents_df(spark, [(1, None)]), model)
    assert tied_df.select(domains.likeliest()).first() == (0,)
