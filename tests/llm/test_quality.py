"""Tests for text statistics, learned quality rules and the positive-unlabelled classifier."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from oddsmith.llm import quality_classifier, quality_rules, queries, samples
from oddsmith.llm.quality_rules import Condition
from oddsmith.llm.text_statistics import RATIOS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_text,
    words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def corrupted_text(seed: int) -> str:
    """Return random text corrupted by either uppercasing it or inserting symbols."""
    return (
        random_text(seed).upper()
        if seed % 2
        else random_text(seed).replace(" ", "### ")
    )


def test_counts_and_fixed_checks_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c\n", "ab ", " ", "é\t", "| "]
    rows = EDGE_CASE_ROWS + [
        (seed, "".join(rng.choices(fragments, k=rng.randrange(70))))
        for seed in range(100, 400)
    ]
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    rows += [(400, " ".join(tokens)) for tokens in boundary_cases]
    result_df = quality_rules.apply_rules(
        make_documents_df(spark, rows), [], keep=["doc_id", "kept", "n_words", "a.b"]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert Counter(map(tuple, result_df.select(columns).collect())) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_sequential_covering_recovers_conjunction_and_threshold_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
    y_true = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = quality_rules.fit_sequential_covering(
        features, y_true ^ (rng.random(6000) < 0.03), rng.random(6000) < 1 / 3
    )
    y_pred = np.any(
        [
            np.all(
                [condition.holds(features[condition.feature]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (y_pred == y_true).mean() > 0.995
    assert sorted(
        sorted({condition.feature for condition in rule}) for rule in rules
    ) == [["x", "y"], ["z"]]


@pytest.mark.parametrize("share", [0, 0.1, 1])
def test_uninformative_labels_produce_no_rules(share):
    rng = np.random.default_rng(1)
    features = {"x": rng.random(3000), "tied": np.ones(3000)}
    assert (
        quality_rules.fit_sequential_covering(
            features, rng.random(3000) < share, rng.random(3000) < 1 / 3
        )
        == []
    )


def test_reports_first_matching_rule_without_python_udfs(spark, capsys):
    rules = [(Condition("n_words", True, 100), Condition("symbol_share", False, 0.1))]
    rules.append((Condition("n_words", True, 60),))
    rows = [(1, random_text(1)), (2, corrupted_text(2)), (3, random_text(3, 60))]
    result_df = quality_rules.apply_rules(make_documents_df(spark, rows), rules)
    assert sorted(result_df.select("doc_id", "rule", "kept").collect()) == [
        (1, "n_words > 100 AND symbol_share <= 0.1", False),
        (2, "n_words > 60", False),
        (3, None, True),
    ]
    result_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow")
    )


def test_learned_rules_classify_unlabelled_documents(spark):
    documents = make_documents_df(
        spark,
        [
            (seed, random_text(seed) if seed % 5 else corrupted_text(seed))
            for seed in range(400)
        ],
    )
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 > 0)) for seed in range(200)]
    )
    result_df = quality_rules.apply_rules(
        documents, quality_rules.learn_rules(documents, labels_df)
    )
    assert all(row.kept == (row.doc_id % 5 > 0) for row in result_df.collect())


def test_sample_respects_size_limits_and_excludes_invalid_labels(spark):
    documents = make_documents_df(
        spark, [(i % 100, "abcde") for i in range(300)] + [(None, "no id")]
    )
    labels = [(doc_id, 1) for doc_id in range(10, 5000)] + [
        (1, None),
        (2, 7),
        (3, 0),
        (3, 1),
        (None, 1),
        (10, 1),
    ]
    full_sample_df = samples.labelled_sample(
        documents, make_labels_df(spark, labels), 1000
    )
    assert sorted(row.doc_id for row in full_sample_df.collect()) == list(
        range(10, 100)
    )
    assert (
        samples.labelled_sample(documents, make_labels_df(spark, labels), 20).count()
        == 20
    )
    assert len(samples.collect_texts(full_sample_df, max_bytes=52)) == 10


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_learns_prior_and_classes_without_negative_examples(prior):
    rng = np.random.default_rng(0)
    positives, unlabelled = rng.normal(size=(2, 3000, len(RATIOS)))
    is_positive = rng.random(3000) < prior
    unlabelled[~is_positive, 0] += 5
    model = quality_classifier.fit_quality_model(positives, unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        (model.ramps.design(unlabelled) @ model.weights + model.intercept > 0)
        == is_positive
    ).mean() > 0.97


def test_classifier_per_class_recall_on_held_out_documents(
    spark, corpus_dir, given_labels
):
    scored = queries.rate_quality(spark, corpus_dir).filter("held_out").collect()
    for label in (0, 1):
        rows = [
            row
            for row in scored
            if given_labels.get(row.doc_id, {}).get("quality") == label
        ]
        assert fmean(row.predicted == label for row in rows) >= 0.85


def test_learned_rules_match_corpus_quality_labels(spark, corpus_dir, given_labels):
    results = [
        row
        for row in queries.judge_by_rules(spark, corpus_dir).collect()
        if row.doc_id in given_labels
    ]
    assert all(
        row.kept == given_labels[row.doc_id]["quality"]
        for row in results
        if not row.base_failed
    )


def test_spark_expression_matches_reference_piecewise_linear_model(spark):
    documents = make_documents_df(
        spark,
        [
            (seed, random_text(seed) if seed % 5 else corrupted_text(seed))
            for seed in range(200)
        ],
    )
    model = quality_classifier.train_quality_model(
        documents, documents.filter("doc_id % 5 = 1")
    )
    ramps = list(
        zip(model.ramps.statistic, model.ramps.low, model.ramps.high, model.weights)
    )
    for row in quality_classifier.score_quality(documents, model).collect():
        values = [row[name] for name in RATIOS]
        terms = (
            weight * np.interp(values[index], [low, high], [0, 1])
            for index, low, high, weight in ramps
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.intercept - sum(terms)))
        )
