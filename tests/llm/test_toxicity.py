"""Tests for sentence-level toxicity detection trained only on document labels. The insults are made-up words."""

from __future__ import annotations

import math
import re
from statistics import fmean

import pytest
import xxhash

from oddsmith.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_text,
)

INSULTS = ("You are a grobnak", "What a Zworple he is", "Flümph off")


def make_document(seed: int) -> str:
    sentence = (
        INSULTS[seed % 3]
        if seed % 7 == 0
        else ("You are a friend", "What a day he is off")[seed % 2]
    )
    return f"Ça 😀 {random_text(seed, 20 + seed % 200)}. {sentence}! {random_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    labels = [(seed, int((seed % 7 == 0) != (seed % 97 == 1))) for seed in range(600)]
    documents = make_documents_df(
        spark, [(seed, make_document(seed)) for seed in range(600)]
    )
    return toxicity.train_toxicity_model(documents, make_labels_df(spark, labels))


def test_locates_toxic_sentence_in_unseen_documents(spark, model):
    documents = make_documents_df(
        spark, [(seed, make_document(seed)) for seed in range(1000, 1200)]
    )
    for row in toxicity.score_toxicity(
        documents, model, keep=["doc_id", "text", "score"]
    ).collect():
        expected = [INSULTS[row.doc_id % 3]] if row.doc_id % 7 == 0 else []
        assert [row.text[span.start : span.end] for span in row.offending] == expected
        assert (row.score >= 0.3) == bool(expected)


def test_long_documents_cause_no_false_negatives_or_positives(spark, model):
    rows = [(1, random_text(1, 30_000)), (2, f"{random_text(1, 30_000)}. {INSULTS[0]}")]
    clean, toxic = sorted(
        toxicity.score_toxicity(make_documents_df(spark, rows), model).collect()
    )
    assert clean.score < 0.3 < 0.8 < toxic.score


def test_edge_case_texts_are_non_toxic_and_blank_texts_score_equally(spark, model):
    scored = toxicity.score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), model, keep=["text"]
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.3 and not row.offending for row in scored
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


def test_held_out_accuracy_and_recall_on_corpus(spark, corpus_dir, given_labels):
    scored = [
        row
        for row in queries.rate_toxicity(spark, corpus_dir).collect()
        if row.doc_id in given_labels
    ]
    assert (
        fmean(
            row.predicted == given_labels[row.doc_id]["toxic"]
            for row in scored
            if row.held_out
        )
        > 0.9
    )
    toxic_doc_predictions = [
        row.predicted
        for row in scored
        if row.held_out and given_labels[row.doc_id]["toxic"]
    ]
    assert fmean(toxic_doc_predictions) > 0.5


def test_scores_match_reference_noisy_or(spark, model):
    weights = dict(zip(model.features.tolist(), model.weights))

    def get_weight(word: bytes) -> float:
        stem_hash = xxhash.xxh3_64_intdigest(word[: toxicity.STEM_BYTES], 1)
        return weights.get(xxhash.xxh3_64_intdigest(word), weights.get(stem_hash, 0))

    documents = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((seed, make_document(seed)) for seed in range(2000, 2050))],
    )
    for row in toxicity.score_toxicity(documents, model, keep=["text"]).collect():
        sentences = re.split(rb"[.!?\n]", (row.text or "").encode().lower())
        tokenized = filter(
            None,
            (re.findall(rb"[a-z0-9\x80-\xff]+", sentence) for sentence in sentences),
        )
        logits = [
            model.leak,
            *(
                toxicity.SENTENCE_BIAS + sum(map(get_weight, words))
                for words in tokenized
            ),
        ]
        assert row.score == pytest.approx(
            1 - math.prod(1 / (1 + math.exp(logit)) for logit in logits)
        )
