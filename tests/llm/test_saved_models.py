"""Tests that models produce identical results after a save/load round trip."""

from __future__ import annotations

from functools import partial

import pytest

from oddsmith.llm import (
    credentials,
    domains,
    language_model,
    licences,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    toxicity,
)
from oddsmith.llm.frames import stored
from oddsmith.llm.saved_models import load_model, save_model
from oddsmith.llm.tables import read_labels, read_table


def rules(documents, folder):
    learned_rules = quality_rules.learn_rules(
        documents, read_labels(documents.sparkSession, folder, "quality")
    )
    assert learned_rules
    return learned_rules, partial(quality_rules.apply_rules, documents)


def toxic_words(documents, folder):
    model = toxicity.train_toxicity_model(
        documents, read_labels(documents.sparkSession, folder, "toxic")
    )
    return model, partial(toxicity.score_toxicity, documents)


def quality(documents, folder):
    positives_df = read_labels(documents.sparkSession, folder, "quality").filter(
        "label = 1"
    )
    model = quality_classifier.train_quality_model(documents, positives_df)
    return model, partial(quality_classifier.score_quality, documents)


def formats(documents, folder):
    return credentials.train_format_model(credentials.label_tokens(documents)), partial(
        credentials.find_secrets, documents
    )


def families(documents, folder):
    return licences.train_licence_model(documents), partial(
        licences.find_licences, documents
    )


def ngrams(documents, folder):
    return language_model.train_language_model(documents), partial(
        language_model.score_texts, documents
    )


def index(documents, folder):
    embeddings_df = read_table(documents.sparkSession, folder, "embeddings")
    return neighbours.build_index(embeddings_df), partial(
        neighbours.search, queries=embeddings_df, k=3
    )


def mixture(documents, folder):
    classifier = domains.train_domain_model(
        documents.selectExpr("text", "lang AS domain")
    )
    predictions_df = stored(domains.predict_domains(documents, classifier))
    fitted_mixture = mixing.fit_mixture(
        predictions_df, [20_000] * len(classifier.domains), max_rate=2
    )
    return (classifier, fitted_mixture), lambda models: mixing.with_sampling_rates(
        domains.predict_domains(documents, models[0]), models[1]
    )


@pytest.mark.parametrize(
    "train", [rules, toxic_words, quality, formats, families, ngrams, index, mixture]
)
def test_save_load_round_trip_preserves_results(spark, corpus_dir, output, train):
    model, predict = train(read_table(spark, corpus_dir, "documents"), corpus_dir)
    save_model(spark, model, output)
    before, after = (
        sorted(predict(instance).collect())
        for instance in (model, load_model(spark, output))
    )
    assert before and before == after


def test_rejects_existing_directory_and_unsupported_classes(spark, tmp_path, output):
    unsupported_json = '{"class": "Path", "fields": {}}'
    (tmp_path / "model.json").write_text(unsupported_json)
    with pytest.raises(FileExistsError):
        save_model(spark, [], str(tmp_path))
    assert (tmp_path / "model.json").read_text() == unsupported_json
    with pytest.raises(ValueError, match="does not hold"):
        load_model(spark, str(tmp_path))
    with pytest.raises(TypeError, match="no part of a model"):
        save_model(spark, object(), output)
