"""Corpus operators as jobs that run on the tables in a data directory, with production settings."""

from __future__ import annotations

import logging
import os
from collections.abc import Collection, Iterable, Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, sha2, size

from oddsmith.llm import (
    conversation_repair,
    conversation_trie,
    credentials,
    domains,
    language_model,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    quotas,
    tokenizing,
    toxicity,
)
from oddsmith.llm.frames import ID_COLUMNS, stored
from oddsmith.llm.identifiers import FIXED_KINDS
from oddsmith.llm.tables import in_fold, read_labels, read_table

log = logging.getLogger(__name__)

CONTEXT_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PREDICTION_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
MAX_EPOCHS = 4.0


def _predicted_label() -> Column:
    return (col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")


def _build_span_report(spans_df: DataFrame, fixed_kinds: Collection[str]) -> DataFrame:
    """Format each document's ``spans`` as a string, with counts and a digest of the spans in ``fixed_kinds``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ],
        sha2(credentials.format_spans(filter_spans(*fixed_kinds)), 256).alias(
            "base_sha256"
        ),
        credentials.format_spans(col("spans")).alias("spans"),
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks with an ``ids_crc32`` checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    chunks = tokenizing.tokenize_into_chunks(
        documents,
        f"{base_dir}/{TOKENIZER_FILE}",
        EOS_TOKEN_ID,
        CONTEXT_LENGTH,
        by_word=True,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def language_rates(
    documents: DataFrame,
    max_rate: float,
    weights: Mapping[str, float] | None = None,
    keep: Iterable[str] = ID_COLUMNS,
    budget: float | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Compute sampling rates that mix the corpus by language, as predicted by a classifier trained on ``lang``.

    ``weights`` defaults to the square root of each language's size, which favours low-resource languages.
    ``budget`` is the token count of the mixture. It defaults to the largest budget that keeps the mixture balanced,
    but at least ``min_share`` of the corpus. Languages that cannot fill their quota are sampled at ``max_rate``,
    and their shortfall is logged and redistributed to the others.
    ``domain`` is the most likely language of each text, with ties broken by name.
    """
    model = domains.train_domain_model(
        documents.select("text", col("lang").alias("domain"))
    )
    predictions = stored(domains.predict_domains(documents, model, keep))
    overlap = mixing.compute_domain_overlap(predictions, len(model.domains))
    available_tokens = overlap.sum(axis=0)
    target_weights = (
        np.sqrt(available_tokens)
        if weights is None
        else np.array([weights.get(name, 0.0) for name in model.domains])
    )
    if budget is None:
        budget = quotas.compute_balanced_budget(
            available_tokens, target_weights, max_rate, min_share=min_share
        )
    allocation = quotas.allocate_quotas(overlap, target_weights, max_rate, budget)
    if shortfall := {
        name: int(tokens)
        for name, tokens in zip(model.domains, allocation.shortfall)
        if tokens
    }:
        log.warning(
            "Tokens that languages lack for their share of %d: %s", budget, shortfall
        )
    rates_df = mixing.with_sampling_rates(
        predictions, mixing.fit_mixture(predictions, allocation.targets, max_rate)
    )
    return rates_df.withColumn(
        "domain", get(lit(model.domains).cast("array<string>"), domains.likeliest())
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in the 4096-token training sequences."""
    return packing.pack_pieces(
        tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop("ids"),
        CONTEXT_LENGTH,
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed checks and the rules learned from labels."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(
        documents, read_labels(spark, data_dir, "quality")
    )
    return quality_rules.apply_rules(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. A quarter of the labels is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(documents, model, PREDICTION_THRESHOLD)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "offending"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(
        neighbours.build_index(vectors), query_vectors, NUM_NEIGHBOURS
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the fixed-pattern matches."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = credentials.find_secrets(
        documents, credentials.train_format_model(credentials.label_tokens(documents))
    )
    return _build_span_report(spans_df, credentials.PATTERNS)


def rate_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus language model. A fifth of the corpus is held out of training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 5)
    )
    model = language_model.train_language_model(documents.filter(~col("held_out")))
    scored = language_model.score_texts(documents, model, ("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", *language_model.RESULT_COLUMNS)


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, training on positive labels only. A fifth of them is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    positive_labels = read_labels(spark, data_dir, "quality").filter(
        ~held_out & (col("label") == 1)
    )
    scored = quality_classifier.score_quality(
        documents, quality_classifier.train_quality_model(documents, positive_labels)
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for a language-balanced mixture of the same size as the corpus."""
    rates_df = language_rates(
        read_table(spark, data_dir, "documents"), MAX_EPOCHS, min_share=1.0
    )
    return rates_df.select(
        "doc_id", "n_tokens", "domain", "posteriors", "rate", "copies"
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that declare a licence."""
    documents = read_table(spark, data_dir, "documents")
    return licences.find_licences(documents, licences.train_licence_model(documents))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the fixed-rule matches."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = personal_data.find_personal_data(
        documents, personal_data.train_extractor(documents)
    )
    return _build_span_report(spans_df, FIXED_KINDS)


def redact_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each PII span in the documents with a placeholder."""
    documents = read_table(spark, data_dir, "documents")
    return personal_data.redact_personal_data(
        documents, personal_data.train_extractor(documents)
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations with a valid role order and without blank or duplicate turns."""
    repairs = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.explode_repaired_turns(repairs)


def share_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conversation trie that stores each shared prefix once, and report the savings."""
    conversations = read_table(spark, data_dir, "conversations")
    return conversation_trie.with_last_turns(
        conversation_trie.build_trie(conversations), conversations
    )


def keep_leaf_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one conversation per trie leaf, dropping duplicates and prefixes of other conversations."""
    conversations = read_table(spark, data_dir, "conversations")
    return conversation_trie.select_leaf_conversations(
        conversation_trie.build_trie(conversations), conversations
    )


JOBS = (
    judge_by_rules,
    rate_quality,
    rate_toxicity,
    rate_fluency,
    group_near_duplicates,
    scan_secrets,
    scan_personal_data,
    redact_personal_data,
    scan_licences,
    nearest_neighbours,
    mix_domains,
    pack_documents,
    repair_conversations,
    share_prefixes,
    keep_leaf_conversations,
)
