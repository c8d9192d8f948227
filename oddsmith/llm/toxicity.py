"""Detect toxic sentences from document-level labels using multiple-instance learning.

A logistic model over words gives the probability that a sentence is toxic. A document is toxic if any of its
sentences is, or through a small leak term that absorbs label noise (noisy-or; Maron and Lozano-Pérez 1998).
Weights are sparse and non-negative, so padding a toxic sentence with benign words cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from oddsmith.llm.batches import (
    map_text_blocks,
    split_batches,
    offsets_to_parent_indices,
)
from oddsmith.llm.fitting import minimise_with_adam, sigmoid
from oddsmith.llm.frames import ID_COLUMNS
from oddsmith.llm.samples import collect_texts, labelled_sample
from oddsmith.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    chain,
    lookup_sorted_indices,
)

SENTENCE_TERMINATORS = b".!?"
RESULT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)
STEM_BYTES = 5
# The context words at these offsets distinguish a duplicated passage from a common phrase.
CONTEXT_WORD_OFFSETS = (-8, -1, 8)

# Log-odds of a sentence with no weighted features. Low enough that length alone cannot make a text toxic.
SENTENCE_BIAS = -14.0
# Minimum z-score and odds ratio of a feature's occurrence in toxic documents for it to be a candidate.
MIN_EXCESS = 4.0
MIN_ODDS_RATIO = 6.0
# At or above this z-score, the prior mean is the weight at which the feature alone gives a sentence even odds. Below
# it, the prior mean is zero, so the weight stays positive only if it explains toxic documents that no other feature does.
HIGH_CONFIDENCE_EXCESS = 6.5
PRIOR_PRECISION = 0.01


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return two hashes per distinct word: one of the full word, and one of the stem it shares with its inflections."""
    stem_hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word[:STEM_BYTES], 1) for word in words.vocabulary),
        np.uint64,
    )
    return np.stack([words.vocabulary_hashes(), stem_hashes])


def _lookup_feature_indices(words: TokenizedTexts, features: np.ndarray) -> np.ndarray:
    """Return each word's index in ``features``, falling back to its stem's index, or -1 if neither is present."""
    word_idx, stem_idx = (
        lookup_sorted_indices(features, hashes) for hashes in _hash_word_features(words)
    )
    return np.where(word_idx >= 0, word_idx, stem_idx)[words.codes]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model holding the sorted word and stem hashes, their weights, and the log-odds of the leak term."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(
        self, texts: pa.Array, threshold: float
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxicity score and the sentences that individually score at least ``threshold``."""
        words = TokenizedTexts.split(texts, NON_ALPHANUMERIC_BYTES)
        bounds, text_idx = words.passages(SENTENCE_TERMINATORS)
        weights = np.append(self.weights, 0)[
            _lookup_feature_indices(words, self.features)
        ]
        logits = SENTENCE_BIAS + np.add.reduceat(weights, bounds[:-1])
        probabilities = sigmoid(logits)
        flagged = np.flatnonzero(probabilities >= threshold)
        offending = [[] for _ in range(len(texts))]
        for sentence_idx, start, end in zip(
            flagged, *words.spans(bounds[flagged], bounds[flagged + 1])
        ):
            offending[text_idx[sentence_idx]].append(
                (start, end, probabilities[sentence_idx])
            )
        return (
            -np.expm1(-_compute_hazards(logits, text_idx, len(texts), self.leak)),
            offending,
        )


def _compute_hazards(
    logits: np.ndarray, text_idx: np.ndarray, num_texts: int, leak: float
) -> np.ndarray:
    """Return each text's negative log probability that neither a sentence nor the leak term makes it toxic."""
    return np.logaddexp(0, leak) + np.bincount(
        text_idx, np.logaddexp(0, logits), num_texts
    )


def _iter_feature_contexts(
    examples: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each text's distinct features, each with a hash of it and the context of its first occurrence."""
    yield np.empty(0, np.uint64), np.empty(0, np.uint64)
    for batch in split_batches(examples.to_batches()):
        words = TokenizedTexts.split(batch.columns[-1], NON_ALPHANUMERIC_BYTES)
        hashes, codes = np.unique(_hash_word_features(words), return_inverse=True)
        codes = codes[:, words.codes]
        _, first_idx = np.unique(
            codes << 32 | offsets_to_parent_indices(words.offsets), return_index=True
        )
        features, positions = hashes[codes.ravel()[first_idx]], first_idx % max(
            len(words.codes), 1
        )
        context_hashes = [
            hashes[codes[0].take(positions + offset, mode="wrap")]
            for offset in CONTEXT_WORD_OFFSETS
        ]
        yield features, reduce(chain, context_hashes, features)


def _select_candidate_features(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are strongly overrepresented in toxic documents, and their z-scores.

    Duplicated passages are counted once; otherwise all of their rare words would appear to be toxic.
    """
    features, context_hashes = map(
        np.concatenate,
        zip(*_iter_feature_contexts(examples.filter(pc.field("label") == 1))),
    )
    candidates, toxic_counts = np.unique(
        features[np.unique(context_hashes, return_index=True)[1]], return_counts=True
    )
    clean_counts = sum(
        np.bincount(
            lookup_sorted_indices(candidates, clean_features) + 1,
            minlength=len(candidates) + 1,
        )
        for clean_features, _ in _iter_feature_contexts(
            examples.filter(pc.field("label") == 0)
        )
    )
    base_rate = (len(features) + 1) / (len(features) + clean_counts.sum() + 2)
    total_counts = toxic_counts + clean_counts[1:]
    z_scores = (toxic_counts - base_rate * total_counts - 0.5) / np.sqrt(
        total_counts * base_rate * (1 - base_rate)
    )
    is_selected = (
        (z_scores >= MIN_EXCESS)
        & (
            toxic_counts * (1 - base_rate)
            >= MIN_ODDS_RATIO * clean_counts[1:] * base_rate
        )
        & (toxic_counts > 1)
    )
    return candidates[is_selected], z_scores[is_selected]


def fit_noisy_or(examples: pa.Table) -> ToxicityModel:
    """Fit the model by maximizing the likelihood of each ``label`` given the text in the last column, under weak priors."""
    labels, (candidates, z_scores) = examples[
        "label"
    ].to_numpy(), _select_candidate_features(examples)
    prior_means = np.where(z_scores >= HIGH_CONFIDENCE_EXCESS, -SENTENCE_BIAS, 0)
    batch_indices, num_sentences, num_texts = [np.empty((3, 0), int)], 0, 0
    for batch in split_batches(examples.to_batches()):
        words = TokenizedTexts.split(batch.columns[-1], NON_ALPHANUMERIC_BYTES)
        (bounds, text_idx), feature_idx = words.passages(
            SENTENCE_TERMINATORS
        ), _lookup_feature_indices(words, candidates)
        batch_indices.append(
            (
                feature_idx[feature_idx >= 0],
                offsets_to_parent_indices(bounds)[feature_idx >= 0] + num_sentences,
                text_idx + num_texts,
            )
        )
        num_sentences, num_texts = (
            num_sentences + len(text_idx),
            num_texts + batch.num_rows,
        )
    feature_idx, sentence_idx, text_idx = map(np.concatenate, zip(*batch_indices))
    # Sentences without a candidate feature add a constant to the hazard of their text.
    active_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    base_hazards = np.bincount(
        np.delete(text_idx, active_sentences), minlength=num_texts
    ) * np.logaddexp(0, SENTENCE_BIAS)
    text_idx = text_idx[active_sentences]

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, leak = params[:-1], params[-1]
        logits = SENTENCE_BIAS + np.bincount(
            sentence_idx, weights[feature_idx], len(text_idx)
        )
        hazards = _compute_hazards(logits, text_idx, num_texts, leak) + base_hazards
        hazard_grad = np.where(labels == 1, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        weight_grad = np.bincount(
            feature_idx,
            (hazard_grad[text_idx] * sigmoid(logits))[sentence_idx],
            len(weights),
        )
        weight_grad = weight_grad + PRIOR_PRECISION * (weights - prior_means)
        # Add a pseudo-count of one empty text per class to keep the leak term finite.
        return np.append(weight_grad, (hazard_grad.sum() + 2) * sigmoid(leak) - 1)

    initial_params = np.append(np.full(len(candidates), -SENTENCE_BIAS - 3), -4)
    params = minimise_with_adam(
        gradient,
        initial_params,
        steps=400,
        rate=0.2,
        lowest=np.append(np.zeros(len(candidates)), -np.inf),
    )
    has_weight = params[:-1] > 0
    return ToxicityModel(
        candidates[has_weight], params[:-1][has_weight], float(params[-1])
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``label``: 1 for toxic, 0 for non-toxic).

    The training sample is limited to ``max_examples`` untruncated documents and ``max_bytes`` of text, which also
    bounds the model size. Without toxic examples, no word gets a weight.
    """
    return fit_noisy_or(
        collect_texts(labelled_sample(documents, labels, max_examples), max_bytes)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    keep: Iterable[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1 and the ``offending`` sentences that score at least ``threshold``.

    A sentence spans from the start of its first word to the end of its last, in code points. A null or empty text has
    no sentences, so its score is the leak probability. Long texts are not truncated, and length alone does not make
    a text toxic.
    """
    return map_text_blocks(
        documents, keep, RESULT_SCHEMA, lambda texts: model.judge(texts, threshold)
    )
