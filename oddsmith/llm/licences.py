"""Licence notice detection using a paragraph classifier, with predictions confirmed by template matching.

A multinomial logistic regression over the unigrams and bigrams of known notices labels each paragraph with a
licence family or ``unknown``. Families are trained on augmented notices, and ``unknown`` on prose from the corpus.
The temperature and the ``unknown`` bias are then calibrated on held-out examples.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.batches import map_text_blocks, offsets_to_parent_indices
from oddsmith.llm.bundles import find_run_starts
from oddsmith.llm.fitting import minimise_with_adam, softmax
from oddsmith.llm.frames import ID_COLUMNS
from oddsmith.llm.licence_notices import HARD_NEGATIVES, NOTICES
from oddsmith.llm.licence_templates import (
    SYNONYMS_BY_WORD,
    WORD,
    TemplateMatcher,
    Template,
    build_templates,
    word_pairs,
)
from oddsmith.llm.paragraphs import split_paragraphs
from oddsmith.llm.samples import sample_rows, collect_texts, with_texts
from oddsmith.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    lookup_sorted_indices,
)

UNKNOWN = "unknown"
RESULT_SCHEMA = (
    "licence string, probability double, notices array<struct<"
    "start: long, end: long, family: string, probability: double, similarity: double, confirmed: boolean>>"
)
EXAMPLES_PER_FAMILY = 200
EXCERPT_BIGRAMS = 10


@dataclass(frozen=True)
class NgramFeatures:
    """Feature vocabulary of sorted unigram hashes (``words``) and sorted bigram codes (``pairs``)."""

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> NgramFeatures:
        """Build the unigram and bigram vocabulary from the given paragraphs."""
        tokenized = TokenizedTexts.split(
            pa.array(texts, pa.string()), NON_ALPHANUMERIC_BYTES
        )
        words, codes = np.unique(tokenized.hashes(), return_inverse=True)
        same_paragraph = np.diff(offsets_to_parent_indices(tokenized.offsets)) == 0
        return cls(
            words, np.unique((codes[:-1] * len(words) + codes[1:])[same_paragraph])
        )

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def present(
        self, tokenized: TokenizedTexts, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero row and column indices of the binary paragraph-by-feature matrix.

        ``offsets`` holds the paragraph boundaries as word offsets.
        """
        codes = lookup_sorted_indices(self.words, tokenized.vocabulary_hashes())[
            tokenized.codes
        ]
        paragraph_ids = offsets_to_parent_indices(offsets)
        known = np.flatnonzero(codes >= 0)
        bigram_starts = known[:-1][
            (np.diff(known) == 1) & (np.diff(paragraph_ids[known]) == 0)
        ]
        bigrams = lookup_sorted_indices(
            self.pairs,
            codes[bigram_starts] * len(self.words) + codes[bigram_starts + 1],
        )
        rows = paragraph_ids[np.append(known, bigram_starts[bigrams >= 0])]
        flat_indices = np.sort(
            rows * len(self)
            + np.append(codes[known], len(self.words) + bigrams[bigrams >= 0])
        )
        return np.divmod(flat_indices[find_run_starts(flat_indices)], len(self))


def _sparse_matmul(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a binary sparse matrix, given as coordinates sorted by row, by a dense matrix."""
    product = np.zeros((num_rows, dense.shape[1]))
    starts = find_run_starts(rows)
    product[rows[starts]] = np.add.reduceat(dense[columns], starts)
    return product


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated feature-by-class weights (class 0 is ``unknown``) and the templates for each licence family."""

    features: NgramFeatures
    weights: np.ndarray
    biases: np.ndarray
    templates: dict[str, list[Template]]

    def probabilities(
        self, tokenized: TokenizedTexts, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the class probabilities for each paragraph: ``unknown`` first, then each family."""
        return softmax(
            _sparse_matmul(
                *self.features.present(tokenized, offsets),
                self.weights,
                len(offsets) - 1,
            )
            + self.biases
        )

    def _verdicts(
        self,
        tokenized: TokenizedTexts,
        offsets: np.ndarray,
        confirmation: TemplateMatcher,
    ) -> Iterator[tuple]:
        """Yield the paragraph index, family, probability and template match for each detected notice.

        A paragraph may declare several licences, so it is reclassified after each matched notice is removed.
        """
        families = [UNKNOWN, *self.templates]
        paragraph_probs = self.probabilities(tokenized, offsets)
        candidates = np.flatnonzero(paragraph_probs.argmax(axis=1))
        texts = [
            tokenized.data[
                tokenized.starts[offsets[idx]] : tokenized.ends[offsets[idx + 1] - 1]
            ].decode()
            for idx in candidates
        ]
        pending = list(zip(candidates, texts, paragraph_probs[candidates]))
        is_first_pass = True
        while pending:
            remainders = {}
            for idx, text, probs in pending:
                family = families[probs.argmax()]
                comparison = confirmation.compare(text, self.templates[family])
                if is_first_pass or comparison.confirmed:
                    yield idx, family, probs.max(), comparison
                if comparison.rest:
                    remainders[idx] = comparison.rest
            retokenized = TokenizedTexts.split(
                pa.array(remainders.values(), pa.string()), NON_ALPHANUMERIC_BYTES
            )
            classified = zip(
                remainders,
                remainders.values(),
                self.probabilities(retokenized, retokenized.offsets),
            )
            pending = [entry for entry in classified if entry[2].argmax()]
            is_first_pass = False

    def scan(
        self, texts: pa.Array, confirmation: TemplateMatcher
    ) -> tuple[list[str], list[float], list[list[tuple]]]:
        """Detect licences in a block of texts and return the ``RESULT_SCHEMA`` columns."""
        tokenized = TokenizedTexts.split(texts, NON_ALPHANUMERIC_BYTES)
        offsets, text_indices = split_paragraphs(tokenized)
        starts, ends = tokenized.spans(offsets[:-1], offsets[1:])
        notices = [[] for _ in range(len(texts))]
        best = [(False, 0.0, UNKNOWN)] * len(texts)
        for idx, family, prob, comparison in sorted(
            self._verdicts(tokenized, offsets, confirmation), key=itemgetter(0)
        ):
            notices[text_indices[idx]].append(
                (
                    starts[idx],
                    ends[idx],
                    family,
                    prob,
                    comparison.similarity,
                    comparison.confirmed,
                )
            )
            if comparison.confirmed:
                best[text_indices[idx]] = max(
                    best[text_indices[idx]], (comparison.sets_terms, prob, family)
                )
        return (
            [family for *_, family in best],
            [prob or None for _, prob, _ in best],
            notices,
        )


def _augment_notice(notice: str, rng: random.Random) -> list[str]:
    """Return a notice's words with random synonym replacement, sometimes cropping a long notice to an excerpt."""
    notice = notice.lower().replace(
        "under the ", "under the terms of the ", rng.random() < 0.2
    )
    words = WORD.findall(notice)
    if len(words) > 2 * EXCERPT_BIGRAMS and rng.random() < 0.5:
        words = words[rng.randrange(len(words) - EXCERPT_BIGRAMS) :][
            : EXCERPT_BIGRAMS + 1
        ]
    return [
        rng.choice(SYNONYMS_BY_WORD.get(word, (word,))) if rng.random() < 0.4 else word
        for word in words
    ]


def _generate_examples(
    notice_texts: Sequence[str], prose: Sequence[str], count: int, rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield pairs of an augmented notice and the same notice with random surrounding context."""
    for i in range(count):
        notice = " ".join(_augment_notice(notice_texts[i % len(notice_texts)], rng))
        prefix = rng.choice(
            ["", "", "this work is", "copyright the authors", rng.choice(prose)]
        )
        yield notice, f"{prefix} {notice} {rng.choice(['', '', rng.choice(prose)])}"


def _fit_platt_scaling(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit a logit scale and an ``unknown`` bias shift against smoothed labels (Platt 1999)."""
    smoothed = (targets * targets.sum(axis=0) + 1 / targets.shape[1]) / (
        targets @ targets.sum(axis=0) + 1
    )[:, None]
    is_unknown = np.arange(targets.shape[1]) == 0

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = softmax(params[0] * logits + params[1] * is_unknown) - smoothed
        return np.array([(errors * logits).sum(), errors[:, 0].sum()])

    scale, shift = minimise_with_adam(
        gradient, np.array([1.0, 0.0]), steps=150, rate=0.05
    )
    return scale, shift


def fit_licence_model(
    prose: Sequence[str], notices: Mapping[str, Sequence[str]] = NOTICES
) -> LicenceModel:
    """Fit the classifier on each family's notices, using ``prose`` paragraphs that match none as negatives.

    Each notice must have at least two words.
    """
    rng = random.Random(0)
    templates = build_templates(notices)

    def is_prose(paragraph: str) -> bool:
        bigrams = word_pairs(paragraph)
        return all(
            TemplateMatcher().share(bigrams, template.pairs) < 0.5
            for family_templates in templates.values()
            for template in family_templates
        )

    prose = [*filter(is_prose, prose), ""]
    by_class = [_generate_examples(HARD_NEGATIVES, prose, 3 * EXAMPLES_PER_FAMILY, rng)]
    by_class += [
        _generate_examples(notice_texts, prose, EXAMPLES_PER_FAMILY, rng)
        for notice_texts in notices.values()
    ]
    synthetic = [
        (label, notice, in_context)
        for label, examples in enumerate(by_class)
        for notice, in_context in examples
    ]
    features = NgramFeatures.of([notice for _, notice, _ in synthetic])
    labelled = [(label, in_context) for label, _, in_context in synthetic] + [
        (0, paragraph) for paragraph in prose
    ]
    rng.shuffle(labelled)

    def vectorise(
        examples: Sequence[tuple[int, str]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels, texts = zip(*examples)
        tokenized = TokenizedTexts.split(pa.array(texts), NON_ALPHANUMERIC_BYTES)
        return (
            *features.present(tokenized, tokenized.offsets),
            np.eye(len(by_class))[list(labels)],
        )

    rows, columns, targets = vectorise(labelled[len(labelled) // 4 :])
    column_order = np.argsort(columns)
    transposed = columns[column_order], rows[column_order]

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = (
            softmax(
                _sparse_matmul(rows, columns, params[:-1], len(targets)) + params[-1]
            )
            - targets
        )
        return np.vstack(
            [
                _sparse_matmul(*transposed, errors, len(features)) + 0.3 * params[:-1],
                errors.sum(axis=0),
            ]
        )

    params = minimise_with_adam(
        gradient, np.zeros((len(features) + 1, len(by_class))), steps=120, rate=0.3
    )
    rows, columns, targets = vectorise(labelled[: len(labelled) // 4])
    scale, shift = _fit_platt_scaling(
        _sparse_matmul(rows, columns, params[:-1], len(targets)) + params[-1], targets
    )
    params *= scale
    params[-1, 0] += shift
    return LicenceModel(features, params[:-1], params[-1], templates)


def train_licence_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_documents: int = 1_000,
    max_bytes: int = 16 << 20,
    max_prose_examples: int = 4_000,
) -> LicenceModel:
    """Train the model using prose sampled from the corpus as the ``unknown`` class.

    Samples up to ``max_prose_examples`` lines from whole texts, limited to ``max_documents`` texts and ``max_bytes``.
    """
    sampled_ids = sample_rows(
        documents.select("doc_id").dropna().distinct(), max_documents, "doc_id"
    )
    texts = (
        collect_texts(with_texts(sampled_ids, documents), max_bytes)
        .columns[-1]
        .to_pylist()
    )
    prose = sorted({paragraph for text in texts for paragraph in text.split("\n")})
    return fit_licence_model(
        random.Random(0).sample(prose, min(len(prose), max_prose_examples)), notices
    )


def find_licences(
    documents: DataFrame,
    model: LicenceModel,
    confirmation: TemplateMatcher = TemplateMatcher(),
    keep: Iterable[str] = ID_COLUMNS,
) -> DataFrame:
    """Detect licences by classifying every paragraph. Wrapped lines are joined and texts are never truncated.

    ``notices`` lists each predicted family, the paragraph's span in code points (first word to last), and whether
    a template ``confirmed`` it. ``licence`` and ``probability`` come from the most probable confirmed notice, with
    ties going to the family name that sorts last. A notice that only reserves rights ranks below all others.
    If no notice is confirmed, as with null or empty text, they are ``unknown`` and null.
    """
    return map_text_blocks(
        documents, keep, RESULT_SCHEMA, lambda texts: model.scan(texts, confirmation)
    )
