"""Verify a predicted licence family against its templates, using the bigrams that distinguish it from others."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from oddsmith.llm.licence_notices import (
    ALL_RIGHTS_RESERVED,
    GRANT_WORDS,
    HARD_NEGATIVES,
    NEGATIONS,
    SYNONYMS,
)
from oddsmith.llm.words import NON_ALPHANUMERIC_BYTES

Bigrams = set[tuple[str, str]]

WORD = re.compile(f"[^{re.escape(NON_ALPHANUMERIC_BYTES.decode())}]+")
SYNONYMS_BY_WORD = {word: group for group in SYNONYMS for word in group}
# A negation applies to a licence that is named within this many words after it.
NEGATION_WINDOW = 12

_CLAUSE_END = re.compile(r"[.!?;,:](?=\s)|\bbut\b")
_NEGATED_GRANT = re.compile(
    rf"\b(?:{'|'.join(NEGATIONS)}) (?:(?!only )\w+ )?(?:{'|'.join(GRANT_WORDS)})\b"
)


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words and map each to the first word of its synonym group."""
    return [
        SYNONYMS_BY_WORD.get(word, (word,))[0] for word in WORD.findall(text.lower())
    ]


def word_pairs(text: str) -> Bigrams:
    """Return the set of word bigrams after applying :func:`normalise_words`."""
    return set(pairwise(normalise_words(text)))


@dataclass(frozen=True)
class Template:
    """A notice's bigrams, the subset unique to its family (``telling``), and whether it sets licence terms."""

    pairs: Bigrams
    telling: Bigrams
    sets_terms: bool


def build_templates(notices: Mapping[str, Sequence[str]]) -> dict[str, list[Template]]:
    """Build a template for each notice, grouped by licence family."""
    templates = {}
    for family, family_notices in notices.items():
        negatives = [
            *HARD_NEGATIVES,
            *(
                notice
                for other in notices
                if other != family
                for notice in notices[other]
            ),
        ]
        negative_bigrams = set().union(*map(word_pairs, negatives))
        templates[family] = [
            Template(
                word_pairs(notice),
                word_pairs(notice) - negative_bigrams,
                notice != ALL_RIGHTS_RESERVED,
            )
            for notice in family_notices
        ]
    return templates


class TemplateMatch(NamedTuple):
    """The result of matching a paragraph against a licence family.

    ``rest`` is the normalised paragraph with the family's distinctive bigrams masked, or None if it has none.
    """

    similarity: float
    confirmed: bool
    sets_terms: bool
    rest: str | None


@dataclass(frozen=True)
class TemplateMatcher:
    """Confirms a paragraph that contains ``min_similarity`` of a template's bigrams and most of its distinctive ones.

    Notices are often abridged, so matching ``enough_pairs`` bigrams of either kind counts as matching all of them.
    """

    min_similarity: float = 0.75
    enough_pairs: int = 10

    def share(self, bigrams: Bigrams, expected: Bigrams) -> float:
        """Return the fraction of ``expected`` found in ``bigrams``, saturating at ``enough_pairs``; 0 if it is empty."""
        return min(
            len(bigrams & expected) / min(len(expected) or 1, self.enough_pairs), 1.0
        )

    def compare(self, paragraph: str, templates: Sequence[Template]) -> TemplateMatch:
        """Match a paragraph against a family's templates. Negated mentions ("not licensed") do not confirm it."""
        words, clause_starts = [], []
        for clause in _CLAUSE_END.split(paragraph):
            clause_words = normalise_words(clause)
            clause_starts += [len(words)] * len(clause_words)
            words += clause_words
        bigrams = list(pairwise(words))
        distinctive = set().union(*(template.telling for template in templates))
        match_indices = [i for i, bigram in enumerate(bigrams) if bigram in distinctive]
        non_negated = set()
        masked_words = list(words)
        for i in match_indices:
            masked_words[i : i + 2] = "xx"
            if not _NEGATED_GRANT.search(
                " ".join(words[max(clause_starts[i + 1], i - NEGATION_WINDOW) : i + 2])
            ):
                non_negated.add(bigrams[i])
        unique_bigrams = set(bigrams)
        similarities = [
            self.share(unique_bigrams, template.pairs) for template in templates
        ]
        matched_templates = [
            template
            for template, similarity in zip(templates, similarities)
            if similarity >= self.min_similarity
            and self.share(non_negated, template.telling) > 0.5
        ]
        masked_text = "".join(
            (", " if start == i else " ") + masked_words[i]
            for i, start in enumerate(clause_starts)
        )
        sets_terms = any(template.sets_terms for template in matched_templates)
        return TemplateMatch(
            max(similarities),
            bool(matched_templates),
            sets_terms,
            masked_text if match_indices else None,
        )
