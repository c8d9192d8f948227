"""Quality rules that a person can read, learned as a decision list by sequential covering.

Each rule is grown on two thirds of the examples that are still uncovered, by FOIL gain, and pruned on
the other third (Fürnkranz and Widmer 1994; Cohen 1995). The list becomes one ``CASE WHEN``, so judging
a corpus is a projection with no Python in it.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from oddsmith.llm.frames import ID_COLUMNS, deterministic_uniform
from oddsmith.llm.samples import labelled_sample
from oddsmith.llm.text_statistics import RATIOS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ("n_words", *RATIOS)

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A statistic lies above a threshold, or else at most at it."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """The test, on an array or on a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The text of the first rule whose conditions all hold; null if there is none."""
    verdict = lit(None).cast("string")
    for rule in reversed(rules):
        applies = reduce(
            operator.and_,
            [condition.holds(col(condition.feature)) for condition in rule],
        )
        verdict = when(applies, " AND ".join(map(str, rule))).otherwise(verdict)
    return verdict


def _coverage_mask(rule: Rule, examples: Examples, among: np.ndarray) -> np.ndarray:
    return reduce(
        operator.and_,
        [condition.holds(examples[condition.feature]) for condition in rule],
        among,
    )


def _find_best_condition(
    examples: Examples, bad: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """The threshold, midway between two observed values, with the highest positive FOIL gain."""
    total, bads = covered.sum(), bad[covered].sum()
    best, best_gain = None, 1e-9
    for feature, column in examples.items():
        values, group = np.unique(column[covered], return_inverse=True)
        below, bads_below = (
            np.cumsum(np.bincount(group, weights))[:-1]
            for weights in (None, bad[covered])
        )
        for above, size, hits in (
            (True, total - below, bads - bads_below),
            (False, below, bads_below),
        ):
            gains = hits * np.log2(np.maximum(hits, 1) / size * total / bads)
            if gains.max(initial=0) > best_gain:
                cut = gains.argmax()
                best = Condition(feature, above, float(values[cut : cut + 2].mean()))
                best_gain = gains[cut]
    return best


def _grow_rule(examples: Examples, bad: np.ndarray, covered: np.ndarray) -> Rule:
    rule = ()
    while 0 < bad[covered].sum() < covered.sum() and (
        condition := _find_best_condition(examples, bad, covered)
    ):
        rule = (*rule, condition)
        covered = _coverage_mask((condition,), examples, covered)
    return rule


def _prune_rule(
    rule: Rule, examples: Examples, bad: np.ndarray, unseen: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that does best on examples it was not grown on."""

    def net_hits(beginning: Rule) -> int:
        covered = _coverage_mask(beginning, examples, unseen)
        return 2 * bad[covered].sum() - covered.sum()

    return max((rule[:size] for size in range(1, len(rule) + 1)), key=net_hits)


def fit_sequential_covering(
    examples: Examples, bad: np.ndarray, for_pruning: np.ndarray
) -> list[Rule]:
    """Rules for the ``bad`` examples, until the next is not clearly right more often than wrong."""
    rules, uncovered = [], np.ones(len(bad), bool)
    while grown := _grow_rule(examples, bad, uncovered & ~for_pruning):
        rule = _prune_rule(grown, examples, bad, uncovered & for_pruning)
        covered = _coverage_mask(rule, examples, uncovered)
        checked = covered & for_pruning
        refuted = 2 * bad[checked].sum() < checked.sum()
        # Every further condition is one more chance to fit noise, so it must be paid for with more evidence.
        if refuted or 2 * bad[covered].sum() - covered.sum() <= len(rule) * math.sqrt(
            covered.sum()
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _fails_base_rules() -> Column:
    words = col("n_words")
    return (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn when to reject from ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    The statistics of at most ``max_examples`` labelled documents are used, less those that fail the fixed
    checks anyway. Without examples of both kinds there are no rules.
    """
    sample = compute_text_statistics(
        labelled_sample(documents, labels, max_examples), ("doc_id", "label")
    )
    columns = [
        col("label") == 0,
        deterministic_uniform("pruning", "doc_id") < 1 / 3,
        *FEATURES,
    ]
    table = np.array(
        sample.filter(~_fails_base_rules()).select(*columns).collect(), float
    ).reshape(-1, len(columns))
    bad, for_pruning, *features = table.T
    return fit_sequential_covering(
        dict(zip(FEATURES, features)), bad.astype(bool), for_pruning.astype(bool)
    )


def apply_rules(
    documents: DataFrame, rules: Sequence[Rule], keep: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Every document's statistics with ``base_failed``, ``rule`` (the first that rejects it) and ``kept``.

    A text fails the fixed checks if it has under 50 words, as null and empty ones do, or if over half of its
    words are in repeated windows. It is kept if it passes them and no rule applies.
    """
    judged = compute_text_statistics(documents, keep).withColumns(
        {"base_failed": _fails_base_rules(), "rule": first_matching_rule(rules)}
    )
    return judged.withColumn("kept", ~col("base_failed") & col("rule").isNull())
