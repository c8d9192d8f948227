"""Test the rule learner, state merging and the domain classifier against naive reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from oddsmith.llm import domains, quality_rules
from oddsmith.llm.automata import END, Automaton
from oddsmith.llm.quality_rules import Condition
from oddsmith.runtime import create_local_df


def reference_rules(rows: list[dict], features: str) -> list[tuple]:
    """Learn rules by sequential covering, evaluating every threshold on every row."""

    def filter_by_rule(rule, subset):
        return [
            row
            for row in subset
            if all(condition.holds(row[condition.feature]) for condition in rule)
        ]

    def count_bad(subset):
        return sum(row["bad"] for row in subset)

    def bad_margin(subset):
        return 2 * count_bad(subset) - len(subset)

    def foil_gain(condition, subset):
        matched = filter_by_rule([condition], subset)
        return count_bad(matched) and round(
            count_bad(matched)
            * math.log2(
                count_bad(matched) * len(subset) / (len(matched) * count_bad(subset))
            ),
            9,
        )

    def grow_rule(subset):
        conditions = [
            Condition(feature, above, (low + high) / 2)
            for feature, above in product(features, (True, False))
            for low, high in pairwise(sorted({row[feature] for row in subset}))
        ]
        best = max(
            conditions, key=lambda condition: foil_gain(condition, subset), default=None
        )
        return (
            (best, *grow_rule(filter_by_rule([best], subset)))
            if best and foil_gain(best, subset) > 0
            else ()
        )

    unpruned_rule = grow_rule([row for row in rows if not row["unseen"]])
    holdout_rows = [row for row in rows if row["unseen"]]
    prefixes = [unpruned_rule[: size + 1] for size in range(len(unpruned_rule))]
    rule = max(
        prefixes,
        key=lambda prefix: bad_margin(filter_by_rule(prefix, holdout_rows)),
        default=(),
    )
    covered = filter_by_rule(rule, rows)
    if (
        not rule
        or bad_margin(filter_by_rule(rule, holdout_rows)) < 0
        or bad_margin(covered) <= len(rule) * math.sqrt(len(covered))
    ):
        return []
    return [
        rule,
        *reference_rules(
            [row for row in rows if not filter_by_rule(rule, [row])], features
        ),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_sequential_covering_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    examples = {name: rng.integers(12, size=300).astype(float) for name in "xyz"}
    is_bad = ((examples["x"] > 6) & (examples["y"] < 5) | (examples["z"] > 9)) ^ (
        rng.random(300) < 0.06
    )
    columns = examples | {"bad": is_bad, "unseen": rng.random(300) < 1 / 3}
    expected = reference_rules(
        [dict(zip(columns, values)) for values in zip(*columns.values())], "xyz"
    )
    assert (
        expected
        and quality_rules.fit_sequential_covering(examples, is_bad, columns["unseen"])
        == expected
    )


def reference_states(examples: list[str], significance: float) -> tuple[dict, dict]:
    """Merge states by redirecting one edge at a time and recounting all examples. States are keyed by prefix."""
    redirects, kept_states = {}, [""]

    def recount():
        counts, edges = {}, {}
        for example in examples:
            state = ""
            for symbol in (*example, END):
                counts.setdefault(state, Counter())[symbol] += 1
                if symbol != END:
                    state = edges.setdefault(
                        (state, symbol), redirects.get(state + symbol, state + symbol)
                    )
        return counts, edges

    def are_compatible(left, right):
        left_counts = counts[left]
        right_counts = counts[right]
        bound = math.sqrt(math.log(2 / significance) / 2) * (
            left_counts.total() ** -0.5 + right_counts.total() ** -0.5
        )
        return all(
            abs(
                left_counts[symbol] / left_counts.total()
                - right_counts[symbol] / right_counts.total()
            )
            <= bound
            and (
                {(left, symbol), (right, symbol)} - edges.keys()
                or are_compatible(edges[left, symbol], edges[right, symbol])
            )
            for symbol in left_counts + right_counts
        )

    def candidate_log_likelihood(state):
        state_counts = counts[state]
        return sum(
            n * math.log((state_counts[symbol] + 0.01) / (state_counts.total() + 1))
            for symbol, n in counts[candidate].items()
        )

    while True:
        counts, edges = recount()
        frontier = [
            target
            for state in kept_states
            for (source, _), target in edges.items()
            if source == state and target not in kept_states
        ]
        if not frontier:
            return counts, edges
        candidate = max(frontier, key=lambda state: counts[state].total())
        if matches := [
            state for state in kept_states if are_compatible(state, candidate)
        ]:
            redirects[candidate] = max(matches, key=candidate_log_likelihood)
        else:
            kept_states.append(candidate)


@pytest.mark.parametrize("seed", range(8))
def test_state_merging_likelihoods_match_full_recount(seed):
    rng = random.Random(seed)
    # Synthetic tokens: one of two prefixes followed by a random sequence of symbols.
    tokens = [
        rng.choice(["k-", "kp-"]) + "".join(rng.choices("aab", k=rng.randint(3, 9)))
        for _ in range(300)
    ]
    automaton, (counts, edges) = Automaton.learn(tokens, 5, 0.5), reference_states(
        tokens, 0.01
    )
    assert 3 < len(automaton.transitions) == len(counts) < 30
    for token in [*tokens, "", "ab-k", "k-" + "b" * 40]:
        state, expected = "", 0.0
        for symbol in (*token, END):
            expected += math.log2(
                (counts[state][symbol] + 0.5) / (counts[state].total() + 3)
            )
            state = edges.get((state, symbol), state)
        assert automaton.log_likelihood(token) == pytest.approx(expected)


def test_domain_posteriors_match_reference_naive_bayes(spark):
    rng = random.Random(0)
    words = [f"w{number}" for number in range(30)]
    vocabularies = {"code": words[:18], "news": words[8:24], "talk": words[14:]}
    labels = rng.choices(list(vocabularies), [5, 3, 1], k=60)
    labelled_rows = [
        (" ".join(rng.choices(vocabularies[domain], k=15)), domain) for domain in labels
    ] * 2
    texts = [
        None,
        "",
        *(" ".join(rng.choices(words, k=size)) for size in (1, 2, 5, 12, 13, 200)),
    ]
    words_df = create_local_df(spark, zip(words), "word string")
    bucket_by_word = dict(
        words_df.select(
            "word", pmod(F.hash("word"), lit(domains.NUM_BUCKETS))
        ).collect()
    )
    counts = {domain: Counter() for domain in vocabularies}
    for text, domain in set(labelled_rows):
        counts[domain].update(bucket_by_word[word] for word in text.split())
    total_counts = sum(counts.values(), Counter())

    def joint_probability(domain: str, buckets: list[int]) -> float:
        probability = labels.count(domain) / len(labels)
        domain_counts = counts[domain]
        for bucket in buckets:
            pooled = (total_counts[bucket] + 1) / (
                total_counts.total() + domains.NUM_BUCKETS
            )
            smoothed = (
                0.9 * (domain_counts[bucket] + pooled) / (domain_counts.total() + 1)
                + 0.1 * pooled
            )
            probability *= smoothed ** min(domains.INDEPENDENT_WORDS / len(buckets), 1)
        return probability

    model = domains.train_domain_model(
        create_local_df(spark, labelled_rows, "text string, domain string")
    )
    predictions_df = domains.predict_domains(
        create_local_df(spark, enumerate(texts), "doc_id long, text string"), model
    )
    for row, text in zip(sorted(predictions_df.collect()), texts, strict=True):
        probabilities = np.array(
            [
                joint_probability(
                    domain, [bucket_by_word[word] for word in (text or "").split()]
                )
                for domain in vocabularies
            ]
        )
        assert row.posteriors == pytest.approx(
            probabilities / probabilities.sum(), rel=0.015
        )
