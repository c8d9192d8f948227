"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm import identifiers, personal_data, queries
from oddsmith.llm.personal_data import BootstrapConfig
from oddsmith.llm.saved_models import load_model, save_model
from oddsmith.runtime import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, sha256


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    weighted = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(weighted)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+ (0\né٣😀",
    "@b.c",
    "a@b",
    "1.2.",
    "255",
    "256.",
    "0007.",
    "+12",
    "4111 1111",
    "11111111",
    "0000",
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def local_phone_number(seed: int) -> str:
    return f"(020) 555-{seed:04d}"


def training_lines() -> list[str]:
    """Return training lines where seeds support the first pattern, and only its extractions support the second."""
    lines = [f"Please ring me on +44 20 5550 {seed:04d} tonight" for seed in range(150)]
    lines += [
        f"Please ring me on {local_phone_number(seed)} tonight" for seed in range(40)
    ]
    lines += [f"Our hotline: {local_phone_number(seed)}" for seed in range(44)]
    lines += [f"Write to user{seed}@example.org soon" for seed in range(30)]
    lines += [
        f"Invoice total {100_000 + seed} was paid on 2031-01-{seed % 28 + 1}"
        for seed in range(60)
    ]
    lines += [f"Member code MB-{seed:05d}" for seed in range(24)]
    return lines + [
        "Invoice total +44 20 5550 0001 was",
        *["Lucky number +44 20 5550 0002 wins"] * 50,
    ]


SEED_EXAMPLES = [("member", f"mb {seed:05d}") for seed in range(22)] + [
    ("ordinary", "020 555 9999"),
    (None, "1"),
    ("x", None),
]
UNSEEN_CASES = {
    "Ça va? Ring me on 0161 496 0000, thanks": [("like_phone", "0161 496 0000")],
    "HOTLINE 555-0199-22": [("like_phone", "555-0199-22")],
    "Somebody wrote 020-555-0043 on a wall": [("like_phone", "020-555-0043")],
    "Write to jo [at] example [dot] org or to jo@example.net": [
        ("like_email", "jo [at] example [dot] org"),
        ("email", "jo@example.net"),
    ],
    "Her member code XY-77123 and 10.0.0.1": [
        ("like_member", "XY-77123"),
        ("ip", "10.0.0.1"),
    ],
    "Invoice total 555123 was late": [],
    "Lucky number 7777777 wins": [],
    "Please ring me on 2031-02-03 tonight": [],
    "Our hotline: 020 555 9999": [],
    "Ring me on\n0161 496 0000": [],
}


def training_documents(spark):
    texts = [
        f"{random_text(seed, 20)}\n{line}\n{random_text(-seed, 20)}"
        for seed, line in enumerate(training_lines())
    ]
    return make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def extractor(spark) -> personal_data.Extractor:
    seeds_df = create_local_df(spark, SEED_EXAMPLES, "kind string, value string")
    return personal_data.train_extractor(training_documents(spark), seeds_df)


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_fixed_rules_match_reference_regexes(text):
    assert [
        mention[:3] for mention in identifiers.mentions(text) if mention.kind in RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "0.", "1 ", "a@", "@a.", "+1", "a-", "a:", "(1", "1x ", "a [at] ", "a/"],
)
def test_pathological_input_does_not_take_quadratic_time(unit):
    text = unit * (200_000 // len(unit)) + ".1.1.1x"
    start = time.process_time()
    for mention in identifiers.mentions(text):
        identifiers.extract_context_patterns(text, mention)
    assert time.process_time() - start < 10


def test_pattern_scores_match_reference_bootstrap(extractor):
    def normalize(value: str) -> str:
        return re.sub("[ ()+/-]", "", value.lower())

    def wilson_lower_bound(p: float, n: int) -> float:
        return (p + 4.5 / n - 3 * math.sqrt(p * (1 - p) / n + 2.25 / n**2)) / (
            1 + 9 / n
        )

    graph = defaultdict(set)
    seeds = {normalize(value): (kind, 1.0) for kind, value in SEED_EXAMPLES[:-2]}
    for line in training_lines():
        for mention in identifiers.mentions(line):
            value = normalize(line[mention.start : mention.end])
            if mention.kind:
                seeds[value] = max(seeds.get(value, ()), (mention.kind, 1.0))
            for pattern in identifiers.extract_context_patterns(line, mention):
                graph[pattern].add(value)
    known, previous = seeds, {}
    while known.keys() != previous.keys():
        trusted_patterns, error_probs = [], defaultdict(lambda: 1.0)
        for pattern, values in graph.items():
            for kind in {known[value][0] for value in values & known.keys()}:
                support = sum(
                    known[value][1]
                    for value in values & known.keys()
                    if known[value][0] == kind
                )
                if (
                    confidence := wilson_lower_bound(support / len(values), len(values))
                ) >= 0.5:
                    trusted_patterns.append((pattern, kind, confidence))
                    for value in values:
                        error_probs[value, kind] *= 1 - confidence
        known, previous = {
            value: (kind, 1 - error_prob)
            for (value, kind), error_prob in error_probs.items()
        } | seeds, known
    assert_same_rows(extractor.patterns, trusted_patterns, tolerance=1e-6)
    assert_same_rows(
        extractor.instances.drop("instance"), known.values(), tolerance=1e-6
    )


def test_trusted_patterns_detect_unseen_identifiers_without_false_positives(
    spark, extractor, output
):
    save_model(spark, extractor, output)
    documents = make_documents_df(spark, enumerate([*UNSEEN_CASES, *UNSEEN_CASES]))
    for row in personal_data.find_personal_data(
        documents, load_model(spark, output), ["text", "spans"]
    ).collect():
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.spans
        ] == UNSEEN_CASES[row.text]


def test_indirect_pattern_requires_second_generation(spark, extractor):
    first_generation = personal_data.train_extractor(
        training_documents(spark), settings=BootstrapConfig(generations=1)
    )
    initial_patterns, final_patterns = (
        {row.pattern for row in model.patterns.collect()}
        for model in (first_generation, extractor)
    )
    assert (
        "me on <number>" in initial_patterns
        and "hotline <number>" in final_patterns - initial_patterns
    )


def test_edge_case_texts_have_no_personal_data(spark, extractor):
    spans_df = personal_data.find_personal_data(
        make_documents_df(spark, EDGE_CASE_ROWS), extractor, keep=()
    )
    assert spans_df.collect() == [([],)] * len(EDGE_CASE_ROWS)


def test_redaction_changes_only_detected_spans(spark, extractor):
    long_text = random_text(0, 50_000)
    rows = [
        (1, f"😀 +123456789012@example.org {long_text}\nHotline 555-0199-22!"),
        (2, None),
        (3, "Total 555123"),
    ]
    documents = make_documents_df(spark, rows).selectExpr("*", "-1 AS n_chars")
    redacted_df = personal_data.redact_personal_data(documents, extractor)
    text = f"😀 [EMAIL] {long_text}\nHotline [PHONE]!"
    assert redacted_df.columns == documents.columns
    expected = [
        (1, text, len(text), "extra"),
        (2, None, -1, "extra"),
        (3, "Total 555123", -1, "extra"),
    ]
    assert (
        sorted(redacted_df.select("doc_id", "text", "n_chars", "spans").collect())
        == expected
    )


def test_corpus_scan_matches_reference_regexes(spark, corpus_dir, given_texts):
    expected = []
    for doc_id, text in given_texts.items():
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in RULES),
                sha256(serialized),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.scan_personal_data(spark, corpus_dir), expected)


def test_detects_identifiers_injected_into_held_out_documents(spark, given_texts):
    rng, rows, injected = random.Random(0), [], set()
    for doc_id, text in sorted(given_texts.items()):
        number = rng.randrange(10**6, 10**7)
        kind, cues, standard, nonstandard = rng.choice(
            [
                (
                    "like_phone",
                    ("call me at", "tel", "reach us on"),
                    f"+1 415 {number}",
                    f"(415) {number}",
                ),
                (
                    "like_email",
                    ("write to", "mail"),
                    f"u{number}@example.org",
                    f"u{number} [at] example [dot] org",
                ),
                (
                    None,
                    ("order number", "sold at", "grew to"),
                    f"415-{number}",
                    f"(415) {number}",
                ),
            ]
        )
        value = rng.choices([standard, nonstandard], [4, 1])[0]
        offset = text.find(". ", rng.randrange(len(text) + 1)) + 1
        prefix = f"{text[:offset]} {rng.choice(cues)} "
        rows.append((doc_id, f"{prefix}{value}, {text[offset:]}"))
        if kind and value == nonstandard and doc_id % 4 == 0:
            injected.add((doc_id, kind, len(prefix), len(prefix) + len(value)))
    documents = make_documents_df(spark, rows)
    model = personal_data.train_extractor(documents.filter("doc_id % 4 != 0"))
    results = personal_data.find_personal_data(
        documents.filter("doc_id % 4 = 0"), model
    ).collect()
    detected = {
        (row.doc_id, *span[:3])
        for row in results
        for span in row.spans
        if span.kind not in RULES
    }
    assert len(injected) > 20 and len(detected & injected) >= 0.95 * max(
        len(injected), len(detected)
    )
