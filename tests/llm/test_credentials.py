"""Tests for secret detection with fixed patterns and learned formats. All credentials are synthetic.

Fixed patterns are checked against plain regular expressions.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from itertools import product

import pytest

from oddsmith.llm import credentials, queries
from oddsmith.llm.automata import Automaton
from oddsmith.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, write_tables

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RNG = random.Random(5)


def random_string(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length))


def random_internal_key() -> str:
    return f"acme-{random_string(string.digits, 6)}-{random_string(string.ascii_uppercase, 14)}"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> credentials.FormatModel:
    examples = [("house", random_internal_key()) for _ in range(300)] + [
        (None, random_internal_key()),
        ("house", None),
        ("short", "x"),
    ]
    examples += [
        (
            credentials.ORDINARY_KIND,
            random_string("etaoinshrdlu", RNG.randrange(16, 30)),
        )
        for _ in range(900)
    ]
    return credentials.train_format_model(
        create_local_df(spark, examples, "kind string, value string")
    )


def test_fixed_patterns_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "Z9" * 4,
        "0af3" * 3,
        "\n",
    ]
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(RNG.choices(fragments, k=40))) for doc_id in range(100, 600)
    ]
    rows += [
        (600, "token=token:abcdefgh"),
        (601, "secret=12345 secret=123456"),
        (602, "toKen=abcdefgh"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_spans(text or "")
        kind_counts = Counter(kind for kind, *_ in spans)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialised.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialised,
        ] += 1
    actual = queries.scan_secrets(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    fixed_spans = [
        ",".join(span for span in row.spans.split(",") if not span.startswith("like_"))
        for row in actual
    ]
    assert (
        Counter((*row[:5], spans) for row, spans in zip(actual, fixed_spans))
        == expected
    )


def test_state_merging_recovers_two_state_automaton():
    examples = ["ab" * int(RNG.expovariate(0.4)) for _ in range(2000)]
    automaton = Automaton.learn(examples, symbols=2, smoothing=0.001)
    assert len(automaton.transitions) == 2
    assert automaton.log_likelihood("ab" * 30) > automaton.log_likelihood("aab")
    all_strings = (
        "".join(letters)
        for length in range(15)
        for letters in product("ab", repeat=length)
    )
    assert 0.9 < sum(2 ** automaton.log_likelihood(text) for text in all_strings) <= 1


def test_unseen_credentials_of_learned_formats_are_recognised(model):
    assert {model.recognise(random_internal_key())[1] for _ in range(200)} == {"house"}
    for kind, examples in credentials.generate_synthetic_examples(500).items():
        assert (
            sum(model.recognise(example) is not None for example in examples[400:])
            >= 99
        ), kind


@pytest.mark.parametrize(
    "token",
    [
        "internationalisations",
        "4111111111111111",
        "AbstractSingletonProxyFactoryBeanBuilder",
        "usr/local/share/applications/default-list",
        "ASIAN-PACIFIC-ECONOMIC-COOPERATION",
        "-" * 40,
    ],
)
def test_ordinary_long_tokens_are_not_flagged(model, token):
    assert model.recognise(token) is None


def test_assignment_span_covers_full_match_and_records_value_offset(spark, model):
    (row,) = credentials.find_secrets(
        make_documents_df(spark, [(1, f"😀 token = {'0af3' * 6}")]), model
    ).collect()
    assert [span[:4] for span in row.spans] == [
        ("assign", 2, 34, 10),
        ("hex", 10, 34, 10),
    ]


def test_redaction_removes_only_secrets(spark, model):
    expected_by_input = {
        f"é 😀 key {random_internal_key()}.": "é 😀 key [SECRET].",
        f'token = "{"0af3" * 10}" stays': 'token = "[SECRET]" stays',
        f"AKIA{'Z9' * 8} and password: hunter22": "[SECRET] and password: [SECRET]",
        f"{'0af3' * 6}api_key=hunter22": "[SECRET]pi_key=[SECRET]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    documents_df = make_documents_df(spark, enumerate(expected_by_input))
    redacted_df = credentials.redact_secrets(documents_df, model)
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_input.values()
    )
    assert not any(
        row.spans for row in credentials.find_secrets(redacted_df, model).collect()
    )


def test_n_chars_is_updated_only_for_redacted_rows(spark, model):
    rows = [("token=hunter2222", 16), ("clean", None), ("miscounted", 3), (None, 0)]
    redacted_df = credentials.redact_secrets(
        create_local_df(spark, rows, "text string, n_chars int"), model
    )
    assert redacted_df.collect() == [
        ("token=[SECRET]", 14),
        *rows[1:],
    ] and redacted_df.dtypes[1] == ("n_chars", "int")


def test_long_dotted_padded_and_short_formats_are_learned(spark, caplog):
    generators = {
        "dotted": lambda: "v4.local."
        + ".".join(random_string(credentials.BASE62, length) for length in (300, 90)),
        "padded": lambda: f"Acct{random_string(credentials.BASE62, 30)}==",
        "short": lambda: f"PIN_{random_string(string.digits, 8)}",
    }
    examples = [
        (kind, generate()) for kind, generate in generators.items() for _ in range(200)
    ] + [("short", "no token")]
    model = credentials.train_format_model(
        create_local_df(spark, examples, "kind string, value string"), min_length=12
    )
    assert "{'short': 1}" in caplog.text
    expected_secrets = [
        (f"like_{kind}", generate()) for kind, generate in generators.items()
    ]
    text = (
        "Use {}. Or key={} with config.{}, not org.example.internationalisation".format(
            *dict(expected_secrets).values()
        )
    )
    (row,) = credentials.find_secrets(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [
        (span.kind, text[span.start : span.end]) for span in row.spans
    ] == expected_secrets
