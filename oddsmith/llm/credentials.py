"""Detect and redact credentials using fixed patterns and formats inferred from labelled examples.

The fixed patterns require a distinctive context or prefix. Their matches, together with examples of published
token formats, are used to train one automaton per kind. Each long token is then scored by its likelihood under
those automata relative to a background automaton for ordinary long tokens, which detects credentials without context.
"""

from __future__ import annotations

import logging
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    struct,
    transform,
    when,
)

from oddsmith.llm.automata import Automaton
from oddsmith.llm.batches import map_text_blocks
from oddsmith.llm.frames import ID_COLUMNS, deterministic_uniform
from oddsmith.runtime import collect_bounded, materialize

log = logging.getLogger(__name__)

# Maps each fixed kind to its regex, whose last group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

BASE62 = string.ascii_letters + string.digits
# Token formats documented by their issuers: literal text, and (alphabet, length) for the random parts.
PUBLISHED_FORMATS = {
    "aws_key_id": ("AKIA", (string.ascii_uppercase + string.digits, 16)),
    "aws_session_key_id": ("ASIA", (string.ascii_uppercase + string.digits, 16)),
    "github_token": ("gh", ("opsu", 1), "_", (BASE62, 36)),
    "gitlab_token": ("glpat-", (BASE62 + "_-", 20)),
    "google_api_key": ("AIza", (BASE62 + "_-", 35)),
    "npm_token": ("npm_", (BASE62, 36)),
    "slack_token": (
        "xoxb-",
        (string.digits, 12),
        "-",
        (string.digits, 13),
        "-",
        (BASE62, 24),
    ),
    "stripe_key": ("sk_live_", (BASE62, 24)),
}

TOKEN_SYMBOLS = BASE62 + "+/_-.="
_TOKEN_PART_CHAR = "[A-Za-z0-9+/_-]"
# A token is one or more dot-separated parts, optionally followed by base64 padding.
TOKEN_PATTERN = rf"{_TOKEN_PART_CHAR}++(?:\.{_TOKEN_PART_CHAR}++)*+={{0,2}}"
MIN_TOKEN_LENGTH = 16
ORDINARY_KIND = "ordinary"
MAX_KINDS = 200
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, secret_start: long, margin: double>>"


class Span(NamedTuple):
    """A match, as code point offsets with an exclusive end. Automaton matches also have a ``margin`` in bits.

    The secret runs from ``secret_start`` to ``end``. Only assignments have text (the key name) before the secret.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    margin: float | None = None


@dataclass(frozen=True)
class Format:
    """The automaton for one credential kind, with length and per-symbol log-likelihood thresholds from its examples."""

    automaton: Automaton
    shortest: int
    lowest_per_symbol: float

    @classmethod
    def infer(cls, examples: Sequence[str]) -> Format:
        """Fit a format to one or more examples."""
        automaton = Automaton.learn(examples, len(TOKEN_SYMBOLS), smoothing=0.001)
        scores = sorted(
            automaton.log_likelihood(example) / len(example) for example in examples
        )
        return cls(
            automaton, min(map(len, examples)), scores[len(scores) // 100] - 0.25
        )


@dataclass(frozen=True)
class FormatModel:
    """Credential formats, a background automaton for ordinary tokens, and the minimum log-likelihood ratio in bits.

    Tokens of at least ``min_length`` characters are candidates.
    """

    formats: dict[str, Format]
    ordinary: Automaton
    min_margin: float
    min_length: int = MIN_TOKEN_LENGTH

    @classmethod
    def infer(
        cls, examples: Mapping[str, Sequence[str]], min_margin: float = 20.0
    ) -> FormatModel:
        """Fit a model to examples grouped by kind, where ``ORDINARY_KIND`` holds tokens that are not credentials."""
        formats = {
            kind: Format.infer(values)
            for kind, values in sorted(examples.items())
            if kind != ORDINARY_KIND
        }
        return cls(
            formats,
            Automaton.learn(examples.get(ORDINARY_KIND, ()), len(TOKEN_SYMBOLS), 0.5),
            min_margin,
        )

    def recognise(self, token: str) -> tuple[float, str] | None:
        """Return the margin and kind of the most likely format that passes all thresholds, or ``None``."""
        candidates = [
            (log_likelihood, kind)
            for kind, fmt in self.formats.items()
            if len(token) >= fmt.shortest
            and (log_likelihood := fmt.automaton.log_likelihood(token))
            >= fmt.lowest_per_symbol * len(token)
        ]
        if not candidates:
            return None
        log_likelihood, kind = max(candidates)
        margin = log_likelihood - self.ordinary.log_likelihood(token)
        return (margin, kind) if margin >= self.min_margin else None


def _match_patterns(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[str, list[Span], list[re.Match[str]]]]:
    """Yield each text with its fixed-pattern matches and the long tokens that those matches do not fully cover.

    A multi-part token is followed by each of its parts that has at least ``min_length`` characters.
    """
    token_regex = re.compile(
        rf"(?<!{_TOKEN_PART_CHAR})(?=[{re.escape(TOKEN_SYMBOLS)}]{{{min_length}}}){TOKEN_PATTERN}"
    )
    part_regex = re.compile(rf"{_TOKEN_PART_CHAR}{{{min_length},}}")

    def iter_candidates(text: str) -> Iterator[re.Match[str]]:
        for token in token_regex.finditer(text):
            if len(token[0]) >= min_length:
                yield token
                yield from (
                    part
                    for part in part_regex.finditer(text, *token.span())
                    if part.span() != token.span()
                )

    # Prefilter with Arrow's faster regex engine, and use Python's only to locate matches in texts that have any.
    match_masks = [
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern, _ in PATTERNS.values()
    ]
    for text, *match_flags in zip(texts.to_pylist(), *match_masks):
        spans = [
            Span(kind, *match.span(), match.start(1))
            for (kind, (pattern, min_secret_length)), has_match in zip(
                PATTERNS.items(), match_flags
            )
            for match in (re.finditer(pattern, text, re.ASCII) if has_match else ())
            if len(match[1]) >= min_secret_length
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.secret_start : span.end] = b"\1" * (
                span.end - span.secret_start
            )
        yield text, spans, [
            token
            for token in iter_candidates(text)
            if covered.find(0, *token.span()) >= 0
        ]


def _detect_secrets(
    texts: pa.Array, model: FormatModel
) -> Iterator[tuple[str, list[Span]]]:
    for text, spans, tokens in _match_patterns(texts, model.min_length):
        last_match_end = 0
        for token in tokens:
            if token.start() >= last_match_end and (
                prediction := model.recognise(token[0])
            ):
                (margin, kind), last_match_end = prediction, token.end()
                spans.append(Span(f"like_{kind}", *token.span(), token.start(), margin))
        yield text, sorted(spans, key=lambda span: span.start)


def generate_synthetic_examples(count: int = 400) -> dict[str, list[str]]:
    """Generate random strings in each of the ``PUBLISHED_FORMATS``. They are not real credentials."""
    rng = random.Random(0)

    def generate_part(part: str | tuple[str, int]) -> str:
        return (
            part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1]))
        )

    return {
        kind: ["".join(map(generate_part, parts)) for _ in range(count)]
        for kind, parts in PUBLISHED_FORMATS.items()
    }


def label_tokens(documents: DataFrame, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Return the ``kind`` and ``value`` of each long token. The kind is the matching pattern or ``ORDINARY_KIND``."""

    def label_batch(texts: pa.Array) -> list[list[list[tuple[str, str]]]]:
        labelled = [
            [(span.kind, text[span.secret_start : span.end]) for span in spans]
            + [(ORDINARY_KIND, token[0]) for token in tokens]
            for text, spans, tokens in _match_patterns(texts, min_length)
        ]
        return [labelled]

    labelled = map_text_blocks(
        documents, (), "tokens array<struct<kind: string, value: string>>", label_batch
    )
    return labelled.select(inline("tokens"))


def train_format_model(
    examples: DataFrame,
    max_per_kind: int = 500,
    min_length: int = MIN_TOKEN_LENGTH,
    max_length: int = 1024,
) -> FormatModel:
    """Train a model on the published formats and on ``examples`` (``kind``, ``value``).

    Samples at most ``max_per_kind`` distinct values per kind from those that fully match ``TOKEN_PATTERN`` and have
    ``min_length`` to ``max_length`` characters. Other credential examples are skipped and counted in a warning.
    The trained model still recognises longer tokens. Rows with a null are ignored.
    """
    value = col("value")
    valid_value = when(
        length(value).between(min_length, max_length)
        & value.rlike(rf"\A{TOKEN_PATTERN}\z"),
        value,
    )
    value_counts = materialize(
        examples.select("kind", value)
        .dropna()
        .groupBy("kind", valid_value.alias("value"))
        .count()
    )
    invalid_count = F.sum(
        when(value.isNull() & (col("kind") != ORDINARY_KIND), col("count"))
    ).alias("unusable")
    kind_stats = value_counts.groupBy("kind").agg(
        F.count(value).alias("size"), invalid_count
    )
    kind_rows = collect_bounded(kind_stats, MAX_KINDS, "kinds of credential")
    if skipped_counts := {row.kind: row.unusable for row in kind_rows if row.unusable}:
        log.warning(
            "Examples that are no token of %d to %d characters: %s",
            min_length,
            max_length,
            skipped_counts,
        )
    sample_key = deterministic_uniform("sample", "value")
    oversampled = (
        value_counts.dropna()
        .join(broadcast(kind_stats), "kind")
        .filter(sample_key * col("size") < 2 * max_per_kind)
    )
    sampled_rows = collect_bounded(
        oversampled.select("kind", sample_key, "value"),
        len(kind_rows) * (4 * max_per_kind + 50),
        "examples",
    )
    examples_by_kind = defaultdict(list, generate_synthetic_examples())
    for kind, rows in groupby(sorted(sampled_rows), key=itemgetter("kind")):
        examples_by_kind[kind] += [row.value for row in islice(rows, max_per_kind)]
    return replace(FormatModel.infer(examples_by_kind), min_length=min_length)


def find_secrets(
    documents: DataFrame, model: FormatModel, keep: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Return the secret ``spans`` in each text, sorted by start offset and then by the order of ``PATTERNS``.

    Matches of each fixed kind are leftmost and non-overlapping, but different kinds may overlap. Matches found
    only by an automaton have the kind ``like_<kind>``. Long texts are searched in full; null or empty texts have
    no spans.
    """
    return map_text_blocks(
        documents,
        keep,
        SPANS_SCHEMA,
        lambda texts: [[spans for _, spans in _detect_secrets(texts, model)]],
    )


def redact_secrets(
    documents: DataFrame, model: FormatModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping all rows and columns. Overlapping secrets are merged.

    ``n_chars``, if present, is updated for redacted texts. Rows with no secret or no text are unchanged.
    """

    def redact(text: str, spans: list[Span]) -> str:
        parts, position = [], 0
        for start, end in sorted((span.secret_start, span.end) for span in spans):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join(parts) + text[position:]

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                redact(text, spans) if spans else None
                for text, spans in _detect_secrets(texts, model)
            ]
        ]

    scanned = map_text_blocks(
        documents.select(struct("*").alias("row"), "text"),
        ["row"],
        "redacted string",
        redact_batch,
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in documents.columns:
        new_length = length("redacted").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return scanned.select(row.alias("row")).select("row.*")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
