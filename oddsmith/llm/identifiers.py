"""Identifier detection in a single text: rule-based matches, unconfirmed candidates and their context patterns.

Every search runs in time linear in the length of the text, for any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

Span = tuple[int, int]

ORDINARY_KIND = "ordinary"
# A text that does not match this pattern cannot contain an identifier.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
MIN_CANDIDATE_SYMBOLS = 6
CONTEXT_CHARACTERS = 48

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"""(?<![\w@.+-])(?:
        (?P<address> [\w.+-]*+ (?:@ | (?<=\w)\ ?[\[(]at[\])]\ ?) [\w-]++ (?:(?:\. | \ ?[\[(]dot[\])]\ ?) [\w-]++)*+ )
      | (?P<number> \+? \(? [0-9]++ (?:\)? [\ ./-]? \(? [0-9]++){0,8} (?![\w@]) )
      | (?P<code> (?=[A-Za-z_-]*+[0-9]) \w++ (?:[-:]\w++)*+ )
    )""",
    re.VERBOSE,
)
# Dates, year ranges and decimal numbers. Their contexts count as negative evidence for a context pattern.
_NON_IDENTIFIER = re.compile(
    r"\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4}|[12]\d{3}-[12]\d{3}|\d++\.\d++"
)
_WORD = re.compile(r"[^\W\d_]+|\d+")
_DIGITS = re.compile(r"\d+")


class Mention(NamedTuple):
    """An identifier's span in code points, end exclusive. ``kind`` is None unless a fixed rule classifies it."""

    kind: str | None
    start: int
    end: int
    shape: str


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    """Return whether the text has at most 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return len(digits) <= 19 and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and extending left.

    Matching the local part first would take quadratic time on long words.
    """
    offset = 0
    for domain_match in _EMAIL_DOMAIN.finditer(text):
        start = offset + len(
            text[offset : domain_match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        offset = domain_match.start() + 1
        if start < domain_match.start():
            offset = domain_match.end()
            yield start, offset


def _make_validated_matcher(
    pattern: re.Pattern[str], is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


# Maps each rule-based kind to its shape and its matcher, which yields leftmost, non-overlapping spans.
FIXED_KINDS = {
    "email": ("address", _find_emails),
    "ip": ("number", _make_validated_matcher(_IP, _is_ip)),
    "card": ("number", _make_validated_matcher(_CARD, _is_card)),
    "phone": (
        "number",
        _make_validated_matcher(
            _PHONE, lambda text: 9 <= len(_extract_digits(text)) <= 15
        ),
    ),
}


def mentions(text: str) -> Iterator[Mention]:
    """Yield rule-based matches and the candidates between them, ordered by start and then by ``FIXED_KINDS`` order."""
    rule_matches = [
        Mention(kind, *span, shape)
        for kind, (shape, matcher) in FIXED_KINDS.items()
        for span in matcher(text)
    ]
    offset = 0
    for mention in [*sorted(rule_matches, key=lambda m: m.start), None]:
        for match in _CANDIDATE.finditer(
            text, offset, mention.start if mention else len(text)
        ):
            if sum(map(str.isalnum, match[0])) >= MIN_CANDIDATE_SYMBOLS:
                yield Mention(
                    ORDINARY_KIND if _NON_IDENTIFIER.fullmatch(match[0]) else None,
                    *match.span(),
                    match.lastgroup,
                )
        if mention:
            offset = max(offset, mention.end)
            yield mention


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return the context patterns around a mention, such as ``me at <number>``.

    A pattern has one or two words on one side of the mention, or one word on each side, all from the same line.
    Words are lowercased, and each run of digits is replaced with ``0``.
    """

    def tokenise(window: str) -> list[str]:
        return _WORD.findall(_DIGITS.sub("0", window.lower()))

    before = tokenise(
        text[max(mention.start - CONTEXT_CHARACTERS, 0) : mention.start].rpartition(
            "\n"
        )[2]
    )
    after = tokenise(
        text[mention.end : mention.end + CONTEXT_CHARACTERS].partition("\n")[0]
    )
    return [
        " ".join([*before[len(before) - left :], f"<{mention.shape}>", *after[:right]])
        for left, right in ((1, 0), (2, 0), (0, 1), (0, 2), (1, 1))
        if left <= len(before) and right <= len(after)
    ]
