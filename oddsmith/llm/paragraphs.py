"""Reconstruct paragraphs from hard-wrapped lines in plain text or comments."""

from __future__ import annotations

import re

import numpy as np

from oddsmith.llm.words import TokenizedTexts

# Maximum plausible wrap width. A longer line is treated as complete unless it ends in a hyphen.
MAX_WRAP_BYTES = 200

_SENTENCE_TERMINATORS = b".!?"
# Comment or quote marker at the start of a line. ``/*`` is captured as ``*`` to match its continuation lines.
_LINE_PREFIX = re.compile(rb"[ \t]*(?:/(?=\*))?([#*/;>%-]?)")
_UNPUNCTUATED_BREAK = re.compile(rb"[^.!?\n]*\n[^\n]*")


def split_paragraphs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's word offsets and source text index. ``words`` must have been split at punctuation.

    A line is merged with the line directly after it if it ends mid-sentence and both have the same line prefix.
    """
    line_offsets, text_indices = words.passages(b"")
    data = words.data
    starts = words.starts[line_offsets[:-1]]
    ends = words.ends[line_offsets[1:] - 1]
    next_bytes = np.frombuffer(data, np.uint8)[ends]
    may_continue = ~np.isin(next_bytes, list(_SENTENCE_TERMINATORS)) & (
        (ends - starts <= MAX_WRAP_BYTES) | (next_bytes == ord("-"))
    )

    def get_line_prefix(line: int) -> bytes:
        return _LINE_PREFIX.match(data, data.rfind(b"\n", 0, starts[line]) + 1)[1]

    continuation_lines = [
        line + 1
        for line in np.flatnonzero(
            may_continue[:-1] & (np.diff(text_indices) == 0)
        ).tolist()
        if _UNPUNCTUATED_BREAK.fullmatch(data, ends[line], starts[line + 1])
        and get_line_prefix(line) == get_line_prefix(line + 1)
    ]
    return np.delete(line_offsets, continuation_lines), np.delete(
        text_indices, continuation_lines
    )
