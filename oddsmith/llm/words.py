"""Tokenize a batch of texts without creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oddsmith.llm.batches import lengths_to_offsets

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next element."""
    return mix_hash64(earlier * np.uint64(0x9E3779B97F4A7C15) + later)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys, returning the distinct keys in first-seen order and each key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    # Search in ascending order for better cache locality in ``sorted_values``.
    order = np.argsort(values)
    indices = np.empty(len(values), np.int64)
    indices[order] = np.minimum(
        np.searchsorted(sorted_values, values[order]), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == values, indices, -1)


def _among(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts. Text ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII ``separators``, which must include the newline character."""
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        if lower:
            terminated = pc.ascii_lower(terminated)
        text_starts = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        data = (
            terminated.buffers()[2][: text_starts[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        in_token = ~_among(data, separators)
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data.translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            offsets,
            encoded.indices.to_numpy(),
            vocabulary,
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, in order."""
        return self.vocabulary_hashes()[self.codes]

    def passages(self, terminators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Group tokens into passages that end at one of ``terminators`` or at a newline.

        Returns the token offsets of the passages and the text index of each. Passages are never empty.
        """
        next_tokens = np.searchsorted(
            self.starts, np.flatnonzero(_among(self.data, terminators + b"\n"))
        )
        bounds = np.concatenate([[0], next_tokens[np.diff(next_tokens, prepend=0) > 0]])
        return bounds, np.searchsorted(self.offsets, bounds[:-1], side="right") - 1

    def spans(
        self, start_idx: np.ndarray, end_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each token range ``[start_idx, end_idx)`` in its text."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)
        text_byte_starts = self.text_starts[
            np.searchsorted(self.offsets, start_idx, side="right") - 1
        ]
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (
                text_byte_starts,
                self.starts[start_idx],
                self.ends[end_idx - 1],
            )
        )
        return start - text_start, end - text_start
