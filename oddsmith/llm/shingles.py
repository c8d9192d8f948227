"""Task-local operations on word shingle sets: MinHash keys and exact Jaccard similarity edges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from oddsmith.llm.batches import lengths_to_offsets
from oddsmith.llm.words import TokenizedTexts, chain, mix_hash64


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle; a text without words yields none.
    """
    words = TokenizedTexts.split(texts)
    # Zero-pad each text so that shingles never cross text boundaries and a short text yields one shingle.
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    shingles = padded[: len(padded) - shingle_size + 1]
    for shift in range(1, shingle_size):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(shingles)]
        )
    shingles = mix_hash64(shingles)
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    shingle_sets = []
    for start, count in zip(
        starts.tolist(),
        np.maximum(word_counts - shingle_size + 1, word_counts > 0).tolist(),
    ):
        sorted_hashes = np.sort(shingles[start : start + count])
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        shingle_sets.append(
            sorted_hashes[np.append(True, ~is_duplicate)]
            if is_duplicate.any()
            else sorted_hashes
        )
    return shingle_sets


def half_keys(
    shingle_sets: Sequence[np.ndarray], count: int, hashes_each: int
) -> np.ndarray:
    """Compute ``count`` LSH keys per set, each from a separate group of ``hashes_each`` MinHashes. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    multipliers = mix_hash64(
        np.arange(1, count * hashes_each + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    keys = np.zeros((len(shingle_sets), count), np.uint64)
    permuted = np.empty_like(shingles)
    for key_idx, key_multipliers in enumerate(multipliers.reshape(count, hashes_each)):
        key = np.full(len(starts), key_idx + 1, np.uint64)
        for multiplier in key_multipliers:
            key = chain(
                key,
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                ),
            )
        keys[sizes > 0, key_idx] = key
    return keys.view(np.int64)


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray], groups: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges that connects all ``groups`` with similar shingle sets.

    Sets must be non-empty. Two sets are similar if their Jaccard similarity is at least ``threshold_pct`` percent.
    Each traversal starts at the lowest unvisited group and compares every set it visits with all unvisited sets at once.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot contribute to an intersection.
    is_shared = doc_freqs[codes] > 1
    shared_counts = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    codes = codes[is_shared]
    offsets = lengths_to_offsets(shared_counts)
    in_current = np.zeros(len(doc_freqs), bool)
    is_candidate = 100 * shared_counts >= threshold_pct * sizes
    unvisited = np.flatnonzero(is_candidate)
    unvisited_codes = codes[np.repeat(is_candidate, shared_counts)]
    frontier = []
    while len(unvisited):
        if frontier:
            current = frontier.pop()
            current_codes = codes[offsets[current] : offsets[current + 1]]
            in_current[current_codes] = True
            overlap = np.add.reduceat(
                in_current[unvisited_codes],
                lengths_to_offsets(shared_counts[unvisited])[:-1],
                dtype=np.int64,
            )
            in_current[current_codes] = False
            linked_groups = set(
                groups[
                    unvisited[
                        100 * overlap
                        >= threshold_pct * (sizes[unvisited] + sizes[current] - overlap)
                    ]
                ].tolist()
            )
            yield from ((group, root) for group in linked_groups)
        else:
            root = int(groups[unvisited].min())
            linked_groups = {root}
        if linked_groups:
            is_linked = np.isin(groups[unvisited], list(linked_groups))
            frontier += unvisited[is_linked].tolist()
            unvisited, unvisited_codes = (
                unvisited[~is_linked],
                unvisited_codes[np.repeat(~is_linked, shared_counts[unvisited])],
            )
