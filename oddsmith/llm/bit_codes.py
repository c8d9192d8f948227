"""One-bit vector quantisation with a random rotation (RaBitQ; Gao and Long 2024).

Each unit vector's residual from the centroid is randomly rotated and reduced to its sign bits. Three scalars
stored with the packed bits give an unbiased estimate of any inner product and a bound on its error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_CHUNK_ELEMENTS = 1 << 20
# Lookup table from each byte value to the eight signs it encodes.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


@dataclass(frozen=True)
class Quantiser:
    """A RaBitQ quantiser, with one centroid per dimensionality and the parameters that determine the rotation."""

    centroids: dict[int, np.ndarray]
    min_bits: int
    seed: int

    @cached_property
    def _rotations(self) -> dict[int, np.ndarray]:
        return {}

    def bits(self, dimensions: int) -> int:
        """Return the code length in bits, rounded up to a multiple of 64."""
        return -(-max(dimensions, self.min_bits) // 64) * 64

    def layout(self, dimensions: int) -> np.dtype:
        """Return a code's structured dtype: packed ``bits``, ``scale``, ``shift`` and standard ``error``."""
        scalar_fields = [(name, "<f4") for name in ("scale", "shift", "error")]
        return np.dtype(
            [("bits", np.uint8, self.bits(dimensions) // 8), *scalar_fields]
        )

    def rotation(self, dimensions: int) -> np.ndarray:
        """Return a matrix with orthonormal rows that zero-pads a vector to the code length and randomly rotates it."""
        if dimensions not in self._rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal(
                (self.bits(dimensions), dimensions)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimensions] = (q * np.sign(np.diag(r))).T
        return self._rotations[dimensions]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise each row of ``vectors`` to a code."""
        centroid = self.centroids[vectors.shape[1]]
        codes = np.empty(len(vectors), self.layout(vectors.shape[1]))
        residuals = _l2_normalise(vectors) - centroid
        rotated = residuals @ self.rotation(vectors.shape[1])
        num_bits = rotated.shape[1]
        squared_norms = (residuals**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        codes["bits"], codes["scale"], codes["shift"] = (
            np.packbits(rotated > 0, axis=1),
            scale,
            residuals @ centroid,
        )
        codes["error"] = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        return codes

    def estimates(
        self, queries: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices, estimated cosine similarity to each code and standard errors per chunk of queries."""
        centroid = self.centroids[queries.shape[1]]
        rotation = self.rotation(queries.shape[1])
        packed, scale, shift, error = (
            np.asfortranarray(codes[name]) for name in codes.dtype.names
        )
        chunk_size = max(
            MAX_CHUNK_ELEMENTS // max(len(codes), len(_SIGNS), rotation.shape[1]), 1
        )
        for start in range(0, len(queries), chunk_size):
            normalised = _l2_normalise(queries[start : start + chunk_size])
            rotated = (normalised - centroid) @ rotation
            query_shift = (normalised @ centroid).astype(np.float32)
            estimate = (
                packed_inner_products(rotated, packed) * scale
                + shift
                + query_shift[:, None]
            )
            norms = np.linalg.norm(rotated, axis=1).astype(np.float32)
            yield np.arange(start, start + len(normalised)), estimate, np.outer(
                norms, error
            )


def packed_inner_products(weights: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Compute the inner product of each row of ``weights`` with each bit-packed sign vector in ``packed``.

    The codes are never unpacked. Each byte indexes a lookup table of eight-term partial sums for all rows of
    ``weights``. The table entries are 16-bit integers, scaled so that no sum can overflow.
    """
    max_sum = np.iinfo(np.int16).max - packed.shape[1]
    step_size = np.maximum(
        np.abs(weights).sum(axis=1, keepdims=True) / max_sum, np.finfo(float).tiny
    )
    sums = np.zeros((len(packed), len(weights)), np.int16)
    for byte_values, byte_weights in zip(
        packed.T, (weights / step_size).T.reshape(-1, 8, len(weights)), strict=True
    ):
        sums += (
            np.rint(_SIGNS @ byte_weights).astype(np.int16).take(byte_values, axis=0)
        )
    return np.ascontiguousarray(sums.T) * step_size.astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
