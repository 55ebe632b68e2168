"""Quantisation of unit vectors to one bit per dimension, with an error bound (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated and only its sign bits are kept. They represent a hypercube vertex, whose cosine
similarity to the vector is stored as the correction factor. For any other unit vector q, the vertex's inner
product with q, divided by the factor, is an unbiased estimate of the vector's inner product with q.
"""

from __future__ import annotations

import math

import numpy as np

_WORD_BITS = 64
_FLOAT32_TOLERANCE = 1e-4


class Quantiser:
    """Binary quantiser for vectors of a fixed dimension. The same seed gives the same rotation in every task."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.bits = math.ceil(dimensions / _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dimensions]).normal(
                size=(self.bits, dimensions)
            )
        )
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and correction factor for each unit vector."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated_queries: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity between each encoded vector (rows) and each rotated unit vector (columns)."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors * math.sqrt(self.bits))[:, None]) @ rotated_queries.T

    def lowest_estimate(
        self, factors: np.ndarray, cosine: float, miss_probability: float
    ) -> np.ndarray:
        """Return the lower confidence bound on the estimate when the true similarity is at least `cosine`.

        An estimate falls below the bound with probability at most `miss_probability`. The error is the inner product
        of the vertex's and the query's components orthogonal to the encoded vector. One of them has a uniformly
        random direction, so the product follows the tail bound of a coordinate on a sphere.
        """
        tail_bound = math.sqrt(-2 * math.log(miss_probability) / (self.bits - 1))
        error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return (
            cosine
            - tail_bound * math.sqrt(1 - cosine**2) * error_scale
            - _FLOAT32_TOLERANCE
        )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
