"""Binary quantization (one bit per dimension) with guaranteed error bounds on inner products.

Uses RaBitQ codes (Gao and Long, 2024): each vector is rotated and encoded as its sign bits. Treated
as a unit vector u, the code decomposes the rotated vector into ``a * u + r``, where a is the stored
alignment and the residual r is orthogonal to u. A query's inner product with u takes a few
popcounts. Its inner product with r is bounded by Cauchy-Schwarz, so the bounds are deterministic.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

# Number of bits used to quantize each component of a rotated query.
QUERY_BITS = 6

_WORD_BITS = 64

# Floating-point tolerance, relative to the product of the two norms.
_EPSILON = 1e-6


@cache
def _rotation_matrix(dimensions: int) -> np.ndarray:
    """Return a fixed orthogonal matrix, sign-normalised to match across linear algebra backends."""
    gaussian = np.random.RandomState(0).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(gaussian)
    return q * np.sign(np.diag(r))


def num_code_words(dimensions: int) -> int:
    """Return the number of 64-bit words needed to store a code."""
    return -(-dimensions // _WORD_BITS)


def _packed(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % _WORD_BITS)))
    return np.packbits(padded, axis=1).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int32)


@dataclass(frozen=True)
class Codes:
    """Per-vector sign ``bits``, projection onto them (``alignment``) and ``residual`` norm."""

    bits: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        """Encode the rows of a matrix."""
        dimensions = vectors.shape[1]
        rotated = vectors @ _rotation_matrix(dimensions)
        magnitudes = np.abs(rotated)
        alignment, residual = (
            v * dimensions**0.5
            for v in (magnitudes.mean(axis=1), magnitudes.std(axis=1))
        )
        return cls(_packed(rotated > 0), alignment, residual)

    def take(self, indices: np.ndarray) -> "Codes":
        """Return the codes at the given indices."""
        return Codes(
            self.bits[indices], self.alignment[indices], self.residual[indices]
        )

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's estimated inner product with the query and its error bound."""
        dimensions = len(query)
        rotated = query @ _rotation_matrix(dimensions)
        offset = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - offset) / step).astype(np.int64)
        quantized = offset + step * levels

        bit_planes = _packed(levels >> np.arange(QUERY_BITS)[:, None] & 1)
        level_sum = sum(
            _popcount(self.bits & plane) << bit for bit, plane in enumerate(bit_planes)
        )
        masked_sum = offset * _popcount(self.bits) + step * level_sum
        projection = (2 * masked_sum - quantized.sum()) / dimensions**0.5

        orthogonal_norm = np.sqrt((quantized @ quantized - projection**2).clip(0))
        query_error = np.linalg.norm(rotated - quantized) + _EPSILON * np.linalg.norm(
            rotated
        )
        norms = np.sqrt(self.alignment**2 + self.residual**2)
        return (
            self.alignment * projection,
            self.residual * orthogonal_norm + norms * query_error,
        )
