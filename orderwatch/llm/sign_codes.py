"""One-bit vector quantisation with guaranteed bounds on inner products.

A code holds the signs of a randomly rotated vector, and its *alignment* is the cosine similarity between the two
(Gao and Long, SIGMOD 2024). The alignment determines the vector's projection onto the code and the residual's norm.
The inner product with the projection is computed with popcounts, and the inner product with the residual is bounded
by the Cauchy-Schwarz inequality.

A single code leaves a residual of about 0.6 times the vector's norm, which only prunes very distant vectors. The
residual can therefore be rotated and quantised again over several ``levels``, each shrinking it by the same factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderwatch.llm.arrays import GOLDEN, mix64

_QUERY_BITS = 6
# Relative to the product of the two norms. Far larger than any floating-point rounding error in the bounds.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SignCodes:
    """Quantised vectors: each vector's norm and, per level, its code (packed into 64-bit words) and alignment."""

    norms: np.ndarray
    words: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, levels: int) -> SignCodes:
        residual = _pad_vectors(vectors)
        words = []
        alignments = []
        norms = np.linalg.norm(residual, axis=1)
        for level in range(levels):
            residual = _rotate_vectors(residual, level)
            mean_abs = np.abs(residual).mean(axis=1)
            rms = np.sqrt(np.square(residual).mean(axis=1))
            words.append(_pack_bits(residual > 0))
            alignments.append(
                np.divide(mean_abs, rms, out=np.zeros_like(mean_abs), where=rms > 0)
            )
            residual = residual - np.where(residual > 0, 1, -1) * mean_abs[:, None]
        return cls(
            norms, np.stack(words, axis=1), np.stack(alignments, axis=1).clip(max=1)
        )

    def __getitem__(self, rows: slice) -> SignCodes:
        return SignCodes(self.norms[rows], self.words[rows], self.alignments[rows])


class QueryBitPlanes:
    """Query vectors, rotated like the codes, quantised to ``_QUERY_BITS`` bits and stored as bit planes."""

    def __init__(self, vectors: np.ndarray, levels: int) -> None:
        rotated, self._levels = _pad_vectors(vectors), []
        self._norms = np.linalg.norm(rotated, axis=1, keepdims=True)
        self._size = rotated.shape[1]
        for level in range(levels):
            rotated = _rotate_vectors(rotated, level)
            max_abs = np.abs(rotated).max(axis=1, keepdims=True)
            scale = max_abs / (2**_QUERY_BITS - 1)
            quantised = np.rint(
                (rotated + max_abs) / np.where(scale > 0, 2 * scale, 1)
            ).astype(np.uint8)
            l1_error = np.abs(2 * scale * quantised - max_abs - rotated).sum(
                axis=1, keepdims=True
            )
            self._levels.append(
                (
                    [_pack_bits(quantised >> bit & 1) for bit in range(_QUERY_BITS)],
                    scale,
                    l1_error,
                )
            )

    def intervals(self, codes: SignCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query (row) and each coded vector (column)."""
        estimate = 0
        radius = self._norms * (codes.norms * _ROUNDING_TOLERANCE)
        residual_norms = codes.norms
        for level, (planes, query_scale, l1_error) in enumerate(self._levels):
            # Bit b of a quantised component represents +/- 2**b * query_scale, just as a code bit represents +/- 1.
            weighted_hamming = np.zeros(
                (len(query_scale), len(residual_norms)), np.int32
            )
            for plane in reversed(planes):
                weighted_hamming <<= 1
                for query_words, code_words in zip(
                    plane.T, np.ascontiguousarray(codes.words[:, level].T)
                ):
                    weighted_hamming += np.bitwise_count(
                        query_words[:, None] ^ code_words
                    )
            alignment = codes.alignments[:, level]
            code_scale = residual_norms * alignment / np.sqrt(self._size)
            estimate = estimate + query_scale * code_scale * (
                self._size * (2**_QUERY_BITS - 1) - 2 * weighted_hamming
            )
            radius += l1_error * code_scale
            residual_norms = residual_norms * np.sqrt(1 - alignment**2)
        radius += self._norms * residual_norms
        return estimate - radius, estimate + radius


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    padded_dim = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    return np.pad(
        vectors.astype(np.float64), ((0, 0), (0, padded_dim - vectors.shape[1]))
    )


def _rotate_vectors(vectors: np.ndarray, level: int) -> np.ndarray:
    """Apply fixed pseudorandom sign flips followed by a Walsh-Hadamard transform.

    This gives the same rotation on every machine without storing a matrix.
    """
    n_vectors, dim = vectors.shape
    sign_flips = (
        mix64(
            np.arange(level * dim, (level + 1) * dim, dtype=np.uint64) * GOLDEN + GOLDEN
        )
        >> 63
    )
    rotated = vectors * np.where(sign_flips, -1, 1) / np.sqrt(dim)
    for stage in range(dim.bit_length() - 1):
        halves = rotated.reshape(-1, 2, 1 << stage)
        rotated = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return rotated.reshape(n_vectors, dim)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
