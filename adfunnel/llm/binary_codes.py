"""Binary quantization with random rotations and correction factors, based on RaBitQ (Gao and Long, 2024).

A unit vector is randomly rotated and only its sign bits are stored. The correction factor is the cosine similarity
between the sign vector and the original. Dividing the sign vector by the factor gives the original plus an orthogonal,
isotropic error, so inner product estimates are unbiased and have known variance. Each vector gets two codes from
independent rotations, one per side of a comparison, which keeps the estimate unbiased when both vectors are quantized.

Vectors that share a dominant direction would get nearly identical sign bits, so each vector's residual from a common
centroid is quantized instead. The residual's norm (its radius) is an additional correction factor.
"""

from dataclasses import dataclass

import numpy as np

# Residuals with a smaller norm are floating-point noise.
MIN_RADIUS = 1e-6


@dataclass(frozen=True)
class Reconstruction:
    """Unbiased estimates of unit vectors, with each one's error variance along any orthogonal direction."""

    vectors: np.ndarray
    variances: np.ndarray

    def may_reach(
        self, other: "Reconstruction", threshold: float | np.ndarray, sigmas: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose estimated cosine plus `sigmas` standard deviations meets `threshold`."""
        left_var = self.variances[:, None]
        right_var = other.variances[None, :]
        variance = (1 - np.clip(threshold, 0, 1) ** 2) * (
            left_var + right_var
        ) + self.vectors.shape[1] * left_var * right_var
        return (
            self.vectors @ other.vectors.T + sigmas * np.sqrt(variance)
            >= threshold - 1e-4
        )


class Codebook:
    """Two random rotations for vectors of a given dimension. They are derived from the seed and need no training.

    A code has one bit per dimension and at least `min_bits`: low-dimensional vectors are rotated into a larger space.
    """

    def __init__(self, dimensions: int, min_bits: int, seed: int):
        self.bits = 8 * -(-max(dimensions, min_bits) // 8)
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self.rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two bit-packed codes and the two correction factors for each unit vector."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self.rotations], axis=1
        )
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)
        return np.packbits(
            (rotated >= 0).reshape(len(unit_vectors), -1), axis=1
        ), factors.astype(np.float32)

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, side: int
    ) -> Reconstruction:
        """Reconstruct vector estimates and their error variances from the codes for `side` (0 or 1)."""
        signs = (
            np.unpackbits(codes, axis=1).reshape(len(codes), 2, self.bits)[:, side]
            * np.float32(2)
            - 1
        )
        factor = factors[:, side]
        vectors = (
            signs
            @ self.rotations[side].astype(np.float32)
            / (factor * self.bits**0.5)[:, None]
        )
        return Reconstruction(vectors, np.maximum(factor**-2 - 1, 0) / (self.bits - 1))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_residuals(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each residual's direction and norm. A vector that coincides with its centroid keeps its own direction."""
    residuals = unit_vectors - centroids
    radii = np.linalg.norm(residuals, axis=1)
    return normalize_rows(
        np.where(radii[:, None] < MIN_RADIUS, unit_vectors, residuals)
    ), np.maximum(radii, MIN_RADIUS)


def compute_residual_cosines(
    left_radii: np.ndarray, right_radii: np.ndarray, cosine: float
) -> np.ndarray:
    """For each pair of radii, convert a `cosine` between unit vectors to the cosine between their residuals."""
    left = left_radii[:, None]
    right = right_radii[None, :]
    return (left**2 + right**2 - 2 * (1 - cosine + MIN_RADIUS)) / (2 * left * right)
