"""Mean-centring of anisotropic vectors, so that they spread evenly across all filters.

Real model embeddings occupy a narrow cone, so without centring they would be skewed into the few spherical caps
that intersect it. Translating the origin preserves pairwise distances. It does widen the angle between two linked
vectors, but by a known amount, which extra filters compensate for. Links are still verified on the original cosines.
"""

from __future__ import annotations

import math

import numpy as np

# The centre's norm is capped so that the angle between linked vectors never exceeds this after centring.
MAX_ANGLE = math.pi / 4

# The mean of n isotropic unit vectors has a squared norm of about 1 / n. Up to this multiple of that counts as noise.
_NOISE_FACTOR = 16


def estimate_centre(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Estimate the centre from a sample of unit vectors; return the origin if their mean is within sampling noise.

    A group of linked vectors is weighted as a single vector, since a large group would otherwise skew all the others.
    """
    weights = 1 / (sample @ sample.T >= min_cosine).sum(axis=1).clip(1)
    mean = weights @ sample / weights.sum()
    norm = np.linalg.norm(mean)
    max_norm = 1 - math.sqrt(2 - 2 * min_cosine) / math.sin(MAX_ANGLE)
    if max_norm <= 0 or norm**2 * weights.sum() <= _NOISE_FACTOR:
        return np.zeros_like(mean)
    return mean * min(max_norm / norm, 1)


def recentre_vectors(
    centre: np.ndarray, unit_vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's direction from ``centre`` and a lower bound on its cosine with any linked direction.

    The bound follows from the law of cosines, with the linked vector at its worst-case distance from the centre.
    Bounds are quantized to steps of 0.001 below ``min_cosine``, so there are few distinct values.
    """
    centred = unit_vectors - centre
    squared_chord = 2 - 2 * min_cosine
    norms = np.linalg.norm(centred, axis=1)
    neighbour_norms = np.sqrt((norms**2 - squared_chord).clip(0)).clip(
        1 - np.linalg.norm(centre)
    )
    cosine_drop = min_cosine - (norms**2 + neighbour_norms**2 - squared_chord) / (
        2 * norms * neighbour_norms
    )
    return (
        centred / norms[:, None],
        min_cosine - np.ceil(cosine_drop * 1000 - 1e-6).clip(0) / 1000,
    )
