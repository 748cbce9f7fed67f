"""Locality-sensitive spherical-cap filters whose directions are the codewords of random product codes.

A vector passes a filter if its inner product with the filter's direction exceeds a threshold, the cap height. Each
direction combines one subcode word from each block, so the filters a vector passes can be enumerated from its
inner products with the subcode words alone (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor
searching with applications to lattice sieving").
"""

from __future__ import annotations

import math
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

from riskprint.llm.arrays import combine, mix64, concat_ranges

BLOCKS, MIN_BLOCK_SIZE, MIN_WORDS = 3, 8, 4

# The cap height is calibrated so that a vector passes this many filters per code on average. Filters within a code
# are correlated, so adding codes improves recall more than passing more filters per code would.
FILTERS_PER_CODE = 1

# Number of random vectors (or pairs) sampled to estimate the cap height and the collision probability.
TRIALS = 2_000

SKETCH_BITS = 128


class ProductCode(NamedTuple):
    """A product code. ``words[block, index]`` is a vector in the input space; a direction sums one from each block."""

    words: np.ndarray
    height: float

    @classmethod
    def drawn(cls, dimension: int, words: int, rng: np.random.Generator) -> ProductCode:
        """Sample unit codewords in each block of a randomly rotated space. Small input spaces are embedded in a larger one."""
        block_size = max(math.ceil(dimension / BLOCKS), MIN_BLOCK_SIZE)
        rotation = np.linalg.qr(rng.normal(size=(BLOCKS * block_size, dimension)))[
            0
        ].reshape(BLOCKS, block_size, dimension)
        code = cls(
            _l2_normalize(rng.normal(size=(BLOCKS, words, block_size)))
            @ rotation
            / math.sqrt(BLOCKS),
            1.0,
        )
        return code._with_height_for(
            _l2_normalize(rng.normal(size=(TRIALS, dimension)))
        )

    def _with_height_for(self, samples: np.ndarray) -> ProductCode:
        products = self._products(samples)
        target_count = FILTERS_PER_CODE * len(samples)
        height = np.median(products.max(axis=2).sum(axis=0))
        step = products.std() / 4
        while len(scores := _list_decode(products, height)[2]) < target_count:
            height -= step
        return self._replace(
            height=float(np.partition(scores, -target_count)[-target_count])
        )

    def _products(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.words.swapaxes(1, 2)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and ID of every filter a vector passes, falling back to the nearest if it passes none."""
        products = self._products(unit_vectors)
        rows, filter_ids, _ = _list_decode(products, self.height)
        unmatched_rows = np.flatnonzero(
            np.bincount(rows, minlength=len(unit_vectors)) == 0
        )
        nearest_ids = np.ravel_multi_index(
            products[:, unmatched_rows].argmax(axis=2), (products.shape[2],) * BLOCKS
        )
        return np.append(rows, unmatched_rows), np.append(filter_ids, nearest_ids)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _list_decode(
    products: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, filter ID and inner product of each direction whose inner product exceeds ``height``.

    A partial codeword is extended only if the best words of the remaining blocks would take it above the
    threshold. Each one extended yields at least one filter, so apart from sorting the cost is linear in the output.
    """
    _, num_vectors, num_words = products.shape
    block_maxima = products.max(axis=2)
    remaining_bounds = block_maxima.sum(axis=0) - block_maxima.cumsum(axis=0)
    rows = np.arange(num_vectors)
    filter_ids = np.zeros(num_vectors, np.int64)
    scores = np.zeros(num_vectors)
    for block_products, remaining_bound in zip(products, remaining_bounds):
        order = np.argsort(-block_products, axis=1)
        sorted_products = np.take_along_axis(block_products, order, axis=1)
        candidate_counts = (
            sorted_products[rows] > (height - scores - remaining_bound[rows])[:, None]
        ).sum(axis=1)
        rows = np.repeat(rows, candidate_counts)
        rank = concat_ranges(0, candidate_counts)
        filter_ids = (
            np.repeat(filter_ids, candidate_counts) * num_words + order[rows, rank]
        )
        scores = np.repeat(scores, candidate_counts) + sorted_products[rows, rank]
    return rows, filter_ids, scores


class _CodeSeries:
    """An unbounded, lazily generated sequence of random product codes of the same size."""

    def __init__(self, dimension: int, words: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        self._draw = partial(ProductCode.drawn, dimension, words, rng)
        self._codes, self._chances = [self._draw()], {}
        self._ones, directions = _l2_normalize(rng.normal(size=(2, TRIALS, dimension)))
        self._aside = _l2_normalize(
            directions
            - self._ones * (directions * self._ones).sum(axis=1, keepdims=True)
        )

    def first(self, count: int) -> tuple[ProductCode, ...]:
        self._codes += [self._draw() for _ in range(count - len(self._codes))]
        return tuple(self._codes[:count])

    def chance_to_meet(self, cosine: float) -> float:
        """Estimate the probability that two vectors with this cosine similarity collide in a filter of one code."""
        if cosine not in self._chances:
            neighbors = _l2_normalize(
                cosine * self._ones + math.sqrt(1 - cosine**2) * self._aside
            )
            composite_keys = (
                filter_ids * TRIALS + rows
                for rows, filter_ids in map(
                    self._codes[0].decode, (self._ones, neighbors)
                )
            )
            self._chances[cosine] = (
                len(np.unique(np.intersect1d(*composite_keys) % TRIALS)) + 1
            ) / (TRIALS + 2)
        return self._chances[cosine]


_get_code_series = lru_cache(maxsize=4)(_CodeSeries)


def design_codes(
    dimension: int, buckets: int, cosine: float, recall: float, seed: int
) -> tuple[ProductCode, ...]:
    """Build product codes that each partition the sphere about as finely as ``buckets`` equal cells.

    Returns enough codes for two vectors with the given ``cosine`` similarity to share a filter with probability
    ``recall``. Each code is randomly rotated, so that probability is independent of the vectors' location.
    For two different cosines, the shorter result is a prefix of the longer one.
    """
    series = _get_code_series(
        dimension,
        max(math.ceil((buckets * FILTERS_PER_CODE) ** (1 / BLOCKS)), MIN_WORDS),
        seed,
    )
    return series.first(
        math.ceil(math.log1p(-recall) / math.log1p(-series.chance_to_meet(cosine)))
    )


def compute_filter_keys(
    unit_vectors: np.ndarray,
    codes: tuple[ProductCode, ...],
    codes_per_row: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit key of every filter a vector passes, sorted by row and key.

    Each vector is decoded with all codes, or with only the first ``codes_per_row`` codes if given.
    """
    rows, keys = [], []
    for code_index, code in enumerate(codes):
        active_rows = (
            np.arange(len(unit_vectors))
            if codes_per_row is None
            else np.flatnonzero(codes_per_row > code_index)
        )
        local_rows, filter_ids = code.decode(unit_vectors[active_rows])
        rows.append(active_rows[local_rows])
        keys.append(
            mix64(
                combine(
                    mix64(filter_ids.view(np.uint64)),
                    np.uint64(unit_vectors.shape[1] << 32 | code_index),
                )
            )
        )
    rows = np.concatenate(rows)
    keys = np.concatenate(keys).view(np.int64)
    order = np.lexsort((keys, rows))
    return rows[order], keys[order]


@lru_cache(maxsize=4)
def _random_hyperplanes(dimension: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension, SKETCH_BITS]).normal(
        size=(dimension, SKETCH_BITS)
    )


def sign_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return bit-packed SimHash sketches. A bit differs between two vectors with probability proportional to their angle."""
    return np.packbits(
        vectors @ _random_hyperplanes(vectors.shape[1], seed) > 0, axis=1
    )
