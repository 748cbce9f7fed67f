"""Word shingle multisets, BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for one batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskprint.llm.arrays import (
    GOLDEN,
    LOW_32_BITS_MASK,
    mix64,
    sizes_to_offsets,
    reduce_sliding_windows,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from riskprint.llm.texts import split_words

# Shingle hashes are truncated so that the text index and the hash fit in one 64-bit sort key.
_SHINGLE_BITS = 48
_COLUMN_BATCH_SIZE = 4096


class Bags(NamedTuple):
    """Multisets: the distinct ``elements`` of bag ``i`` start at ``offsets[i]``, with their counts in ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.weights)[self.offsets])


def build_shingle_bags(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> Bags:
    """Build each text's bag of lowercase ``shingle_words``-word shingles. Shorter or empty texts yield one shingle."""
    if len(texts) > 1 << 64 - _SHINGLE_BITS:
        raise ValueError("too many texts for one batch")
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.maximum(shingle_words - word_counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = word_counts + padding - shingle_words + 1
    shingles = reduce_sliding_windows(padded, shingle_words)[
        concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = sizes_to_offsets(shingle_counts)
    keys = np.sort(
        offsets_to_row_indices(offsets).view(np.uint64) << _SHINGLE_BITS
        | shingles >> 64 - _SHINGLE_BITS
    )
    runs = run_offsets(keys)
    return Bags(
        keys[runs[:-1]] & (1 << _SHINGLE_BITS) - 1,
        np.diff(runs),
        runs.searchsorted(offsets),
    )


def compute_minhash_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute ``size`` hashes per bag. Two bags' hashes collide with probability equal to their weighted Jaccard.

    Each element has one Poisson process per integer weight level, whose points are assigned to random
    signature components. A component keeps the earliest point from any level within the element's weight.

    Levels are not enumerated individually. They are the leaves of a binary tree whose subtrees cover
    levels 1, 2, 3-4, 5-8 and so on. Each subtree samples the points of all its levels as one process, and
    random bits assign each point to a leaf. A process stops once it passes the latest point in its bag's
    signature, which for most processes happens at the first point.
    """
    subtree_counts = np.frexp(bags.weights - 1)[1] + 1
    element = offsets_to_row_indices(sizes_to_offsets(subtree_counts))
    subtree = concat_ranges(0, subtree_counts)
    levels_below = (1 << subtree) >> 1
    rates = np.maximum(levels_below, 1).astype(np.float64)
    thresholds = (bags.weights[element] - levels_below) / rates * 2.0**32
    seeds = mix64(bags.elements[element] * GOLDEN + subtree.view(np.uint64))
    bag = offsets_to_row_indices(bags.offsets)[element]

    # A point packs its time into the high 32 bits and a random mark into the low 32, so the minimum is the earliest.
    sentinel = np.iinfo(np.uint64).max
    earliest = np.full((len(bags.offsets) - 1, size), sentinel)
    elapsed, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        steps = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        draws = mix64(seeds + (steps * GOLDEN)[:, None])
        times = np.log((draws >> 32).view(np.int64) * 2.0**-32 + 2.0**-33) / -rates
        times[0] += elapsed
        if len(steps) > 1:
            times = times.cumsum(axis=0)
        marks = mix64(draws)
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | marks & LOW_32_BITS_MASK
        )
        components = bag * size + ((draws & LOW_32_BITS_MASK) * size >> 32).view(
            np.int64
        )
        in_bag = (marks >> 32).view(np.int64) < thresholds
        np.minimum.at(
            earliest.ravel(),
            components.ravel(),
            np.where(in_bag, points, sentinel).ravel(),
        )

        active = np.flatnonzero(
            points[-1] <= (earliest.max(axis=1) | LOW_32_BITS_MASK)[bag]
        )
        seeds = seeds[active]
        bag = bag[active]
        rates = rates[active]
        thresholds = thresholds[active]
        elapsed = times[-1][active]
        num_draws += len(steps)
    return earliest & LOW_32_BITS_MASK


def weighted_jaccard(bags: Bags, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity between the bags at indices ``left`` and ``right``."""
    # Treat each occurrence of an element as a distinct item, reducing multiset intersection to set intersection.
    sizes = bags.sizes()
    items = mix64(np.repeat(bags.elements, bags.weights)) + concat_ranges(
        0, bags.weights
    ).view(np.uint64)
    bag = offsets_to_row_indices(sizes_to_offsets(sizes))
    vocabulary = np.sort(items[np.isin(bag, left, kind="table")])
    vocabulary = vocabulary[run_offsets(vocabulary)[:-1]]
    column = vocabulary.searchsorted(items)
    matched = vocabulary.take(column, mode="clip") == items
    bag, (batch_ids, column) = bag[matched], np.divmod(
        column[matched], _COLUMN_BATCH_SIZE
    )

    intersection = np.zeros((len(left), len(right)))
    for batch_id in range(batch_ids.max() + 1):
        membership = np.zeros(
            (len(sizes), min(len(vocabulary), _COLUMN_BATCH_SIZE)), np.float32
        )
        membership[bag[batch_ids == batch_id], column[batch_ids == batch_id]] = 1
        intersection += membership[left] @ membership[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
