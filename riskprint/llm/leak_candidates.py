"""Vectorised indexes and bounds for finding the candidate benchmark items that a text span may contain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskprint.llm.arrays import (
    sizes_to_offsets,
    reduce_sliding_windows,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
    slices_by_size,
)
from riskprint.llm.latent_space import LatentSpace, Passages
from riskprint.llm.texts import Words

_POSTINGS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 14
_CELLS_AT_ONCE = 1 << 18
_FILTER_BITS = 22

# A posting's weight is a fraction of its passage's remaining required weight, rounded up to this many bits.
_WEIGHT_BITS = 8
_MAX_QUANTIZED_WEIGHT = (1 << _WEIGHT_BITS) - 1


class PassageIndex:
    """An inverted index for cosine similarity search over passages, with the same results as brute force.

    A match must also contain ``min_overlap`` of the indexed passage's TF-IDF weight. The passage's most common
    terms are assumed to match, up to two thirds of that required weight. Only the other terms are indexed, which
    keeps posting lists short. Cosines are computed only for pairs whose postings supply the remaining weight.
    """

    def __init__(
        self,
        passages: Passages,
        space: LatentSpace,
        min_cosine: float,
        min_overlap: float,
    ):
        self._passages = passages
        self._space = space
        self._min_cosine = min_cosine
        self.vectors = space.embed(passages)
        terms = passages.terms()
        terms = np.take_along_axis(terms, space.idf[terms].argsort(axis=1), axis=1)
        weights = space.idf[terms].astype(np.float64)
        self._needed = min_overlap * weights.sum(axis=1)
        is_indexed = weights.cumsum(axis=1) > self._needed[:, None] * 2 / 3
        remaining_weight = self._needed - (weights * ~is_indexed).sum(axis=1)
        passage_idx = np.nonzero(is_indexed)[0]
        quantized_weights = np.ceil(
            np.minimum(weights[is_indexed] / remaining_weight[passage_idx], 1)
            * _MAX_QUANTIZED_WEIGHT
        ).astype(np.int64)
        self._postings = (passage_idx << _WEIGHT_BITS | quantized_weights)[
            terms[is_indexed].argsort()
        ]
        self._lengths = np.bincount(terms[is_indexed], minlength=len(space.idf))
        self._starts = sizes_to_offsets(self._lengths)

    def search(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(query_idx, indexed_idx, cosine)`` for matches between ``passages`` and the index."""
        query_idx, indexed_idx = self.reachable(passages)
        for batch in (
            slice(start, start + _HITS_AT_ONCE)
            for start in range(0, len(query_idx), _HITS_AT_ONCE)
        ):
            indexed_terms = self._passages.terms(indexed_idx[batch])
            is_shared = False
            for query_terms in passages.terms(query_idx[batch]).T:
                is_shared = is_shared | (indexed_terms == query_terms[:, None])
            has_min_overlap = (self._space.idf[indexed_terms] * is_shared).sum(
                axis=1, dtype=float
            ) >= self._needed[indexed_idx[batch]]
            pairs = (
                query_idx[batch][has_min_overlap],
                indexed_idx[batch][has_min_overlap],
            )
            cosines = self.cosines(passages, *pairs)
            yield tuple(
                column[cosines >= self._min_cosine] for column in (*pairs, cosines)
            )

    def reachable(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate ``(query_idx, indexed_idx)`` pairs whose postings reach the required weight."""
        terms = passages.terms()
        pairs = [np.zeros(0, np.int64)]
        lengths = self._lengths[terms]
        for batch in slices_by_size(lengths.sum(axis=1) + 1, _POSTINGS_AT_ONCE):
            hits = self._postings[
                concat_ranges(
                    self._starts[terms[batch]].ravel(), lengths[batch].ravel()
                )
            ]
            hits += np.repeat(
                np.arange(batch.stop - batch.start) << 32 + _WEIGHT_BITS,
                lengths[batch].sum(axis=1),
            )
            hits.sort()
            pair_offsets = run_offsets(hits >> _WEIGHT_BITS)
            candidate_starts = pair_offsets[:-1][
                np.diff(sizes_to_offsets(hits & _MAX_QUANTIZED_WEIGHT)[pair_offsets])
                >= _MAX_QUANTIZED_WEIGHT
            ]
            pairs.append((hits[candidate_starts] >> _WEIGHT_BITS) + (batch.start << 32))
        return np.divmod(np.concatenate(pairs), 1 << 32)

    def cosines(
        self, passages: Passages, query_idx: np.ndarray, indexed_idx: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair, embedding only the requested passages, once each."""
        unique_idx, inverse = np.unique(query_idx, return_inverse=True)
        return np.einsum(
            "ij,ij->i",
            self._space.embed(passages, unique_idx)[inverse],
            self.vectors[indexed_idx],
        )


class NgramIndex:
    """An index of the word n-grams of length ``size`` in the items selected by ``item_mask``."""

    def __init__(self, items: Words, item_mask: np.ndarray, size: int):
        positions = concat_ranges(
            items.offsets[:-1],
            np.where(item_mask, np.diff(items.offsets) - size + 1, 0),
        )
        keys = reduce_sliding_windows(items.hashes, size)[positions]
        item_idx = offsets_to_row_indices(items.offsets)[positions]
        order = np.argsort(keys, kind="stable")
        order = order[run_start_mask(keys[order], item_idx[order])]
        self._size = size
        self._keys = keys[order]
        self._items = item_idx[order].astype(np.int32)
        self._starts = (positions[order] - items.offsets[self._items]).astype(np.int32)
        bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
        bloom_filter[keys >> 64 - _FILTER_BITS] = True
        self._maybe = np.packbits(bloom_filter, bitorder="little")

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of n-gram matches as (text index, word position in text, item index, word position in item)."""
        keys = reduce_sliding_windows(words.hashes, self._size)
        bit_idx = (keys >> 64 - _FILTER_BITS).view(np.int64)
        positions = np.flatnonzero(
            self._maybe[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
        )
        text_idx = words.offsets.searchsorted(positions, "right") - 1
        starts, ends = (
            self._keys.searchsorted(keys[positions], side) for side in ("left", "right")
        )
        counts = np.where(
            positions + self._size <= words.offsets[text_idx + 1], ends - starts, 0
        )
        text_locations = np.stack([text_idx, positions - words.offsets[text_idx]])
        for batch in slices_by_size(counts, _HITS_AT_ONCE):
            match_idx = concat_ranges(starts[batch], counts[batch])
            yield *np.repeat(
                text_locations[:, batch], counts[batch], axis=1
            ), self._items[match_idx], self._starts[match_idx]


def lcs_upper_bounds(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    items: np.ndarray,
    item_starts: np.ndarray,
    item_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of each span of ``words`` and its paired span of ``items``.

    Both arrays hold short word fingerprints, all greater than 1. Fingerprints can collide, so the result is an upper
    bound on the LCS of the actual words. The bit-parallel rows of many pairs are packed into one big integer and
    updated together.
    """
    bounds = np.zeros(len(item_lengths), np.int64)
    lane_widths = (ends - starts) // 64 + 1
    for lane_width in np.unique(lane_widths).tolist():
        same_width_idx = np.flatnonzero(lane_widths == lane_width)
        positions = np.arange(64 * lane_width)
        for pair_idx in (
            same_width_idx[batch]
            for batch in slices_by_size(
                np.full(len(same_width_idx), len(positions)), _CELLS_AT_ONCE
            )
        ):
            in_span = positions < (ends - starts)[pair_idx, None]
            spans = (
                words.take(starts[pair_idx, None] + positions, mode="clip") * in_span
            )
            row = span_mask = _bits_to_int(in_span)
            for word_idx in range(item_lengths[pair_idx].max()):
                item_words = np.where(
                    word_idx < item_lengths[pair_idx],
                    items.take(item_starts[pair_idx] + word_idx, mode="clip"),
                    1,
                )
                matched = row & _bits_to_int(spans == item_words[:, None])
                row = (row + matched | row ^ matched) & span_mask
            lcs_bits = np.frombuffer(
                (row ^ span_mask).to_bytes(in_span.size // 8, "little"), np.uint64
            )
            bounds[pair_idx] = (
                np.bitwise_count(lcs_bits).reshape(-1, lane_width).sum(axis=1)
            )
    return bounds


def word_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes.astype(np.uint16), 2)


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
