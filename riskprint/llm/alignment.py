"""Vectorized wavefront alignment for batches of match chains.

The words of all texts and sources are concatenated into one array. Position pairs are stored as the columns
of a two-row array: row 0 is the text position and row 1 is the source position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from riskprint.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slices_by_size,
)

# X-drop extension: score +1 per word and -EDIT_PENALTY per edit, and stop when over MAX_DROP below the best score.
EDIT_PENALTY, MAX_DROP = 3, 12

_UNREACHED = -(1 << 40)
_WORDS_AT_ONCE, _CHOICES_AT_ONCE = 16, 1 << 19


class Chains(NamedTuple):
    """Match chains. Chain ``i`` starts at match ``offsets[i]`` and can extend within ``[low[:, i], high[:, i])``."""

    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Alignments(NamedTuple):
    """Aligned pairs of word ranges and their edit counts (insertions, deletions and substitutions)."""

    chain: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray

    @classmethod
    def joined(cls, parts: list[Alignments]) -> Alignments:
        return cls(*(np.concatenate(columns, axis=-1) for columns in zip(*parts)))

    def take(self, indexer: np.ndarray | slice) -> Alignments:
        return Alignments(*(column[..., indexer] for column in self))

    def grown(self, left: np.ndarray, right: np.ndarray) -> Alignments:
        """Extend both ends. Each extension has three rows: text word counts, source word counts and edit counts."""
        return Alignments(
            self.chain,
            self.starts - left[:2],
            self.ends + right[:2],
            self.edits + left[2] + right[2],
        )

    @property
    def n_words(self) -> np.ndarray:
        return self.ends[0] - self.starts[0]

    @property
    def identity(self) -> np.ndarray:
        max_lengths = (self.ends - self.starts).max(axis=0)
        return (max_lengths - self.edits) / max_lengths


def max_allowed_edits(n_words: int, min_identity: float) -> int:
    """Return the maximum edit count for a passage of ``n_words`` words, reached when every edit is an insertion."""
    return int(n_words * (1 - min_identity) / min_identity + 1e-9)


def align_chains(
    words: np.ndarray, chains: Chains, min_words: int, min_identity: float
) -> Alignments:
    """Align each chain's gaps and extend its ends, splitting chains below ``min_identity`` at their worst gap.

    The best-scoring extension may fail ``min_words`` or ``min_identity`` even though other endpoints would pass,
    so matches not covered by any passage are retried with an exhaustive endpoint search.
    """
    matches = Alignments(
        offsets_to_row_indices(chains.offsets),
        chains.starts,
        chains.starts + chains.sizes,
        0 * chains.sizes,
    )
    gap_edits = np.zeros_like(chains.sizes)
    gap_indices = np.flatnonzero(np.diff(matches.chain) == 0)
    prev_ends = matches.ends[:, gap_indices]
    next_starts = matches.starts[:, gap_indices + 1]
    gap_edits[gap_indices] = edit_distances(
        words, prev_ends, next_starts + (prev_ends - next_starts).max(axis=0, initial=0)
    )

    passages = [matches.take(slice(0))]
    is_rejected = np.zeros(len(gap_edits), bool)
    cum_edits = sizes_to_offsets(gap_edits)
    first = chains.offsets[:-1]
    last = chains.offsets[1:] - 1
    while len(first):
        candidates = matches.take(first)._replace(
            ends=matches.ends[:, last], edits=cum_edits[last] - cum_edits[first]
        )
        candidates = candidates.grown(
            *np.hsplit(
                _find_best_extensions(
                    words, *_get_extension_ranges(candidates, chains)
                ),
                2,
            )
        )
        is_similar = candidates.identity >= min_identity
        is_valid = is_similar & (candidates.n_words >= min_words)
        needs_split = ~is_similar & (first < last)
        passages.append(candidates.take(is_valid))
        is_rejected[
            concat_ranges(first, np.where(is_valid | needs_split, 0, last - first + 1))
        ] = True
        worst_gaps = _find_worst_gaps(gap_edits, first[needs_split], last[needs_split])
        first = np.append(first[needs_split], worst_gaps + 1)
        last = np.append(worst_gaps, last[needs_split])

    uncovered = matches.take(
        is_rejected & ~_is_contained(matches, Alignments.joined(passages))
    )
    search_sizes = np.full(
        len(uncovered.chain),
        (2 * max_allowed_edits(2 * min_words, min_identity) + 2) ** 2,
    )
    for batch in slices_by_size(search_sizes, _CHOICES_AT_ONCE):
        passages.append(
            _find_passages_exhaustively(
                words, uncovered.take(batch), chains, min_words, min_identity
            )
        )
    return Alignments.joined(passages)


def edit_distances(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    sizes = ends - starts
    distances = np.zeros(sizes.shape[1], np.int64)
    active = sizes.any(axis=0)
    for edits, pairs, front, source_front in _iter_wavefronts(
        words, starts, sizes, np.ones_like(distances), active
    ):
        distances[pairs] = edits
        active[pairs] = (front + source_front).max(axis=1) < sizes[:, pairs].sum(axis=0)
    return distances


def _iter_wavefronts(
    words: np.ndarray,
    origins: np.ndarray,
    sizes: np.ndarray,
    steps: np.ndarray,
    active: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each edit count from 0 up, the ``active`` pairs, and the text and source words aligned per diagonal.

    Each pair reads ``sizes`` words from its ``origins`` in the direction of its step (Ukkonen, 1985).
    """
    pairs = np.arange(len(active))
    front = np.zeros((len(active), 1), np.int64)
    for edits in count():
        pairs, front = pairs[active[pairs]], front[active[pairs]]
        if not len(pairs):
            return
        if edits:
            prev_front = np.full((len(pairs), 2 * edits + 3), _UNREACHED)
            prev_front[:, 2:-2] = front
            front = np.maximum(
                np.maximum(prev_front[:, 1:-1], prev_front[:, 2:]) + 1,
                prev_front[:, :-2],
            )
        diagonals, (text_size, source_size) = (
            np.arange(-edits, edits + 1),
            sizes[:, pairs, None],
        )
        limit = np.minimum(text_size, source_size - diagonals)
        front = np.where(
            (limit >= 0) & (limit + diagonals >= 0),
            np.minimum(front, limit),
            _UNREACHED,
        )

        step = steps[pairs]
        positions = origins[:, pairs, None] + step[:, None] * np.stack(
            [front, front + diagonals]
        )
        cells = np.flatnonzero(
            np.equal(*words.take(positions, mode="clip"))
            & (front >= 0)
            & (front < limit)
        )
        remaining = limit.take(cells) - front.take(cells)
        front.flat[cells] += _common_prefix_lengths(
            words,
            positions.reshape(2, -1)[:, cells],
            step[cells // len(diagonals)],
            remaining,
        )
        yield edits, pairs, front, front + diagonals


def _common_prefix_lengths(
    words: np.ndarray, positions: np.ndarray, steps: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Count consecutive matching words from each position pair, up to ``max_lengths``. The first words must match."""
    lengths = 1 + np.equal(*words.take(positions + steps, mode="clip"))
    active = np.flatnonzero(lengths > 1)
    while len(active):
        lookahead = steps[active, None] * (
            lengths[active, None] + np.arange(_WORDS_AT_ONCE)
        )
        mismatches = np.not_equal(
            *words.take(positions[:, active, None] + lookahead, mode="clip")
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _WORDS_AT_ONCE
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _get_extension_ranges(
    alignments: Alignments, chains: Chains
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the origins, sizes and steps of all left extensions, followed by those of all right extensions."""
    sizes = (
        alignments.starts - chains.low[:, alignments.chain],
        chains.high[:, alignments.chain] - alignments.ends,
    )
    return (
        np.hstack([alignments.starts - 1, alignments.ends]),
        np.hstack(sizes),
        np.repeat([-1, 1], len(alignments.chain)),
    )


def _find_best_extensions(
    words: np.ndarray, origins: np.ndarray, sizes: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return the text word, source word and edit counts of the best-scoring extension from each origin pair."""
    best = np.zeros((3, len(steps)), np.int64)
    best_scores = np.zeros(len(steps))
    active = np.ones(len(steps), bool)
    for edits, pairs, front, source_front in _iter_wavefronts(
        words, origins, sizes, steps, active
    ):
        furthest = np.arange(len(pairs)), (front + source_front).argmax(axis=1)
        extensions = np.stack(
            [front[furthest], source_front[furthest], np.full(len(pairs), edits)]
        )
        scores = extensions[:2].mean(axis=0) - EDIT_PENALTY * edits
        improved = scores > best_scores[pairs]
        best[:, pairs[improved]], best_scores[pairs[improved]] = (
            extensions[:, improved],
            scores[improved],
        )
        active[pairs] = scores >= best_scores[pairs] - MAX_DROP
    return best


def _stops(
    words: np.ndarray,
    origins: np.ndarray,
    sizes: np.ndarray,
    steps: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """For each edit count, return the two extensions ending on a match that reach furthest in the text and source."""
    endpoints = np.zeros((3, 2 * max_edits + 2, len(steps)), np.int32)
    active = np.ones(len(steps), bool)
    for edits, pairs, *fronts in islice(
        _iter_wavefronts(words, origins, sizes, steps, active), max_edits + 1
    ):
        lengths = np.stack(fronts)
        ends_on_match = np.equal(
            *words.take(
                origins[:, :, None] + steps[:, None] * (lengths - 1), mode="clip"
            )
        )
        # Do not realign a word in the common prefix to a later occurrence, which would only add edits.
        lengths *= ends_on_match & (lengths.min(axis=0) > endpoints[0, 0, :, None])
        for side in (0, 1):
            furthest = lengths[
                :, pairs, (lengths[side] << 32 | lengths[1 - side]).argmax(axis=1)
            ]
            endpoints[:, 2 * edits + side] = *furthest, edits * (furthest[0] > 0)
    return endpoints


def _find_passages_exhaustively(
    words: np.ndarray,
    matches: Alignments,
    chains: Chains,
    min_words: int,
    min_identity: float,
) -> Alignments:
    """Try all endpoint pairs to find each match's best valid passage, skipping matches covered by an earlier one."""
    endpoints = _stops(
        words,
        *_get_extension_ranges(matches, chains),
        max_allowed_edits(2 * min_words, min_identity),
    )
    left, right = np.split(endpoints, 2, axis=2)
    left_with_match = left.copy()
    left_with_match[:2] += matches.n_words
    text_lengths, source_lengths, edits = left_with_match[:, :, None] + right[:, None]
    max_lengths = np.maximum(text_lengths, source_lengths)
    is_valid = (text_lengths >= min_words) & (
        (max_lengths - edits) / max_lengths >= min_identity
    )
    scores = np.where(
        is_valid,
        text_lengths + source_lengths - 2 * EDIT_PENALTY * edits,
        np.iinfo(np.int32).min,
    )
    indices = np.arange(len(matches.chain))
    best_left, best_right = np.divmod(
        scores.reshape(-1, len(indices)).argmax(axis=0), len(scores)
    )
    passages = matches.grown(left[:, best_left, indices], right[:, best_right, indices])
    selected = is_valid.any(axis=(0, 1))
    covered_end = -1
    for i in np.flatnonzero(selected):
        selected[i] = matches.ends[0, i] > covered_end
        covered_end = passages.ends[0, i] if selected[i] else covered_end
    return passages.take(selected)


def _find_worst_gaps(
    gap_edits: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the gap with the most edits between each ``first`` and ``last`` match, breaking ties toward the middle."""
    offsets = sizes_to_offsets(last - first)
    gap_indices = concat_ranges(first, last - first)
    range_indices = offsets_to_row_indices(offsets)
    return gap_indices[
        np.lexsort(
            (
                np.abs(2 * gap_indices - (first + last)[range_indices]),
                -gap_edits[gap_indices],
                range_indices,
            )
        )[offsets[:-1]]
    ]


def _is_contained(inner: Alignments, outer: Alignments) -> np.ndarray:
    """Check whether each ``inner`` alignment's text range is contained in that of an ``outer`` alignment."""
    order = np.argsort(outer.starts[0])
    max_ends = np.maximum.accumulate(np.append(-1, outer.ends[0, order]))
    return (
        max_ends[outer.starts[0, order].searchsorted(inner.starts[0], "right")]
        >= inner.ends[0]
    )
