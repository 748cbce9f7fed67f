"""Colinear chaining of the matches between one text and one source."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Adjacent matches may overlap by up to this many words (e.g. around a repeated word), but never completely.
MAX_OVERLAP = 3
MAX_GAP_WORDS = 64


class Match(NamedTuple):
    """An exact match of ``size`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    size: int


class FenwickMaximum:
    """Fenwick tree for O(log n) prefix-maximum queries. Stored values can only increase."""

    def __init__(self, size: int, min_value):
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def before(self, end: int):
        best = self._nodes[0]
        while end:
            best = max(best, self._nodes[end])
            end &= end - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the match's predecessor index or -1.

    ``matches`` must be sorted by start. A chain advances in both texts, and its score is the number of
    matched words minus ``gap_cost`` for each word skipped in either. The gap cost separates into one term
    per match, so a sweep over the text finds the best predecessor as a prefix maximum over source positions.
    """
    source_ends = sorted({source_start + size for _, source_start, size in matches})
    tree = FenwickMaximum(len(source_ends), (float("-inf"), -1))
    pending = sorted(
        ((start + size, index) for index, (start, _, size) in enumerate(matches)),
        reverse=True,
    )
    scores = []
    predecessors = []
    overlap = min([MAX_OVERLAP, *(size - 1 for *_, size in matches)])
    for start, source_start, size in matches:
        while pending[-1][0] - overlap <= start:
            end, index = pending.pop()
            source_end = matches[index].source_start + matches[index].size
            adjusted_score = scores[index] + gap_cost * (end + source_end)
            tree.raise_to(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.before(
            bisect_right(source_ends, source_start + overlap)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(size + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def build_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition matches into chains, highest score first. Chains are split at gaps too long to align."""
    scores, predecessors = compute_chain_scores(matches, gap_cost)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index in unused and not (
            chain and _gap_length(matches[index], chain[-1]) > MAX_GAP_WORDS
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _gap_length(earlier: Match, later: Match) -> int:
    return (
        max(later.start - earlier.start, later.source_start - earlier.source_start)
        - earlier.size
    )
