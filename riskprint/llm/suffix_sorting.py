"""Build a shard's suffix array by two-stage sorting (Itoh and Tanaka, 1999), and its LCP array."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskprint.llm.arrays import (
    read_uint64_windows,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)

_COMPARE_CHUNK_BYTES = 64
_PAIR_BATCH_SIZE = 1 << 13


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the end of
    their first byte's bucket. L-type suffixes are placed by induced sorting: a scan of the buckets reaches
    each one's successor before the suffix is needed, and writes the suffix to the next free slot of its bucket.
    """
    run_bounds = run_offsets(data)
    is_s_type_run = np.append(data[run_bounds[1:-1]] > data[run_bounds[:-2]], False)[
        : len(run_bounds) - 1
    ]
    is_s_type = np.repeat(is_s_type_run, np.diff(run_bounds))
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)

    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    next_free = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[has_l_predecessor[suffixes]] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(next_free, counts)] = l_suffixes[
            first_bytes.argsort(kind="stable")
        ]
        next_free[:] += counts

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        # A run of this byte appends suffixes to the bucket currently being scanned.
        while cursor < next_free[byte]:
            pending = order[cursor : next_free[byte]]
            cursor += len(pending)
            induce_predecessors(pending)
        induce_predecessors(order[cursor : bucket_offsets[byte + 1]])
    return order


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes with an MSD radix sort: each pass orders the groups that are still tied by their next few bytes."""
    windows = read_uint64_windows(data, ">u8", beyond=depth)
    # Zero padding can make a suffix tie with a longer one that it should precede. The sort is stable,
    # so reversing the input puts the shorter suffix first.
    order = suffixes[::-1].copy()
    tied = np.arange(len(order))
    group_ids = np.zeros(len(order), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = (64 - max(int(group_ids[-1]).bit_length(), 1)) // 8
        starts = order[tied]
        keys = (
            group_ids << 8 * step
            | windows[starts + offset].astype(np.uint64) >> 64 - 8 * step
        )
        sort_idx = keys.argsort(kind="stable")
        order[tied] = starts[sort_idx]
        is_group_start = run_start_mask(keys[sort_idx])
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        group_ids = is_group_start[still_tied].cumsum(dtype=np.uint64)
        offset = offset + step
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix in ``order`` and the previous one, capped at ``depth``."""
    padded = np.concatenate([data, np.zeros(depth + _COMPARE_CHUNK_BYTES, np.uint8)])
    windows = sliding_window_view(padded, _COMPARE_CHUNK_BYTES)
    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(1, len(order), _PAIR_BATCH_SIZE):
        active = np.arange(batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(order)))
        for offset in range(0, depth, _COMPARE_CHUNK_BYTES):
            mismatches = (
                windows[order[active] + offset] != windows[order[active - 1] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active] += np.where(is_full_match, _COMPARE_CHUNK_BYTES, first_mismatch)
            active = active[is_full_match]
    return np.minimum(
        lcp, np.minimum(len(data) - np.maximum(order, np.roll(order, 1)), depth)
    )
