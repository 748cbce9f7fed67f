"""Utilities for converting Arrow list columns into dense NumPy batches for the network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Cap the number of positions per batch so that intermediate activations fit in the CPU cache.
POSITIONS_PER_BLOCK = 1024
VALUES_PER_CHUNK = 1 << 15


def raise_mmap_threshold() -> None:
    """Allocate and free a large array so that glibc reuses pages for smaller ones, avoiding repeated page faults."""
    np.empty(31 << 20, np.uint8)


def iter_chunks(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield aligned flat views of contiguous arrays, in chunks small enough to stay in the CPU cache across passes."""
    flat_arrays = [array.reshape(-1) for array in arrays]
    for start in range(0, flat_arrays[0].size, VALUES_PER_CHUNK):
        yield [values[start : start + VALUES_PER_CHUNK] for values in flat_arrays]


class Ragged:
    """A non-null list column stored as flat ``values`` with per-row ``starts`` and ``lengths``."""

    def __init__(self, lists: pa.Array):
        self.values = lists.flatten().to_numpy()
        self.lengths = np.diff(lists.offsets.to_numpy())
        self.starts = np.cumsum(self.lengths) - self.lengths

    def block(self, rows: np.ndarray, width: int, pad_value: int = 0) -> np.ndarray:
        """Return the given rows as a dense matrix, padded or truncated to ``width``."""
        positions = np.arange(width)
        gathered = self.values.take(self.starts[rows, None] + positions, mode="clip")
        return np.where(positions < self.lengths[rows, None], gathered, pad_value)

    def joined(self, rows: np.ndarray) -> np.ndarray:
        """Concatenate the given rows into one flat array."""
        lengths = self.lengths[rows]
        shifts = self.starts[rows] - (lengths.cumsum() - lengths)
        return self.values[np.repeat(shifts, lengths) + np.arange(lengths.sum())]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each flat value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def framed(self, start_token: int, end_token: int, max_len: int) -> pa.Array:
        """Wrap each row in ``start_token`` and ``end_token``, truncating its values so the total fits ``max_len``."""
        offsets = np.append(0, np.minimum(self.lengths + 2, max_len).cumsum())
        rows = self.row_numbers()
        positions = np.arange(len(rows)) - self.starts[rows] + 1
        in_bounds = positions < max_len - 1
        values = np.full(offsets[-1], end_token)
        values[offsets[:-1]] = start_token
        values[(offsets[rows] + positions)[in_bounds]] = self.values[in_bounds]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def deduplicate_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct lists and the inverse indices that map each input row to one of them."""
    ragged, index_by_key = Ragged(lists), {}
    keys = (
        ragged.values[start : start + length].tobytes()
        for start, length in zip(ragged.starts, ragged.lengths)
    )
    inverse = np.array(
        [index_by_key.setdefault(key, len(index_by_key)) for key in keys], np.intp
    )
    return lists.take(np.unique(inverse, return_index=True)[1]), inverse


def batch_by_width(
    widths: np.ndarray, max_rows: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(row_indices, width)`` for batches of rows that have the same width."""
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        batch_size = max(1, min(max_rows, POSITIONS_PER_BLOCK // max(width, 1)))
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size], width


def vectors_to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert a column of fixed-length vectors to a matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), size)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
