"""NumPy helpers for ragged arrays: variable-length rows stored as one flat array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    combined = left ^ (left >> 29)
    combined *= GOLDEN
    combined += right
    return combined


def reduce_sliding_windows(
    values: np.ndarray, width: int, merge: Callable = combine, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` items in O(log width) passes; each value already covers ``span``."""
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span = span + step
    return values


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes. Equal windows select the same element."""
    packed = hashes & ~LOW_32_BITS_MASK
    packed |= np.arange(len(hashes), dtype=np.uint64)
    return (reduce_sliding_windows(packed, width, np.minimum) & LOW_32_BITS_MASK).view(
        np.int64
    )


def read_uint64_windows(
    data: np.ndarray, dtype: str = "<u8", beyond: int = 0
) -> np.ndarray:
    """Read an 8-byte integer at each offset of ``data`` and at ``beyond`` offsets past its end, padding with zeros."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the items that start a run, i.e. differ from the previous item in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal items."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    stride = int(ends.max(initial=0)) + 1
    shift = rows.astype(np.int64) * stride
    starts = np.sort(starts + shift)
    ends = np.sort(ends + shift)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] // stride,
        starts[is_new_span] % stride,
        ends[np.roll(is_new_span, -1)] % stride,
    )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_size`` each; an oversized row is never split."""
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack ragged rows into a binary column, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unnest(column: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten an array-of-structs column into a record batch and offsets; null arrays are treated as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return pa.RecordBatch.from_struct_array(column.flatten()), sizes_to_offsets(sizes)


def numbers(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
