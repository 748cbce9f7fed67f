"""Blocked Bloom filters over a vocabulary, one per word length.

A block is one cache line of eight lanes, and a word sets one bit in each lane of one block (Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters"). Blocks are numbered consecutively across
all lengths, so any range of them can be built and broadcast as an independent shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from riskprint.llm.arrays import GOLDEN, mix64, numbers, sizes_to_offsets

LANES, BLOCK_BYTES = 8, 64

_LANE_NAMES = [f"lane_{lane}" for lane in range(LANES)]


def _lane_bits(mixed_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (
        (mixed_hashes * GOLDEN >> np.uint64(58 - 6 * lane)) & np.uint64(63)
    )


class BloomLayout(NamedTuple):
    """Block layout: the filter for words of length ``lengths[i]`` spans blocks ``offsets[i]:offsets[i + 1]``."""

    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, bits_per_word: int) -> BloomLayout:
        """Size the filters by word count per ``length``. Longer words need more probes, so they get more bits."""
        lengths, counts = numbers(
            words.groupBy("length").count().toArrow().sort_by("length"),
            "length",
            "count",
        )
        bits = counts * (bits_per_word + 2 * np.log2(lengths + 1))
        return cls(
            lengths,
            sizes_to_offsets(np.ceil(bits / (8 * BLOCK_BYTES)).astype(np.int64)),
        )

    def blocks(self, lengths: np.ndarray | int, mixed_hashes: np.ndarray) -> np.ndarray:
        filter_index = self.lengths.searchsorted(lengths)
        sizes = (self.offsets[filter_index + 1] - self.offsets[filter_index]).astype(
            np.uint64
        )
        return self.offsets[filter_index] + ((mixed_hashes >> 32) * sizes >> 32).view(
            np.int64
        )

    def parts(self, max_bytes: int) -> Iterator[range]:
        """Split the blocks of all filters into ranges of at most ``max_bytes`` each."""
        blocks = range(self.offsets[-1])
        step = max(max_bytes // BLOCK_BYTES, 1)
        return (blocks[start : start + step] for start in blocks[::step])

    def lengths_in(self, part: range) -> np.ndarray:
        return self.lengths[
            (self.offsets[:-1] < part.stop) & (self.offsets[1:] > part.start)
        ]


class BloomFilterShard(NamedTuple):
    """The ``bits`` of one ``part`` of a layout, followed by an empty sentinel block for out-of-range lookups."""

    layout: BloomLayout
    part: range
    bits: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, layout: BloomLayout, part: range) -> BloomFilterShard:
        """Build a shard from rows with a ``length`` and a 64-bit ``hash``.

        Blocks are merged on the executors, so each is collected only once.
        """

        def to_block_masks(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, hashes = numbers(batch, "length", "hash")
            mixed_hashes = mix64(hashes.view(np.uint64))
            lanes = [
                _lane_bits(mixed_hashes, lane).view(np.int64) for lane in range(LANES)
            ]
            return pa.record_batch(
                [layout.blocks(lengths, mixed_hashes), *lanes], ["block", *_LANE_NAMES]
            )

        lengths = layout.lengths_in(part).tolist()
        merged = (
            words.filter(col("length").between(lengths[0], lengths[-1]))
            .select("length", "hash")
            .mapInArrow(
                lambda batches: map(to_block_masks, batches),
                ", ".join(f"{c} long" for c in ("block", *_LANE_NAMES)),
            )
            .filter(col("block").between(part[0], part[-1]))
            .groupBy("block")
            .agg(*(bit_or(lane).alias(lane) for lane in _LANE_NAMES))
            .toArrow()
        )
        bits = np.zeros((len(part) + 1, LANES), np.int64)
        bits[merged["block"].to_numpy() - part.start] = np.stack(
            numbers(merged, *_LANE_NAMES), axis=1
        )
        return cls(layout, part, bits.view(np.uint64))

    def serves(self, length: int) -> bool:
        return length in self.layout.lengths_in(self.part)

    def positives(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in this shard. The shard must cover ``length``."""
        mixed_hashes = mix64(hashes)
        indices = np.arange(len(hashes))
        blocks = (self.layout.blocks(length, mixed_hashes) - self.part.start).clip(
            -1, len(self.part)
        )
        for lane in range(LANES):
            hits = np.flatnonzero(
                self.bits[blocks, lane] & _lane_bits(mixed_hashes, lane)
            )
            mixed_hashes = mixed_hashes[hits]
            indices = indices[hits]
            blocks = blocks[hits]
        return indices
