"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprint.llm.arrays import (
    GOLDEN,
    read_uint64_windows,
    mix64,
    slices_by_size,
    unpack_binary,
)
from riskprint.session import ship_package

# Process text in chunks of about this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless it is already configured.

    Spark's default of 10,000 rows per batch suits narrow rows. That many documents take tens of megabytes,
    and several copies are held outside the executor heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)


def clean_text(column: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the cleaned ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def deduplicate_by_doc_id(texts: DataFrame) -> DataFrame:
    """Keep the minimum ``text`` per ``doc_id``, which is deterministic across partitionings and retries."""
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def chunks(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``budget`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 16, budget)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size_col: str = "text",
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded chunks of rows and cast the dict of columns it returns to ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch[size_col], budget):
                yield pa.record_batch(func(batch[chunk])).select(
                    arrow_schema.names
                ).cast(arrow_schema)
        release_unused_memory()

    return df.mapInArrow(apply, schema)


def release_unused_memory() -> None:
    """Return freed memory to the OS. Workers and the driver are long-lived and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Count the code points of the UTF-8 ``data`` that start before each byte offset."""
    return byte_offsets - np.flatnonzero(data & 0xC0 == 0x80).searchsorted(byte_offsets)


class Words(NamedTuple):
    """The words of a batch of texts.

    Text ``i`` starts at word index ``offsets[i]`` and at byte ``text_starts[i]`` of ``data``.
    ``starts`` and ``ends`` are the words' byte offsets in ``data``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def character_spans(
        self, text_idx: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[first, end)`` to code point spans within the texts at ``text_idx``."""
        base = self.offsets[text_idx]
        byte_offsets = np.stack(
            [
                self.text_starts[text_idx],
                self.starts[base + first],
                self.ends[base + end - 1],
            ]
        )
        text_start, start, stop = code_point_offsets(self.data, byte_offsets)
        return start - text_start, stop - text_start


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NON_SPACE, fold=pc.utf8_lower
) -> Words:
    """Case-fold ``texts`` and hash each maximal run of ``word_bytes`` to 64 bits."""
    data, text_starts = unpack_binary(fold(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        hash_spans(data, starts, ends),
        starts.searchsorted(text_starts),
        starts,
        ends,
        data,
        text_starts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    windows = read_uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(
        (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
        if not len(pending):
            break
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
