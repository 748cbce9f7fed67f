"""Store a corpus as blocks of hashed words and partition their n-grams for shuffling.

With one row per n-gram, Spark's per-row overhead would exceed the cost of the computation. Instead, each
block pre-aggregates its n-grams and emits one row of packed arrays per shard of the key space.
However frequent an n-gram is, its shard receives it at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
)

from riskprint.llm.arrays import (
    GOLDEN,
    combine,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from riskprint.llm.texts import chunks, select_id_and_text, map_chunks, split_words
from riskprint.llm.workspace import Workspace
from riskprint.session import get_shuffle_parallelism

BLOCK_BYTES = 10 << 20
TOKENS_PER_SHARD = 1_500_000

# The end-of-text token, which also serves as the start-of-text context.
END_TOKEN = GOLDEN


class TokenBlock:
    """The tokens of a block of complete documents: each document's words followed by ``END_TOKEN``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.sizes = row["sizes"][0].values.to_numpy()
        codes = (
            np.ascontiguousarray(unpack_binary(row["codes"])[0].reshape(4, -1).T)
            .view(np.int32)
            .ravel()
        )
        self.tokens = unpack_binary(row["words"], np.uint64)[0][codes]
        self._order, self._keys = 1, self.tokens

    def grams(self, order: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token. Increasing orders are computed incrementally."""
        if order < self._order:
            self._order, self._keys = 1, self.tokens
        while self._order < order:
            self._order, self._keys = self._order + 1, combine(
                np.roll(self._keys, 1), self.tokens
            )
        return self._keys

    def grams_at(self, order: int, ends: np.ndarray) -> np.ndarray:
        """Return the hash keys of only the n-grams that end at the positions in ``ends``."""
        return reduce(
            combine,
            (
                self.tokens.take(ends - lag, mode="wrap")
                for lag in reversed(range(order))
            ),
        )

    def counted_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and their counts, excluding n-grams that span documents."""
        cross_doc_idx = concat_ranges(
            sizes_to_offsets(self.sizes)[:-1], np.minimum(self.sizes, max(order - 2, 0))
        )
        keys = np.delete(self.grams(order), cross_doc_idx)
        keys.sort()
        runs = run_offsets(keys)
        return keys[runs[:-1]], np.diff(runs).astype(np.int32)


class WordBlocks(NamedTuple):
    """A materialized table of blocks, with its token count and a shard count sized to match."""

    table: DataFrame
    tokens: int
    shards: int

    def shard_of(self, key: str) -> Column:
        return shiftright(shiftrightunsigned(key, 32) * self.shards, 32)

    def dealt_grams(self, order: int) -> DataFrame:
        """Return n-gram counts, one row per block and shard. ``first_slot`` is the row's offset in the block's keys."""
        num_shards = self.shards

        def partition_ngrams(row: pa.RecordBatch) -> dict:
            keys, counts = TokenBlock(row).counted_grams(order)
            shard_ids = (keys >> 32) * num_shards >> 32
            offsets = run_offsets(shard_ids)
            return {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "first_slot": offsets[:-1],
                "keys": pack_binary(keys, offsets),
                "counts": pack_binary(counts, offsets),
            }

        schema = "shard long, block long, first_slot long, keys binary, counts binary"
        return map_chunks(self.table, partition_ngrams, schema, "codes", budget=1)


def build_word_blocks(
    ws: Workspace, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fold=pc.ascii_lower
) -> WordBlocks:
    """Split ``docs`` on ASCII whitespace, lowercasing ASCII letters by default, and materialize them as blocks."""
    schema = "doc_ids array<long>, sizes array<long>, tokens long, words binary, codes binary"
    blocks_df = map_chunks(
        select_id_and_text(docs),
        partial(_encode_block, fold=fold),
        schema,
        budget=block_bytes,
    )
    table = ws.keep(blocks_df.withColumn("block", monotonically_increasing_id()))
    num_tokens = table.agg(F.sum("tokens")).first()[0] or 0
    return WordBlocks(
        table,
        num_tokens,
        max(
            math.ceil(num_tokens / TOKENS_PER_SHARD),
            get_shuffle_parallelism(docs.sparkSession),
        ),
    )


def _encode_block(docs: pa.RecordBatch, fold: Callable) -> dict:
    tokens, sizes = [], []
    for chunk in chunks(docs["text"]):
        words = split_words(docs["text"][chunk], fold=fold)
        tokens.append(np.insert(words.hashes, words.offsets[1:], END_TOKEN))
        sizes.append(np.diff(words.offsets) + 1)
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "sizes": [np.concatenate(sizes)],
        "tokens": [len(encoded)],
        "words": [encoded.dictionary.to_numpy().tobytes()],
        # Byte-shuffle the codes: their high bytes are mostly zero and compress well when contiguous.
        "codes": [
            encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.copy().tobytes()
        ],
    }
