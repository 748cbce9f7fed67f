"""Match later occurrences of a seed to each other, using join keys built from a match and nearby words.

If every run that a copy shares with its source first occurs in a third document, both match that document
instead of each other. They still have the same words around the match, so a few nearby words are keyed by
the position they would have in the third document, and each document is joined to the first occurrence of
each of its keys. A line repeated on a million pages thus yields a few matches per page rather than all pairs.

As the corpus grows, a larger fraction of seeds match by chance, and the key count is quadratic in that fraction.
Few keys are duplicates, so keys are shuffled as packed arrays and only the duplicates are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from riskprint.llm import arrays
from riskprint.llm.arrays import (
    combine,
    merge_spans,
    mix64,
    numbers,
    offsets_to_row_indices,
    concat_ranges,
    slices_by_size,
    unnest,
    unpack_binary,
)
from riskprint.llm.passage_seeds import FLANK_WORDS, MATCH_COLUMNS, PassageSearchConfig
from riskprint.llm.workspace import Workspace
from riskprint.operators.joins import salted_join
from riskprint.session import get_shuffle_parallelism

# Positions are bucketed by this many words, so most keys are unaffected by an inserted or deleted word.
_PLACE_WORDS = 16
_KEYS_AT_ONCE, _KEYS_PER_BUNDLE = 100_000, 500_000

# A match produces at most one key per word of a passage and its flanks, which bounds the shard size.
_MATCHES_PER_SHARD = 100_000

_KEY_FIELDS = {
    "key": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "size": np.int32,
    "asking": np.bool_,
}
_KEY = np.dtype([*_KEY_FIELDS.items(), ("recurs", np.bool_)])


def later_matches(
    work: Workspace,
    matches_by_doc: DataFrame,
    passages: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """For each match not covered by ``passages``, find its nearby words in other, earlier documents."""
    spans = passages.groupBy("doc_id").agg(
        collect_list(struct("first_word", "end_word")).alias("spans")
    )
    num_matches = matches_by_doc.agg(F.sum(F.size("matches.start"))).first()[0] or 0
    shards = max(
        math.ceil(num_matches / _MATCHES_PER_SHARD),
        get_shuffle_parallelism(matches_by_doc.sparkSession),
    )

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_keys(keys, shards)
            for keys in _concat_in_batches(
                chunk for docs in batches for chunk in _keys(docs, search)
            )
        )

    sharded_keys = matches_by_doc.join(spans, "doc_id", "left").mapInArrow(
        shard_keys, "shard long, keys binary"
    )
    by_shard = sharded_keys.groupBy("shard")
    schema = "key long, doc_id long, start long, size long, asking boolean"
    duplicate_keys = work.keep(by_shard.applyInArrow(_find_duplicate_keys, schema))
    first_occurrences = work.keep(
        duplicate_keys.groupBy("key").agg(
            F.min(struct("doc_id", "start")).alias("first")
        )
    )
    joined = salted_join(
        duplicate_keys.filter("asking"), first_occurrences, "key"
    ).filter(col("first") < struct("doc_id", "start"))
    columns = "doc_id", "first.doc_id", "start", "first.start", "size"
    matches = work.keep(joined.select(*columns).toDF(*MATCH_COLUMNS).distinct())
    work.release(duplicate_keys, first_occurrences)
    return matches


def _concat_in_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for keys in chunks:
        buffer.append(keys)
        if (size := size + len(keys)) >= _KEYS_PER_BUNDLE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _sort_and_flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys with ``recurs`` set on duplicates, and a mask of the first entry for each key."""
    keys = keys.take(np.argsort(keys["key"]))
    is_first = arrays.run_start_mask(keys["key"])
    keys["recurs"] |= ~(is_first & np.roll(is_first, -1))
    return keys, is_first


def _partition_keys(keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """Hash-partition one entry per key. The rest are known duplicates, spread over all shards to avoid skew."""
    keys, is_first = _sort_and_flag_duplicates(keys)
    shard_ids = np.where(is_first, keys["key"] >> 32, np.arange(len(keys))) % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    offsets = arrays.run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "keys": arrays.pack_binary(keys.take(order), offsets),
        }
    )


def _find_duplicate_keys(rows: pa.Table) -> pa.Table:
    keys, _ = _sort_and_flag_duplicates(unpack_binary(rows["keys"], _KEY)[0])
    keys = keys.compress(keys["recurs"])
    return pa.table(
        {
            name: keys[name].astype(bool if name == "asking" else np.int64)
            for name in _KEY_FIELDS
        }
    )


def _keys(docs: pa.RecordBatch, search: PassageSearchConfig) -> Iterator[np.ndarray]:
    """Yield join keys that combine each match with nearby seeds and with the bigrams in its flanks.

    The nearby seeds are the first and last seeds of the matches that follow within one passage length.
    Combinations entirely inside known passages are skipped, since those passages' sources represent them.
    ``asking`` marks the probe side of the join: keys with a match outside the known passages.
    """
    (matches, offsets), (spans, span_offsets) = unnest(docs["matches"]), unnest(
        docs["spans"]
    )
    source_ids, starts, source_starts, sizes, head_hashes, tail_hashes = numbers(
        matches, *MATCH_COLUMNS[1:], "head", "tail"
    )
    doc_idx = offsets_to_row_indices(offsets)
    doc_ids = docs["doc_id"].to_numpy()
    ends = starts + sizes
    span_doc_idx, span_starts, span_ends = merge_spans(
        offsets_to_row_indices(span_offsets), *numbers(spans, "first_word", "end_word")
    )

    def pack_position(doc_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return (doc_idx << 32) + word_idx

    def is_covered(
        doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        span_idx = pack_position(span_doc_idx, span_starts).searchsorted(
            pack_position(doc_idx, start), "right"
        )
        return np.append(-1, pack_position(span_doc_idx, span_ends))[
            span_idx
        ] >= pack_position(doc_idx, end)

    def build_keys(
        match_idx: np.ndarray,
        positions: np.ndarray,
        hashes: np.ndarray,
        size: int,
        is_probe: np.ndarray,
    ) -> np.ndarray:
        source_buckets = (
            positions + (source_starts - starts)[match_idx]
        ) // _PLACE_WORDS
        keys = combine(
            mix64(
                combine(
                    mix64(source_ids[match_idx].view(np.uint64)),
                    source_buckets.view(np.uint64),
                )
            ),
            hashes,
        )
        entries = np.zeros(len(positions), _KEY)
        for name, column in zip(
            _KEY_FIELDS,
            (
                keys.view(np.int64),
                doc_ids[doc_idx[match_idx]],
                positions,
                size,
                is_probe,
            ),
        ):
            entries[name] = column
        in_passage = is_covered(
            doc_idx[match_idx],
            np.minimum(starts[match_idx], positions),
            np.maximum(ends[match_idx], positions + size),
        )
        return entries.compress(~in_passage)

    seed_len = search.seed_words
    is_uncovered = ~is_covered(doc_idx, starts, ends)
    seed_positions, unique_idx = np.unique(
        np.append(
            pack_position(doc_idx, starts), pack_position(doc_idx, ends - seed_len)
        ),
        return_index=True,
    )
    seed_hashes = np.append(head_hashes, tail_hashes).view(np.uint64)[unique_idx]
    next_seed_idx = seed_positions.searchsorted(
        pack_position(doc_idx, ends - seed_len + 1)
    )
    pair_counts = (
        seed_positions.searchsorted(
            pack_position(doc_idx, ends + search.min_words), "right"
        )
        - next_seed_idx
    )
    pair_counts[is_covered(doc_idx, starts, ends + search.min_words + seed_len)] = 0
    for chunk in slices_by_size(pair_counts, _KEYS_AT_ONCE):
        match_idx, seed_idx = np.repeat(
            np.arange(len(doc_idx))[chunk], pair_counts[chunk]
        ), concat_ranges(next_seed_idx[chunk], pair_counts[chunk])
        positions = seed_positions[seed_idx] - pack_position(doc_idx[match_idx], 0)
        yield build_keys(
            match_idx,
            positions,
            seed_hashes[seed_idx],
            seed_len,
            is_uncovered[match_idx]
            | ~is_covered(doc_idx[match_idx], positions, positions + seed_len),
        )

    fingerprints, flank_offsets = unpack_binary(matches["flanks"], np.uint32)
    fingerprints = fingerprints.reshape(-1, 2, FLANK_WORDS).astype(np.uint64)
    flanked_matches = np.flatnonzero(np.diff(flank_offsets))
    row, side, word_idx = np.nonzero(
        (fingerprints[:, :, :-1] > 0) & (fingerprints[:, :, 1:] > 0)
    )
    match_idx, bigrams = (
        flanked_matches[row],
        fingerprints[row, side, word_idx] << 32 | fingerprints[row, side, word_idx + 1],
    )
    yield build_keys(
        match_idx,
        np.where(side, ends[match_idx], starts[match_idx] - FLANK_WORDS) + word_idx,
        mix64(bigrams),
        2,
        is_uncovered[match_idx],
    )
