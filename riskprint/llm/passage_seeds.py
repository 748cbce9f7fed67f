"""Match each word n-gram (seed) to its first occurrence and prune matches that cannot extend to a passage.

Seeds are shuffled as packed arrays between document blocks and shards of the key space. Each block deduplicates
its seeds first, so a shard receives even a hot key only once per block. An initial shuffle of 4-byte fingerprints
identifies the seeds that occur in multiple blocks, and only those are shuffled with their positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

from riskprint.llm import arrays
from riskprint.llm.alignment import max_allowed_edits
from riskprint.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from riskprint.llm.chaining import MAX_OVERLAP
from riskprint.llm.texts import map_chunks
from riskprint.llm.word_blocks import TokenBlock, WordBlocks
from riskprint.llm.workspace import Workspace
from riskprint.model.batches import raise_mmap_threshold
from riskprint.operators.joins import salted_join

MATCH_COLUMNS = ("doc_id", "source_id", "start", "source_start", "size")
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_COLUMNS)

# Large shuffles are split into sequential passes (waves) to cap disk usage at a fixed number of bytes per corpus word.
_WAVE_BYTES_PER_WORD = 7
_LEAST_WAVE_BYTES = 1 << 27
_SEED_BYTES = 24

# Number of context words stored on each side of a long match.
FLANK_WORDS = 8

_MATCH_FIELDS = dict.fromkeys((*MATCH_COLUMNS[1:], "head", "tail"), "long") | {
    "flanks": "binary"
}
_SEED_POSITIONS_SCHEMA = "block long, keys binary, places binary"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds for repeated passage detection. An exact repeat of ``min_words + window - 1`` words is always found.

    Every n-gram of ``seed_words`` words is a short seed. Editing a fifth of a passage leaves at least four
    consecutive words intact, so a lower ``min_identity`` admits passages that contain no seed. The minimizer
    of each ``window`` also starts a long seed of ``min_words`` words.
    """

    min_words: int = 40
    min_identity: float = 0.8
    seed_words: int = 4
    window: int = 11
    gap_cost: float = 0.12

    def __post_init__(self):
        if not MAX_OVERLAP < self.seed_words < self.min_words or self.window < 1:
            raise ValueError(
                f"seed_words must lie between {MAX_OVERLAP} and min_words, and window be positive"
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1")

    @property
    def reach(self) -> int:
        """Maximum length to check, in words: any longer passage has a half that also qualifies as a passage."""
        return 2 * self.min_words

    @property
    def lone_run(self) -> int:
        """Minimum length of a match that is the only one in its passage; the rest needs one edit per seed length."""
        return self.min_words - self.seed_words * int(
            self.min_words * (1 - self.min_identity) + 1e-9
        )

    @property
    def margin(self) -> int:
        """Maximum number of source words that can align with ``reach`` words."""
        return self.reach + max_allowed_edits(self.reach, self.min_identity)


def find_first_matches(
    work: Workspace, blocks: WordBlocks, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's ``matches`` against the first occurrences of its seeds, merging contiguous matches.

    ``head`` and ``tail`` are the first and last seeds of a match. A match long enough to be the only one in a passage
    also stores the surrounding word fingerprints in ``flanks``, zero-padded beyond the document boundaries.
    """

    def cogroup_by_block(other_df: DataFrame) -> PandasCogroupedOps:
        sides = [
            side.toDF(*side.columns).repartition(blocks.shards, "block")
            for side in (blocks.table, other_df)
        ]
        return sides[0].groupBy("block").cogroup(sides[1].groupBy("block"))

    partition_fingerprints = partial(
        _partition_seed_fingerprints, search=search, shards=blocks.shards
    )
    fingerprints = map_chunks(
        blocks.table,
        partition_fingerprints,
        "shard long, block long, marks binary",
        "codes",
        budget=1,
    )
    fingerprints = fingerprints.repartition(blocks.shards, "shard").groupBy("shard")
    shared_df = work.keep(
        fingerprints.applyInArrow(
            _find_shared_fingerprints, "block long, count long, marks binary"
        )
    )

    waves = _waves(
        (shared_df.agg(F.sum("count")).first()[0] or 0) * _SEED_BYTES, blocks.tokens
    )
    occurrence_dfs = []
    shards = math.ceil(blocks.shards / max(waves, 2))
    for wave in range(waves):
        partition_seeds = partial(
            _partition_seeds, search=search, shards=shards, wave=wave, waves=waves
        )
        seeds_df = cogroup_by_block(shared_df).applyInArrow(
            lambda row, marks: partition_seeds(row, marks),
            f"shard long, {_SEED_POSITIONS_SCHEMA}",
        )
        by_shard = seeds_df.repartition(shards, "shard").groupBy("shard")
        occurrence_dfs.append(
            work.keep(
                by_shard.applyInArrow(_find_earlier_occurrences, _SEED_POSITIONS_SCHEMA)
            )
        )

    def build_matches(row: pa.Table, earlier_occurrences: pa.Table) -> pa.Table:
        return _build_block_matches(TokenBlock(row), earlier_occurrences, search)

    schema = f"doc_id long, matches array<struct<{', '.join(map(': '.join, _MATCH_FIELDS.items()))}>>"
    matches_df = work.keep(
        cogroup_by_block(reduce(DataFrame.union, occurrence_dfs)).applyInArrow(
            build_matches, schema
        )
    )
    work.release(shared_df, *occurrence_dfs)
    return matches_df


def _waves(shuffled_bytes: int, tokens: int) -> int:
    return max(
        math.ceil(
            shuffled_bytes / max(tokens * _WAVE_BYTES_PER_WORD, _LEAST_WAVE_BYTES)
        ),
        1,
    )


def _extract_short_seeds(
    block: TokenBlock, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed key at every token, and the positions of seeds that fit within a document, in corpus order."""
    raise_mmap_threshold()
    order = np.argsort(block.doc_ids.to_numpy())
    positions = concat_ranges(
        sizes_to_offsets(block.sizes)[order],
        np.maximum(block.sizes - search.seed_words, 0)[order],
    )
    return (
        arrays.reduce_sliding_windows(
            np.pad(block.tokens, (0, search.min_words + search.window)),
            search.seed_words,
        ),
        positions,
    )


def _extract_seeds(
    block: TokenBlock, search: PassageSearchConfig, marks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the keys and positions of all seeds, short before long, and the number of short seeds.

    If ``marks`` is given, drop most seeds whose leading short seed has none of those fingerprints.
    The filter is approximate and allows false positives.
    """
    short_keys, positions = _extract_short_seeds(block, search)
    if marks is not None:
        low_bits_mask = (16 << len(short_keys).bit_length()) - 1
        bitmap = np.zeros(low_bits_mask + 1, bool)
        bitmap[marks & low_bits_mask] = True
        positions = positions[
            bitmap[short_keys.view(np.int64) & low_bits_mask][positions]
        ]
    is_minimizer = np.zeros(len(short_keys), bool)
    last_offset = search.min_words - search.seed_words
    is_minimizer[arrays.minimizers(short_keys, search.window)] = True
    long_positions, doc_offsets = positions[is_minimizer[positions]], sizes_to_offsets(
        block.sizes
    )
    long_positions = long_positions[
        long_positions + search.min_words
        < doc_offsets[doc_offsets.searchsorted(long_positions, "right")]
    ]
    long_keys = reduce(
        arrays.combine,
        (
            short_keys[long_positions + offset]
            for offset in (*range(0, last_offset, search.seed_words), last_offset)
        ),
    )
    return (
        np.append(short_keys[positions], long_keys),
        np.append(positions, long_positions),
        len(positions),
    )


def _resolve_positions(
    block: TokenBlock, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert block positions to document IDs and word offsets within those documents."""
    doc_offsets = sizes_to_offsets(block.sizes)
    doc_indices = doc_offsets.searchsorted(places, "right") - 1
    return block.doc_ids.to_numpy()[doc_indices], (
        places - doc_offsets[doc_indices]
    ).astype(np.int32)


def _partition_seed_fingerprints(
    row: pa.RecordBatch, search: PassageSearchConfig, shards: int
) -> dict:
    """Partition the block's distinct short seeds by shard, storing their low 32 bits as fingerprints in ``marks``."""
    keys = np.take(*_extract_short_seeds(TokenBlock(row), search))
    keys = np.sort(
        (keys >> 32) * shards & ~arrays.LOW_32_BITS_MASK
        | keys & arrays.LOW_32_BITS_MASK
    )
    keys = keys[arrays.run_start_mask(keys)]
    shard_offsets = run_offsets(keys >> 32)
    partition_columns = {
        "shard": keys[shard_offsets[:-1]] >> 32,
        "block": pa.repeat(row["block"][0], len(shard_offsets) - 1),
    }
    return partition_columns | {
        "marks": pack_binary(keys.astype(np.uint32), shard_offsets)
    }


def _find_shared_fingerprints(rows: pa.Table) -> pa.Table:
    """Return, for each block, the fingerprints that also occur in another block."""
    fingerprints, offsets = unpack_binary(rows["marks"], np.uint32)
    composite_keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | offsets_to_row_indices(offsets).view(np.uint64)
    )
    is_duplicate = ~arrays.run_start_mask(composite_keys >> 32)
    composite_keys = composite_keys[is_duplicate | np.roll(is_duplicate, -1)]
    composite_keys = np.sort(composite_keys << 32 | composite_keys >> 32)
    block_offsets = run_offsets(composite_keys >> 32)
    block_columns = {
        "block": rows["block"].take(composite_keys[block_offsets[:-1]] >> 32),
        "count": np.diff(block_offsets),
    }
    return pa.table(
        block_columns
        | {"marks": pack_binary(composite_keys.astype(np.uint32), block_offsets)}
    )


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each key.

    Most keys are unique. Sorting with the index packed into the low bits identifies them much faster than an argsort.
    """
    first_indices = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    composite_keys = np.sort(
        keys >> index_bits << index_bits | first_indices.view(np.uint64)
    )
    is_duplicate = ~arrays.run_start_mask(composite_keys >> index_bits)
    order = (
        composite_keys[is_duplicate | np.roll(is_duplicate, -1)] & (1 << index_bits) - 1
    ).view(np.int64)
    order = order[np.argsort(keys[order], kind="stable")]
    key_offsets = run_offsets(keys[order])
    first_indices[order] = np.repeat(order[key_offsets[:-1]], np.diff(key_offsets))
    return first_indices


def _packed(columns: list[np.ndarray], indices: np.ndarray, parts: np.ndarray) -> dict:
    """Serialize keys, document IDs and starts. IDs and starts use byte planes so their similar high bytes compress well."""
    keys, *positions = (column[indices] for column in columns)
    byte_planes = np.vstack(
        [column.view(np.uint8).reshape(-1, column.itemsize).T for column in positions]
    )
    positions = pa.array(
        [byte_planes[:, start:end].tobytes() for start, end in zip(parts, parts[1:])],
        pa.binary(),
    )
    return {"keys": pack_binary(keys, parts), "places": positions}


def _unpack_seeds(rows: pa.Table) -> list[np.ndarray]:
    values, offsets = unpack_binary(rows["places"])
    byte_planes = np.hstack(
        [part.reshape(12, -1) for part in np.split(values, offsets[1:-1])]
    )
    doc_ids = byte_planes[:8].T.flatten().view(np.int64)
    starts = byte_planes[8:].T.flatten().view(np.int32)
    return [unpack_binary(rows["keys"], np.uint64)[0], doc_ids, starts]


def _partition_seeds(
    row: pa.Table,
    shared: pa.Table,
    search: PassageSearchConfig,
    shards: int,
    wave: int,
    waves: int,
) -> pa.Table:
    """Partition by shard the block's first occurrence of each seed in this wave that may also occur in another block."""
    block = TokenBlock(row)
    keys, positions, _ = _extract_seeds(
        block, search, unpack_binary(shared["marks"], np.uint32)[0]
    )
    first_indices = np.flatnonzero(
        (_first_occurrence_indices(keys) == np.arange(len(keys)))
        & (keys % waves == wave)
    )
    shard_ids = ((keys[first_indices] >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_offsets = run_offsets(shard_ids[order])
    partition_columns = {
        "shard": shard_ids[order[shard_offsets[:-1]]].astype(np.int64),
        "block": pa.repeat(row["block"][0], len(shard_offsets) - 1),
    }
    return pa.table(
        partition_columns
        | _packed(
            [keys[first_indices], *_resolve_positions(block, positions[first_indices])],
            order,
            shard_offsets,
        )
    )


def _find_earlier_occurrences(rows: pa.Table) -> pa.Table:
    """Return, for each block, the global first occurrence of every seed that appears earlier in another block."""
    keys, doc_ids, starts = _unpack_seeds(rows)
    row_indices = offsets_to_row_indices(unpack_binary(rows["keys"], np.uint64)[1])
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    sorted_doc_ids = doc_ids[order]
    first_indices = np.empty_like(order)
    # Each document belongs to exactly one block, so (key, doc_id) pairs are unique here.
    is_first = sorted_doc_ids == np.repeat(
        np.minimum.reduceat(sorted_doc_ids, key_offsets[:-1]), np.diff(key_offsets)
    )
    first_indices[order] = np.repeat(order[is_first], np.diff(key_offsets))
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(keys)))
    block_offsets = run_offsets(row_indices[duplicate_indices])
    block_columns = {
        "block": rows["block"].take(row_indices[duplicate_indices[block_offsets[:-1]]])
    }
    return pa.table(
        block_columns
        | _packed(
            [keys, doc_ids, starts], first_indices[duplicate_indices], block_offsets
        )
    )


def _build_block_matches(
    block: TokenBlock, earlier_occurrences: pa.Table, search: PassageSearchConfig
) -> pa.Table:
    (keys, positions, num_short_seeds), (
        earlier_keys,
        earlier_doc_ids,
        earlier_starts,
    ) = _extract_seeds(block, search), _unpack_seeds(earlier_occurrences)
    first_indices = _first_occurrence_indices(np.append(earlier_keys, keys))[
        len(earlier_keys) :
    ] - len(earlier_keys)
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(keys)))
    first_indices, sizes = first_indices[duplicate_indices], np.where(
        duplicate_indices < num_short_seeds, search.seed_words, search.min_words
    )
    (doc_ids, starts), (source_ids, source_starts) = _resolve_positions(
        block, positions[duplicate_indices]
    ), _resolve_positions(block, positions[first_indices.clip(0)])
    source_ids[first_indices < 0], source_starts[first_indices < 0] = (
        earlier_doc_ids[first_indices[first_indices < 0]],
        earlier_starts[first_indices[first_indices < 0]],
    )
    doc_ids, source_ids, starts, source_starts, sizes = merge_contiguous_matches(
        doc_ids, source_ids, starts, source_starts, sizes
    )
    doc_indices = arrays.lookup_indices(doc_ids, block.doc_ids.to_numpy())
    doc_offsets = sizes_to_offsets(block.sizes)[doc_indices]
    seed_words = search.seed_words
    boundary_seeds = (
        block.grams_at(seed_words, doc_offsets + starts + end - 1).view(np.int64)
        for end in (seed_words, sizes)
    )

    is_long = sizes >= search.lone_run
    flank_offsets = np.arange(FLANK_WORDS)
    flank_positions = np.hstack(
        [
            starts[is_long, None] - FLANK_WORDS + flank_offsets,
            (starts + sizes)[is_long, None] + flank_offsets,
        ]
    )
    fingerprints = (
        block.tokens.take(
            doc_offsets[is_long, None] + flank_positions, mode="clip"
        ).astype(np.uint32)
        | 1
    )
    fingerprints *= (flank_positions >= 0) & (
        flank_positions < block.sizes[doc_indices[is_long], None] - 1
    )
    columns = (
        source_ids,
        starts,
        source_starts,
        sizes,
        *boundary_seeds,
        pack_binary(fingerprints, sizes_to_offsets(is_long * 2 * FLANK_WORDS)),
    )
    match_offsets = run_offsets(doc_ids)
    matches = pa.StructArray.from_arrays(columns, list(_MATCH_FIELDS))
    return pa.table(
        {
            "doc_id": doc_ids[match_offsets[:-1]],
            "matches": pa.ListArray.from_arrays(
                match_offsets.astype(np.int32), matches
            ),
        }
    )


def merge_contiguous_matches(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge matches that are contiguous on the same alignment diagonal, returning the same columns."""
    # Seeds from an exact copy start at consecutive words, so collapse those runs before sorting.
    run_bounds = run_offsets(
        doc_ids,
        source_ids,
        source_starts - starts,
        starts - np.arange(len(starts)),
        sizes,
    )
    run_starts = run_bounds[:-1]
    ends = (starts + sizes)[run_bounds[1:] - 1]
    keys = np.stack(
        [
            doc_ids[run_starts],
            source_ids[run_starts],
            source_starts[run_starts] - starts[run_starts],
        ]
    )
    order = np.lexsort(keys[::-1])
    group_offsets = run_offsets(*keys[:, order])
    group_ids, starts, ends = merge_spans(
        offsets_to_row_indices(group_offsets), starts[run_starts[order]], ends[order]
    )
    doc_ids, source_ids, diagonals = keys[:, order[group_offsets[group_ids]]]
    return doc_ids, source_ids, starts, starts + diagonals, ends - starts


def compute_word_fingerprints(
    blocks: WordBlocks, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's word fingerprints as ``prints``: one hash byte per word, zero-padded at both ends."""

    def fingerprint_block(row: pa.RecordBatch) -> dict:
        block = TokenBlock(row)
        fingerprints = np.maximum(block.tokens.astype(np.uint8), 1)
        doc_ends = block.sizes.cumsum() - 1
        fingerprints[doc_ends] = 0
        fingerprints = np.roll(
            np.insert(fingerprints, np.repeat(doc_ends, 2 * search.margin - 1), 0),
            search.margin,
        )
        return {
            "doc_id": block.doc_ids,
            "prints": pack_binary(
                fingerprints, sizes_to_offsets(block.sizes + 2 * search.margin - 1)
            ),
        }

    return map_chunks(
        blocks.table, fingerprint_block, "doc_id long, prints binary", "codes", budget=1
    )


def _with_contexts(
    matches: DataFrame,
    prints: DataFrame,
    source_prints: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Add the fingerprints around each match as ``context`` and ``source_context``. Only ``source_id`` can be skewed."""

    def extract_context(start_col: str) -> Column:
        return substring("prints", (col(start_col) + 1).cast("int"), 2 * search.margin)

    joined_df = salted_join(
        matches, source_prints.toDF("source_id", "prints"), "source_id"
    )
    joined_df = joined_df.withColumn(
        "source_context", extract_context("source_start")
    ).drop("prints")
    return (
        joined_df.join(prints, "doc_id")
        .withColumn("context", extract_context("start"))
        .drop("prints")
    )


def viable(
    work: Workspace,
    matches: DataFrame,
    prints: DataFrame,
    tokens: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Filter the persisted ``matches`` to those that can extend to a passage. ``tokens`` is the corpus token count."""
    waves = _waves(matches.count() * 2 * search.margin, tokens)
    viable_dfs = []
    for wave in range(waves):
        in_wave = pmod(xxhash64("doc_id"), lit(waves)) == wave
        wave_df = _with_contexts(
            matches.where(in_wave), prints.where(in_wave), prints, search
        )
        viable_dfs.append(work.keep(_filter_viable_matches(wave_df, search)))
    return reduce(DataFrame.union, viable_dfs)


def _filter_viable_matches(
    matches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Keep the matches that can extend to a passage, based on their ``context`` and ``source_context``.

    Equal words have equal fingerprints, so fingerprint edit distance is a lower bound on word edit distance.
    An edit changes at most two bigrams, so a cheap count of shared bigrams prunes most matches first.
    """
    max_edits_per_word = (1 - search.min_identity) / search.min_identity
    edit_budget = (np.arange(search.reach + 1, dtype=np.float32) * max_edits_per_word)[
        :, None
    ]
    remaining_words = np.maximum(search.min_words - np.arange(search.reach + 1), 1)
    min_shared_bigrams = search.min_words * (1 - 2 * max_edits_per_word) - 1 - 1e-9

    def filter_batch(rows: pa.RecordBatch) -> dict:
        raise_mmap_threshold()
        contexts = [
            unpack_binary(rows[name])[0].reshape(len(rows), -1).T.copy()
            for name in ("context", "source_context")
        ]
        is_candidate = (
            _count_shared_bigrams(*contexts, search.margin - search.reach)
            >= min_shared_bigrams
        )
        rows, contexts = rows.filter(is_candidate), [
            context.compress(is_candidate, axis=1) for context in contexts
        ]
        left_slack = edit_budget - _min_prefix_edits(
            *(context[search.margin - 1 :: -1] for context in contexts), search.reach
        )
        right_slack = edit_budget - _min_prefix_edits(
            *(context[search.margin :] for context in contexts), search.reach
        )
        for length in reversed(range(search.reach)):
            np.maximum(
                right_slack[length], right_slack[length + 1], out=right_slack[length]
            )
        rows = rows.select(MATCH_COLUMNS).filter(
            (left_slack + right_slack[remaining_words]).max(axis=0) > -1e-3
        )
        return dict(zip(MATCH_COLUMNS, rows.columns))

    return map_chunks(matches, filter_batch, MATCH_SCHEMA, "context", budget=3 << 20)


def _count_shared_bigrams(
    query: np.ndarray, source: np.ndarray, band: int
) -> np.ndarray:
    """Count, per column, the fingerprint bigrams of ``query`` that also occur in ``source`` within ``band`` positions."""
    query, source = (
        context[:-1].astype(np.uint16) << 8 | context[1:]
        for context in (query[band : len(query) - band], source)
    )
    is_shared = np.zeros(query.shape, bool)
    for shift in range(2 * band + 1):
        is_shared |= source[shift : shift + len(query)] == query
    return is_shared.sum(axis=0)


def _min_prefix_edits(
    query: np.ndarray, source: np.ndarray, max_length: int
) -> np.ndarray:
    """Return, per column, the banded edit distance of each prefix of 0 to ``max_length`` words, ending on a match."""
    band = len(source) - max_length
    num_columns = query.shape[1]
    infinite_cost = 2 * len(source)
    dtype = np.min_scalar_type(infinite_cost + 2 * band)
    source = np.pad(source, ((band, 0), (0, 0)))
    row = np.repeat(
        np.abs(np.arange(-band, band + 1)).astype(dtype)[:, None], num_columns, axis=1
    )
    min_edits = np.zeros((max_length + 1, num_columns), dtype)
    for i in range(max_length):
        mismatches = (source[i : i + len(row)] != query[i]).view(np.uint8)
        prev_row, row = row, row + mismatches
        min_edits[i + 1] = np.maximum(row, mismatches * dtype.type(infinite_cost)).min(
            axis=0
        )
        np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
        for step in (1 << power for power in range(math.ceil(math.log2(band + 1)))):
            np.minimum(row[step:], row[:-step] + step, out=row[step:])
    min_edits[1:][query[:max_length] == 0] = infinite_cost
    return min_edits
