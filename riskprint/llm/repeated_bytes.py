"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus, using suffix arrays.

A global suffix array would not fit on one machine, and one per input partition would miss duplicates
across partitions, so the text is partitioned by content. Each window of ``min_bytes`` is keyed by an
anchor: its minimizer, the half-length substring with the smallest hash. Consecutive windows with the same
anchor form a segment. Identical windows have identical anchors, so they land in the same shard, where a
suffix array and its longest common prefix (LCP) array find the exact matches.

Segments with a unique anchor cannot repeat and are dropped before the text is shuffled. Identical segments
are deduplicated and shuffled once with a copy count. A skewed anchor with too many distinct segments for one
shard, such as one from a boilerplate line, is repartitioned using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from riskprint.llm import arrays
from riskprint.llm.arrays import (
    merge_spans,
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    unnest,
    unpack_binary,
)
from riskprint.llm.suffix_sorting import lcp_array, suffix_array
from riskprint.llm.texts import select_id_and_text, map_chunks
from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize, get_shuffle_parallelism

SHARD_BYTES = 1 << 19

_HASH_BATCH_SIZE = 1 << 16
_VARIANT_FIELD = "variant struct<anchor: long, digest: long>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per input row with its UTF-8 size ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it falls in a substring of ``min_bytes`` that also occurs at another position, in the same
    text or another, including overlapping occurrences. Every occurrence is removed, and matches never cross
    text boundaries. A span may split a multi-byte character, so ``kept`` is binary.

    Empty and null texts have zero bytes. Each row is a separate text, so duplicate rows match each other
    and null IDs get no special handling. Texts may be of any length, and other columns are ignored.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    text_key = struct("doc_id", xxhash64("text").alias("digest"))
    texts = select_id_and_text(docs).select(
        text_key.alias("owner"), col("text").cast("binary")
    )
    # The last anchor size spans the whole window, so segments sharing an anchor are alike and cannot cause skew.
    anchor_sizes = (min_bytes // 2, min_bytes * 7 // 8, min_bytes)
    with workspace(docs.sparkSession, "repeated-bytes") as work:
        spans = _find_repeated_spans(
            work,
            texts.withColumn("copies", lit(1)),
            min_bytes,
            anchor_sizes,
            shard_bytes,
        )
        spans_by_text = materialize(
            spans.groupBy("owner").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_chunks(
        texts.join(spans_by_text.hint("shuffle_hash"), "owner", "left"),
        _remove_spans,
        schema,
    )


def _find_repeated_spans(
    work: Workspace,
    texts: DataFrame,
    min_bytes: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` rows covering all repeated windows. Each text has a ``copies`` count."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, start int, size int, anchor long, digest long, copies int, anchors int"
    split_segments = partial(
        _split_segments, min_bytes=min_bytes, anchor_size=anchor_sizes[0]
    )
    all_segments = work.keep(map_chunks(texts, split_segments, schema))
    candidates = work.keep_recurring(all_segments, "anchor", col("anchors"))
    work.release(all_segments)

    representative = first(struct("owner", "start", "size")).alias("example")
    deduplicated = candidates.groupBy("anchor", "digest").agg(
        least(F.sum("copies"), lit(2)).alias("copies"), representative
    )
    variant_key = struct("anchor", "digest").alias("variant")
    by_owner = deduplicated.select(variant_key, "copies", "example.*").groupBy("owner")
    excerpt_ranges = by_owner.agg(
        collect_list(struct("variant", "copies", "start", "size")).alias("wanted")
    )
    sources = (
        texts.select("owner", "text")
        .dropDuplicates(["owner"])
        .join(work.keep(excerpt_ranges), "owner")
    )
    variants = work.keep(
        map_chunks(
            sources,
            _extract_excerpts,
            f"{_VARIANT_FIELD}, anchor long, copies int, size int, text binary",
        )
    )

    bytes_per_anchor = work.keep(
        variants.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    )
    total_bytes, max_anchor_bytes = (
        value or 0
        for value in bytes_per_anchor.agg(F.sum("bytes"), F.max("bytes")).first()
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        get_shuffle_parallelism(texts.sparkSession),
    )

    def find_repeats_by_shard(segments: DataFrame) -> DataFrame:
        by_shard = segments.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards))
        ).groupBy("shard")
        return by_shard.applyInArrow(
            lambda shard: _find_shard_repeats(shard, min_bytes),
            f"{_VARIANT_FIELD}, start long, end long",
        )

    if max_anchor_bytes > shard_bytes and len(anchor_sizes) > 1:
        flagged_variants = salted_join(
            variants,
            bytes_per_anchor.filter(col("bytes") > shard_bytes),
            "anchor",
            "left",
        )
        skewed_variants = work.keep(
            flagged_variants.filter("bytes IS NOT NULL").select(
                col("variant").alias("owner"), "text", "copies"
            )
        )
        skewed_repeats = _find_repeated_spans(
            work, skewed_variants, min_bytes, anchor_sizes[1:], shard_bytes
        )
        repeats = find_repeats_by_shard(flagged_variants.filter("bytes IS NULL")).union(
            skewed_repeats
        )
    else:
        repeats = find_repeats_by_shard(variants)
    repeats = work.keep(repeats)
    work.release(variants)

    segment_offset = col("shift")
    occurrences = salted_join(
        candidates.select(variant_key, "owner", col("start").alias("shift")),
        repeats,
        "variant",
    )
    return occurrences.select(
        "owner",
        (segment_offset + col("start")).alias("start"),
        (segment_offset + col("end")).alias("end"),
    )


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in ``data`` where the anchor position changes, and the hash of each new anchor."""
    window_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for batch_start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_SIZE):
        uint64_windows = arrays.read_uint64_windows(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + min_bytes - 1]
        )[:-7]
        hashes = arrays.reduce_sliding_windows(
            arrays.mix64(uint64_windows.copy()), anchor_size, span=8
        )
        anchor_positions = arrays.minimizers(hashes, min_bytes - anchor_size + 1)
        changes = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_position - batch_start) != 0
        )
        window_starts.append(batch_start + changes)
        anchors.append(hashes[anchor_positions[changes]])
        prev_position = batch_start + anchor_positions[-1]
    return np.concatenate(window_starts), np.concatenate(anchors)


def _split_segments(texts: pa.RecordBatch, min_bytes: int, anchor_size: int) -> dict:
    """Split texts into overlapping segments of up to ``min_bytes`` consecutive windows that share an anchor."""
    data, offsets = unpack_binary(texts["text"])
    changes, anchors = _find_anchor_changes(data, min_bytes, anchor_size)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([changes[arrays.run_start_mask(anchors)], offsets, window_ends])
    )
    segment_counts = -(-np.diff(boundaries) // min_bytes)
    boundaries = np.append(
        np.repeat(boundaries[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * min_bytes,
        boundaries[-1],
    )

    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    last_starts = boundaries[1:][in_bounds] - 1
    first_change = changes.searchsorted(starts, "right") - 1
    last_change = changes.searchsorted(last_starts, "right") - 1
    content = data.tobytes()
    copies = texts["copies"].to_numpy()[text_indices]
    segments = map(
        content.__getitem__,
        map(slice, starts.tolist(), (last_starts + min_bytes).tolist()),
    )
    return {
        "owner": texts["owner"].take(text_indices),
        "start": starts - offsets[text_indices],
        "size": last_starts + min_bytes - starts,
        "anchor": anchors[first_change].view(np.int64),
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
        ).view(np.int64),
        "copies": copies,
        # In periodic text, the same anchor can occur more than once within a segment.
        "anchors": copies + (first_change != last_change),
    }


def _extract_excerpts(sources: pa.RecordBatch) -> dict:
    data, offsets = unpack_binary(sources["text"])
    excerpt_ranges, range_offsets = unnest(sources["wanted"])
    starts, sizes = numbers(excerpt_ranges, "start", "size")
    starts, content = (
        starts + offsets[offsets_to_row_indices(range_offsets)],
        data.tobytes(),
    )
    excerpts = [
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    passthrough_columns = {
        name: excerpt_ranges[name] for name in ("variant", "copies", "size")
    }
    return {
        **passthrough_columns,
        "anchor": excerpt_ranges["variant"].field("anchor"),
        "text": excerpts,
    }


def _find_shard_repeats(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of a shard's segments that are covered by repeated windows."""
    data, offsets = unpack_binary(shard["text"])
    byte_to_segment = offsets_to_row_indices(offsets)
    suffix_order = suffix_array(data, min_bytes)
    window_starts = suffix_order[
        (np.arange(len(data)) + min_bytes <= offsets[1:][byte_to_segment])[suffix_order]
    ]
    segment_indices = byte_to_segment[window_starts]
    group_ids = np.cumsum(lcp_array(data, window_starts, min_bytes) < min_bytes)
    is_repeated = (
        np.bincount(group_ids, shard["copies"].to_numpy()[segment_indices])[group_ids]
        > 1
    )
    starts = (window_starts - offsets[segment_indices])[is_repeated]
    segment_indices, starts, ends = merge_spans(
        segment_indices[is_repeated], starts, starts + min_bytes
    )
    return pa.table(
        {
            "variant": shard["variant"].take(segment_indices),
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(texts: pa.RecordBatch) -> dict:
    data, offsets = unpack_binary(texts["text"])
    spans, span_offsets = unnest(texts["spans"])
    text_indices, starts, ends = merge_spans(
        offsets_to_row_indices(span_offsets), *numbers(spans, "start", "end")
    )
    span_offsets = text_indices.searchsorted(np.arange(len(offsets)))
    boundaries = np.concatenate(
        [
            [0],
            (np.stack([starts, ends], axis=1) + offsets[text_indices, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return {
        "doc_id": texts["owner"].field("doc_id"),
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "kept": pack_binary(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }
