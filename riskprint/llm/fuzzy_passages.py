"""Find exact and near-duplicate passages of earlier text using seed-chain-align.

Every short word n-gram is a seed. Each occurrence of a seed is matched only to its first occurrence in the
corpus, so a passage in a million documents produces a million matches rather than all pairs. Some seeds also
span a full passage length, so an exact duplicate is found even if all its short seeds first occur in
unrelated texts. A single match is enough to trigger alignment of the surrounding text. Matches that yield no
passage against the first occurrence are retried against later occurrences; see ``seed_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    struct,
    xxhash64,
)

from riskprint.llm import arrays
from riskprint.llm.alignment import Chains, align_chains
from riskprint.llm.arrays import (
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unnest,
    unpack_binary,
)
from riskprint.llm.chaining import Match, build_chains
from riskprint.llm.passage_seeds import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    PassageSearchConfig,
    find_first_matches,
    merge_contiguous_matches,
    viable,
    compute_word_fingerprints,
)
from riskprint.llm.seed_pairs import later_matches
from riskprint.llm.texts import (
    select_id_and_text,
    deduplicate_by_doc_id,
    map_chunks,
    split_words,
)
from riskprint.llm.word_blocks import build_word_blocks
from riskprint.llm.workspace import Workspace, broadcast_if_small, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize

_REGION_SCHEMA = "struct<doc_id: long, first: long, end: long>"
_BLOCK_BYTES, _ALIGNED_BYTES = 4 << 20, 1 << 20


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that repeats one in ``source_doc_id``, both as code point spans.

    The source always comes first: it has a smaller id, or appears earlier in the same text. ``n_words`` is the
    passage length, ``edits`` is the word-level edit distance to its source, and ``identity`` is the unedited
    fraction of the longer of the two. Text is tokenized on whitespace and compared in lower case. A passage
    starts and ends with a word that matches its source. For text shared by many documents, each part is
    attributed to the first document that contains it.

    Empty, null and short texts yield no passages. Rows are deduplicated by id, so duplicate rows do not match
    each other; if their texts differ, spans refer to the one that sorts first. Rows with a null id are
    ignored. Texts may be of any length, and other columns are not read.
    """
    with workspace(docs.sparkSession, "passages") as work:
        texts = _deduplicate_texts(
            work,
            docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id"),
        )
        blocks = build_word_blocks(work, texts, _BLOCK_BYTES, pc.utf8_lower)
        matches_by_doc = find_first_matches(work, blocks, search)
        fingerprints = work.keep(compute_word_fingerprints(blocks, search))
        work.release(blocks.table)

        def explode_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
            doc_idx, *columns = _maximal_matches(
                _flatten_matches(batch["matches"]), search.min_words
            )
            return pa.record_batch(
                [batch["doc_id"].take(doc_idx), *columns], list(MATCH_COLUMNS)
            )

        matches = work.keep(
            matches_by_doc.mapInArrow(
                lambda batches: map(explode_matches, batches), MATCH_SCHEMA
            )
        )
        filter_viable = partial(
            viable, work, prints=fingerprints, tokens=blocks.tokens, search=search
        )
        first_pass = _passages(work, texts, filter_viable(matches), search)
        second_pass = _passages(
            work,
            texts,
            filter_viable(later_matches(work, matches_by_doc, first_pass, search)),
            search,
        )

        # Deduplicate: multiple later sources can yield the same passage, and two chains can extend to the same one.
        passages = _drop_nested_passages(
            first_pass.union(_drop_nested_passages(second_pass, "doc_id")),
            "doc_id",
            "source_doc_id",
        )
        return materialize(passages.drop("first_word", "end_word"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``passages`` removed, leaving only their first occurrences.

    Null texts become empty strings. If different texts share an id, only the one that was searched is modified.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            parts, cursor = [], 0
            for start, end in sorted(spans or ()):
                parts.append(text[cursor:start])
                cursor = max(cursor, end)
            texts.append("".join(parts) + text[cursor:])
        return {"doc_id": batch["doc_id"], "text": texts}

    spans = passages.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    searched_texts = deduplicate_by_doc_id(
        texts.join(spans, "doc_id", "left_semi")
    ).join(spans, "doc_id")
    spans_to_remove = searched_texts.select(
        "doc_id", xxhash64("text").alias("digest"), "spans"
    )
    return map_chunks(
        texts.join(spans_to_remove, ["doc_id", "digest"], "left"),
        remove_spans,
        "doc_id long, text string",
    )


def _drop_nested_passages(passages: DataFrame, *partition_cols: str) -> DataFrame:
    """Drop passages contained in another of the same partition. For identical spans, keep the earliest source."""
    order_cols = (
        "start",
        desc("end"),
        "source_doc_id",
        "edits",
        "source_start",
        "source_end",
    )
    max_prev_end = F.max("end").over(
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", max_prev_end)
        .filter("reach IS NULL OR reach < end")
        .drop("reach")
    )


def _deduplicate_texts(work: Workspace, texts: DataFrame) -> DataFrame:
    """Keep the text that sorts first for each id. If few ids are duplicated, only their texts are shuffled."""
    duplicate_ids = broadcast_if_small(
        work.keep(texts.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    )
    deduplicated = work.keep(
        deduplicate_by_doc_id(
            select_id_and_text(texts).join(duplicate_ids, "doc_id", "left_semi")
        )
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _passages(
    work: Workspace, texts: DataFrame, matches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Build passages by chaining the matches and aligning the two texts word by word along each chain."""
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct(*MATCH_COLUMNS[1:])).alias("matches")
    )
    chain_batch = partial(_chain_matches, search=search)
    schema = f"region {_REGION_SCHEMA}, source_region {_REGION_SCHEMA}, matches binary"
    chains = work.keep(
        matches_by_doc.mapInArrow(lambda batches: map(chain_batch, batches), schema)
    )

    regions = chains.select(inline(array("region", "source_region"))).distinct()
    regions_by_doc = work.keep(
        regions.groupBy("doc_id").agg(
            collect_list(struct(*regions.columns)).alias("regions")
        )
    )
    texts_with_regions = select_id_and_text(work.only(texts, regions_by_doc)).join(
        regions_by_doc, "doc_id"
    )
    excerpts = work.keep(
        map_chunks(
            texts_with_regions,
            _extract_excerpts,
            f"region {_REGION_SCHEMA}, shift long, text string",
        )
    )

    source_excerpts = excerpts.toDF(*(f"source_{name}" for name in excerpts.columns))
    pairs = salted_join(chains, source_excerpts, "source_region").join(
        excerpts, "region"
    )
    span_schema = "doc_id long, start long, end long, source_doc_id long, source_start long, source_end long"
    schema = f"{span_schema}, n_words long, edits long, identity double, first_word long, end_word long"
    passages = work.keep(
        map_chunks(
            pairs, partial(_align_pairs, search=search), schema, budget=_ALIGNED_BYTES
        )
    )
    work.release(chains, regions_by_doc, excerpts)
    return passages


def _chain_matches(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Return one row per chain of matches, with the regions of both texts that its alignment may extend into."""
    columns = _maximal_matches(
        merge_contiguous_matches(*_flatten_matches(batch["matches"])), search.min_words
    )
    doc_idx, source_ids, *columns = np.stack(columns)[:, np.lexsort(columns[2::-1])]
    pair_offsets = run_offsets(doc_idx, source_ids)
    doc_ids = batch["doc_id"].to_numpy()[doc_idx]
    margin = search.margin
    matches = np.stack(columns, axis=1)
    regions = []
    source_regions = []
    packed_chains = []
    for start, end in zip(pair_offsets[:-1], pair_offsets[1:]):
        for chain in build_chains(
            list(map(Match._make, matches[start:end].tolist())), search.gap_cost
        ):
            head, tail = chain[0], chain[-1]
            origin = max(head.start - margin, 0), max(head.source_start - margin, 0), 0
            regions.append((doc_ids[start], origin[0], tail.start + tail.size + margin))
            source_regions.append(
                (source_ids[start], origin[1], tail.source_start + tail.size + margin)
            )
            packed_chains.append((np.array(chain) - origin).astype(np.int32).tobytes())
    region_type = pa.struct(dict.fromkeys(("doc_id", "first", "end"), pa.int64()))
    columns = [
        pa.array(regions, region_type),
        pa.array(source_regions, region_type),
        pa.array(packed_chains, pa.binary()),
    ]
    return pa.record_batch(columns, ["region", "source_region", "matches"])


def _flatten_matches(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten per-document match lists into arrays of document index, source id, start, source start and size."""
    matches, offsets = unnest(lists)
    return [offsets_to_row_indices(offsets), *numbers(matches, *MATCH_COLUMNS[1:])]


def _maximal_matches(columns: Sequence[np.ndarray], min_words: int) -> list[np.ndarray]:
    """Filter the ``columns`` of merged matches, dropping matches made redundant by longer ones.

    A match of at least ``min_words`` words is guaranteed to be reported. Of these, keep the longest per source
    plus a minimal set that covers the same words, and drop shorter matches contained in them. Otherwise,
    periodic text would produce one passage per word.
    """
    doc_idx, source_ids, starts, _, sizes = columns
    ends = starts + sizes

    doc_offsets = doc_idx * (ends.max(initial=0) + 1)
    global_starts = starts + doc_offsets
    global_ends = ends + doc_offsets
    long_matches = np.flatnonzero(ends - starts >= min_words)
    cover: list[int] = []
    for match_idx in long_matches[
        np.lexsort((-global_ends[long_matches], global_starts[long_matches]))
    ].tolist():
        if not cover or global_ends[match_idx] > global_ends[cover[-1]]:
            if len(cover) > 1 and global_starts[match_idx] <= global_ends[cover[-2]]:
                cover.pop()
            cover.append(match_idx)
    keep_mask = (
        np.append(0, global_ends[cover])[
            global_starts[cover].searchsorted(global_starts, "right")
        ]
        < global_ends
    )
    keep_mask[long_matches], keep_mask[cover] = False, True
    by_size = long_matches[
        np.lexsort(
            (
                (starts - ends)[long_matches],
                source_ids[long_matches],
                doc_idx[long_matches],
            )
        )
    ]
    keep_mask[by_size[arrays.run_start_mask(doc_idx[by_size], source_ids[by_size])]] = (
        True
    )
    return [column[keep_mask] for column in columns]


def _extract_excerpts(batch: pa.RecordBatch) -> dict:
    """Extract the text of each requested region and its character offset (``shift``) in the document."""
    words = split_words(batch["text"])
    regions, offsets = unnest(batch["regions"])
    doc_idx, (first_word, end_word) = offsets_to_row_indices(offsets), numbers(
        regions, "first", "end"
    )
    end_word = np.minimum(end_word, np.diff(words.offsets)[doc_idx])
    non_empty = first_word < end_word
    doc_idx = doc_idx[non_empty]
    first_word = first_word[non_empty]
    end_word = end_word[non_empty]
    starts = words.starts[words.offsets[doc_idx] + first_word]
    sizes = words.ends[words.offsets[doc_idx] + end_word - 1] - starts
    return {
        "region": regions.filter(non_empty).to_struct_array(),
        "shift": words.character_spans(doc_idx, first_word, end_word)[0],
        "text": pack_binary(
            words.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ),
    }


def _align_pairs(pairs: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    sides = [
        split_words(pairs[name], fold=lambda text: text)
        for name in ("text", "source_text")
    ]
    bounds = np.stack([sides[0].offsets, sides[1].offsets + len(sides[0].hashes)])
    matches, offsets = unpack_binary(pairs["matches"], np.int32)
    matches = matches.reshape(-1, 3).T.astype(np.int64)
    offsets = offsets // 3
    chains = Chains(
        matches[:2] + bounds[:, offsets_to_row_indices(offsets)],
        matches[2],
        offsets,
        bounds[:, :-1],
        bounds[:, 1:],
    )
    aligned = align_chains(
        np.concatenate([side.hashes for side in sides]),
        chains,
        search.min_words,
        search.min_identity,
    )
    pair_idx = aligned.chain
    first_words = aligned.starts - bounds[:, aligned.chain]
    end_words = aligned.ends - bounds[:, aligned.chain]

    columns = {
        "n_words": aligned.n_words,
        "edits": aligned.edits,
        "identity": aligned.identity,
    }
    region_start = pairs["region"].field("first").to_numpy()[pair_idx]
    columns |= {
        "first_word": region_start + first_words[0],
        "end_word": region_start + end_words[0],
    }
    for prefix, side, first_word, end_word in zip(
        ("", "source_"), sides, first_words, end_words
    ):
        start, end = (
            side.character_spans(pair_idx, first_word, end_word)
            + pairs[f"{prefix}shift"].to_numpy()[pair_idx]
        )
        doc_ids = pairs[f"{prefix}region"].field("doc_id").take(pair_idx)
        columns |= {
            f"{prefix}doc_id": doc_ids,
            f"{prefix}start": start,
            f"{prefix}end": end,
        }
    return columns
