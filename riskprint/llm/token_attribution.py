"""Token counts by field or section.

Encoding each section separately gives wrong counts, since tokens merge across section boundaries. Instead,
each document is encoded once, as a model would read it, and the token character spans are joined to its
sections. The per-section counts therefore sum to the document's token count. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
)

from riskprint.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unnest,
)
from riskprint.llm.texts import map_chunks, clean_text
from riskprint.llm.tokenizing import span_encoder

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

# Zero-width patterns that match the start of a new line, or of a new sentence or line.
LINE_STARTS = r"(?<=\n)(?!\z)"
SENTENCE_STARTS = r"(?<=[.!?] |\n)(?=\S)"


def split_sections(pattern: str, name: str, text_col: str = "text") -> Column:
    """Split the text into sections named ``name`` at each match of the zero-width ``pattern``."""
    parts = split(clean_text(text_col), pattern)
    return transform(
        parts,
        lambda part: struct(lit(name).alias("name"), length(part).alias("length")),
    )


def attribute_fields(
    docs: DataFrame,
    fields: Sequence[str],
    rank_file: bytes,
    rule: str = "majority",
    separator: str = "\n",
) -> DataFrame:
    """Attribute tokens to the ``fields`` columns, which are concatenated with ``separator`` after each one.

    A null field is omitted from the text, along with its separator, and gets no tokens.
    """
    parts = [
        coalesce(concat(col(name).cast("string"), lit(separator)), lit(""))
        for name in fields
    ]
    structs = (
        struct(lit(name).alias("name"), length(part).alias("length"))
        for name, part in zip(fields, parts)
    )
    rendered_df = docs.select(
        "doc_id", concat(*parts).alias("text"), array(*structs).alias("sections")
    )
    return attribute_tokens(rendered_df, col("sections"), rank_file, rule)


def attribute_tokens(
    docs: DataFrame, sections: Column, rank_file: bytes, rule: str = "majority"
) -> DataFrame:
    """Return one row per section of each row of ``docs``, with its code point span and ``tokens`` count.

    ``sections`` is an array of ``name`` and ``length`` structs, contiguous from the start of the text.
    Sections are truncated at the end of the text, and a null or negative length is treated as 0. Text after
    the last section, or a document without sections, becomes a section with a null name, so even an empty or
    null text produces a row.

    ``rule`` assigns a token that crosses a boundary to the section of its ``first`` or ``last`` character, to
    the one with the ``majority`` of its characters (the earlier on a tie), or to all of them in ``proportional``
    shares. ``crossing_tokens`` counts such tokens that overlap the section, regardless of assignment. Duplicate
    rows and null ids get no special handling. Texts may be of any length, and only ``sections`` reads other columns.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    ranks_bc = docs.sparkSession.sparkContext.broadcast(rank_file)

    def attribute_batch(batch: pa.RecordBatch) -> dict:
        text_starts = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        row_idx, section_no, names, starts, ends = _resolve_section_spans(
            batch["sections"], np.diff(text_starts)
        )
        base = text_starts[row_idx]
        tokens, crossing = _allocate_tokens(
            *span_encoder(ranks_bc.value).spans(batch["text"]),
            starts + base,
            ends + base,
            rule,
        )
        spans = {
            "section_no": section_no,
            "section": names,
            "start": starts,
            "end": ends,
        }
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            **spans,
            "tokens": tokens,
            "crossing_tokens": crossing,
        }

    typed_sections = sections.cast("array<struct<name: string, length: long>>")
    input_df = docs.select(
        "doc_id", clean_text().alias("text"), typed_sections.alias("sections")
    )
    schema = "doc_id long, section_no int, section string, start long, end long, tokens double, crossing_tokens long"
    return map_chunks(input_df, attribute_batch, schema)


def _resolve_section_spans(sections: pa.ListArray, text_lengths: np.ndarray) -> tuple:
    """Return the row index, number, name, start and end of each section, adjusted to cover every text exactly."""
    fields, offsets = unnest(sections)
    bounds = sizes_to_offsets(
        fields["length"]
        .fill_null(0)
        .to_numpy()
        .clip(0, text_lengths[offsets_to_row_indices(offsets)])
    )
    counts = np.diff(offsets)
    counts_with_tail = counts + (
        (counts == 0) | (np.diff(bounds[offsets]) < text_lengths)
    )
    row_idx = offsets_to_row_indices(sizes_to_offsets(counts_with_tail))
    section_no = concat_ranges(0, counts_with_tail)
    flat_idx = offsets[row_idx] + section_no
    is_tail = section_no == counts[row_idx]
    base = bounds[offsets[row_idx]]
    starts = np.minimum(bounds[flat_idx] - base, text_lengths[row_idx])
    ends = np.where(
        is_tail,
        text_lengths[row_idx],
        np.minimum(bounds[flat_idx + ~is_tail] - base, text_lengths[row_idx]),
    )
    return (
        row_idx,
        section_no,
        fields["name"].take(pa.array(flat_idx, mask=is_tail)),
        starts,
        ends,
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join sorted token spans to sorted sections; return each section's allocated and crossing token counts."""
    first = ends.searchsorted(token_starts, "right")
    last = ends.searchsorted(token_ends, "left")
    contained_counts = np.bincount(first[first == last], minlength=len(ends))

    crossing = np.flatnonzero(first != last)
    offsets = sizes_to_offsets(last[crossing] - first[crossing] + 1)
    token = crossing[offsets_to_row_indices(offsets)]
    section = concat_ranges(first[crossing], np.diff(offsets))
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    if rule == "proportional":
        shares = overlap / (token_ends[token] - token_starts[token])
    else:
        pairs_by_rule = {
            "first": offsets[:-1],
            "last": offsets[1:] - 1,
            "majority": np.lexsort((-overlap, token))[offsets[:-1]],
        }
        shares = np.bincount(pairs_by_rule[rule], minlength=len(token))
    allocated = np.bincount(section, shares, len(ends))
    return contained_counts + allocated, np.bincount(
        section[overlap > 0], minlength=len(ends)
    )
