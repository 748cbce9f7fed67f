import os

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from riskprint.llm.token_attribution import (
    LINE_STARTS,
    ATTRIBUTION_RULES,
    attribute_fields,
    attribute_tokens,
    split_sections,
)
from riskprint.llm.tokenizing import read_tokenizer_file, span_encoder
from tests.helpers import group_records, collect_records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def ranks(spark):
    return read_tokenizer_file(spark, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function that gets reference offsets from a Hugging Face tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_counts(tokens, sections, rule):
    counts = [0.0] * len(sections)
    for start, end in tokens:
        overlaps = {
            index: min(end, section_end) - max(start, section_start)
            for index, (section_start, section_end) in enumerate(sections)
        }
        overlaps = {index: size for index, size in overlaps.items() if size > 0}
        section_by_rule = {
            "first": min(overlaps),
            "last": max(overlaps),
            "majority": max(overlaps, key=overlaps.get),
        }
        for index, size in overlaps.items():
            counts[index] += (
                size / (end - start)
                if rule == "proportional"
                else index == section_by_rule[rule]
            )
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_reference(spark, ranks, offsets_of, rule):
    texts = [
        generate_text(60, 1),
        "international banana stand\n\n  alphabetical   order a😀a",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts))
    actual = group_records(
        collect_records(
            attribute_tokens(docs, split_sections("(?<=a)", "part"), ranks, rule)
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        sections = [(row["start"], row["end"]) for row in actual[doc_id]]
        assert "".join((text or "")[start:end] for start, end in sections) == (
            text or ""
        )
        assert [row["tokens"] for row in actual[doc_id]] == pytest.approx(
            reference_token_counts(offsets_of(text), sections, rule)
        )
    assert sum(row["crossing_tokens"] for row in actual[1]) > 5


def test_fields_are_tokenized_as_one_document(spark, ranks):
    rows = [
        (1, "inter", None, "national"),
        (1, "inter", None, "national"),
        (None, None, None, None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, title string, note string, text string"
    )
    result_df = attribute_fields(
        docs, ["title", "note", "text"], ranks, "proportional", separator=""
    )
    expected = [(1, "title", 5 / 13), (1, "note", 0), (1, "text", 8 / 13)] * 2
    expected += [(None, "title", 0), (None, "note", 0), (None, "text", 0)]
    assert result_df.select("doc_id", "section", "tokens").collect() == expected


def test_sections_are_clamped_and_remaining_text_gets_unnamed_section(spark, ranks):
    rows = [
        (1, "a b c", None),
        (2, "a b c", [("x", 1)]),
        (3, "a b c", [("x", -4), None, ("y", 99), ("z", 1)]),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, parts array<struct<name: string, length: int>>"
    )
    assert attribute_tokens(docs, col("parts"), ranks).select(
        "doc_id", "section", "end", "tokens"
    ).collect() == [
        (1, None, 5, 3),
        *[(2, "x", 1, 1), (2, None, 5, 2)],
        *[(3, "x", 0, 0), (3, None, 0, 0), (3, "y", 5, 3), (3, "z", 5, 0)],
    ]


def test_counts_all_tokens_in_long_text(spark, ranks, offsets_of):
    text = "\n".join(generate_text(50, seed) for seed in range(2_000))
    actual = collect_records(
        attribute_tokens(
            documents(spark, [(1, text)]), split_sections(LINE_STARTS, "line"), ranks
        )
    )
    assert len(actual) == 2_000 and sum(row["tokens"] for row in actual) == len(
        offsets_of(text)
    )


def test_span_encoder_handles_long_whitespace_runs(ranks, offsets_of):
    for text in (" \n" * 300 + "a", "\n" * 257 + "a", "\n" * 258 + "a", "\n" * 514):
        assert list(zip(*span_encoder(ranks).spans(pa.array([text])))) == offsets_of(
            text
        )
    assert (
        span_encoder(ranks).spans(pa.array([" " * 1_200_000 + "a"]))[1][-1] == 1_200_001
    )


def test_empty_input_returns_no_sections(spark, ranks):
    assert attribute_tokens(
        documents(spark, []), split_sections(LINE_STARTS, "line"), ranks
    ).isEmpty()
