import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import from_json, lit
from tokenizers import Tokenizer

import corpus_pipeline
from riskprint.llm import queries
from riskprint.llm.__main__ import main
from riskprint.llm.queries_sql import ROOT_SCORES_SQL, TOP_INNER_PRODUCTS_SQL
from riskprint.llm.tables import SCHEMAS
from riskprint.llm.tokenizing import read_tokenizer_file
from riskprint.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    group_records,
    reference_auc,
    collect_records,
    run_duckdb_query,
    read_table_records,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    replace_every_nth_word,
    generate_text,
)
from tests.llm.test_near_duplicates import reference_duplicate_classes
from tests.llm.test_repeated_bytes import reference_remove_repeats


@pytest.fixture(scope="module")
def texts(small_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_records(small_dir, "documents")
    }


def test_root_scores_match_sql_and_suffix_tree_scores_higher_on_held_out_text(
    spark, small_dir
):
    actual = collect_records(queries.suffix_tree_scores(spark, small_dir))
    expected = run_duckdb_query(ROOT_SCORES_SQL, small_dir)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


def test_sentences_cover_their_documents(spark, small_dir, texts):
    sentences = group_records(
        collect_records(queries.sentence_token_counts(spark, small_dir)), "doc_id"
    )
    assert {
        doc_id: "".join(
            texts[doc_id][row["start"] : row["end"]] for row in sentences[doc_id]
        )
        for doc_id in sentences
    } == texts


@pytest.mark.usefixtures("spark")
def test_cli_writes_packed_pieces_covering_every_document(small_dir, texts, tmp_path):
    main(["packed_pieces", "--data-dir", small_dir, "--output", str(tmp_path)])
    pieces_by_doc = group_records(pq.read_table(tmp_path).to_pylist(), "doc_id")
    assert pieces_by_doc.keys() == texts.keys()
    assert all(
        sum(piece["length"] for piece in pieces) == pieces[0]["doc_tokens"]
        for pieces in pieces_by_doc.values()
    )


def test_near_duplicate_classes_match_pairwise_reference(spark, small_dir, texts):
    actual = sorted(queries.near_duplicate_documents(spark, small_dir).collect())
    ids = sorted(texts)
    assert [row.class_id for row in actual] == [
        ids[index]
        for index in reference_duplicate_classes([texts[doc_id] for doc_id in ids])
    ]


def test_toxicity_scores_have_high_auc_and_accuracy_on_held_out_documents(
    spark, large_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(large_dir, "labels")
    }
    actual = collect_records(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in actual
    )
    held_out = [row for row in actual if row["held_out"] and row["doc_id"] in labels]
    true_labels = [labels[row["doc_id"]] for row in held_out]
    assert reference_auc([row["score"] for row in held_out], true_labels) > 0.98
    assert np.mean(np.equal([row["predicted"] for row in held_out], true_labels)) > 0.97


def test_top_inner_products_match_sql(spark, small_dir):
    actual = collect_records(queries.top_inner_products(spark, small_dir))
    assert_same_rows(actual, run_duckdb_query(TOP_INNER_PRODUCTS_SQL, small_dir))


def test_repeated_byte_removal_matches_reference(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_remove_repeats(
            sorted(texts.items()), 200
        )
    ]
    assert sorted(queries.repeated_byte_removal(spark, small_dir).collect()) == expected


def test_known_secret_patterns_match_regex_reference(spark, medium_dir):
    assignment_pattern = "(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)"
    patterns = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(medium_dir, "documents")
    }
    actual = queries.secret_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        row.spans for row in actual
    )
    for row in actual:
        spans = []
        for kind, (pattern, min_length) in patterns.items():
            matched_spans = [
                (kind, *match.span())
                for match in re.finditer(pattern, texts[row.doc_id])
                if len(match[1]) >= min_length
            ]
            assert len(matched_spans) == row[f"n_{kind}"]
            spans += matched_spans
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        ]
        assert expected == [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert (
            hashlib.sha256(",".join(expected).encode()).hexdigest() == row.base_sha256
        )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The keys are synthetic test data.
    text = f"é😀 Token = '{'0a' * 16}' passwd=short AKIA{'Q7' * 6}"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    spans = "assign:3:44,hex:12:44,access:59:75"
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row[:6] == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_secrets_are_redacted_without_length_column(spark):
    # The password is synthetic test data.
    docs = spark.createDataFrame(
        [(1, "passwd: hunter2hunter2")], "doc_id long, text string"
    )
    assert corpus_pipeline.remove_secrets(spark, docs, "").collect() == [
        (1, "passwd: [SECRET]")
    ]


def test_quoted_benchmark_items_are_reported_as_leaks(spark, small_dir, texts):
    items = read_table_records(small_dir, "benchmark")
    expected = {
        (doc_id, item["item_id"])
        for doc_id in texts
        for item in items
        if item["text"].lower() in texts[doc_id].lower()
    }
    assert (
        expected
        and {row[:2] for row in queries.benchmark_leaks(spark, small_dir).collect()}
        == expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text(30, 1)
    texts = {doc_id: generate_text(120, doc_id) for doc_id in range(10, 310)}
    # The insult and the password are synthetic test data.
    toxic = {doc_id: f"{texts[doc_id]} grumbold" for doc_id in range(10, 310, 5)}
    docs_to_drop = {
        400: texts[11],
        401: replace_every_nth_word(texts[12], 100),
        402: f"{generate_text(40, 2)} {item}",
        **toxic,
    }
    docs = texts | docs_to_drop | {403: "my password = hunter2hunter2 ok", 404: None}
    columns = {
        "doc_id": list(docs),
        "text": list(docs.values()),
        "n_chars": [0] * len(docs),
    }
    tables = {
        "documents": columns | dict.fromkeys(["lang", "source"], ["xx"] * len(docs)),
        "labels": {
            "doc_id": range(10, 280),
            "toxic": pa.array([doc_id in toxic for doc_id in range(10, 280)]).cast(
                pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [item]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")

    pieces = sorted(
        collect_records(corpus_pipeline.run(spark, str(tmp_path))),
        key=lambda piece: piece["start"],
    )
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    tokenizer = Tokenizer.from_buffer(
        read_tokenizer_file(spark, queries.PACKING_TOKENIZER)
    )
    expected_texts = {
        doc_id: texts[doc_id] for doc_id in texts if doc_id not in toxic
    } | {403: "my password = [SECRET] ok", 404: ""}
    assert {
        doc_id: np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in group_records(pieces, "doc_id").items()
    } == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path, is_empty):
    for name in ("labels", "benchmark"):
        null_row_df = (
            spark.range(1)
            .select(from_json(lit("{}"), SCHEMAS[name]).alias("row"))
            .select("row.*")
        )
        null_row_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = (
        []
        if is_empty
        else [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(20_000, 1)]),
            (3, EDGE_CASE_TEXTS[3]),
            (None, "no id"),
        ]
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = input_df = documents(spark, rows)
    for name, stage in filters:
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
    assert sort_by_id(docs.select("doc_id", "text").collect()) == sort_by_id(
        set(rows) - {(1, ""), (2, EDGE_CASE_TEXTS[2])}
    )
    assert pack(spark, docs, str(tmp_path)).filter("start = 0").count() == docs.count()
