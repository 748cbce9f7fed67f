import hashlib
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from riskprint.operators.app_counts import fit_vocabulary, count_app_occurrences
from riskprint.operators.encoding import encode_lists
from riskprint.plans.encoded_store import merge_uploads, open_store
from riskprint.sources.tables import UPLOAD_SCHEMA, schema_of
from riskprint.sources.vocabularies import load_vocabulary, save_vocabulary
from riskprint.tokens import SPECIAL_TOKEN_NAMES, TOKENS_COL
from riskprint.vocabulary import Vocabulary
from tests.helpers import collect_records


def make_app_list_json(*names):
    return json.dumps([{"appName": name} for name in names])


def test_vocabulary_ranks_by_count_then_code_point_and_skips_special_tokens(spark):
    names = (
        ["b"] * 3 + ["\U0001f3b2", "Ａ", "a", "Z"] * 2 + ["rare"] + ["[MASK]", None] * 9
    )
    counts_df = count_app_occurrences(
        spark.createDataFrame([(names,), (None,), ([],)], "app_name array<string>")
    )
    assert fit_vocabulary(counts_df, min_count=2).apps == (
        "b",
        "Z",
        "a",
        "Ａ",
        "\U0001f3b2",
    )
    assert fit_vocabulary(counts_df, min_count=1, max_size=7).apps == ("b", "Z")
    assert fit_vocabulary(counts_df, min_count=1, max_size=5).apps == ()
    with pytest.raises(ValueError, match="limit"):
        fit_vocabulary(counts_df, max_size=4)


def test_vocabulary_yaml_round_trip_preserves_edge_case_names(spark, tmp_path):
    edge_case_names = (
        "null",
        "yes",
        "007",
        "1e3",
        "~",
        "",
        " ",
        "a: b #c",
        "<<",
        "- 'x'",
        '"\\',
        "\t\n\x85 \x00",
        "账本🎲",
    )
    vocabulary = Vocabulary((*edge_case_names, "long name " * 300))
    path = tmp_path / "new" / "vocabulary.yaml"
    save_vocabulary(spark, vocabulary, str(path))
    assert load_vocabulary(spark, str(path)) == vocabulary
    text = path.read_text(encoding="utf-8")
    assert list(yaml.safe_load(text).items()) == list(vocabulary.as_mapping().items())
    assert "账本" in text


@pytest.mark.parametrize(
    "change", [{"a": 6}, {"a": 5, "b": 5}, {"[PAD]": 5, "a": 0}, {7: 5}]
)
def test_rejects_invalid_vocabulary_mapping(change):
    with pytest.raises(ValueError, match="vocabulary"):
        Vocabulary.from_mapping(
            {name: token for token, name in enumerate(SPECIAL_TOKEN_NAMES)} | change
        )


def test_encoding_preserves_order_and_distinguishes_null_from_empty(spark):
    lists_df = spark.createDataFrame(
        [(["b", None, "A", "[CLS]", "a", "b"],), (None,), ([],)],
        "app_name array<string>",
    )
    encoded_df = encode_lists(lists_df.coalesce(1), Vocabulary(("a", "b")))
    assert [row[TOKENS_COL] for row in encoded_df.collect()] == [
        [6, 1, 1, 1, 5, 6],
        None,
        [],
    ]


def test_store_upserts_are_idempotent_and_independent_of_batch_order(spark, tmp_path):
    early = datetime(2026, 1, 1)
    late = datetime(2026, 2, 1)
    first_batch = [
        (1, make_app_list_json("a"), late),
        (2, make_app_list_json("a"), early),
        (3, make_app_list_json("a"), None),
        (None, make_app_list_json("a"), late),
    ]
    second_batch = [
        (1, make_app_list_json("b"), early),
        (2, make_app_list_json("b"), early),
        (3, None, early),
        (4, None, None),
    ]
    for i, batches in enumerate(
        [(first_batch, second_batch, second_batch), (second_batch, first_batch)]
    ):
        store = open_store(spark, str(tmp_path / str(i)))
        batch_dfs = [
            spark.createDataFrame(batch, schema_of(UPLOAD_SCHEMA)) for batch in batches
        ]
        assert (
            sum(
                merge_uploads(store, batch_df, Vocabulary(("a", "b")))
                for batch_df in batch_dfs
            )
            == 1
        )
        stored = sorted(
            (row["apply_no"], row[TOKENS_COL]) for row in collect_records(store.read())
        )
        assert stored == [(1, [5]), (2, [6]), (3, None), (4, None)]
