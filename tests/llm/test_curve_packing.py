from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskprint.llm.arrays import GOLDEN
from riskprint.llm.curve_packing import assemble_sequences, pack_along_curve
from riskprint.llm.hilbert import hilbert_keys
from riskprint.llm.tokenizing import IdEncoder, read_tokenizer_file
from tests.helpers import collect_records
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

TEXTS = [
    generate_text(80, seed) if seed % 2 else " ".join(map(str, range(seed, 9_000, 131)))
    for seed in range(60)
]
ROWS = [
    *enumerate(
        [*TEXTS, generate_text(60_000, 1), *EDGE_CASE_TEXTS, *["one copy"] * 30]
    ),
    (0, TEXTS[0]),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer_file(spark, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pieces(spark, tokenizer):
    return pack_along_curve(
        documents(spark, ROWS), tokenizer, end_id=1, sequence_length=256
    )


def collect_sorted_pieces(pieces_df):
    return sorted(
        collect_records(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer_json = read_tokenizer_file(spark, name)
    encoder = IdEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    fragments = (
        st.sampled_from(
            [" ", "\n", " ", "\x1c", "́", "'s", "Σ", "<|endoftext|>", "ab", "1"]
        )
        | st.text()
    )

    @settings(deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_pieces_reconstruct_documents_and_fill_sequences(pieces, tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    reconstructed = []
    global_offset = 0
    for piece in collect_sorted_pieces(pieces):
        if piece["start"] == 0:
            reconstructed.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["sequence_id"], piece["offset"], piece["start"]) == (
            *divmod(global_offset, 256),
            len(reconstructed[-1][2]),
        )
        assert 0 < piece["length"] == len(piece["ids"]) / 4 <= 256 - piece["offset"]
        reconstructed[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
        global_offset += piece["length"]
    expected = [
        (
            doc_id,
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1],
        )
        for doc_id, text in ROWS
    ]
    assert sort_by_id(reconstructed) == sort_by_id(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


def test_similar_documents_are_adjacent(pieces):
    sorted_pieces = collect_sorted_pieces(pieces)
    doc_types = [
        piece["doc_id"] % 2 for piece in sorted_pieces if piece["doc_id"] in range(60)
    ]
    assert np.count_nonzero(np.diff(doc_types)) <= 8
    assert (np.diff([piece["curve_key"] for piece in sorted_pieces]) >= 0).all()


def test_order_matches_reference_pca_projection(pieces, tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    vectors = []
    for _, text in ROWS:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        counts = np.bincount(
            [token_id * int(GOLDEN) % 2**64 >> 57 for token_id in ids], minlength=128
        )
        vectors.append(np.rint(255 * np.sqrt(counts / len(ids))))
    centred = vectors - np.mean(vectors, axis=0)
    principal_axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred)[2][:4]
    ]
    projected = centred @ np.transpose(principal_axes)
    expected_keys = hilbert_keys(
        256 / (1 + np.exp(-projected / projected[:, 0].std())), 8
    ).tolist()
    actual = [
        (piece["doc_id"], piece["curve_key"])
        for piece in collect_sorted_pieces(pieces)
        if piece["start"] == 0
    ]
    assert [key for _, key in actual] == sorted(expected_keys)
    assert sort_by_id(actual) == sort_by_id(
        (doc_id, key) for (doc_id, _), key in zip(ROWS, expected_keys)
    )


def test_packing_is_independent_of_input_order_and_partitioning(
    spark, pieces, tokenizer
):
    repacked_df = pack_along_curve(
        documents(spark, ROWS[::-1], partitions=3),
        tokenizer,
        end_id=1,
        sequence_length=256,
    )
    assert collect_sorted_pieces(repacked_df) == collect_sorted_pieces(pieces)


@pytest.mark.parametrize(("text", "padding"), [("a " * 10, 5), ("a " * 11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, text, padding
):
    packed_df = pack_along_curve(
        documents(spark, [(7, text)]), tokenizer, end_id=1, sequence_length=8
    )
    full_sequence, last_sequence = sorted(
        assemble_sequences(packed_df, sequence_length=8).collect()
    )
    assert (
        len(full_sequence.input_ids) == 8
        and last_sequence.input_ids[last_sequence.n_tokens - 1 :] == [1] + [0] * padding
    )
    assert (last_sequence.doc_ids, last_sequence.offsets) == ([7], [0])


def test_empty_input_produces_no_pieces(spark, tokenizer):
    pieces_df = pack_along_curve(documents(spark, []), tokenizer, end_id=1)
    assert pieces_df.isEmpty() and assemble_sequences(pieces_df).isEmpty()
