import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprint.llm.repeated_bytes import remove_repeated_bytes
from riskprint.llm.suffix_sorting import lcp_array, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    replace_every_nth_word,
    generate_text,
)


def reference_remove_repeats(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - size + 1):
            if window_counts[text[start : start + size]] > 1:
                is_removed[start : start + size] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), list(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=150).map(bytes),
    st.sampled_from([3, 70, 200]),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected


@pytest.mark.parametrize(
    ("size", "shard_bytes"),
    [(200, 1 << 19), (64, 1_500)],
    ids=["plain", "crowded anchors"],
)
def test_removal_matches_sliding_window_reference(spark, size, shard_bytes):
    letters = "".join(np.random.default_rng(0).choice(list("abcdefgh"), 2_000))
    exact = letters[:size]
    short = letters[300:][: size - 1]
    line = letters[600:][: size - 4]
    split = letters[1_000:][:size]
    texts = [
        *[
            f"<{exact}>",
            exact,
            f"<{short}>",
            f"[{short}]",
            split[: size // 2],
            split[size // 2 :],
            split,
        ],
        *[
            "z" * size,
            "y" * (size + 1),
            "ab" * 400,
            "é" * size + "è",
            "\x00" * (size + 5),
        ],
        *[
            generate_text(300, 1),
            replace_every_nth_word(generate_text(300, 1), 45),
            f"{generate_text(60, 2)} {generate_text(13_000, 3)} {generate_text(60, 2)}",
        ],
        *(
            f"{generate_text(8, seed)} {line} {generate_text(8, -seed)}"
            for seed in range(10, 90)
        ),
        *[generate_text(50, 4)] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(500, generate_text(50, 5))] * 2,
        (500, generate_text(50, 6)),
        (None, exact),
        (None, generate_text(50, 7)),
    ]
    result_rows = remove_repeated_bytes(
        documents(spark, rows), size, shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_by_id(actual) == sort_by_id(reference_remove_repeats(rows, size))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
