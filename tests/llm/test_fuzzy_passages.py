import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprint.llm import alignment, fuzzy_passages, passage_seeds, seed_pairs
from riskprint.llm.chaining import MAX_OVERLAP, Match, compute_chain_scores
from riskprint.llm.fuzzy_passages import find_repeated_passages, remove_passages
from tests.helpers import group_records, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_every_nth_word,
    generate_text,
    words,
)

PASSAGE = generate_text(120, 1)
COMMON = generate_text(50, 2)
PIECED = words(50, 3)
TEXTS = {
    0: " ".join(PIECED[:35]),
    1: " ".join(PIECED[15:]),
    2: f"İẞ {generate_text(100, 10)}\n{PASSAGE} {generate_text(100, 11)}",
    3: f"{generate_text(70, 12)} {replace_every_nth_word(PASSAGE, 13).upper()} {generate_text(70, 13)}",
    4: " ".join(word for i, word in enumerate(PASSAGE.split()) if i % 25 != 20),
    5: f"{generate_text(60, 14)} {' '.join(PIECED)}",
    6: f"{' '.join(PIECED)} {generate_text(60, 15)}",
    7: f"{generate_text(80, 16)} {generate_text(30_000, 17)} {generate_text(80, 16)}",
    8: "go on " * 1_000,
    9: f"{generate_text(50, 18)} {generate_text(25, 1)} {generate_text(50, 19)}",
    **{
        doc_id: f"{generate_text(doc_id % 7, doc_id)} {COMMON} {generate_text(20, -doc_id)}"
        for doc_id in range(100, 160)
    },
    **dict(enumerate(EDGE_CASE_TEXTS * 2, 200)),
}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*TEXTS.items(), (9, TEXTS[9]), (3, TEXTS[3]), (None, PASSAGE)]
    )


@pytest.fixture(scope="module")
def passages(docs):
    return find_repeated_passages(docs)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edit_distance(left, right):
    bounds = np.cumsum([0, len(left), len(right)])[:, None]
    return alignment.edit_distances(
        np.array(list(map(ord, left + right))), bounds[:2], bounds[1:]
    )[0]


def align_chain(target, source, chain, min_words, min_identity):
    """Align a single chain and return sorted (start, end, source start, source end, edits) tuples."""
    bounds = np.cumsum([0, len(target), len(source)])[:, None]
    matches = np.array(chain).T
    chains = alignment.Chains(
        matches[:2] + bounds[:2],
        matches[2],
        np.array([0, len(chain)]),
        bounds[:2],
        bounds[1:],
    )
    _, starts, ends, edits = alignment.align_chains(
        np.array([*target, *source]), chains, min_words, min_identity
    )
    return sorted(
        zip(starts[0], ends[0], starts[1] - len(target), ends[1] - len(target), edits)
    )


def reference_links(texts, size=40, max_edits=8):
    """Yield (text, earlier text) index pairs where a window of the former fuzzy-matches the latter, by brute force."""
    vocab = {
        word: token_id
        for token_id, word in enumerate({word for text in texts for word in text})
    }
    encoded = [np.array([vocab[word] for word in text], np.int16) for text in texts]
    windows = [
        (n, text[i : i + size])
        for n, text in enumerate(encoded)
        for i in range(len(text) - size + 1)
    ]
    doc_ids, windows = (
        np.array([n for n, _ in windows]),
        np.array([window for _, window in windows]).T,
    )
    initial_costs = np.arange(size + 1, dtype=np.int8)[:, None]
    for source_id, text in enumerate(encoded):
        later_windows = np.ascontiguousarray(windows[:, doc_ids > source_id])
        costs, is_match = np.tile(initial_costs, later_windows.shape[1]), np.zeros(
            later_windows.shape[1], bool
        )
        for word in text:
            costs[1:] = np.minimum(costs[:-1] + (later_windows != word), costs[1:] + 1)
            for gap in (1, 2, 4, 8):
                costs[gap:] = np.minimum(costs[gap:], costs[:-gap] + gap)
            is_match |= costs[-1] <= max_edits
        yield from (
            (doc_id, source_id)
            for doc_id in set(doc_ids[doc_ids > source_id][is_match].tolist())
        )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=14), st.text("abc", max_size=14))
def test_edit_distance(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_chain_scores_match_brute_force(seed):
    randrange = random.Random(seed).randrange
    matches = sorted(
        Match(randrange(300), randrange(300), randrange(6, 30)) for _ in range(80)
    )
    expected = []
    for start, source_start, size in matches:
        gaps = [
            (start - m.start - m.size, source_start - m.source_start - m.size)
            for m in matches
        ]
        gains = [
            score - 0.2 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= -MAX_OVERLAP
        ]
        expected.append(size + max([0, *gains]))
    assert compute_chain_scores(matches, 0.2)[0] == pytest.approx(expected)


def test_chain_is_split_at_gap_that_violates_min_identity():
    target = [*range(45), *range(100, 150), *range(50, 95)]
    source = [*range(45), *range(200, 250), *range(50, 95)]
    alignments = align_chain(
        target, source, [Match(3, 3, 30), Match(100, 100, 30)], 40, 0.8
    )
    assert [span[:2] for span in alignments] == [(0, 45), (95, 140)]


def test_links_repeats_to_earlier_source_without_false_positives(passages):
    pairs = {(row.doc_id, row.source_doc_id) for row in passages.collect()}
    common_pairs = {
        (doc_id, source_id)
        for doc_id, source_id in pairs
        if 100 <= source_id < doc_id < 160
    }
    assert pairs - common_pairs - {(4, 3)} == {(3, 2), (4, 2), (6, 5), (7, 7), (8, 8)}
    assert {doc_id for doc_id, _ in common_pairs} == set(range(101, 160)) and len(
        common_pairs
    ) < 2 * 60


def test_reported_similarity_is_consistent_with_source_text(passages):
    for row in passages.collect():
        target = TEXTS[row.doc_id][row.start : row.end].lower().split()
        source = (
            TEXTS[row.source_doc_id][row.source_start : row.source_end].lower().split()
        )
        assert (
            len(target) == row.n_words >= 40
            and reference_edit_distance(target, source) <= row.edits
            and row.identity >= 0.8
        )


def test_edited_passage_yields_one_span_and_periodic_text_yields_few(passages):
    passages_by_doc = group_records(collect_records(passages), "doc_id")
    assert (
        len(passages_by_doc[3]) == 1
        and passages_by_doc[3][0]["n_words"] >= 116
        and passages_by_doc[3][0]["edits"] >= 8
    )
    assert len(passages_by_doc[8]) <= 2_000 / 40


def test_remove_passages_keeps_first_occurrences(docs, passages):
    cleaned = dict(remove_passages(docs, passages).collect())
    assert [doc_id for doc_id, text in cleaned.items() if COMMON in text] == [100]
    assert (cleaned[2], cleaned[9], cleaned[None], cleaned[200]) == (
        TEXTS[2],
        TEXTS[9],
        PASSAGE,
        "",
    ) and len(cleaned[8]) < 20


def test_finds_passages_at_min_identity_regardless_of_edit_positions(spark):
    # Synthetic passages, with a fifth of their words deliberately substituted, inserted or deleted.
    rng, rows = random.Random(0), []
    for n in range(120):
        size = 50 + n % 3 * 5
        source = [f"w{n}x{i}" for i in range(size)]
        edit_positions = (
            range(2, size, 5) if n < 12 else rng.sample(range(1, size - 1), size // 5)
        )
        shorter = [word for i, word in enumerate(source) if i not in edit_positions]
        replaced = [
            f"q{word}" if i in edit_positions else word for i, word in enumerate(source)
        ]
        pair = [
            (source, replaced),
            (replaced, source),
            (source, shorter),
            (shorter, source),
        ][n % 4]
        for doc_id, passage in zip((n, n + 1_000), pair):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [*words(n % 30, doc_id), *passage, *words(20, -doc_id - 1)]
                    ),
                )
            )
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in actual} == {
        (n + 1_000, n) for n in range(120)
    }


def test_finds_passage_when_shorter_alignment_scores_higher():
    source = list(range(40))
    copy = [-1 if 31 <= word < 39 else word for word in source]
    assert list(align_chain(copy, source, [Match(0, 0, 4)], 40, 0.8)) == [
        (0, 40, 0, 40, 8)
    ]


def test_edited_copy_matches_source_when_all_seeds_first_occur_elsewhere(spark):
    # Synthetic texts with deliberate edits. Doc 13 is the first to contain both ends of doc 14, but its middle differs.
    edited = [*PIECED[:25], "other", *PIECED[26:]]
    head = words(18, 30)
    middle = words(14, 31)
    tail = words(18, 32)
    edited_middle = replace_every_nth_word(" ".join(["x", "x", *middle]), 3).split()[
        2:-1
    ]
    words_by_doc = {
        10: head,
        11: middle,
        12: tail,
        13: [*head, *words(14, 33), *tail],
        14: [*head, *middle, *tail],
    }
    words_by_doc |= {6: [*edited, *words(60, 15)], 15: [*head, *edited_middle, *tail]}
    rows = [(doc_id, TEXTS[doc_id]) for doc_id in (0, 1, 5)] + [
        (n, " ".join(text)) for n, text in words_by_doc.items()
    ]
    result_df = find_repeated_passages(documents(spark, rows)).select(
        "doc_id", "source_doc_id", "n_words", "edits"
    )
    assert sorted(result_df.collect()) == [(6, 5, 50, 1), (15, 14, 49, 6)]


def test_copy_matches_source_when_only_shared_run_first_occurs_in_third_document(spark):
    # Synthetic texts. Each copy has two deliberately changed words near its start or end.
    rows = []
    for n, (edit_positions, shared_slice) in enumerate(
        [((3, 7), slice(8, None)), ((34, 38), slice(34))]
    ):
        source = [f"w{n}x{i}" for i in range(42)]
        copy = [
            f"q{word}" if i in edit_positions else word for i, word in enumerate(source)
        ]
        rows += enumerate(map(" ".join, (source[shared_slice], source, copy)), 10 * n)
    result_df = find_repeated_passages(documents(spark, rows)).select(
        "doc_id", "source_doc_id", "n_words", "edits"
    )
    assert sorted(result_df.collect()) == [(2, 1, 42, 2), (12, 11, 42, 2)]


def test_links_between_boilerplate_texts_approximate_all_pairs_alignment(spark):
    # Synthetic pages consisting mostly of boilerplate lines, plus deliberately edited copies of some of them.
    rng = random.Random(0)
    lines = [words(6 + n % 9, f"line {n}") for n in range(40)]
    texts = [
        [
            w
            for line in rng.sample(lines, 5)
            for w in (*line, *words(n % 3, rng.random()))
        ]
        for n in range(100)
    ]
    for n in range(100):
        copy = list(rng.choice(texts))
        for edit in range(rng.randint(1, 9)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + rng.randint(0, 1)] = [f"q{n}x{edit}"] * rng.randint(0, 1)
        texts.append(copy)
    actual = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    labels = np.arange(len(texts))
    for row in actual:
        labels[labels == labels[row.doc_id]] = labels[row.source_doc_id]
    expected = list(reference_links(texts))
    assert (
        len(expected) > 150
        and np.mean(
            [labels[doc_id] == labels[source_id] for doc_id, source_id in expected]
        )
        >= 0.95
    )
    assert len({row.doc_id for row in actual} ^ {doc_id for doc_id, _ in expected}) <= 5


def test_shared_byline_yields_few_matches_per_page(spark, monkeypatch):
    original_later_matches = fuzzy_passages.later_matches
    match_counts = []

    def spy_later_matches(*args):
        match_counts.append((matches_df := original_later_matches(*args)).count())
        return matches_df

    def make_page(n):
        body = [f"w{n}x{i}" for i in range(60)]
        return " ".join(
            [
                *body[:30],
                f"this page was written by name{n} and all rights are reserved",
                *body[30:],
            ]
        )

    monkeypatch.setattr(fuzzy_passages, "later_matches", spy_later_matches)
    assert find_repeated_passages(
        documents(spark, [(n, make_page(n)) for n in range(1_000)])
    ).isEmpty()
    assert 0 < match_counts[0] <= 2 * 1_000


def test_remove_passages_only_edits_searched_text_for_duplicate_id(spark):
    docs = documents(spark, [(1, "a first text"), (1, "a second text"), (2, None)])
    passages = spark.createDataFrame([(1, 2, 8)], "doc_id long, start long, end long")
    assert sorted(remove_passages(docs, passages).collect()) == [
        (1, "a second text"),
        (1, "a text"),
        (2, ""),
    ]


def test_removes_long_single_word_runs_without_pairing_all_positions(spark):
    docs = documents(spark, [(doc_id, "again " * 3_000) for doc_id in range(3)])
    cleaned = dict(remove_passages(docs, find_repeated_passages(docs)).collect())
    assert [cleaned[doc_id].split() for doc_id in range(3)] == [["again"], [], []]


def test_empty_table_has_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_emits_only_duplicate_keys_and_hot_key_does_not_skew_shards():
    keys = np.zeros(30_000, seed_pairs._KEY)
    keys["key"], keys["doc_id"] = np.random.default_rng(0).integers(
        -(2**63), 2**63, len(keys)
    ), np.arange(len(keys))
    (
        keys["key"][::3],
        keys["key"][[1, 29_998]],
        keys["key"][[2, 5]],
        keys["key"][[4, 7, 20_000]],
    ) = (7, -8, 9, 1 << 40)
    partitioned = pa.Table.from_batches(
        seed_pairs._partition_keys(batch, 16) for batch in np.split(keys, 3)
    )
    shards = [
        partitioned.filter(partitioned["shard"].to_numpy() == shard)
        for shard in range(16)
    ]
    ids_by_shard = [
        seed_pairs._find_duplicate_keys(rows)["doc_id"].to_pylist() for rows in shards
    ]
    assert sorted(sum(ids_by_shard, [])) == sorted(
        [*range(0, 30_000, 3), 1, 29_998, 2, 5, 4, 7, 20_000]
    )
    assert partitioned.num_rows == 3 * 16 and max(map(len, ids_by_shard)) < 700


def test_filtering_matches_in_multiple_passes_gives_same_passages(
    docs, passages, monkeypatch
):
    monkeypatch.setattr(passage_seeds, "_waves", lambda *_: 2)
    assert sorted(find_repeated_passages(docs).collect()) == sorted(passages.collect())
