import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprint.llm.decontamination import (
    LeakCriteria,
    ItemIndex,
    SubsequenceMatcher,
    drop_contaminated,
    find_leaks,
)
from riskprint.llm.latent_space import LsaConfig, split_passages, fit_latent_space
from riskprint.llm.leak_candidates import PassageIndex, lcs_upper_bounds
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    replace_every_nth_word,
    generate_text,
    words,
)

SMALL_REDUCTION = LsaConfig(term_bits=10, rank=32)


def reference_lcs(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1], row.index(row[-1])


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=40))
def test_longest_common_subsequence(left, right):
    assert SubsequenceMatcher(left).longest(right) == reference_lcs(left, right)


def test_batched_lcs_upper_bounds_match_reference_lcs():
    rng = np.random.default_rng(0)
    text, items = rng.integers(2, 9, (2, 400)).astype(np.uint16)
    (starts, item_starts), sizes = rng.integers(200, size=(2, 200)), rng.integers(
        1, 90, 200
    )
    ends = starts + np.arange(200)
    expected = [
        reference_lcs(text[a:b], items[c : c + n])[0]
        for a, b, c, n in zip(starts, ends, item_starts, sizes)
    ]
    assert (
        lcs_upper_bounds(text, starts, ends, items, item_starts, sizes).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def questions(spark):
    """Return synthetic items with a shared prefix, texts containing it or a paraphrased item, and their LSA space."""
    items = [
        f"which of the following {generate_text(15 + seed % 45, seed)}"
        for seed in range(2_000)
    ]
    texts = [
        f"{generate_text(150, -n - 1)} which of the following {generate_text(150, n + 10_000)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n, -n - 100)} {replace_every_nth_word(items[n], 3)}"
        for n in range(20)
    ]
    space = fit_latent_space(
        *(documents(spark, enumerate(corpus)) for corpus in (texts, items))
    )
    return pa.array(items), pa.array(texts), space


def test_passage_index_matches_dense_search_with_few_candidates(questions):
    *corpora, space = questions
    items, texts = (split_passages(corpus, space.reduction) for corpus in corpora)
    text_terms = texts.terms()
    item_terms = items.terms()
    expected = set()
    for text_idx, item_idx in zip(
        *np.nonzero(space.embed(texts) @ space.embed(items).T >= 0.45)
    ):
        weights = space.idf[item_terms[item_idx]].astype(float)
        if (
            weights @ np.isin(item_terms[item_idx], text_terms[text_idx])
            >= 0.3 * weights.sum()
        ):
            expected.add((text_idx, item_idx))
    index = PassageIndex(items, space, 0.45, 0.3)
    assert {
        pair
        for text_idx, item_idx, _ in index.search(texts)
        for pair in zip(text_idx, item_idx)
    } == expected
    assert (
        20
        < len(expected)
        <= len(index.reachable(texts)[0])
        < len(text_terms) * len(item_terms) / 25
    )


def test_shared_item_prefix_triggers_few_verifications(questions, monkeypatch):
    (items, texts, space), original_best_stretch, calls = (
        questions,
        ItemIndex._best_stretch,
        [],
    )
    monkeypatch.setattr(
        ItemIndex,
        "_best_stretch",
        lambda *args: calls.append(args) or original_best_stretch(*args),
    )
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    actual = ItemIndex(benchmark, space, LeakCriteria()).leaks(texts)
    assert [[leak[0] for leak in leaks] for leaks in actual] == [[]] * 60 + [
        [n] for n in range(20)
    ]
    assert len(calls) < 2 * len(texts)


def test_singular_values_match_dense_svd(spark):
    texts = [generate_text(100, seed) for seed in range(80)]
    config = LsaConfig(term_bits=7, rank=40, power_iterations=4)
    space = fit_latent_space(
        documents(spark, enumerate(texts)), documents(spark, []), config
    )
    counts = np.array(
        [
            np.bincount(row, minlength=129)
            for row in split_passages(pa.array(texts), config).terms()
        ]
    )
    assert np.allclose(
        space.idf[:-1],
        np.log((len(counts) + 2) / ((counts[:, :-1] > 0).sum(axis=0) + 1)),
    )
    matrix = counts * space.idf
    expected = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )
    assert np.allclose(space.singular_values[:10], expected[:10], rtol=0.02)


def test_fit_uses_all_passages_of_large_corpus_and_deduplicates_texts(spark):
    texts = [generate_text(100 + seed % 3, seed) for seed in range(2_500)]
    config = LsaConfig(stride=2, term_bits=6, rank=65)
    docs = documents(spark, enumerate([*texts, *texts[:500], "", None]))
    space = fit_latent_space(docs, documents(spark, []), config)
    terms = split_passages(pa.array(texts), config).terms()
    matrix = (terms[:, :, None] == np.arange(65)).sum(axis=1) * space.idf.astype(float)
    expected = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )
    assert len(terms) > 120_000 and np.allclose(
        space.singular_values[:40], expected[:40], rtol=1e-3
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    items = [generate_text(15 + seed % 45, seed) for seed in range(400)]

    def paraphrase(item):
        question, *suffix = item.rsplit(" ", 4)
        return " ".join([replace_every_nth_word(question, 3), *suffix])

    transforms = [
        str.upper,
        lambda item: replace_every_nth_word(item, 5).replace(" ", ", "),
        paraphrase,
        lambda item: item[:30],
    ]
    texts = [
        f"{generate_text(n % 90, -n - 1)} {transforms[n % 4](item)} {generate_text(60, n + 1_000)}"
        for n, item in enumerate(items)
    ]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark).collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    recall = np.bincount([row.doc_id % 4 for row in leaks], minlength=4) / 100
    assert recall[0] == 1 and min(recall[1:3]) >= 0.95 and recall[3] == 0
    for leak in (row for row in leaks if row.doc_id % 4 == 0):
        assert texts[leak.doc_id][leak.start : leak.end] == items[leak.doc_id].upper()


def test_latent_search_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [words(20 + seed % 25, seed) for seed in range(60)]

    def paraphrase(item):
        return [word if rng.random() < 0.75 else rng.choice(items[0]) for word in item]

    texts = [[*words(i % 20, -i - 1), *paraphrase(items[i % 60])] for i in range(180)]

    def contains_item(text, item, min_overlap=LeakCriteria().copy_overlap):
        matcher = SubsequenceMatcher(item)
        width = len(item) * 3 // 2
        lcs_length = max(
            matcher.longest(text[i : i + width])[0]
            for i in range(max(len(text) - width, 0) + 1)
        )
        return lcs_length / len(item) >= min_overlap

    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if contains_item(text, item)
    }
    benchmark = spark.createDataFrame(
        enumerate(map(" ".join, items)), "item_id long, text string"
    )
    actual = {
        row[:2]
        for row in find_leaks(
            documents(spark, enumerate(map(" ".join, texts))), benchmark
        ).collect()
    }
    assert len(expected) > 100 and len(actual & expected) >= 0.95 * len(expected)
    assert all(
        contains_item(texts[n], items[m], LeakCriteria().paraphrase_overlap)
        for n, m in actual
    )


def test_partial_match_requires_answer_with_multiple_blocks(spark):
    question = generate_text(30, 1)
    other_question = generate_text(20, 2)
    items = [(1, question, "forty two")] * 2 + [
        (None, other_question, None),
        (3, None, None),
        (4, "two", "two"),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, replace_every_nth_word(question, 3)),
    ]
    contaminated = [
        (None, f"{replace_every_nth_word(question, 3)} Forty-two!"),
        *[(21, f"{generate_text(30_000, 3)} {other_question}")] * 2,
    ]
    docs = documents(spark, clean + contaminated)
    result_df = drop_contaminated(
        docs, benchmark, reduction=SMALL_REDUCTION, answer="solution", block_bytes=250
    )
    assert result_df.columns == docs.columns and sort_by_id(
        result_df.select("doc_id", "text").collect()
    ) == sort_by_id(clean)


def test_finds_exact_span_of_every_short_item_in_large_benchmark(spark):
    items = [generate_text(6 + seed % 5, seed) for seed in range(4_000)]
    texts = [
        f"{generate_text(20 + n % 12, -n - 1)} {item} {generate_text(n % 23, n + 10_000)}"
        for n, item in enumerate(items)
    ]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark).collect()
    true_positives = sum(row.doc_id == row.item_id for row in leaks)
    assert true_positives == len(items)
    assert {
        row.doc_id: texts[row.doc_id][row.start : row.end] for row in leaks
    } == dict(enumerate(items))
    assert len(leaks) == len(items)


def test_very_short_items_require_exact_match_and_ties_return_first_span(spark):
    short_item = "amber quill vortex lumen sable"
    long_item = generate_text(20, 1)
    benchmark = spark.createDataFrame(
        [(1, short_item), (1, long_item), (2, "Zephyr")], "item_id long, text string"
    )
    texts = [
        f"so {short_item} and {generate_text(90, 2)} {short_item} {long_item}",
        short_item.replace("vortex", "vortex and"),
        short_item[6:],
        "zephyr!",
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark, reduction=SMALL_REDUCTION
    ).collect()
    expected = [
        (0, 1, 3, 3 + len(short_item)),
        (0, 1, len(texts[0]) - len(long_item), len(texts[0])),
        (3, 2, 0, 6),
    ]
    assert sorted(row[:4] for row in leaks) == expected


def test_long_quote_is_a_leak_regardless_of_overlap_ratio(spark):
    items = [words(59, 1), words(600, 2)]
    quotes = [
        " ".join(quote)
        for quote in (
            items[0][:40],
            items[0][20:33],
            items[1][300:320],
            items[0][20:32],
        )
    ]
    # Pad with words that appear in no item, so chance matches cannot push a quote over the copy overlap threshold.
    texts = [f"before that {quote} {'and then more ' * 30}" for quote in quotes]
    benchmark = spark.createDataFrame(
        enumerate(map(" ".join, items)), "item_id long, text string"
    )
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark, reduction=SMALL_REDUCTION
    ).collect()
    spans = sorted(
        (row.doc_id, row.item_id, texts[row.doc_id][row.start : row.end])
        for row in leaks
    )
    assert spans == [(0, 0, quotes[0]), (1, 0, quotes[1]), (2, 1, quotes[2])]


def test_detects_paraphrases_with_edits_throughout(spark):
    # Synthetic items, with every third word deliberately replaced in the documents.
    items = [generate_text(15 + seed % 45, seed) for seed in range(180)]
    texts = [
        f"{generate_text(n % 90, -n - 1)} {replace_every_nth_word(item, 3)} {generate_text(60, n + 1_000)}"
        for n, item in enumerate(items)
    ]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark).collect()
    true_positives = sum(row.doc_id == row.item_id for row in leaks)
    assert true_positives == len(items) == len(leaks)


def test_empty_tables_have_no_leaks(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for rows in ([], [(1, generate_text(50, 1))]):
        assert find_leaks(
            documents(spark, rows), benchmark, reduction=SMALL_REDUCTION
        ).isEmpty()
