import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import lit

from riskprint.llm import queries
from riskprint.llm.bloom_shards import BLOCK_BYTES
from riskprint.llm.spelling_variants import (
    VariantSearchConfig,
    count_vocabulary,
    group_spellings,
    extract_words,
    generate_candidate_edits,
)
from riskprint.llm.workspace import workspace
from tests.helpers import read_table_records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def reference_tokenize(text):
    return re.findall(
        "[a-z\xc0-\xff]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def is_one_edit_apart(left, right):
    left, right = sorted((left, right), key=len)
    if left == right or len(right) - len(left) > 1:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return (
        left[prefix_length + (len(left) == len(right)) :] == right[prefix_length + 1 :]
    )


def reference_spelling_groups(occurrences, search=VariantSearchConfig()):
    """Group spellings by comparing words that share a prefix or suffix; one edit cannot change both."""
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= search.min_length and n >= search.min_count
    }
    words_by_affix = defaultdict(set)
    affix_length = search.min_length // 2

    def get_affixes(word):
        return word[:affix_length] + "-", "-" + word[len(word) - affix_length :]

    for word in counts:
        for affix in get_affixes(word):
            words_by_affix[affix].add(word)
    neighbors = {
        w: [
            other
            for other in set.union(*map(words_by_affix.get, get_affixes(w)))
            if is_one_edit_apart(w, other)
        ]
        for w in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= search.dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def create_word_counts_df(spark, occurrences):
    words = spark.createDataFrame(
        pa.table({"word": pa.array(occurrences, pa.string())})
    ).repartition(3)
    return words.withColumns(
        dict.fromkeys(("n", "form", "root", "length", "other"), lit("clashes"))
    )


def run_group_spellings(spark, occurrences, search=VariantSearchConfig()):
    return sorted(
        map(
            tuple,
            group_spellings(
                create_word_counts_df(spark, occurrences), search
            ).collect(),
        )
    )


def test_resolves_forms_and_roots_and_breaks_ties(spark):
    chain = {"aaaaa"[:i] + "bbbbb"[i:]: 3 * 2**i for i in range(6)}
    counts = chain | {
        "colour": 3,
        "color": 6,
        "dolour": 6,
        "valour": 5,
        "valor": 9,
        "colr": 50,
        "colours": 2,
    }
    actual = {
        row[0]: row[1:]
        for row in run_group_spellings(
            spark, [*Counter(counts).elements(), None, "", "", ""]
        )
    }
    assert actual["bbbbb"] == ("abbbb", "aaaaa", 3, 1, 6) and actual["aaaaa"] == (
        None,
        "aaaaa",
        96,
        1,
        None,
    )
    assert actual["colour"] == ("color", "color", 3, 2, 6) and actual["valour"] == (
        None,
        "valour",
        5,
        1,
        None,
    )
    assert actual.keys() == counts.keys() - {"colr", "colours"}


def test_dense_unicode_vocabulary_matches_reference_with_bounded_bloom_shards(
    spark, monkeypatch
):
    rng, long_word = random.Random(1), "ab" * 20_000
    occurrences = [
        "".join(rng.choices("aab\x00é😀", k=rng.randint(1, 7))) for _ in range(2_500)
    ]
    occurrences += [long_word] * 4 + [
        long_word[1:],
        long_word[:-1] + "é",
        "a" * 900,
        "a" * 901,
    ] * 2
    search = VariantSearchConfig(
        min_length=1, min_count=2, dominance=1.5, max_filter_bytes=7 * BLOCK_BYTES
    )
    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast_values.append(value)
        or original_broadcast(self, value),
    )
    assert run_group_spellings(spark, occurrences, search) == reference_spelling_groups(
        occurrences, search
    )
    assert (
        len(broadcast_values) > 2
        and max(len(filters.part) for filters in broadcast_values) == 7
    )


def test_bloom_filter_false_positives_are_rare_and_removed_by_join(spark):
    rng = random.Random(2)
    unrelated_words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(4_000)
    ]
    search = VariantSearchConfig(min_count=1)
    with workspace(spark, "test") as work:
        vocabulary = work.keep(
            count_vocabulary(create_word_counts_df(spark, unrelated_words), search)
        )
        assert (
            0
            < generate_candidate_edits(work, vocabulary, search).count()
            < len(unrelated_words) / 10
        )
    assert {row[4] for row in run_group_spellings(spark, unrelated_words, search)} == {
        0
    }


def test_extract_words_handles_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE École×b don't\nStraße", "word " * 50_000] * 2
    words = extract_words(
        documents(
            spark, [(index % 5 or None, text) for index, text in enumerate(texts)]
        )
    )
    assert dict(words.groupBy("word").count().collect()) == Counter(
        word for text in texts for word in reference_tokenize(text)
    )


def test_spelling_variants_query_matches_reference(spark, small_dir):
    words = [
        word
        for row in read_table_records(small_dir, "documents")
        for word in reference_tokenize(row["text"])
    ]
    assert sorted(
        map(tuple, queries.spelling_variants(spark, small_dir).collect())
    ) == reference_spelling_groups(words)


def test_empty_input_returns_no_rows(spark):
    assert run_group_spellings(spark, []) == []


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError):
        VariantSearchConfig(dominance=1)
