from collections import Counter

from pyspark.sql.functions import lit

from riskprint.llm.spelling_variants import (
    group_spellings,
    extract_words,
    normalize_spellings,
)

# The misspellings in these tests are intentional, synthetic test data.
ROOTS = [
    ("recieve", "receive"),
    ("recieve", "relieve"),
    ("receive", "receive"),
    ("cafée", "café"),
    ("other", None),
]


def run_respell(spark, rows, build_roots=None):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        dict.fromkeys(("word", "root", "digest", "changes"), lit("clashes"))
    )
    roots = (
        build_roots(docs)
        if build_roots
        else spark.createDataFrame(ROOTS, "word string, root string")
    )
    return Counter(map(tuple, normalize_spellings(docs, roots).collect()))


def test_replaces_whole_words_and_preserves_case(spark):
    cases = [
        (
            1,
            "Recieve, RECIEVE;\nrecieve-recieves 😀cafée",
            "Receive, RECEIVE;\nreceive-recieves 😀café",
            4,
        ),
        (1, "receive other", "receive other", 0),
        *[(None, "recieve", "receive", 1)] * 3,
        (2, None, "", 0),
        (3, "", "", 0),
        (4, "we recieve " * 100_000, "we receive " * 100_000, 100_000),
    ]
    assert run_respell(spark, [case[:2] for case in cases]) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_normalizes_spellings_using_groups_from_same_corpus(spark):
    rows = [(1, "colour " * 12), (2, "color " * 6), (3, "Kolor " * 3)]
    actual = run_respell(spark, rows, lambda docs: group_spellings(extract_words(docs)))
    assert sorted(actual) == [
        (1, "colour " * 12, 0),
        (2, "colour " * 6, 6),
        (3, "Colour " * 3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not run_respell(spark, [])
