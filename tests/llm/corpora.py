"""Builders for small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from riskprint.llm.tables import SCHEMAS

SYLLABLES = "ba de ki lo mu na pé ri so tü va wen xi yo zur ach".split()
VOCABULARY = [a + b + c for a in ["", *SYLLABLES] for b in SYLLABLES for c in SYLLABLES]
FREQUENCIES = [1 / (rank + 5) for rank in range(len(VOCABULARY))]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "start",
    "size",
    "class_id",
    "owner",
    "row",
    "block",
    "ids",
    "threshold",
    "toxic",
    "sections",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Ünï code İ ẞ \x00 😀 <|endoftext|>",
    "x" * 3_000,
]


def words(count, seed):
    return random.Random(str(seed)).choices(VOCABULARY, FREQUENCIES, k=count)


def generate_text(count, seed):
    return " ".join(words(count, seed))


def replace_every_nth_word(text, n, seed=0):
    """Replace every ``n``-th word of the text with a unique word."""
    return " ".join(
        f"q{seed}x{index}" if index % n == n - 1 else word
        for index, word in enumerate(text.split())
    )


def documents(spark, rows, partitions=2):
    """Build a documents DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    full_rows = [
        (doc_id, text, None if index % 3 == 0 else "en", None, None)
        for index, (doc_id, text) in enumerate(rows)
    ]
    table = spark.createDataFrame(full_rows, SCHEMAS["documents"]).toArrow()
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
    )


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])))
