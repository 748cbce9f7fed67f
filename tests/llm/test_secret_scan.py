import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskprint.llm.character_models import (
    ALPHABET,
    ORDER_WEIGHTS,
    NUM_SYMBOLS,
    fit_character_models,
    interpolate_probabilities,
)
from riskprint.llm.secret_samples import KEY_ALPHABETS, build_labelled_samples
from riskprint.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    words,
)

# All keys and passwords in this module are synthetic test data.
HEX = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS = "AKIAQ7ZX4M2PLW9T"
TOKEN = "tX9vQ2mLp7Rk4ZwYb8Nc"

NON_SECRET_TEXT = """
    getElementsByTagName AbstractSingletonProxyFactoryBean internationalization MAXIMUM_NUMBER_OF_RETRIES
    usr/local/share/applications convert_utf8_to_utf16 well-known-configuration Donaudampfschifffahrt
    XMLHttpRequestUpload responsibilities 4111111111111111 ----------------- backup_2024_01_31
""".split()


@pytest.fixture(scope="module")
def scanner(spark):
    docs = documents(
        spark,
        enumerate(
            [*(generate_text(300, seed) for seed in range(30)), *EDGE_CASE_TEXTS]
        ),
    )
    return SecretScanner(fit_character_models(build_labelled_samples(docs)))


def test_probabilities_are_positive_and_sum_to_one_per_context():
    counts = np.random.default_rng(0).poisson(0.05, (NUM_SYMBOLS,) * 3)
    assert (
        np.allclose(interpolate_probabilities(counts).sum(axis=2), 1)
        and interpolate_probabilities(counts).min() > 0
    )


def test_log_likelihood_ratios_match_reference_markov_models(spark):
    def extract_trigrams(text):
        padded = "^^" + "".join(
            chr(byte) if chr(byte) in ALPHABET else "^" for byte in text.encode()
        )
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    def reference_log_likelihood(samples, text):
        ngram_counts = Counter(
            trigram[start:]
            for sample in samples
            for trigram in extract_trigrams(sample)
            for start in range(3)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        log_likelihood = 0
        for trigram in extract_trigrams(text):
            probs = [1 / NUM_SYMBOLS]
            for ngram in (trigram[2:], trigram[1:], trigram):
                probs.append(
                    (ngram_counts[ngram] + NUM_SYMBOLS * probs[-1])
                    / (context_counts[ngram[:-1]] + NUM_SYMBOLS)
                )
            log_likelihood += math.log2(np.dot(ORDER_WEIGHTS, probs))
        return log_likelihood

    keys = [HEX, ACCESS, TOKEN, TOKEN]
    texts = ["", "a", "getElement", HEX[::-1], TOKEN[3:], "x é.y"]
    rows = [(sample, sample in keys) for sample in (*keys, *NON_SECRET_TEXT)]
    models = fit_character_models(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    expected = [
        reference_log_likelihood(keys, text)
        - reference_log_likelihood(NON_SECRET_TEXT, text)
        for text in texts
    ]
    assert models.score(pa.array(texts)) == pytest.approx(expected)


def test_distinguishes_unseen_keys_from_unseen_identifiers(scanner):
    rng = random.Random(0)
    alphabets = (*KEY_ALPHABETS, string.ascii_letters)
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(50)
    ]
    non_secrets = NON_SECRET_TEXT + [
        "".join(words(4, seed)) for seed in range(100, 400)
    ]
    assert np.mean(list(map(bool, scanner.spans(pa.array(keys))))) > 0.97
    assert [
        text
        for text, spans in zip(non_secrets, scanner.spans(pa.array(non_secrets)))
        if spans
    ] == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é😀 Token = "{HEX}"', [("assign", 12, 44), ("hex", 12, 44)]),
        ("API_KEY:'changeme' password=short", [("assign", 9, 17)]),
        ("secret=token=abcdefgh", [("assign", 7, 21)]),
        ("ſecret=abcdefgh toKen\t=abcdefgh", []),
        (f"{ACCESS} {ACCESS[:-1]}", [("access", 0, 16)]),
        (f"ü {TOKEN}.", [("random", 2, 22)]),
        (HEX[:-1], [("random", 0, 31)]),
    ],
)
def test_spans_report_secret_kind_and_offsets(scanner, text, expected):
    assert [
        span[:3] for span in scanner.spans(pa.array(["ö first", text]))[1]
    ] == expected


def test_scans_and_redacts_full_text_of_every_row(spark, scanner):
    long_text = generate_text(40_000, 1)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None)]
    docs = documents(
        spark,
        [*clean_rows, (None, f"token={HEX} and {TOKEN}"), (9, f"{long_text} {ACCESS}")],
    )
    counts = [
        (row.doc_id, len(row.secrets)) for row in find_secrets(docs, scanner).collect()
    ]
    assert sort_by_id(counts) == sort_by_id(
        [(doc_id, 0) for doc_id, _ in clean_rows] + [(None, 3), (9, 1)]
    )
    redacted_df = redact_secrets(docs, scanner)
    expected = [
        *clean_rows,
        (None, "token=[SECRET] and [SECRET]"),
        (9, f"{long_text} [SECRET]"),
    ]
    assert redacted_df.columns == docs.columns and sort_by_id(
        redacted_df.select("doc_id", "text").collect()
    ) == sort_by_id(expected)


def test_detects_only_known_patterns_when_a_training_class_is_missing(spark):
    samples = spark.createDataFrame(
        [("word", False), (None, True), ("x1", None)],
        "sample string, is_random boolean",
    )
    untrained_scanner = SecretScanner(fit_character_models(samples))
    assert untrained_scanner.spans(pa.array([TOKEN, HEX])) == [[], [("hex", 0, 32, 0)]]
    assert find_secrets(documents(spark, []), untrained_scanner).isEmpty()
