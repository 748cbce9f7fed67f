import math
import re
from collections import Counter, defaultdict

import pytest

from riskprint.llm.suffix_tree_model import fit_suffix_tree, score_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

END_TOKEN = " "
PHRASES = ["the red fox runs far", "one red fox sleeps here", "a grey fox hides"]
TRAINING_TEXTS = [
    f"{generate_text(4, seed)} {PHRASES[seed % 3]} {generate_text(seed % 3, -seed)}"
    for seed in range(150)
] + EDGE_CASE_TEXTS * 4


def tokens(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ] + [END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_count=3, min_divergence=4.0, discount=0.75):
        self.depth = depth
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for token, context in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.predicted = {
            context: [word for word in counts if counts[word] >= min_count]
            for context, counts in self.after.items()
        }
        self.states = {()}
        for context, predicted in self.predicted.items():
            if (
                context
                and predicted
                and self.divergence(context) >= min_divergence * len(predicted)
            ):
                self.states |= {context[start:] for start in range(len(context))}

    def steps(self, text):
        stream = [END_TOKEN, *tokens(text)]
        return [
            (stream[i], tuple(stream[max(i - self.depth, 0) : i]))
            for i in range(1, len(stream))
        ]

    def divergence(self, context):
        counts = self.after[context]
        backoff_counts = self.after[context[1:]]
        predicted = self.predicted[context]
        observed_counts = [counts[word] for word in predicted]
        expected_probs = [
            (
                backoff_counts[word] / backoff_counts.total()
                if context[1:]
                else self.chance(word, ())
            )
            for word in predicted
        ]
        cells = zip(
            [*observed_counts, counts.total() - sum(observed_counts)],
            [*expected_probs, 1 - sum(expected_probs)],
        )
        return sum(
            count * math.log(count / counts.total() / prob)
            for count, prob in cells
            if count
        )

    def chance(self, word, state):
        counts = self.after[state]
        if not state:
            return (counts[word] + 1) / (counts.total() + len(counts) + 1)
        if word in self.predicted[state]:
            return (counts[word] - self.discount) / counts.total()
        leftover_mass, backoff_mass = (
            1 - sum(self.chance(w, s) for w in self.predicted[state])
            for s in (state, state[1:])
        )
        return leftover_mass / backoff_mass * self.chance(word, state[1:])

    def figures(self, text):
        token_states = [
            (
                token,
                max(
                    (
                        context[start:]
                        for start in range(len(context) + 1)
                        if context[start:] in self.states
                    ),
                    key=len,
                ),
            )
            for token, context in self.steps(text)
        ]
        return (
            len(token_states),
            sum(token in self.after[()] for token, _ in token_states),
            sum(math.log10(self.chance(token, ())) for token, _ in token_states),
            sum(math.log10(self.chance(*token_state)) for token_state in token_states),
            sum(len(state) for _, state in token_states) / len(token_states),
        )


def test_reference_tree_has_normalized_states_at_every_depth():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert {("the", "red", "fox"), ("red", "fox"), ("fox",)} <= reference.states and (
        "fox",
        "runs",
    ) not in reference.states
    for state in reference.states:
        assert sum(
            reference.chance(word, state) for word in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_tree(spark):
    texts = [
        *TRAINING_TEXTS[:9],
        "THE Red fox sleeps",
        "unseen grey fox runs far",
        generate_text(60_000, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a grey fox")]
    tree = fit_suffix_tree(
        documents(spark, enumerate(TRAINING_TEXTS)), min_count=3, block_bytes=4_000
    )
    actual = sort_by_id(
        score_texts(documents(spark, rows), tree, block_bytes=300).collect()
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert (tree.tokens, tree.vocabulary) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )
    assert list(map(tuple, actual)) == [
        pytest.approx((doc_id, *reference.figures(text)))
        for doc_id, text in sort_by_id(rows)
    ]


def test_tree_fitted_on_empty_corpus_returns_zero_scores(spark):
    tree = fit_suffix_tree(documents(spark, []), max_depth=1)
    assert score_texts(documents(spark, [(1, "a b")]), tree).collect() == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert score_texts(documents(spark, []), tree).isEmpty()
