from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskprint.llm import near_duplicates
from riskprint.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from riskprint.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import assert_binomial
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    replace_every_nth_word,
    generate_text,
    words,
)


def bag(text):
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def reference_duplicate_classes(texts):
    bags, classes = list(map(bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if classes[i] != classes[j] and jaccard(bags[i], bags[j]) >= 0.8:
            low, high = sorted([classes[i], classes[j]])
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 30, [1] * 20),
        ([1], [3]),
        ([5, 1, 100], [7, 2, 60]),
        ([10**6, 3], [700_000, 300_000]),
        ([4, 9], [4, 9]),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard(one, other):
    elements = np.array([*range(len(one)), *range(len(other))], np.uint64)
    first, second = compute_minhash_signatures(
        Bags(elements, np.array(one + other), np.array([0, len(one), len(elements)])),
        8_192,
    )
    assert_binomial(
        (first == second).sum(),
        8_192,
        jaccard(*(Counter(dict(enumerate(weights))) for weights in (one, other))),
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(300, 1), "a", "go " * 50, ""])
    unbatched = [
        compute_minhash_signatures(build_shingle_bags(texts[i : i + 1], 5), 160)[0]
        for i in range(4)
    ]
    assert np.array_equal(
        compute_minhash_signatures(build_shingle_bags(texts, 5), 160), unbatched
    )


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [
        "go " * 30,
        "go " * 50,
        generate_text(9_000, 1),
        replace_every_nth_word(generate_text(9_000, 1), 40),
        "",
    ]
    actual = weighted_jaccard(
        build_shingle_bags(pa.array(texts), 5), np.array([0, 2]), np.arange(5)
    )
    assert actual.tolist() == [
        [jaccard(bag(texts[i]), bag(text)) for text in texts] for i in (0, 2)
    ]


def test_duplicate_classes_match_brute_force(spark):
    base = generate_text(200, 1)
    passage = generate_text(70, 2)
    long_text = words(400, 3)
    texts = [
        # The first document in these LSH buckets is not a near-duplicate of any of the others.
        replace_every_nth_word(base, 30),
        *(f"{base} {generate_text(22, seed)}" for seed in range(100, 130)),
        *(
            f"{passage} {generate_text(10 + seed % 15, seed)}"
            for seed in range(200, 230)
        ),
        # Each sliding window is a near-duplicate of its adjacent windows only.
        *(
            " ".join(long_text[start : start + 200])
            for start in (60, 0, 100, 40, 80, 20)
        ),
        *[
            "go " * 100,
            "go " * 110,
            "go " * 200,
            generate_text(44, 5),
            generate_text(54, 5),
            generate_text(44, 6),
            generate_text(55, 6),
        ],
        *[generate_text(50, 4), generate_text(50, 4).upper().replace(" ", "\n")] * 15,
        *[
            generate_text(20_000, 7),
            replace_every_nth_word(generate_text(20_000, 7), 100),
            *EDGE_CASE_TEXTS,
        ],
    ]
    docs = documents(spark, [*enumerate(texts), (3, texts[3]), (None, base)])
    actual = sorted(
        near_duplicate_classes(docs, NearDuplicateConfig(tile_documents=12)).collect()
    )
    assert actual == [
        (doc_id, class_id, 1 + (doc_id == 3))
        for doc_id, class_id in enumerate(reference_duplicate_classes(texts))
    ]


def test_templates_and_large_clusters_below_threshold_skip_pairwise_comparison(
    spark, monkeypatch
):
    template = generate_text(174, 1)
    bare_template = generate_text(174, 2)
    prefix = generate_text(174, 3)
    texts = [
        *(f"{template} {generate_text(30, seed)}" for seed in range(100, 160)),
        *(
            f"{prefix} {generate_text(30, cluster_seed)} copy{i}"
            for cluster_seed in (4, 5)
            for i in range(40)
        ),
        # These pages are near-duplicates only of the bare template, which sorts last in all of its buckets.
        *(f"{bare_template} {generate_text(30, seed)}" for seed in range(200, 260)),
        bare_template,
    ]
    probe_ids = []
    original_verified = near_duplicates._verified

    def spy_verified(work, members, *args):
        probe_ids.append({row.doc_id for row in members.filter("probe").collect()})
        return original_verified(work, members, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    actual = sorted(
        near_duplicate_classes(documents(spark, enumerate(texts))).collect()
    )
    assert [row.class_id for row in actual] == reference_duplicate_classes(texts)
    assert min(probe_ids[-1]) >= 140 and len(probe_ids[-1]) < 5


def test_lower_threshold_detects_copies_with_five_percent_of_words_changed(spark):
    # Synthetic texts, plus copies with every 20th to 49th word deliberately replaced.
    texts = [generate_text(300, seed) for seed in range(60)]
    texts += [
        replace_every_nth_word(text, 20 + i, i) for i, text in enumerate(texts[:30])
    ]
    result_df = near_duplicate_classes(
        documents(spark, enumerate(texts)),
        NearDuplicateConfig(threshold=0.5, bands=64, band_size=3),
    )
    assert [row.class_id for row in sorted(result_df.collect())] == [
        *range(60),
        *range(30),
    ]


def test_drop_near_duplicates_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, ""),
        (5, "d"),
        (5, "c"),
        (5, "e"),
        (None, "c"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_by_id(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "a b"),
        (3, None),
        (5, "c"),
        (None, "c"),
    ]


def test_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
