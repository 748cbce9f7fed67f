import math

import numpy as np
import pyarrow as pa
import pytest

from riskprint.llm import approximation_search
from riskprint.llm.approximation_search import build_approximation_file, search

SCHEMA = "vec_id long, vector array<double>, rank string"
VECTORS = np.random.default_rng(0).integers(-9, 10, (600, 6)).astype(float)
VECTORS[::3], VECTORS[20], VECTORS[40, 2:] = VECTORS[0] * 2, 0, 0
INVALID_ROWS = [
    (1_000, None),
    (1_020, [1.0, None]),
    (1_040, [math.nan] * 6),
    (1_060, [math.inf] * 6),
    (None, [99.0] * 6),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = dict(enumerate(VECTORS.tolist())) | {20: [], 40: VECTORS[40, :2].tolist()}
    rows = [
        (*row, "clash")
        for row in [*rows.items(), (0, rows[0]), (1, rows[1]), *INVALID_ROWS]
    ]
    return spark.createDataFrame(spark.createDataFrame(rows, SCHEMA).toArrow())


def sample_queries(vectors_df):
    return vectors_df.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")


@pytest.mark.parametrize(
    ("metric", "bits"), [("inner_product", 1), ("inner_product", 8), ("euclidean", 3)]
)
def test_search_matches_brute_force(vectors, metric, bits):
    result_df = search(
        build_approximation_file(vectors, 3, bits),
        sample_queries(vectors),
        3,
        metric,
        block_values=150,
    )
    expected = []
    for query_id in range(0, 600, 20):
        is_inner_product = metric == "inner_product"
        scores = (
            VECTORS @ VECTORS[query_id]
            if is_inner_product
            else ((VECTORS - VECTORS[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(
                -scores if is_inner_product else scores, kind="stable"
            )
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id], scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:3], 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_scan_prunes_nearly_all_rows(spark):
    points = np.random.default_rng(1).normal(size=(3_000, 16))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3_000), "vector": list(points)})
    )
    index = build_approximation_file(vectors_df, 5)
    queries = pa.table(
        {"query_id": range(50), "vector": list(points[:50]), "ceiling": [math.inf] * 50}
    )
    assert (
        len(
            approximation_search._scan_block(
                index.rows.toArrow(), queries, index.marks, 5, "inner_product"
            )
        )
        < 50 * 20
    )


def test_scan_returns_only_lowest_ids_for_zero_query_vector(vectors):
    index = build_approximation_file(vectors, 5)
    queries = pa.table({"query_id": [2], "vector": [[0.0] * 6], "ceiling": [math.inf]})
    candidates = approximation_search._scan_block(
        index.rows.toArrow(), queries, index.marks, 5, "inner_product"
    )
    assert candidates["vec_id"].to_pylist() == [0, 1, 3, 4, 5]


def test_handles_integer_scores_beyond_double_precision_and_duplicate_ids(spark):
    large_value = float(1 << 28)
    rows = [
        (0, [large_value, 1.0]),
        (1, [large_value, 0.0]),
        (2, [large_value, 1.0]),
        (3, [0.0, 0.5]),
        (3, [large_value, 9.0]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    results = (
        search(build_approximation_file(vectors_df, 5), sample_queries(vectors_df), 5)
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in results] == [
        (2, 2.0**56, 2**56 + 1),
        (1, 2.0**56, 2**56),
        (3, 0.5, None),
    ]


def test_small_or_empty_index_returns_fewer_than_k_results(spark):
    two_row_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA)
        for rows in ([(0, [2.0], ""), (1, [-3.0, 1.0], "")], [])
    )
    assert search(
        build_approximation_file(two_row_df, 5), sample_queries(two_row_df), 5
    ).collect() == [(0, 1, 1, -6, -6)]
    assert search(
        build_approximation_file(empty_df, 5), sample_queries(two_row_df), 5
    ).isEmpty()
