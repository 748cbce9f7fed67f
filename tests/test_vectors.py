from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskprint.operators.app_vectors import train_app_vectors
from riskprint.operators.application_vectors import fit_kmeans
from riskprint.operators.neighbours import (
    NeighbourSearchConfig,
    find_nearest_neighbours,
)
from riskprint.queries import vectors as queries
from riskprint.queries.vectors_sql import MEAN_APPLICATION_VECTORS_SQL
from riskprint.tokens import TOKENS_COL
from tests.helpers import collect_records, run_duckdb_query, read_table_records


def load_application_vectors(data_dir):
    rows = run_duckdb_query(
        f"{MEAN_APPLICATION_VECTORS_SQL} ORDER BY apply_no", data_dir
    )
    return np.array([row["apply_no"] for row in rows]), np.array(
        [row["vector"] for row in rows]
    )


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(
        pa.table(
            {
                "apply_no": np.arange(len(matrix)),
                "vector": np.asarray(matrix, float).tolist(),
            }
        )
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def collect_neighbour_arrays(df, k):
    table = df.toArrow().sort_by([("apply_no", "ascending"), ("rank_no", "ascending")])
    return [
        table[name].to_numpy().reshape(-1, k)
        for name in ("apply_no", "rank_no", "neighbour_no", "similarity")
    ]


def test_similar_applications_has_high_recall(spark, large_dir):
    application_ids, vectors = load_application_vectors(large_dir)
    query_ids, ranks, neighbours, similarities = collect_neighbour_arrays(
        queries.similar_applications(spark, large_dir), 10
    )
    assert (query_ids == application_ids[:, None]).all() and (
        ranks == np.arange(1, 11)
    ).all()
    assert (
        (neighbours != query_ids).all()
        and np.diff(np.sort(neighbours)).all()
        and (np.diff(similarities) <= 0).all()
    )
    unit_vectors = units(vectors)
    true_cosines = np.einsum(
        "ad,and->an",
        unit_vectors,
        unit_vectors[application_ids.searchsorted(neighbours)],
    )
    np.testing.assert_allclose(similarities, true_cosines, atol=1e-12)
    top_k_thresholds = np.sort(unit_vectors[::20] @ unit_vectors.T)[:, [-11]]
    assert np.mean(similarities[::20] >= top_k_thresholds - 1e-9) > 0.95


def test_exhaustive_search_is_exact_with_duplicates_and_split_cells(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 5))
    vectors[::3] = vectors[0]
    _, _, neighbours, _ = collect_neighbour_arrays(
        find_nearest_neighbours(
            create_vectors_df(spark, vectors),
            5,
            4,
            NeighbourSearchConfig(depth=30, block_rows=300),
        ),
        4,
    )
    cosines = (units(vectors) @ units(vectors).T).round(13) - 3 * np.eye(len(vectors))
    assert np.array_equal(neighbours, np.argsort(-cosines, kind="stable")[:, :4])


def test_comparisons_per_vector_stay_roughly_constant_at_10x_scale(spark):
    def measure_mean_comparisons(num_vectors):
        vectors = units(np.random.default_rng(3).normal(size=(num_vectors, 6)))
        result = find_nearest_neighbours(
            create_vectors_df(spark, vectors),
            6,
            5,
            NeighbourSearchConfig(depth=10, cell_rows=100),
        ).toArrow()
        similarities = (
            result.sort_by("apply_no")["similarity"]
            .to_numpy()
            .reshape(num_vectors, 5)[::40]
        )
        assert (
            np.mean(similarities >= np.sort(vectors[::40] @ vectors.T)[:, [-6]] - 1e-9)
            > 0.95
        )
        return np.mean(result["comparisons"].to_numpy())

    assert measure_mean_comparisons(30_000) < 1.4 * measure_mean_comparisons(3_000)


def test_multilevel_search_has_high_recall(spark):
    vectors = units(np.random.default_rng(4).normal(size=(3_000, 4)))
    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, vectors),
        4,
        3,
        NeighbourSearchConfig(cell_rows=10, block_rows=200),
    )
    assert (
        np.mean(
            collect_neighbour_arrays(neighbours_df, 3)[3]
            >= np.sort(vectors @ vectors.T)[:, [-4]] - 1e-9
        )
        > 0.95
    )


def test_neighbours_and_comparisons_are_independent_of_block_size(spark):
    vectors_df = create_vectors_df(
        spark, units(np.random.default_rng(5).normal(size=(500, 5)))
    )
    configs = (
        NeighbourSearchConfig(depth=4, cell_rows=25, block_rows=block_rows)
        for block_rows in (12, 10_000)
    )
    split, unsplit = (
        sorted(find_nearest_neighbours(vectors_df, 5, 3, config).collect())
        for config in configs
    )
    assert (
        split == unsplit
        and len(unsplit) == 1_500
        and max(row.comparisons for row in unsplit) < 500
    )


def test_search_depth_doubles_when_cell_count_grows_16x():
    assert [
        NeighbourSearchConfig().depth_among(num_cells)
        for num_cells in (0, 500, 8_000, 128_000)
    ] == [16, 16, 32, 64]


def test_returns_all_nonzero_neighbours_when_fewer_than_k(spark):
    query_ids, _, neighbours, similarities = collect_neighbour_arrays(
        find_nearest_neighbours(
            create_vectors_df(spark, [[1, 0], [-1, 0], [0, 0], [0, 2]]), 2
        ),
        2,
    )
    assert query_ids[:, 0].tolist() == [0, 1, 3] and neighbours.tolist() == [
        [3, 1],
        [3, 0],
        [0, 1],
    ]
    assert similarities.tolist() == [[0, -1], [0, -1], [0, 0]]


def reference_k_means_cost(vectors, seed):
    centroids = vectors[
        np.random.default_rng(seed).choice(len(vectors), 16, replace=False)
    ]
    for _ in range(100):
        assignments = ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(
            axis=1
        )
        centroids = np.array(
            [
                (
                    vectors[assignments == n].mean(axis=0)
                    if n in assignments
                    else centroids[n]
                )
                for n in range(16)
            ]
        )
    return ((vectors - centroids[assignments]) ** 2).sum()


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
def test_kmeans_cost_is_close_to_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    application_ids, vectors = load_application_vectors(data_dir)
    result = queries.cluster_applications(spark, data_dir).toArrow().sort_by("apply_no")
    clusters = result["cluster_no"].to_numpy()
    assert np.array_equal(result["apply_no"], application_ids) and set(clusters) == set(
        range(16)
    )
    distances = np.linalg.norm(
        vectors[:, None] - [vectors[clusters == n].mean(axis=0) for n in range(16)],
        axis=2,
    )
    np.testing.assert_allclose(
        result["distance"], distances[np.arange(len(clusters)), clusters], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(np.square(result["distance"])) <= 1.2 * min(
        reference_k_means_cost(vectors, seed) for seed in range(10)
    )


def test_kmeans_is_independent_of_partitioning(spark):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(2).normal(size=(300, 3))
    )
    baseline, repartitioned = (
        sorted(fit_kmeans(df, 3, 5).members.drop("distance").collect())
        for df in (vectors_df, vectors_df.repartition(3))
    )
    assert baseline == repartitioned


def test_kmeans_reports_convergence(spark):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(2).normal(size=(300, 3))
    )
    assert (
        fit_kmeans(vectors_df, 3, 5).converged
        and not fit_kmeans(vectors_df, 3, 5, max_passes=2).converged
    )


@pytest.mark.parametrize(("distinct", "expected"), [(1, 1), (3, 3), (5, 4)])
def test_kmeans_leaves_clusters_empty_only_with_too_few_distinct_vectors(
    spark, distinct, expected
):
    vectors = [[0.1, 1]] * 500 + [[0.1 + 1e-9 * step, 1] for step in range(distinct)]
    members = sorted(
        fit_kmeans(create_vectors_df(spark, vectors), 2, clusters=4).members.collect()
    )
    assert {row.cluster_no for row in members} == set(range(expected))
    assert len({row.cluster_no for row in members[:501]}) == 1


def test_cooccurring_apps_have_similar_vectors(spark, large_dir):
    token_sets = [
        {token for token in (row[TOKENS_COL] or [])[:198] if token >= 5}
        for row in read_table_records(large_dir, "encoded_lists")
    ]
    actual = sorted(
        collect_records(queries.fit_app_vectors(spark, large_dir)),
        key=lambda row: (-row["lists"], row["token"]),
    )
    assert {row["token"]: row["lists"] for row in actual} == Counter(
        token for tokens in token_sets for token in tokens
    )
    vectors = np.array([row["vector"] for row in actual])
    assert vectors.shape[1] == 128 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-5
    )
    multi_hot = np.array(
        [[row["token"] in tokens for row in actual[:200]] for tokens in token_sets],
        float,
    )
    affinity = (
        multi_hot.T @ multi_hot / np.outer(multi_hot.sum(axis=0), multi_hot.sum(axis=0))
    )
    nearest = (vectors[:200] @ vectors[:200].T - 3 * np.eye(200)).argmax(axis=1)
    assert np.median(affinity[np.arange(200), nearest]) > np.quantile(
        affinity[np.triu_indices(200, 1)], 0.75
    )


def test_app_without_cooccurrences_gets_unit_vector(spark):
    (row,) = collect_records(
        train_app_vectors(
            spark.createDataFrame(
                [([7, 7, 1],), (None,), ([],)], f"{TOKENS_COL} array<int>"
            ),
            size=4,
        )
    )
    assert (row["token"], row["lists"]) == (7, 1) and np.linalg.norm(
        row["vector"]
    ) == pytest.approx(1)
