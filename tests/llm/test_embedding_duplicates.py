import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from riskprint.llm import embedding_duplicates
from riskprint.llm.centring import MAX_ANGLE, estimate_centre, recentre_vectors
from riskprint.llm.embedding_duplicates import CapSearchConfig, embedding_components
from riskprint.llm.product_codes import (
    FILTERS_PER_CODE,
    ProductCode,
    design_codes,
    compute_filter_keys,
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity with the original."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, rows, element_type=pa.float32()):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
    )
    conflicting_columns = dict.fromkeys(
        ("ball", "vector", "values", "kept", "digest"), lit("clashes")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def reference_components(vectors, min_cosine=0.95):
    unit_vectors = unit(vectors.astype(np.float64))
    adjacency, labels = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        len(unit_vectors)
    )
    while (
        (new_labels := np.where(adjacency, labels, len(unit_vectors)).min(axis=1))
        < labels
    ).any():
        labels = new_labels[new_labels]
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("dimension", [2, 20, 64])
def test_list_decoding_matches_brute_force(dimension):
    rng = np.random.default_rng(0)
    code = ProductCode.drawn(dimension, 9, rng)
    unit_vectors = unit(rng.normal(size=(4_000, dimension)))
    first, second, third = code.words
    dot_products = (
        unit_vectors
        @ (first[:, None, None] + second[:, None] + third).reshape(-1, dimension).T
    )
    expected_mask = dot_products > code.height
    assert expected_mask.sum(axis=1).mean() == pytest.approx(FILTERS_PER_CODE, rel=0.25)
    expected_mask[np.arange(len(unit_vectors)), dot_products.argmax(axis=1)] = True
    assert sorted(zip(*code.decode(unit_vectors))) == list(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize(
    ("dimension", "buckets"), [(64, 50), (64, 10**7), (384, 10**4), (3, 100)]
)
def test_pairs_at_min_cosine_share_a_filter_key(dimension, buckets):
    rng = np.random.default_rng(1)
    codes = design_codes(dimension, buckets, 0.95, 0.999, 0)
    vectors = unit(rng.normal(size=(2_000, dimension)))
    key_sets = [
        set(zip(*compute_filter_keys(side, codes)))
        for side in (vectors, rotate_to_cosine(vectors, 0.95, rng))
    ]
    assert len({row for row, _ in key_sets[0] & key_sets[1]}) >= 0.99 * len(
        vectors
    ) and len(key_sets[0]) < 50 * len(vectors)


def test_comparison_count_scales_near_linearly():
    def comparisons_per_vector(count):
        unit_vectors = unit(np.random.default_rng(2).normal(size=(count, 64)))
        _, keys = compute_filter_keys(
            unit_vectors, design_codes(64, count // 48, 0.95, 0.999, 0)
        )
        return (np.unique(keys, return_counts=True)[1] ** 2).sum() / count

    assert comparisons_per_vector(50_000) < 1.7 * comparisons_per_vector(5_000)


def test_components_match_brute_force_for_duplicates_clusters_and_chains(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(400, 32)))
    neighbour = rotate_to_cosine(base_vectors[0], 0.96, rng)
    cluster_specs = [
        (base_vectors[0], 0.995, 300),
        (neighbour, 0.995, 100),
        (base_vectors[1], 0.975, 200),
        (base_vectors[2], 0.99, 20),
    ]
    clusters = [
        rotate_to_cosine(np.tile(centre, (size, 1)), cosine, rng)
        for centre, cosine, size in cluster_specs
    ]
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * base_vectors[3] + np.sin(angles) * rotate_to_cosine(
        base_vectors[3], 0.0, rng
    )
    pairs = rotate_to_cosine(
        base_vectors[100:200], np.tile([[0.949], [0.97]], (50, 1)), rng
    )
    duplicates = [
        np.tile(clusters[0][0], (500, 1)),
        np.tile(clusters[2][0], (3, 1)),
        4 * base_vectors[5:8],
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *clusters, chain, pairs, *duplicates])
    ).astype(np.float32)
    result_df = embedding_components(
        create_embeddings_df(spark, list(enumerate(vectors))),
        CapSearchConfig(recall=1 - 1e-7, tile_size=64),
    )
    assert sorted(result_df.collect()) == reference_components(vectors)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    original_tiled_entries = embedding_duplicates.tiled_entries
    collision_counts = []

    def spy_tiled_entries(*args):
        collision_counts.append(
            (entries_df := original_tiled_entries(*args))
            .groupBy("filter")
            .count()
            .filter("count > 1")
            .count()
        )
        return entries_df

    monkeypatch.setattr(embedding_duplicates, "tiled_entries", spy_tiled_entries)
    cluster = rotate_to_cosine(
        np.tile(unit(rng.normal(size=64)), (20_000, 1)), 0.995, rng
    ).astype(np.float32)
    result_df = embedding_components(
        create_embeddings_df(spark, list(enumerate(cluster)))
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (19_999, 0)
    ] and collision_counts == [0]


def generate_biased_vectors(count, dimension, bias, rng):
    """Generate random unit vectors whose mean has a norm of approximately ``bias``."""
    return unit(
        bias * np.eye(dimension)[0]
        + math.sqrt(1 - bias**2) * unit(rng.normal(size=(count, dimension)))
    )


@pytest.mark.parametrize(
    ("dimension", "min_cosine"), [(2, 0.999), (3, 0.99), (64, 0.95)]
)
def test_recentred_linked_pairs_satisfy_per_vector_cosine_bound(dimension, min_cosine):
    rng = np.random.default_rng(5)
    centre = np.eye(dimension)[0] * (
        1 - math.sqrt(2 - 2 * min_cosine) / math.sin(MAX_ANGLE)
    )
    vectors = np.vstack(
        [
            generate_biased_vectors(20_000, dimension, bias, rng)
            for bias in (0, 0.8, 0.99)
        ]
    )
    recentred, bounds = recentre_vectors(centre, vectors, min_cosine)
    recentred_neighbours, _ = recentre_vectors(
        centre, rotate_to_cosine(vectors, min_cosine, rng), min_cosine
    )
    assert (
        -1e-9 < ((recentred * recentred_neighbours).sum(axis=1) - bounds).min() < 1e-3
    )
    assert bounds.min() >= math.cos(MAX_ANGLE) - 1e-3


@pytest.mark.parametrize(
    ("lean", "min_cosine", "reached"),
    [(0.3, 0.95, 0.3), (0.9, 0.95, 0.553), (0.5, 0.7, 0)],
)
def test_centre_is_mean_clamped_by_max_angle(lean, min_cosine, reached):
    centre = estimate_centre(
        generate_biased_vectors(2_000, 64, lean, np.random.default_rng(8)), min_cosine
    )
    assert centre == pytest.approx(np.eye(64)[0] * reached, abs=0.01)


def test_large_near_duplicate_cluster_does_not_shift_centre():
    rng = np.random.default_rng(6)
    sample = np.vstack(
        [
            generate_biased_vectors(1_300, 64, 0, rng),
            generate_biased_vectors(700, 64, 0.995, rng),
        ]
    )
    assert not (centre := estimate_centre(sample, 0.95)).any()
    assert set(recentre_vectors(centre, sample, 0.95)[1]) == {0.95}


def test_centring_biased_vectors_preserves_links_and_reduces_comparisons(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    original_tiled_entries = embedding_duplicates.tiled_entries
    comparison_counts = []

    def spy_tiled_entries(work, points, search):
        bucket_sizes_df = points.select(explode("filters")).groupBy("col").count()
        comparison_counts.append(
            bucket_sizes_df.selectExpr("sum(count * count)").first()[0]
        )
        return original_tiled_entries(work, points, search)

    monkeypatch.setattr(embedding_duplicates, "tiled_entries", spy_tiled_entries)
    base_vectors = generate_biased_vectors(10_000, 64, 0.8, rng)
    vectors = np.vstack(
        [base_vectors, rotate_to_cosine(base_vectors[:2_000], 0.9501, rng)]
    ).astype(np.float32)
    rows = sorted(
        embedding_components(
            create_embeddings_df(spark, list(enumerate(vectors)))
        ).collect()
    )
    links = {(row.component_id, row.vec_id) for row in rows if not row.kept}
    assert (
        links <= {(n, n + len(base_vectors)) for n in range(2_000)}
        and len(links) >= 0.995 * 2_000
    )
    assert sum(row.n_links for row in rows) == 2 * len(links)
    _, uncentred_keys = compute_filter_keys(
        vectors, design_codes(64, len(vectors) // 48, 0.95, 0.999, 0)
    )
    assert (
        comparison_counts[0]
        < (np.unique(uncentred_keys, return_counts=True)[1] ** 2).sum() / 4
    )


def test_handles_edge_case_vectors_and_ids(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
        [-2.0],
    ]
    rows = [
        *enumerate(singletons),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, None),
        (11, [1e300, 1.0]),
    ]
    # The last two vectors have a cosine similarity of exactly 19/20.
    rows += [
        (12, [1e-300, 0.0]),
        (20, [3.0]),
        (21, [5.0]),
        (30, [1.0, 0, 0, 0, 0]),
        (31, [19.0, 6, 1, 1, 1]),
    ]
    result_df = embedding_components(
        create_embeddings_df(spark, rows, pa.float64())
    ).select("vec_id", "n_links", "component_id")
    expected_linked = [
        (10, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
        (20, 1, 20),
        (21, 1, 20),
        (30, 1, 30),
        (31, 1, 30),
    ]
    assert (
        sorted(result_df.collect())
        == [(n, 0, n) for n in range(len(singletons))] + expected_linked
    )


def test_empty_table_has_no_components(spark):
    assert embedding_components(create_embeddings_df(spark, [])).isEmpty()
