"""App embeddings learned from co-occurrence in installed-app lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from riskprint.functions.sequences import distinct_app_tokens
from riskprint.model.batches import Ragged, matrix_to_vectors, batch_by_width
from riskprint.operators.task_sums import MaterialisedBatches
from riskprint.tokens import TOKENS_COL

# Every task holds the full embedding matrix in memory, so cap its number of elements.
MAX_VECTOR_VALUES = 1 << 26

# Additive smoothing for app counts, so that chance co-occurrences of very rare apps do not dominate the dimensions.
COUNT_PRIOR = 5


def train_app_vectors(
    lists: DataFrame, size: int = 128, num_iterations: int = 3, seed: int = 42
) -> DataFrame:
    """Return each known ``token`` with the number of ``lists`` that contain it and a unit-length ``vector``.

    Apps that are installed together get similar vectors. The vectors span the leading eigenvectors of the
    app-by-app co-occurrence matrix, normalised by list length and app frequency and centred on the counts
    expected under independence (correspondence analysis). They are computed by subspace iteration
    (Halko et al. 2011). The matrix is never materialised: each iteration averages a list's vectors and adds
    the mean back to that list's apps, which is linear in the list length.
    """
    apps_df = lists.select(distinct_app_tokens(TOKENS_COL).alias("apps"))
    max_apps = MAX_VECTOR_VALUES // size
    counts_df = (
        apps_df.select(explode("apps").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("lists"))
    )
    app_counts = counts_df.limit(max_apps + 1).toArrow().sort_by("token")
    if app_counts.num_rows > max_apps:
        raise ValueError(
            f"vectors of {size} values can be learned for at most {max_apps:,} apps"
        )

    tokens = app_counts["token"].to_numpy()
    counts = app_counts["lists"].to_numpy()[:, None]
    scale = 1 / np.sqrt(counts + COUNT_PRIOR)
    initial_vectors = np.random.default_rng(seed).normal(size=(len(tokens), size))
    batches = MaterialisedBatches(apps_df)
    vectors = initial_vectors
    for _ in range(num_iterations if len(tokens) else 0):
        basis = np.zeros_like(vectors)
        basis[:, : len(tokens)] = np.linalg.qr(vectors)[0] * scale
        expected = counts * (counts.T @ basis) / counts.sum()
        observed = batches.sum(
            _sum_list_means_by_app, (tokens, basis.astype(np.float32)), basis.shape
        )
        vectors = (observed - expected) * scale
    # Add jitter so that an app with no co-occurrence signal (e.g. the only app) still gets its own non-zero vector.
    vectors = vectors + 1e-12 * initial_vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return lists.sparkSession.createDataFrame(
        app_counts.append_column(
            "vector", matrix_to_vectors(vectors.astype(np.float32))
        )
    )


def _sum_list_means_by_app(
    batch: pa.RecordBatch, known: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """For each app, sum the mean vectors of the lists that contain it."""
    (tokens, vectors), app_lists = known, Ragged(batch["apps"])
    app_indices = tokens.searchsorted(app_lists.values)
    means = (
        _group_sums(vectors, app_indices, app_lists.lengths)
        / np.maximum(app_lists.lengths, 1, dtype=np.float32)[:, None]
    )
    return _group_sums(
        means,
        app_lists.row_numbers()[app_indices.argsort()],
        np.bincount(app_indices, minlength=len(tokens)),
    )


def _group_sums(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` by group. ``row_indices`` holds each group's row indices, concatenated in order."""
    starts = np.cumsum(group_sizes) - group_sizes
    sums = np.empty((len(group_sizes), matrix.shape[1]), matrix.dtype)
    for groups, size in batch_by_width(group_sizes, len(group_sizes)):
        sums[groups] = matrix[row_indices[starts[groups, None] + np.arange(size)]].sum(
            axis=1
        )
    return sums
