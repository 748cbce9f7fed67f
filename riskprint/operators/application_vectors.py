"""Application embeddings, and the clustering and lookalike search built on them."""

from __future__ import annotations

import logging
import math
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from riskprint.functions.basic import array_literal, is_before
from riskprint.functions.scores import has_known_outcome
from riskprint.functions.vectors import distance, dot, is_nonzero, mean_vector, norm
from riskprint.model.batches import matrix_to_vectors
from riskprint.model.weights import Model
from riskprint.operators.joins import lookup_table
from riskprint.operators.labels import OUTCOME
from riskprint.session import materialize
from riskprint.tokens import FIRST_APP_TOKEN, TOKENS_COL

log = logging.getLogger(__name__)

POINTS_PER_TASK = 100_000


def compute_mean_vectors(lists: DataFrame, model: Model) -> DataFrame:
    """Return the count of known ``tokens`` and their mean embedding ``vector`` per ``apply_no``, across all its lists."""
    embeddings = model.tensors()["token"][FIRST_APP_TOKEN:]
    embedding_table = pa.table(
        {
            "token": np.arange(len(embeddings), dtype=np.int32) + FIRST_APP_TOKEN,
            "vector": matrix_to_vectors(embeddings),
        }
    )
    # Safe to broadcast: the model size was validated at load time.
    token_vectors = broadcast(lists.sparkSession.createDataFrame(embedding_table))
    return (
        lists.filter(col("apply_no").isNotNull())
        .select("apply_no", explode(TOKENS_COL).alias("token"))
        .join(token_vectors, "token")
        .groupBy("apply_no")
        .agg(
            F.count("*").alias("tokens"),
            mean_vector("vector", embeddings.shape[1]).alias("vector"),
        )
    )


def find_lookalikes(
    vectors: DataFrame, size: int, statements: DataFrame, cutoff: date, count: int = 100
) -> DataFrame:
    """Return the top ``count`` applications on or after ``cutoff``, ranked by similarity to earlier defaulters.

    ``similarity`` is the cosine similarity to the mean vector of earlier defaulters minus that of earlier
    non-defaulters. The result is empty if either class is empty or the means are equal.
    """
    is_before_cutoff = is_before("apply_time", cutoff)
    outcomes = statements.groupBy(col("order_id").alias("apply_no")).agg(
        F.max(when(is_before_cutoff & has_known_outcome(OUTCOME), col(OUTCOME))).alias(
            "defaulted"
        ),
        bool_or(~is_before_cutoff).alias("recent"),
    )
    joined = materialize(
        vectors.join(outcomes, "apply_no").select(
            "apply_no", "vector", "defaulted", "recent"
        )
    )
    labeled = joined.filter(col("defaulted").isNotNull())
    class_means = dict(
        labeled.groupBy("defaulted").agg(mean_vector("vector", size)).collect()
    )
    direction = (
        np.subtract(class_means[1], class_means[0])
        if len(class_means) == 2
        else np.zeros(size)
    )
    direction_norm = float(np.linalg.norm(direction))

    similarity = dot("vector", "direction", size) / (
        norm("vector", size) * direction_norm
    )
    sort_keys = [desc("similarity"), col("apply_no")]
    candidates = joined.filter(
        col("recent") & is_nonzero("vector") & lit(direction_norm > 0)
    )
    candidates = candidates.withColumn(
        "direction", array_literal(direction.tolist(), "double")
    )
    top_matches = (
        candidates.select("apply_no", similarity.alias("similarity"))
        .orderBy(*sort_keys)
        .limit(count)
    )
    return top_matches.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"),
        "apply_no",
        "similarity",
    )


class KMeansResult(NamedTuple):
    """Each application's ``cluster_no`` and ``distance`` to its centroid, and each cluster's ``size`` and ``centre``.

    ``converged`` is true if k-means converged before reaching the iteration limit.
    """

    members: DataFrame
    centres: DataFrame
    converged: bool


def fit_kmeans(
    vectors: DataFrame,
    size: int,
    clusters: int = 16,
    seed: int = 42,
    max_passes: int = 300,
) -> KMeansResult:
    """Cluster with k-means. Identical vectors share a cluster; empty clusters are reseeded while any can be split."""
    # Seeded initialization depends on partitioning and row order, so derive both from the data alone.
    points = materialize(vectors.select("apply_no", "vector"))
    num_partitions = math.ceil(points.count() / POINTS_PER_TASK)
    converged = True
    if not num_partitions:
        assignments = points.withColumn("cluster_no", lit(0))
    else:
        points = materialize(
            points.repartition(num_partitions, "apply_no").sortWithinPartitions(
                "apply_no"
            )
        )
        features = points.withColumn("features", array_to_vector("vector"))
        model = KMeans(
            k=clusters, seed=seed, maxIter=max_passes, predictionCol="cluster_no"
        ).fit(features)
        assignments = model.transform(features).drop("features")
        converged = model.summary.numIter < max_passes
    if not converged:
        log.warning("the clusters were still moving after %s passes", max_passes)

    def compute_centroids(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.count("*").alias("size"),
            mean_vector("vector", size).alias("centre"),
        ]
        return lookup_table(df.groupBy("cluster_no").agg(*agg_exprs))

    centres = compute_centroids(assignments)
    for empty_cluster in sorted(
        set(range(clusters)) - {row.cluster_no for row in centres.collect()}
    ):
        outlier = _find_replacement_centroid(assignments, centres, size)
        if outlier is None:
            break
        is_outlier = col("vector") == array_literal(outlier, "double")
        assignments = assignments.withColumn(
            "cluster_no", when(is_outlier, empty_cluster).otherwise(col("cluster_no"))
        )
        centres = compute_centroids(assignments)
    members = assignments.join(centres, "cluster_no").withColumn(
        "distance", distance("vector", "centre", size)
    )
    return KMeansResult(
        members.select("apply_no", "cluster_no", "distance"), centres, converged
    )


def _find_replacement_centroid(
    assignments: DataFrame, centres: DataFrame, size: int
) -> list[float] | None:
    """Return the vector farthest from its centroid that can be reassigned without emptying its cluster, if any."""
    farthest = F.max(struct(distance("vector", "centre", size), "vector")).alias(
        "farthest"
    )
    per_cluster = (
        assignments.join(centres, "cluster_no")
        .groupBy("cluster_no")
        .agg(farthest, (F.min("vector") != F.max("vector")).alias("shared"))
    )
    return per_cluster.filter("shared").agg(F.max("farthest")["vector"]).first()[0]
