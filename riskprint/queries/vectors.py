"""App and application embeddings, with nearest-neighbour search, clustering and lookalike ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprint.model.weights import EMBEDDINGS
from riskprint.operators.app_vectors import train_app_vectors
from riskprint.operators.application_vectors import (
    find_lookalikes,
    compute_mean_vectors,
    fit_kmeans,
)
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.operators.neighbours import find_nearest_neighbours
from riskprint.session import new_scratch_path
from riskprint.sources.models import load_saved_model
from riskprint.sources.tables import read_table, write_table


def _load_vectors_and_size(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    model = load_saved_model(spark, data_dir, EMBEDDINGS)
    return (
        compute_mean_vectors(read_table(spark, data_dir, "encoded_lists"), model),
        model.architecture.token_size,
    )


def fit_app_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 128-dimensional embedding per app, so that co-occurring apps have similar vectors."""
    return write_table(
        train_app_vectors(read_table(spark, data_dir, "encoded_lists")),
        new_scratch_path(spark, "app-vectors"),
    )


def mean_application_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one vector per application by averaging the saved token embeddings of all its in-vocabulary apps."""
    return _load_vectors_and_size(spark, data_dir)[0]


def similar_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each application; recall is high but not guaranteed to be 100%."""
    return find_nearest_neighbours(*_load_vectors_and_size(spark, data_dir)).drop(
        "comparisons"
    )


def cluster_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's k-means cluster (k=16) and distance to its centroid; save centroids and sizes."""
    clusters = fit_kmeans(*_load_vectors_and_size(spark, data_dir))
    write_table(clusters.centres, new_scratch_path(spark, "segment-centres"))
    return clusters.members


def defaulter_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 recent applications by similarity to past defaulters relative to non-defaulters."""
    return find_lookalikes(
        *_load_vectors_and_size(spark, data_dir),
        read_table(spark, data_dir, "loan_labels"),
        OOT_CUTOFF,
    )
