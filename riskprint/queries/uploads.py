"""Parse, validate and encode raw uploads. Duplicate rows and null application numbers are kept unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprint import cli
from riskprint.functions.app_lists import AppListSchema
from riskprint.functions.basic import day_of
from riskprint.operators.encoding import APP_NAME_COLUMN, encode_uploads, parse_uploads
from riskprint.plans.encoded_store import merge_uploads, open_store
from riskprint.plans.preprocessing import (
    LISTS_TABLE,
    VOCABULARY_FILE,
    audit_uploads,
    preprocess,
)
from riskprint.session import new_scratch_path
from riskprint.sources import files
from riskprint.sources.tables import (
    FIXED_UPLOAD_SOURCES,
    UPLOAD_SOURCES,
    read_table,
    read_uploads,
    upload_paths,
)
from riskprint.sources.vocabularies import load_saved_vocabulary
from riskprint.tokens import TOKENS_COL


def parse_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's app names, newest first. Malformed JSON yields an empty list and null input yields null."""
    return parse_uploads(read_uploads(spark, data_dir)).select(
        "apply_no", APP_NAME_COLUMN
    )


def parse_by_install_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's app display labels, sorted by first install time in ascending order."""
    schema = AppListSchema(
        name_field="appLabel", sort_field="firstInstallTime", descending=False
    )
    return parse_uploads(
        read_uploads(spark, data_dir), schema, output="app_labels"
    ).select("apply_no", "app_labels")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads by source and status. Those that would silently parse as empty are quarantined with a reason."""
    return audit_uploads(
        spark,
        dict(zip(UPLOAD_SOURCES, upload_paths(data_dir))),
        new_scratch_path(spark, "quarantine"),
    )


def encode_with_saved_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each upload with the saved vocabulary so that its token IDs match the saved model."""
    return encode_uploads(
        read_uploads(spark, data_dir), load_saved_vocabulary(spark, data_dir)
    ).select("apply_no", TOKENS_COL)


def preprocess_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from all sources, write it and the encoded lists, then read the lists back."""
    output_dir = new_scratch_path(spark, "preprocessed")
    result = preprocess(
        spark,
        upload_paths(data_dir),
        files.join(output_dir, LISTS_TABLE),
        files.join(output_dir, VOCABULARY_FILE),
    )
    return result.table.select("apply_no", APP_NAME_COLUMN, TOKENS_COL)


def preprocess_from_command_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the two fixed sources by running the ``preprocess`` CLI command with a small vocabulary."""
    output_dir = new_scratch_path(spark, "preprocessed")
    output_path = files.join(output_dir, LISTS_TABLE)
    vocabulary_path = files.join(output_dir, VOCABULARY_FILE)
    path_args = [
        "--data-dir",
        data_dir,
        "--output",
        output_path,
        "--vocab",
        vocabulary_path,
    ]
    cli.run(["preprocess", *path_args, "--min-count", "3", "--max-vocab", "500"], spark)
    return spark.read.parquet(output_path).select("apply_no", TOKENS_COL)


def upsert_encoded_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the fixed sources, upsert the extra source, and return each application's latest list."""
    store = open_store(spark, new_scratch_path(spark, "encoded-store"))
    vocabulary = load_saved_vocabulary(spark, data_dir)
    merge_uploads(
        store, read_uploads(spark, data_dir, FIXED_UPLOAD_SOURCES), vocabulary
    )
    merge_uploads(store, read_table(spark, data_dir, "uploads_extra"), vocabulary)
    return store.read().select(
        "apply_no", day_of("uploaded_at").alias("uploaded_on"), TOKENS_COL
    )
