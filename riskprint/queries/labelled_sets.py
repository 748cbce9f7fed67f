"""Queries over app lists joined to loan labels, split at 1 March 2026 into training and out-of-time sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskprint.functions.sequences import known_count
from riskprint.operators import labels, list_profiles
from riskprint.operators.examples import classifier_examples
from riskprint.operators.labels import OUTCOME, TRAIN, WEIGHT, LabellingConfig
from riskprint.plans.data_sets import examples_from_uploads, prepare_labelled_sets
from riskprint.session import new_scratch_path
from riskprint.sources.saved_sets import load_sets
from riskprint.sources.tables import (
    read_statements_and_lists,
    read_table,
    table_path,
    upload_paths,
)
from riskprint.sources.vocabularies import load_saved_vocabulary
from riskprint.tokens import TOKENS_COL


def _save_and_reload_sets(
    spark: SparkSession, data_dir: str, config: LabellingConfig
) -> DataFrame:
    input_paths = (
        table_path(data_dir, name) for name in ("encoded_lists", "loan_labels")
    )
    datasets = prepare_labelled_sets(
        spark, *input_paths, new_scratch_path(spark, "labelled-sets"), config
    )
    return load_sets(spark, datasets.folder, *config.splits)


def finetune_prepare_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted training set and the out-of-time set, then reload and return both."""
    return _save_and_reload_sets(spark, data_dir, LabellingConfig()).select(
        "order_id", "split", OUTCOME, TOKENS_COL, WEIGHT
    )


def three_way_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training, validation and out-of-time sets.

    January and February 2026 are held out for validation so that model selection does not use the test set.
    """
    splits_df = _save_and_reload_sets(
        spark, data_dir, LabellingConfig(val_cutoff=date(2026, 1, 1))
    )
    return splits_df.select("order_id", "split", OUTCOME, TOKENS_COL)


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's sample weight and its two factors, based on known app count and recency by year."""
    config = LabellingConfig()
    return labels.build_labelled_lists(
        *read_statements_and_lists(spark, data_dir), config, (TRAIN,)
    ).select(
        "order_id",
        known_count(TOKENS_COL).alias("known"),
        config.count_weight().alias("count_weight"),
        config.year_weight().alias("year_weight"),
        WEIGHT,
    )


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-length classifier examples with their labels and sample weights."""
    examples_df = classifier_examples(
        labels.build_labelled_lists(*read_statements_and_lists(spark, data_dir))
    )
    return examples_df.select(
        "order_id", "split", "input_ids", "attention_mask", "labels", "weight"
    )


def raw_uploads_to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write time-split model inputs from raw uploads and loan labels in a single job."""
    examples_df = examples_from_uploads(
        spark,
        upload_paths(data_dir),
        table_path(data_dir, "loan_labels"),
        new_scratch_path(spark, "examples"),
    )
    return examples_df.select("order_id", "split", "input_ids", "attended", "labels")


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and default rate of the training set, the out-of-time set and rows with no timestamp."""
    return labels.compute_split_sizes(*read_statements_and_lists(spark, data_dir))


def label_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many applications the label join matches, drops or duplicates."""
    return labels.audit_label_join(*read_statements_and_lists(spark, data_dir))


def label_maturity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label maturity by application month, to help choose the latest cutoff with reliable labels."""
    return labels.compute_label_maturity(read_table(spark, data_dir, "loan_labels"))


def list_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of list length, known app count and unknown share between the training and out-of-time sets."""
    return list_profiles.compute_feature_drift(
        labels.build_labelled_lists(*read_statements_and_lists(spark, data_dir))
    )


def app_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each app's share of all tokens between the training and out-of-time sets."""
    labelled_df = labels.build_labelled_lists(
        *read_statements_and_lists(spark, data_dir)
    )
    return list_profiles.compute_token_share_drift(
        labelled_df, load_saved_vocabulary(spark, data_dir)
    )


def app_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of the training rows containing each app, and its lift over the overall rate."""
    train_df = labels.build_labelled_lists(
        *read_statements_and_lists(spark, data_dir), splits=(TRAIN,)
    )
    return list_profiles.compute_app_default_rates(
        train_df, load_saved_vocabulary(spark, data_dir)
    )
