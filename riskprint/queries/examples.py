"""Queries that split, pad and mask encoded lists to build unlabelled model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from riskprint.functions.sequences import (
    framed,
    truncate_tokens,
    pad_sequence,
    padding_mask,
    token_count,
)
from riskprint.operators import examples, list_profiles
from riskprint.operators.labels import TRAIN, VAL
from riskprint.operators.splits import split_by_key
from riskprint.plans.data_sets import prepare_pretraining_sets
from riskprint.session import new_scratch_path
from riskprint.sources.saved_sets import load_sets
from riskprint.sources.tables import read_table, repartition_input, table_path
from riskprint.tokens import PAD, TOKENS_COL


def _read_encoded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_lists")


def pretrain_prepare_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 70/30 random train/validation split of the lists and return both sets."""
    datasets = prepare_pretraining_sets(
        spark,
        table_path(data_dir, "encoded_lists"),
        new_scratch_path(spark, "pretraining-sets"),
    )
    return load_sets(spark, datasets.folder, TRAIN, VAL).select(
        "apply_no", col(TOKENS_COL).alias("sequence"), "split"
    )


def stable_application_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applications roughly 70/30 by key, so that assignments stay stable as the table grows."""
    applications_df = (
        _read_encoded_lists(spark, data_dir)
        .groupBy("apply_no")
        .agg(count("*").alias("lists"))
    )
    return applications_df.withColumn("split", split_by_key("apply_no"))


def pad_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each list's ``input_ids`` (CLS, most recent apps, SEP, padding) and its attention mask."""
    return examples.padded_examples(_read_encoded_lists(spark, data_dir)).select(
        "apply_no", "input_ids", "attention_mask"
    )


def default_attention_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the attention mask from token IDs alone, and count the real positions it masks as padding."""
    inputs_df = _read_encoded_lists(spark, data_dir).select(
        "apply_no", framed(truncate_tokens(TOKENS_COL)).alias("input_ids")
    )
    pad_count = token_count("input_ids", PAD)
    return inputs_df.select(
        "apply_no",
        pad_sequence(padding_mask("input_ids"), filler=0).alias("attention_mask"),
        (size("input_ids") - pad_count).alias("attended"),
        pad_count.alias("hidden"),
    )


def mask_validation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build masked-token examples using the fixed validation masks."""
    masked_df = examples.padded_masked_examples(
        repartition_input(_read_encoded_lists(spark, data_dir))
    )
    return masked_df.select("apply_no", "input_ids", "attention_mask", "labels")


def mask_training_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each list's masking targets for ten epochs, resampled per epoch and reproducible across runs."""
    return examples.epoch_masks(
        repartition_input(_read_encoded_lists(spark, data_dir)), range(1, 11)
    ).drop(TOKENS_COL)


def mask_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each epoch's masking rate and 80/10/10 mask/random/keep ratio, as a check before pretraining."""
    return examples.mask_shares(mask_training_epochs(spark, data_dir))


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tokens at each list position, with the share of tokens retained by truncating at that length."""
    return list_profiles.profile_by_position(_read_encoded_lists(spark, data_dir))
