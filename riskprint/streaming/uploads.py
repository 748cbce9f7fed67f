"""Streaming jobs over incoming uploads. Each stores its checkpoint and output table in its own ``output_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskprint.functions.basic import day_of
from riskprint.functions.sequences import list_length, unknown_count
from riskprint.model.weights import Model
from riskprint.operators.app_counts import MIN_COUNT, vocabulary_candidates
from riskprint.operators.encoding import encode_uploads, parse_uploads_unordered
from riskprint.operators.ranking import SCORE
from riskprint.plans.scoring import score_uploads
from riskprint.sources.tables import UPLOAD_SCHEMA, repartition_input
from riskprint.streaming.runtime import (
    TriggerConfig,
    RunningJob,
    start_append_stream,
    start_upsert_stream,
    read_file_stream,
)
from riskprint.tokens import MAX_LEN, TOKENS_COL
from riskprint.vocabulary import Vocabulary


def read_upload_stream(
    spark: SparkSession, sources: Sequence[str], trigger_config: TriggerConfig
) -> DataFrame:
    return repartition_input(
        read_file_stream(spark, sources, UPLOAD_SCHEMA, trigger_config)
    ).withColumn("uploaded_on", day_of("uploaded_at"))


def encode(
    spark: SparkSession,
    sources: Sequence[str],
    vocabulary: Vocabulary,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append the token IDs of each upload. Malformed text yields an empty list and never fails the stream."""
    encoded_df = encode_uploads(
        read_upload_stream(spark, sources, trigger_config), vocabulary
    )
    return start_append_stream(
        encoded_df.select("apply_no", "uploaded_on", TOKENS_COL),
        output_dir,
        trigger_config,
    )


def score(
    spark: SparkSession,
    sources: Sequence[str],
    vocabulary: Vocabulary,
    model: Model,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append the predicted probability of default for each upload."""
    scored_df = score_uploads(
        read_upload_stream(spark, sources, trigger_config), vocabulary, model
    )
    return start_append_stream(
        scored_df.select("apply_no", "uploaded_on", SCORE), output_dir, trigger_config
    )


def count_candidates(
    spark: SparkSession,
    sources: Sequence[str],
    vocabulary: Vocabulary,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    min_count: int = MIN_COUNT,
) -> RunningJob:
    """Upsert running counts of out-of-vocabulary apps."""
    app_lists_df = parse_uploads_unordered(
        read_upload_stream(spark, sources, trigger_config)
    )
    return start_upsert_stream(
        vocabulary_candidates(app_lists_df, vocabulary, "uploaded_at", min_count),
        ["app"],
        output_dir,
        trigger_config,
    )


def watch_quality(
    spark: SparkSession,
    sources: Sequence[str],
    vocabulary: Vocabulary,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    max_len: int = MAX_LEN,
) -> RunningJob:
    """Upsert daily data quality counts: uploads, empty lists, lists too long for the model, and total and unknown apps."""
    timestamped_df = read_upload_stream(spark, sources, trigger_config).filter(
        col("uploaded_at").isNotNull()
    )
    num_apps = list_length(TOKENS_COL)
    daily_metrics_df = (
        encode_uploads(timestamped_df, vocabulary)
        .groupBy("uploaded_on")
        .agg(
            count("*").alias("uploads"),
            count_if(num_apps == 0).alias("empty_lists"),
            count_if(num_apps > max_len - 2).alias("long_lists"),
            F.sum(num_apps).alias("apps"),
            F.sum(unknown_count(TOKENS_COL)).alias("unknown"),
        )
    )
    return start_upsert_stream(
        daily_metrics_df, ["uploaded_on"], output_dir, trigger_config
    )
