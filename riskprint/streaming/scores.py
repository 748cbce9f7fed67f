"""Streaming jobs over the live score log, which is delivered at least once and out of order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from riskprint.functions.basic import day_of, is_finite
from riskprint.functions.scores import (
    bin_index,
    histogram_counts,
    population_stability_index,
)
from riskprint.operators import drift
from riskprint.operators.joins import lookup_table
from riskprint.operators.ranking import SCORE
from riskprint.sources import files, tables
from riskprint.sources.completion import run_once
from riskprint.streaming.runtime import (
    TriggerConfig,
    RunningJob,
    start_upsert_stream,
    read_file_stream,
)


def read_score_stream(
    spark: SparkSession, source: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the score log as a stream, keeping only finite scores. Duplicates are not removed."""
    return read_file_stream(
        spark, [source], tables.TABLE_SCHEMAS["score_log"], trigger_config
    ).filter(is_finite(SCORE))


def _deduplicate_scores(scores_df: DataFrame) -> DataFrame:
    """Deduplicate by ``score_id``, however far apart the duplicates arrive.

    Streaming deduplication shuffles all duplicates of a score to one task. Deduplicating each Arrow batch
    before the shuffle prevents a burst of redeliveries from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["score_id"], return_index=True)[1])

    return scores_df.mapInArrow(deduplicate_batches, scores_df.schema).dropDuplicates(
        ["score_id"]
    )


def track_latest_scores(
    spark: SparkSession,
    source: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Upsert the latest score and the score count (``scores``) per application and model. Ties go to the higher ``score_id``."""
    scores_df = _deduplicate_scores(
        read_score_stream(spark, source, trigger_config).filter(
            col("apply_no").isNotNull()
        )
    )
    keys = ["apply_no", "model_name"]
    latest_df = scores_df.groupBy(*keys).agg(
        F.max(struct("scored_at", "score_id", SCORE)).alias("latest"),
        count("*").alias("scores"),
    )
    return start_upsert_stream(
        latest_df.select(*keys, "latest.score_id", f"latest.{SCORE}", "scores"),
        keys,
        output_dir,
        trigger_config,
    )


def monitor_drift(
    spark: SparkSession,
    source: str,
    expected_df: DataFrame,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    num_bins: int = drift.DEFAULT_BINS,
) -> RunningJob:
    """Upsert each model's daily ``psi`` against its scores in ``expected_df``; it is null for a model with no baseline.

    The baseline is saved on the first run and reused afterwards, because the running counts are
    only valid for its bin edges. A new baseline requires a new ``output_dir``.
    """
    baseline_dir = files.join(output_dir, "baseline")
    baseline_path = files.join(baseline_dir, "table")

    def save_baseline() -> dict[str, str]:
        saved_df = tables.write_table(
            drift.baseline(expected_df, ["model_name"], SCORE, num_bins), baseline_path
        )
        return {"schema": saved_df.schema.toDDL()}

    schema = run_once(
        spark, baseline_dir, f"{num_bins} bins", [baseline_path], save_baseline
    ).report["schema"]
    baseline_df = lookup_table(spark.read.schema(schema).parquet(baseline_path))
    scores_df = _deduplicate_scores(
        read_score_stream(spark, source, trigger_config).drop("apply_no")
    ).join(baseline_df, "model_name", "left")
    daily_psi_df = (
        scores_df.withColumn("bin_no", bin_index(SCORE, "edges", num_bins))
        .groupBy(
            "model_name", day_of("scored_at").alias("scored_on"), "expected_counts"
        )
        .agg(
            count("*").alias("n"), histogram_counts("bin_no", num_bins).alias("counts")
        )
        .select(
            "model_name",
            "scored_on",
            "n",
            population_stability_index("expected_counts", "counts").alias("psi"),
        )
    )
    return start_upsert_stream(
        daily_psi_df, ["model_name", "scored_on"], output_dir, trigger_config
    )
