"""Streaming queries. Each runs its job until all available input files are processed and returns the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprint.functions.basic import day_of
from riskprint.operators.labels import OUTCOME
from riskprint.session import new_scratch_path
from riskprint.streaming.landing import StreamingJobs


def stream_encode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming uploads with the saved vocabulary and append each exactly once."""
    return (
        StreamingJobs(spark, data_dir)
        .encode_uploads(new_scratch_path(spark, "encoded-uploads"))
        .finish()
    )


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the default probability of each incoming upload from the extra source using the saved model."""
    jobs = StreamingJobs(spark, data_dir, upload_sources=("uploads_extra",))
    return jobs.score_uploads(new_scratch_path(spark, "upload-scores")).finish()


def stream_vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of out-of-vocabulary apps and flag those frequent enough to be added."""
    return (
        StreamingJobs(spark, data_dir)
        .vocabulary_candidates(new_scratch_path(spark, "candidates"))
        .finish()
    )


def stream_daily_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads, empty lists, over-length lists and unknown apps per day, updating when late data arrives."""
    return (
        StreamingJobs(spark, data_dir)
        .upload_quality(new_scratch_path(spark, "upload-quality"))
        .finish()
    )


def stream_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and revised labels, keeping the latest label for each loan."""
    latest_labels_df = (
        StreamingJobs(spark, data_dir)
        .current_outcomes(new_scratch_path(spark, "outcomes"))
        .finish()
    )
    date_cols = [
        day_of("apply_time").alias("applied_on"),
        day_of("label_time").alias("stated_on"),
    ]
    return latest_labels_df.select("order_id", OUTCOME, *date_cols)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per application and model from a log with at-least-once, out-of-order delivery."""
    return (
        StreamingJobs(spark, data_dir)
        .latest_scores(new_scratch_path(spark, "latest-scores"))
        .finish()
    )


def stream_daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each model's live scores against its backtest scores before the cutoff."""
    return (
        StreamingJobs(spark, data_dir)
        .score_drift(new_scratch_path(spark, "score-drift"))
        .finish()
    )


def stream_score_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live scores to labels recorded within 45 days after scoring, regardless of which side arrives first."""
    return (
        StreamingJobs(spark, data_dir)
        .labelled_scores(new_scratch_path(spark, "labelled-scores"))
        .finish()
    )
