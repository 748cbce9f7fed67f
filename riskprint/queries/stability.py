"""Score distribution and drift queries, computed per model on finite scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from riskprint.functions.basic import is_before
from riskprint.operators import drift, ordering, sketches
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.operators.ranking import SCORE
from riskprint.operators.breakdowns import deduplicate_scores
from riskprint.session import materialize
from riskprint.sources.tables import read_table

_MODEL_KEY = ["model_name"]


def _read_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_scores")


def _read_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scores(read_table(spark, data_dir, "score_log"))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deciles of each model's backtest scores, including the minimum and maximum."""
    counts_df = ordering.value_counts(
        _read_backtest_scores(spark, data_dir), _MODEL_KEY, SCORE
    )
    deciles_df = ordering.exact_quantiles(counts_df, _MODEL_KEY, SCORE, parts=10)
    return deciles_df.withColumnsRenamed({"step": "decile", SCORE: "score"})


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's backtest scores in ten bins of width 0.1, including empty bins."""
    return drift.histogram(
        _read_backtest_scores(spark, data_dir),
        _MODEL_KEY,
        SCORE,
        [i / 10 for i in range(1, 10)],
    )


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's population stability index (PSI) between backtest scores before and after the cutoff."""
    psi_df = drift.stability(
        _read_backtest_scores(spark, data_dir),
        _MODEL_KEY,
        SCORE,
        is_before("apply_time", OOT_CUTOFF),
    )
    return psi_df.select(*_MODEL_KEY, "n_expected", "n_actual", "psi")


def monthly_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month PSI of each model's live scores."""
    monthly_psi_df = drift.monthly_psi(
        _read_live_scores(spark, data_dir), _MODEL_KEY, SCORE, "scored_at"
    )
    return monthly_psi_df.selectExpr(
        *_MODEL_KEY, "month", "n_actual AS n", "mean_actual AS mean_probs", "psi"
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles of each model's live scores, with a rank error of at most 0.01% of the rows."""
    percentiles_df = sketches.approximate_quantiles(
        _read_live_scores(spark, data_dir), _MODEL_KEY, SCORE, parts=100
    )
    return percentiles_df.select(
        *_MODEL_KEY, col("step").alias("pct"), "n", col(SCORE).alias("score")
    )


def approx_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of live scores across the cutoff using approximate bin edges, for logs too large to sort."""
    is_baseline = is_before("scored_at", OOT_CUTOFF).alias("earlier")
    scores_df = materialize(
        _read_live_scores(spark, data_dir).select(*_MODEL_KEY, SCORE, is_baseline)
    )
    psi_df = drift.approximate_psi(scores_df, _MODEL_KEY, SCORE, col("earlier"))
    with_both_samples_df = psi_df.filter(least("n_expected", "n_actual") > 0)
    return with_both_samples_df.select(
        *_MODEL_KEY, "n_expected", "n_actual", "edges", "psi"
    )
