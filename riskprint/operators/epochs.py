"""Evaluate training runs from the raw model outputs saved after each epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from riskprint.functions.basic import is_finite
from riskprint.functions.scores import (
    is_valid_logit_pair,
    cross_entropy,
    default_probability,
    has_known_outcome,
)
from riskprint.operators.ranking import LABEL, SCORE, auc_metrics, weighted_metrics

# Lower bound on the weighted loss denominator, so that all-zero weights give a loss of 0.
MIN_TOTAL_WEIGHT = 1e-8


def add_scores_from_logits(outputs: DataFrame) -> DataFrame:
    """Keep rows with known ``labels`` and add a score from ``logits``; a scalar is treated as the probability itself."""
    is_two_class = dict(outputs.dtypes)["logits"].startswith("array")
    probability = default_probability("logits") if is_two_class else col("logits")
    return outputs.filter(has_known_outcome(LABEL)).withColumn(SCORE, probability)


def _sample_weight() -> Column:
    return when(is_finite("weight"), col("weight").cast("double")).otherwise(1.0)


def metrics_from_logits(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``auc_metrics`` on the result of ``add_scores_from_logits``."""
    return auc_metrics(add_scores_from_logits(outputs), by)


def weighted_metrics_from_logits(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``weighted_metrics`` from logits. As in the loss, a null or non-finite ``weight`` defaults to 1."""
    return weighted_metrics(add_scores_from_logits(outputs), _sample_weight(), by)


def compute_log_losses(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy ``loss`` and ``weighted_loss`` per group; a null or non-finite ``weight`` defaults to 1."""
    losses = outputs.filter(
        is_valid_logit_pair("logits") & has_known_outcome(LABEL)
    ).select(
        *by,
        cross_entropy("logits", LABEL).alias("_loss"),
        _sample_weight().alias("_weight"),
    )
    weighted_loss = F.sum(col("_weight") * col("_loss")) / greatest(
        F.sum("_weight"), lit(MIN_TOTAL_WEIGHT)
    )
    return losses.groupBy(*by).agg(
        count("*").alias("n"),
        avg("_loss").alias("loss"),
        weighted_loss.alias("weighted_loss"),
    )


def apply_early_stopping(
    epochs: DataFrame, run: str, epoch: str, metric: str, patience: int = 2
) -> DataFrame:
    """Flag the epochs each run ``reached`` under early stopping and its ``best`` one, given one row per run and epoch.

    A run stops after ``patience`` consecutive epochs whose metric does not exceed the previous maximum.
    """
    if patience < 1:
        raise ValueError("patience must be at least 1")
    epoch_window = Window.partitionBy(run).orderBy(epoch)
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    full_run_window = epoch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_epoch = F.max(when(col("reached") & ~col("_stalls"), col(epoch))).over(
        full_run_window
    )
    return (
        epochs.withColumn(
            "_stalls",
            coalesce(col(metric) <= F.max(metric).over(preceding_window), lit(False)),
        )
        .withColumn(
            "_stops",
            count_if("_stalls").over(epoch_window.rowsBetween(1 - patience, 0))
            == patience,
        )
        .withColumn(
            "reached", ~coalesce(F.max("_stops").over(preceding_window), lit(False))
        )
        .withColumn("best", col(epoch) == best_epoch)
        .drop("_stalls", "_stops")
    )
