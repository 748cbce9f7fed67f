"""Model performance metrics broken down by the segments that lenders monitor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, struct, when

from riskprint.functions.basic import is_finite, month_of
from riskprint.functions.sequences import known_count
from riskprint.operators.joins import salted_join
from riskprint.operators.labels import OUTCOME, current_outcomes
from riskprint.operators.ranking import (
    LABEL,
    SCORE,
    filter_valid_scores,
    ranking_metrics,
)
from riskprint.tokens import TOKENS_COL

# Sentinel size bucket for scores whose application has no app list.
NO_LIST = -1


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate the finite scores in an at-least-once log. Duplicates match in every column, so ``distinct`` suffices."""
    return (
        score_log.filter(is_finite(SCORE))
        .select("score_id", "model_name", "scored_at", SCORE)
        .distinct()
    )


def deduplicate_scoring_calls(score_log: DataFrame) -> DataFrame:
    """Deduplicate the calls in an at-least-once log, replacing non-finite scores with null."""
    return score_log.withColumn(SCORE, when(is_finite(SCORE), col(SCORE))).distinct()


def metrics_by_grain(
    scored: DataFrame, by: Sequence[str], grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``ranking_metrics`` for several grouping sets in one pass; columns outside a row's ``grain`` are null."""
    grain_cols = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    per_grain = filter_valid_scores(scored).withColumn(
        "grain", explode(lit(list(grains)))
    )
    masked_cols = {
        column: when(
            col("grain").isin(
                [grain for grain, names in grains.items() if column in names]
            ),
            col(column),
        )
        for column in grain_cols
    }
    return ranking_metrics(
        per_grain.withColumns(masked_cols), [*by, "grain", *grain_cols]
    )


def metrics_by_list_size(
    scored: DataFrame, lists: DataFrame, by: Sequence[str], floors: Sequence[int]
) -> DataFrame:
    """Compute ``ranking_metrics`` by ``min_known``, the highest floor met by an application's maximum known-app count."""
    sizes = (
        lists.filter(col("apply_no").isNotNull())
        .groupBy("apply_no")
        .agg(F.max(known_count(TOKENS_COL)).alias("known"))
    )
    with_sizes = salted_join(
        filter_valid_scores(scored).select("apply_no", *by, SCORE, LABEL),
        sizes,
        "apply_no",
        "left",
    )
    size_bucket = greatest(
        lit(NO_LIST), *(when(col("known") >= floor, floor) for floor in floors)
    )
    return ranking_metrics(
        with_sizes.withColumn("min_known", size_bucket), [*by, "min_known"]
    )


def compute_live_metrics(score_log: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute ``ranking_metrics`` by model and month, using each application's first live score and latest outcome."""
    first_scores = (
        score_log.filter(col("apply_no").isNotNull() & is_finite(SCORE))
        .groupBy("model_name", col("apply_no").alias("order_id"))
        .agg(F.min(struct("scored_at", "score_id", SCORE)).alias("first"))
    )
    labeled = first_scores.join(
        current_outcomes(statements), "order_id", "left"
    ).select(
        "model_name",
        month_of("first.scored_at").alias("month"),
        f"first.{SCORE}",
        col(OUTCOME).alias(LABEL),
    )
    return ranking_metrics(labeled, ["model_name", "month"])
