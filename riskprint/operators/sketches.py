"""Single-pass approximate aggregations using mergeable, bounded-memory sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from riskprint.functions.basic import array_literal, day_of, is_finite, month_of, total
from riskprint.operators.ranking import (
    LABEL,
    SCORE,
    auc_from_curve,
    filter_valid_scores,
    ks_from_curve,
)
from riskprint.session import get_shuffle_parallelism

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Theta sketches retain 2 ** 15 hashes: distinct counts are exact up to that size, with a 0.55% standard error above it.
DISTINCT_SKETCH_BITS = 15

MERGE_TASKS = 500


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce so each task reads several files, since Spark's quantile sketches cannot be merged in two stages."""
    return df.coalesce(4 * get_shuffle_parallelism(df.sparkSession))


def _merger() -> Column:
    """Return a bucket ID that spreads partial sketches across reducers, so no single reducer merges them all."""
    return (spark_partition_id() % MERGE_TASKS).alias("_merger")


def approximate_quantiles_agg(value_col: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate expression for an array of approximate quantiles, without interpolation."""
    return percentile_approx(
        value_col, array_literal(probabilities, "double"), QUANTILE_ACCURACY
    )


def approximate_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, parts: int = 100
) -> DataFrame:
    """Return each group's exact row count ``n`` and approximate quantile for each ``step`` from 1 to ``parts - 1``."""
    quantiles = approximate_quantiles_agg(
        value_col, [step / parts for step in range(1, parts)]
    )
    grouped_df = (
        coalesce_for_sketching(df.filter(is_finite(value_col)))
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), quantiles.alias("_quantiles"))
    )
    exploded_df = grouped_df.select(
        *group_cols, "n", posexplode("_quantiles").alias("step", value_col)
    )
    return exploded_df.withColumn("step", col("step") + 1)


def approximate_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], num_points: int = 2_000
) -> DataFrame:
    """Return exact class counts and approximate ``auc`` and ``ks`` for each group.

    Both metrics are accurate to within ``1 / num_points + 2 / QUANTILE_ACCURACY``. Each class is
    approximated by ``num_points`` evenly spaced quantiles, which shifts its CDF by at most half that
    bound at any point, even with tied or clustered scores. The error in either metric is at most the
    sum of the two CDF errors.
    """
    midpoint_quantiles = approximate_quantiles_agg(
        SCORE, [(i + 0.5) / num_points for i in range(num_points)]
    )
    class_quantiles_df = (
        coalesce_for_sketching(filter_valid_scores(scored_df))
        .groupBy(*group_cols, LABEL)
        .agg(count("*").alias("rows"), midpoint_quantiles.alias("points"))
    )
    is_positive = col(LABEL) == 1
    score_counts_df = (
        class_quantiles_df.select(
            *group_cols, LABEL, "rows", explode("points").alias(SCORE)
        )
        .groupBy(*group_cols, SCORE)
        .agg(
            count_if(is_positive).alias("pos"),
            count_if(~is_positive).alias("neg"),
            F.max(when(is_positive, col("rows"))).alias("positives"),
            F.max(when(~is_positive, col("rows"))).alias("negatives"),
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(SCORE)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = (("cum", cumulative_window), ("total", group_window))
    curve_df = score_counts_df.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(window)
            for prefix, window in windows
            for name in ("pos", "neg")
        }
    )
    return curve_df.groupBy(*group_cols).agg(
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("positives", "negatives")
        ),
        auc_from_curve().alias("auc"),
        ks_from_curve().alias("ks"),
    )


def frequent_apps(
    lists: DataFrame, names_col: str, min_share: float = 0.001
) -> DataFrame:
    """Return the most frequent apps with their estimated occurrence counts.

    The result includes every app with at least ``min_share`` of all occurrences and none with less
    than half of that. The frequent-items sketch is sized to keep its error below ``min_share / 4``,
    and apps are reported when their estimated share is at least ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    apps_df = lists.select(explode_outer(names_col).alias("app")).filter(
        col("app").isNotNull()
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("app"), lit(max_items_tracked)
    )
    # Spark cannot combine zero sketches, so add a null row to keep the input non-empty.
    apps_df = apps_df.union(
        lists.sparkSession.range(1, numPartitions=1).select(lit(None))
    )
    partials_df = apps_df.groupBy(_merger()).agg(
        count("app").alias("_all"), sketch.alias("_top")
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("_top"), lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    estimates_df = partials_df.agg(
        F.sum("_all").alias("_all"), top_items.alias("_top")
    ).select("_all", inline("_top"))
    frequent_df = estimates_df.filter(
        col("item").isNotNull() & (col("count") >= 0.75 * min_share * col("_all"))
    )
    return frequent_df.select(
        col("item").alias("app"), col("count").alias("occurrences")
    )


def distinct_apps_by_month(
    lists: DataFrame, names_col: str, time_col: str
) -> DataFrame:
    """Return exact ``uploads`` and estimated distinct ``apps`` per ``month``, plus the cumulative ``apps_so_far``.

    A theta sketch retains the smallest hashes of a set, so duplicates and row order do not affect it,
    and the monthly sketches can be unioned without rescanning the data.
    """
    exploded_df = lists.filter(col(time_col).isNotNull()).select(
        trunc(day_of(time_col), "month").alias("month"),
        posexplode_outer(names_col).alias("place", "app"),
    )
    # Hash the names first because the sketch ignores empty strings.
    app_hash = when(col("app").isNotNull(), xxhash64("app"))
    partials_df = exploded_df.groupBy("month", _merger()).agg(
        total((coalesce("place", lit(0)) == 0).cast("long")).alias("uploads"),
        theta_sketch_agg(app_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    monthly_df = partials_df.groupBy("month").agg(
        total("uploads").alias("uploads"), merged_sketch.alias("sketch")
    )
    cumulative_sketch = merged_sketch.over(Window.orderBy("month"))
    return monthly_df.select(
        month_of("month").alias("month"),
        "uploads",
        theta_sketch_estimate("sketch").alias("apps"),
        theta_sketch_estimate(cumulative_sketch).alias("apps_so_far"),
    )
