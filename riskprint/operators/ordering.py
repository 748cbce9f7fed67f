"""Exact running totals and quantiles over groups of any size.

A window over a whole group would sort that group in a single task. Instead, equal values are
aggregated into one row and the result is range-partitioned by value. Each range is sorted
independently and offset by the sums of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from riskprint.functions.basic import array_literal, is_finite
from riskprint.operators.joins import lookup_table, salted_join
from riskprint.session import materialize, get_shuffle_parallelism

# Ranges are hash-partitioned across tasks, so each task needs several for the load to balance.
RANGES_PER_TASK, MAX_RANGES = 8, 50_000
MAX_SKETCHED_TASKS = 8

RANGE_COLUMN = "_range"


def with_bin(
    df: DataFrame, value_col: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add the bin index of each finite value: the number of strictly increasing ``edges`` at or below it."""
    if any(low >= high for low, high in zip(edges, edges[1:])):
        raise ValueError("edges must be in rising order")
    if not edges:
        return df.withColumn(output_col, lit(0))
    # Adding 0.0 normalises -0.0, which Bucketizer's binary search would otherwise order below zero.
    splits = [-math.inf, *(edge + 0.0 for edge in edges), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_plain", outputCol="_found", handleInvalid="keep"
    )
    binned_df = bucketizer.transform(df.withColumn("_plain", col(value_col) + 0.0))
    return binned_df.select(*df.columns, col("_found").cast("int").alias(output_col))


def materialise_with_range_edges(
    df: DataFrame, value_col: str, num_ranges: int
) -> tuple[DataFrame, list[float]]:
    """Materialise ``df`` to shared storage and estimate equal-frequency range edges in the same pass.

    Only the first few partitions are sketched, so ``df`` should be hash-partitioned to make them a
    representative sample. The edges affect only how evenly the ranges are balanced.
    """
    sampled_value = when(
        spark_partition_id() < MAX_SKETCHED_TASKS, col(value_col).cast("double")
    )
    probabilities = array_literal(
        (step / num_ranges for step in range(1, num_ranges)), "double"
    )
    observation = Observation()
    edges = percentile_approx("_sampled", probabilities, 2 * num_ranges).alias("edges")
    materialised_df = materialize(
        df.withColumn("_sampled", sampled_value)
        .observe(observation, edges)
        .drop("_sampled")
    )
    return materialised_df, sorted(set(observation.get["edges"] or [0.0]))


def assign_ranges(df: DataFrame, value_col: str) -> DataFrame:
    """Materialise a DataFrame aggregated by ``value_col`` and add each row's range index as ``RANGE_COLUMN``."""
    materialised_df, edges = materialise_with_range_edges(
        df,
        value_col,
        min(RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession), MAX_RANGES),
    )
    return with_bin(materialised_df, value_col, edges, RANGE_COLUMN)


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the rows matching each of ``count_conditions`` per group and distinct finite value.

    By default, all rows are counted as ``n``. The result is materialised and range-indexed by ``assign_ranges``.
    """
    conditions = count_conditions or {"n": lit(True)}
    grouped = df.filter(is_finite(value_col)).groupBy(
        *group_cols, col(value_col).cast("double").alias(value_col)
    )
    return assign_ranges(
        grouped.agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        ),
        value_col,
    )


def running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's cumulative sum (``cum_``) and group total (``total_``) to the output of ``value_counts``.

    Each range gets an offset row holding the sums of the preceding ranges. That row is shuffled with the
    data and sorts first, so no join, materialisation or count is needed, regardless of the number of groups.
    """
    partition_cols = [RANGE_COLUMN, *group_cols]
    total_cols = [f"total_{name}" for name in measures]
    offsets = (expr(f"`cum_{name}` - `{name}`").alias(name) for name in measures)
    offsets_df = _range_totals(counts_df, group_cols, measures).select(
        *partition_cols, *total_cols, *offsets
    )

    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    source_cols = dict(zip(total_cols, total_cols)) | {
        f"cum_{name}": name for name in measures
    }
    combined_df = counts_df.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_df = combined_df.withColumns(
        {name: F.sum(source).over(range_window) for name, source in source_cols.items()}
    )
    return cumulative_df.dropna(subset=value_col).drop(RANGE_COLUMN)


def with_running_totals(
    df: DataFrame, totals_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Join the rows with a finite value to their ``running_totals``, which ranks each row within its group.

    The join is salted to spread frequent values across many tasks.
    """
    join_key = struct(*group_cols, col(value_col).cast("double").alias(value_col))
    finite_df = df.filter(is_finite(value_col))
    keyed_totals_df = totals_df.withColumn("_key", join_key).drop(
        *group_cols, value_col
    )
    return salted_join(
        finite_df.withColumn("_key", join_key), keyed_totals_df, "_key", "left"
    ).drop("_key")


def with_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows with a finite value and their ``percentile``: the fraction of the group below, ties counting half."""
    totals_df = running_totals(
        value_counts(df, group_cols, value_col), group_cols, value_col, ["n"]
    )
    percentiles_df = totals_df.select(
        *group_cols, value_col, expr("(cum_n - n / 2) / total_n AS percentile")
    )
    return with_running_totals(
        df.drop("percentile"), percentiles_df, group_cols, value_col
    )


def running_totals_for_ranges(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Sequence[str],
    filter_ranges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``running_totals`` for selected ranges only. A hash join prunes the others before the sort.

    ``filter_ranges`` receives one row per group and range, with the same ``cum_`` and ``total_`` columns,
    and returns the ranges to keep.
    """
    range_key = struct(RANGE_COLUMN, *group_cols).alias("_cell")
    offsets = (
        expr(f"`cum_{name}` - `{name}`").alias(f"cum_{name}") for name in measures
    )
    offsets_df = filter_ranges(_range_totals(counts_df, group_cols, measures)).select(
        range_key, *(f"total_{name}" for name in measures), *offsets
    )
    range_window = (
        Window.partitionBy("_cell")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        f"cum_{name}": col(f"cum_{name}") + F.sum(name).over(range_window)
        for name in measures
    }
    return (
        counts_df.select("*", range_key)
        .join(offsets_df.hint("shuffle_hash"), "_cell")
        .withColumns(cumulative_sums)
        .drop("_cell", RANGE_COLUMN)
    )


def _range_totals(
    counts_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute per-range sums and running totals. A plain window is safe as a group has at most ``MAX_RANGES`` ranges."""
    ranges_df = counts_df.groupBy(RANGE_COLUMN, *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    frames = {
        "cum": group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = (
        F.sum(name).over(frame).alias(f"{prefix}_{name}")
        for prefix, frame in frames.items()
        for name in measures
    )
    return ranges_df.select("*", *sums)


def exact_quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    parts: int = 10,
    measure: str = "n",
) -> DataFrame:
    """Compute each group's exact quantiles from ``value_counts``, numbered as ``step`` 0 to ``parts``.

    Step ``s`` is the value at rank ``(n - 1) * s / parts``, interpolated linearly. Ranks use integer
    arithmetic, so an integer rank or equal adjacent values return an input value exactly.
    """
    cumulative_count = col(f"cum_{measure}")
    max_rank = col(f"total_{measure}") - 1

    def is_adjacent_to_quantile(step: Column) -> Column:
        """Check whether a row covers the floor or the ceiling of the step's rank."""
        return (max_rank * step > (cumulative_count - col(measure) - 1) * parts) & (
            max_rank * step < cumulative_count * parts
        )

    steps = sequence(lit(0), lit(parts))
    nonzero_df = counts_df.filter(col(measure) > 0)
    has_quantile = exists(steps, is_adjacent_to_quantile)
    candidates_df = running_totals_for_ranges(
        nonzero_df,
        group_cols,
        value_col,
        [measure],
        lambda ranges_df: ranges_df.filter(has_quantile),
    )
    low = F.min(value_col)
    high = F.max(value_col)
    fraction = F.max(max_rank * col("step") % parts) / parts
    grouped = candidates_df.withColumn(
        "step", explode(F.filter(steps, is_adjacent_to_quantile))
    ).groupBy(*group_cols, "step")
    return grouped.agg(least(low + (high - low) * fraction, high).alias(value_col))


def quantile_edges(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int = 10,
    measure: str = "n",
) -> DataFrame:
    """Return a lookup table with each group's interior quantiles in the array column ``edges``."""
    interior_df = exact_quantiles(
        counts_df, group_cols, value_col, num_bins, measure
    ).filter(col("step").between(1, num_bins - 1))
    return lookup_table(
        interior_df.groupBy(*group_cols).agg(
            sort_array(collect_list(value_col)).alias("edges")
        )
    )
