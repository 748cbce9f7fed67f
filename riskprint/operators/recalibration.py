"""Isotonic recalibration: the non-decreasing mapping from score to default rate that minimises squared error.

The mapping is fitted with the pool adjacent violators algorithm (PAVA), whose merges can be applied in any
order (Ayer et al., 1955). Each score range is therefore pooled independently, and the results are merged
hierarchically. Steps have distinct rates, so n rows yield at most about n ** (2/3) steps, and far fewer in practice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from riskprint.functions.basic import is_finite
from riskprint.operators.joins import lookup_table
from riskprint.operators.ordering import (
    MAX_RANGES,
    RANGE_COLUMN,
    materialise_with_range_edges,
    value_counts,
    with_bin,
)
from riskprint.operators.ranking import LABEL, SCORE, filter_valid_scores
from riskprint.session import ship_package

# Merge fan-in, chosen so that two merge levels cover all ranges.
RANGES_PER_UNION = math.isqrt(MAX_RANGES) + 1

# The number of bins in the range join. A score is compared only with the steps that overlap its bin.
LOOKUP_CELLS = 256


def fit_isotonic(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression per group and return one row per step.

    A step starts at the score ``probs`` and has ``pos`` defaults in ``n`` rows, giving the ``calibrated`` rate.
    Rows without a finite score or a known outcome are excluded. Tied scores always share a step.
    """
    ship_package(scored_df.sparkSession)
    steps = value_counts(
        filter_valid_scores(scored_df),
        group_cols,
        SCORE,
        {"pos": col(LABEL) == 1, "n": lit(True)},
    )
    for merge_keys in (
        [RANGE_COLUMN],
        [floor(col(RANGE_COLUMN) / RANGES_PER_UNION)],
        [],
    ):
        steps = steps.groupBy(*group_cols, *merge_keys).applyInArrow(
            _pool_steps, steps.schema.toNullable()
        )
    return steps.drop(RANGE_COLUMN).withColumn("calibrated", col("pos") / col("n"))


def apply_calibration(
    scored_df: DataFrame, steps: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``calibrated`` rate of the matching step in each row's group. Scores below all steps use the first.

    The rate is null if the score is not finite or the group has no steps. ``scored_df`` is not shuffled
    unless ``steps`` is too large to broadcast.
    """
    score_window = Window.partitionBy(*group_cols).orderBy(SCORE)
    intervals_df = steps.select(
        *(col(name).alias(f"_of_{name}") for name in group_cols),
        when(row_number().over(score_window) > 1, col(SCORE))
        .otherwise(-math.inf)
        .alias("_low"),
        lead(SCORE, default=math.inf).over(score_window).alias("_high"),
        col(SCORE),
        "calibrated",
    )
    intervals_df, edges = materialise_with_range_edges(
        intervals_df, SCORE, LOOKUP_CELLS
    )
    binned_intervals_df = with_bin(
        with_bin(intervals_df.drop(SCORE), "_low", edges, "_first"),
        "_high",
        edges,
        "_last",
    )
    lookup_df = lookup_table(
        binned_intervals_df.withColumn("_of_cell", explode(sequence("_first", "_last")))
    )

    group_conditions = [col(name).eqNullSafe(col(f"_of_{name}")) for name in group_cols]
    is_in_interval = (
        is_finite(SCORE) & (col("_low") <= col(SCORE)) & (col(SCORE) < col("_high"))
    )
    binned_scores_df = with_bin(scored_df, SCORE, edges, "_cell")
    joined_df = binned_scores_df.join(
        lookup_df,
        [*group_conditions, col("_cell") == col("_of_cell"), is_in_interval],
        "left",
    )
    return joined_df.select(*scored_df.columns, "calibrated")


def _pool_steps(steps: pa.Table) -> pa.Table:
    steps = steps.sort_by(SCORE)
    start_indices, pos, n = pool_adjacent_violators(
        steps["pos"].to_numpy(), steps["n"].to_numpy()
    )
    return (
        steps.take(start_indices)
        .drop_columns(["pos", "n"])
        .append_column("pos", [pos])
        .append_column("n", [n])
    )


def pool_adjacent_violators(pos: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Pool adjacent entries until ``pos / n`` is strictly increasing. Return each pool's start index, ``pos`` and ``n``.

    Vectorised passes merge whole non-increasing runs as long as that removes more than 10% of the entries.
    A stack-based pass then finishes in linear time.
    """
    start_indices = np.arange(len(n))
    while len(
        run_starts := np.flatnonzero(np.diff(pos / n, prepend=-1) > 0)
    ) < 0.9 * len(n):
        start_indices = start_indices[run_starts]
        pos = np.add.reduceat(pos, run_starts)
        n = np.add.reduceat(n, run_starts)
    pools: list[tuple[int, int, int]] = []
    for start, pool_pos, pool_n in zip(
        start_indices.tolist(), pos.tolist(), n.tolist()
    ):
        while pools and pools[-1][1] * pool_n >= pool_pos * pools[-1][2]:
            start, prev_pos, prev_n = pools.pop()
            pool_pos = pool_pos + prev_pos
            pool_n = pool_n + prev_n
        pools.append((start, pool_pos, pool_n))
    return np.array(pools, np.int64).reshape(-1, 3).T
