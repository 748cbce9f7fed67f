"""Find profit-maximizing approval cut-offs and evaluate them on other applications.

An application is approved if its score is at most the cut-off. Profit is measured in units of good loans: each
approved good loan earns 1, and each approved default loses ``loss_ratio``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    explode,
    expr,
    struct,
    when,
)

from riskprint.functions.basic import array_literal
from riskprint.operators.joins import join_groups, lookup_table
from riskprint.operators.ordering import running_totals_for_ranges
from riskprint.operators.ranking import LABEL, SCORE, class_counts, filter_valid_scores


def pruned_profit_curve(
    scored: DataFrame, by: Sequence[str], loss_ratios: Sequence[float]
) -> DataFrame:
    """Return the score curve for only the score ranges that could contain a group's best cut-off at some loss ratio.

    The upper bound on profit within a range assumes that all its good loans rank before its defaults. A range
    whose upper bound is below the profit at the end of another range is pruned before sorting.
    """

    def prune_ranges(ranges: DataFrame) -> DataFrame:
        def margin_over_best(ratio: float) -> Column:
            upper_bound = col("cum_neg") - (col("cum_pos") - col("pos")) * ratio
            return upper_bound - F.max(col("cum_neg") - col("cum_pos") * ratio).over(
                Window.partitionBy(*by)
            )

        margins = array(*(margin_over_best(float(ratio)) for ratio in loss_ratios))
        return ranges.withColumn("_lead", array_max(margins)).filter("_lead >= 0")

    return running_totals_for_ranges(
        class_counts(filter_valid_scores(scored), by),
        by,
        SCORE,
        ["pos", "neg"],
        prune_ranges,
    )


def find_best_cut_offs(
    scored: DataFrame, by: Sequence[str], loss_ratios: Sequence[float]
) -> DataFrame:
    """Find the ``cut_off`` that maximizes ``profit`` per group and ``loss_ratio``; ties go to the lowest score.

    Every score is a candidate. ``approved`` and ``defaults`` count the approvals and approved defaults among the
    ``n`` valid rows. If no score yields a positive profit, the cut-off is null and nothing is approved.
    """
    if not loss_ratios or not all(0 < ratio < math.inf for ratio in loss_ratios):
        raise ValueError("there must be loss ratios, all of them positive and finite")
    ratios = explode(array_literal(sorted(set(map(float, loss_ratios))), "double"))
    candidates = pruned_profit_curve(scored, by, loss_ratios).withColumn(
        "loss_ratio", ratios
    )
    profit = expr("cum_neg - cum_pos * loss_ratio")
    sort_key = struct(
        profit.alias("profit"),
        (-col(SCORE)).alias("caution"),
        SCORE,
        "cum_pos",
        "cum_neg",
    )
    groups = candidates.groupBy(*by, "loss_ratio").agg(
        expr("max(total_pos + total_neg) AS n"),
        F.max(when(profit > 0, sort_key)).alias("best"),
    )
    return groups.select(
        *by,
        "loss_ratio",
        col(f"best.{SCORE}").alias("cut_off"),
        "n",
        expr("coalesce(best.cum_pos + best.cum_neg, 0) AS approved"),
        expr("coalesce(best.cum_pos, 0) AS defaults"),
        expr("coalesce(best.profit, 0D) AS profit"),
    )


def evaluate_cut_offs(
    scored: DataFrame, cut_offs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Evaluate the given ``cut_offs`` on ``scored``, returning the same columns as ``find_best_cut_offs``.

    Groups with no rows get zeros, and groups missing from ``cut_offs`` are dropped. Rows are pre-aggregated by
    score before the join with their group's cut-offs.
    """
    if not by:
        raise ValueError("name the columns that tell whose scores a cut-off is for")
    policies = cut_offs.select(*by, "loss_ratio", "cut_off").distinct()
    counts = (
        filter_valid_scores(scored)
        .groupBy(*by, SCORE)
        .agg(count("*").alias("rows"), F.sum(LABEL).alias("pos"))
    )
    joined = join_groups(counts, lookup_table(policies), by, "inner").unionByName(
        policies, allowMissingColumns=True
    )
    outcomes = joined.groupBy(*policies.columns).agg(
        expr("coalesce(sum(rows), 0) AS n"),
        expr(f"sum(if({SCORE} <= cut_off, rows, 0)) AS approved"),
        expr(f"sum(if({SCORE} <= cut_off, pos, 0)) AS defaults"),
    )
    return outcomes.withColumn(
        "profit", expr("approved - defaults - defaults * loss_ratio")
    )
