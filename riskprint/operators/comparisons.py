"""Champion/challenger comparison: significance of the AUC gain, and swap set analysis.

Both need each application's rank under both models. Ranks come from running totals over score ranges,
which avoids a single-task sort and a cross join of defaults with good loans.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from riskprint.functions.basic import total
from riskprint.operators.joins import join_groups, lookup_table
from riskprint.operators.ordering import with_running_totals
from riskprint.operators.ranking import LABEL, SCORE, application_scores, score_curve
from riskprint.session import materialize

BASELINE = "baseline"
BASELINE_SCORE = "baseline_probs"


def join_baseline_scores(
    scored: DataFrame, by: Sequence[str], model_col: str, baselines: DataFrame
) -> DataFrame:
    """Join each non-baseline model's ``application_scores`` to the ``baseline_probs`` of its group's ``baseline``.

    ``baselines`` has the columns ``by`` and ``model_col``. Applications not scored by both models are dropped.
    """
    scores = materialize(application_scores(scored, by, model_col))
    baseline_scores = join_groups(
        scores,
        lookup_table(baselines.select(*by, model_col).distinct()),
        [*by, model_col],
        "inner",
    )
    baseline_scores = baseline_scores.select(
        *by,
        "apply_no",
        col(model_col).alias(BASELINE),
        col(SCORE).alias(BASELINE_SCORE),
    )
    return join_groups(scores, baseline_scores, [*by, "apply_no"], "inner").filter(
        col(model_col) != col(BASELINE)
    )


def compute_auc_gain(
    paired: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute each group's ``auc``, ``baseline_auc`` and the ``gain`` between them, with a confidence interval.

    ``paired`` has one row per group and ``apply_no``. The ``std_error`` follows DeLong, DeLong and
    Clarke-Pearson (1988), and accounts for the correlation between models scored on the same applications. The
    gain is ``significant`` if its interval, ``gain_low`` to ``gain_high``, excludes zero.

    The AUCs are null if a class is absent. The standard error and derived columns need at least two rows per class.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    is_default = col(LABEL) == 1
    # Placement value: the fraction of the other class ranked correctly against this row. Each class's mean is the AUC.
    placement = when(
        is_default, expr("try_divide(cum_neg - neg / 2, total_neg)")
    ).otherwise(expr("try_divide(total_pos - cum_pos + pos / 2, total_pos)"))

    def variance(in_class: Column) -> Column:
        return try_divide(
            var_samp(when(in_class, col("own") - col("theirs"))), count_if(in_class)
        )

    groups = _join_curve_statistics(paired, by, placement).groupBy(*by)
    metrics = groups.agg(
        count("*").alias("n"),
        count_if(is_default).alias("positives"),
        avg(when(is_default, col("own"))).alias("auc"),
        avg(when(is_default, col("theirs"))).alias("baseline_auc"),
        avg(when(is_default, col("own") - col("theirs"))).alias("gain"),
        sqrt(variance(is_default) + variance(~is_default)).alias("std_error"),
    )
    gain = col("gain")
    margin = col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    interval_cols = {
        "gain_low": gain - margin,
        "gain_high": gain + margin,
        "significant": F.abs(gain) > margin,
    }
    return metrics.withColumns(interval_cols)


def compute_swap_sets(
    paired: DataFrame, by: Sequence[str], parts: int = 10
) -> DataFrame:
    """Compute the swap sets when a model and its baseline each approve the lowest-risk ``step / parts`` of applications.

    ``paired`` has one row per group and ``apply_no``. Tied scores get the same decision and never exceed the
    quota, so ``approved`` and ``baseline_approved`` can fall short of it. ``swapped_in`` counts approvals by the
    model only, and ``swapped_out`` by the baseline only. Each of the four sets has a ``_default_rate``, which is
    null if the set is empty. Applications are aggregated once, by the first step at which each model approves them.
    """
    if parts < 2:
        raise ValueError("parts must be at least 2")
    crosstab = (
        _join_curve_statistics(
            paired, by, expr(f"(cum_n * {parts} + total_n - 1) div total_n")
        )
        .groupBy(*by, "own", "theirs")
        .agg(count("*").alias("rows"), F.sum(LABEL).alias("defaults"))
        .withColumn("step", explode(sequence(lit(1), lit(parts - 1))))
    )
    model_approves, baseline_approves = (
        col(step_col) <= col("step") for step_col in ("own", "theirs")
    )
    set_conditions = {
        "approved": model_approves,
        "baseline_approved": baseline_approves,
        "swapped_in": model_approves & ~baseline_approves,
        "swapped_out": baseline_approves & ~model_approves,
    }
    agg_exprs = [F.sum("rows").alias("n")]
    for name, is_member in set_conditions.items():
        row_count, default_count = (
            total(when(is_member, col(count_col))) for count_col in ("rows", "defaults")
        )
        agg_exprs += [
            row_count.alias(name),
            try_divide(default_count, row_count).alias(f"{name}_default_rate"),
        ]
    return crosstab.groupBy(*by, "step").agg(*agg_exprs)


def _join_curve_statistics(
    paired: DataFrame, by: Sequence[str], statistic: Column
) -> DataFrame:
    """Return each application's label and ``statistic`` on the model (``own``) and baseline (``theirs``) score curves."""
    stack_expr = expr(
        f"stack(2, true, {SCORE}, false, {BASELINE_SCORE}) AS (_is_own, {SCORE})"
    )
    unpivoted = materialize(paired.select(*by, "apply_no", LABEL, stack_expr))
    curve_keys = [*by, "_is_own"]
    with_totals = with_running_totals(
        unpivoted, score_curve(unpivoted, curve_keys), curve_keys, SCORE
    )
    is_challenger = col("_is_own")
    return with_totals.groupBy(*by, "apply_no", LABEL).agg(
        F.max(when(is_challenger, statistic)).alias("own"),
        F.max(when(~is_challenger, statistic)).alias("theirs"),
    )
