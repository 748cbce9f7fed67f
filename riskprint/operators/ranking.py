"""Metrics for how well scores separate defaults from good loans, overall or per group.

Rows without a finite score are ignored. Label 1 is a default (the positive class) and 0 is a good loan.
Tied scores are always aggregated together, so results do not depend on row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from riskprint.functions.basic import is_finite, ratio_or_zero, total
from riskprint.functions.scores import DECISION_THRESHOLD, bin_index, has_known_outcome
from riskprint.operators.joins import join_groups
from riskprint.operators.ordering import (
    RANGE_COLUMN,
    assign_ranges,
    quantile_edges,
    running_totals,
    running_totals_for_ranges,
    value_counts,
    with_bin,
)

SCORE, LABEL = "probs", "labels"

# Added to each class count in the KS statistic to avoid division by zero for single-class groups.
KS_EPSILON = 1e-8


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Return the rows with a finite score and a known outcome."""
    return scored.filter(is_finite(SCORE) & has_known_outcome(LABEL))


def class_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``value_counts`` of the scores: all rows as ``n``, defaults as ``pos`` and good loans as ``neg``."""
    label = col(LABEL)
    return value_counts(
        scored,
        group_cols,
        SCORE,
        {"n": lit(True), "pos": label == 1, "neg": label == 0},
    )


def score_curve(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the counts ``n``, ``pos`` and ``neg`` per distinct score, with their ``cum_`` and ``total_`` columns."""
    return running_totals(
        class_counts(scored, group_cols), group_cols, SCORE, ["n", "pos", "neg"]
    )


def twice_concordant_pairs() -> Column:
    """Return twice the number of pairs in which a score curve row's positives outrank a negative, ties counting half.

    Uses decimals because the pair count can overflow a long and exceed a double's exact integer range.
    Decimal arithmetic is slow, so rows without positives skip it and return null.
    """
    return expr(
        "if(pos > 0, cast(pos AS decimal(18)) * cast(2 * cum_neg - neg AS decimal(18)), NULL)"
    )


def _concordant_pair_fraction(twice_concordant: Column) -> Column:
    return ratio_or_zero(
        F.sum(twice_concordant).cast("double"), expr("2D * sum(pos) * sum(neg)")
    )


def auc_from_curve() -> Column:
    """Aggregate a group's score curve into its ROC AUC, or 0 if either class is absent."""
    return _concordant_pair_fraction(twice_concordant_pairs())


def _cdf_gap(cum_pos_expr: str = "cum_pos", cum_neg_expr: str = "cum_neg") -> Column:
    """Return the absolute difference between the two classes' CDFs at the given cumulative counts."""
    return expr(
        f"abs({cum_pos_expr} / (total_pos + {KS_EPSILON}D) - {cum_neg_expr} / (total_neg + {KS_EPSILON}D))"
    )


def ks_from_curve() -> Column:
    """Aggregate a group's score curve into its KS statistic, the maximum gap between the two classes' CDFs."""
    return when(expr("sum(pos) + sum(neg) > 0"), F.max(_cdf_gap()))


def _with_precision_recall_f1(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts. Each is 0 when its denominator is 0."""
    return confusion_df.selectExpr(
        "*",
        "if(tp > 0, tp / (tp + fp), 0) AS precision",
        "if(tp > 0, tp / (tp + fn), 0) AS recall",
        "if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1",
    )


def _confusion_counts(is_flagged: Column) -> list[Column]:
    confusion_cells = {
        "tp": (is_flagged, "pos"),
        "fp": (is_flagged, "neg"),
        "tn": (~is_flagged, "neg"),
        "fn": (~is_flagged, "pos"),
    }
    return [
        total(when(condition, col(class_col))).alias(name)
        for name, (condition, class_col) in confusion_cells.items()
    ]


def _with_class_sizes(confusion_df: DataFrame) -> DataFrame:
    """Replace confusion counts with class sizes, accuracy, precision, recall and F1."""
    return _with_precision_recall_f1(confusion_df).selectExpr(
        "* EXCEPT (tp, fp, tn, fn)",
        "tp + fp + tn + fn AS n",
        "tp + fn AS positives",
        "fp + tn AS negatives",
        "try_divide(tp + tn, tp + fp + tn + fn) AS acc",
    )


def _with_cumulative_negatives(
    df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("cum_neg", F.sum("neg").over(cumulative_window))


def summarise_ranges(
    counts_df: DataFrame, group_cols: Sequence[str], *extra_sums: Column
) -> DataFrame:
    """Aggregate ``pos``, ``neg``, ``twice_won`` and any ``extra_sums`` per group and score range.

    ``twice_won`` is twice the number of concordant pairs within the range. Each range is aggregated in the
    partition that sorts it, independently of the other ranges.
    """
    partition_cols = [RANGE_COLUMN, *group_cols]
    twice_concordant = total(twice_concordant_pairs()).alias("twice_won")
    class_sums = (F.sum(class_col).alias(class_col) for class_col in ("pos", "neg"))
    return (
        _with_cumulative_negatives(counts_df, partition_cols, SCORE)
        .groupBy(*partition_cols)
        .agg(*class_sums, twice_concordant, *extra_sums)
    )


def merge_range_summaries(
    summaries_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the output of ``summarise_ranges`` into each group's exact ``auc`` and the totals of its other sums.

    In addition to the concordant pairs within a range, its positives outrank every negative in the lower ranges.
    """
    twice_cross_range_pairs = expr(
        "cast(pos AS decimal(18)) * cast(2 * (cum_neg - neg) AS decimal(18))"
    )
    sums = (
        total(name).alias(name)
        for name in summaries_df.columns
        if name not in (*group_cols, RANGE_COLUMN, "twice_won")
    )
    auc = _concordant_pair_fraction(col("twice_won") + twice_cross_range_pairs).alias(
        "auc"
    )
    return (
        _with_cumulative_negatives(summaries_df, group_cols, RANGE_COLUMN)
        .groupBy(*group_cols)
        .agg(*sums, auc)
    )


def auc_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's exact ``auc``, and its ``acc``, ``precision``, ``recall`` and ``f1`` at ``threshold``.

    The ``scored`` column counts all scored rows in the group. ``n`` counts only the labelled ones
    (``positives`` plus ``negatives``), on which the metrics are computed.
    """
    sums = F.sum("n").alias("scored"), *_confusion_counts(col(SCORE) > threshold)
    metrics_df = merge_range_summaries(
        summarise_ranges(class_counts(scored, group_cols), group_cols, *sums),
        group_cols,
    )
    return _with_class_sizes(metrics_df.drop("pos", "neg"))


def pruned_ks_curve(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``score_curve`` rows in the score ranges that could contain a group's maximum CDF gap.

    Range totals give the gap at each range boundary. Within a range, the gap is largest if all of one class
    sorts first. Ranges where this upper bound is below the largest boundary gap are pruned before the sort.
    """

    def filter_candidate_ranges(ranges_df: DataFrame) -> DataFrame:
        upper_bound = greatest(
            _cdf_gap("cum_pos", "(cum_neg - neg)"),
            _cdf_gap("(cum_pos - pos)", "cum_neg"),
        )
        max_boundary_gap = F.max(_cdf_gap()).over(Window.partitionBy(*group_cols))
        return ranges_df.withColumn("_reached", max_boundary_gap).filter(
            upper_bound >= col("_reached")
        )

    return running_totals_for_ranges(
        class_counts(filter_valid_scores(scored), group_cols),
        group_cols,
        SCORE,
        ["pos", "neg"],
        filter_candidate_ranges,
    )


def separation(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact ``ks`` over its ``n`` labelled rows, and the lowest score attaining it as ``cut_off``."""
    n = expr("coalesce(max(total_pos + total_neg), 0)")
    cut_off = max_by(SCORE, struct(_cdf_gap(), -col(SCORE)))
    grouped = pruned_ks_curve(scored, group_cols).groupBy(*group_cols)
    return grouped.agg(
        n.alias("n"), F.max(_cdf_gap()).alias("ks"), cut_off.alias("cut_off")
    )


def ranking_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's ``auc_metrics`` and ``ks`` from a single sort of the scores."""
    aggregates = [
        total("n").alias("scored"),
        auc_from_curve().alias("auc"),
        ks_from_curve().alias("ks"),
    ]
    metrics_df = (
        score_curve(scored, group_cols)
        .groupBy(*group_cols)
        .agg(*aggregates, *_confusion_counts(col(SCORE) > threshold))
    )
    return _with_class_sizes(metrics_df)


def weighted_metrics(
    scored: DataFrame,
    weight: Column,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's ``auc``, ``ks`` and threshold metrics with every labelled row weighted by ``weight``.

    Negative, null and non-finite weights are treated as 0. ``n`` is the row count, ``total_weight`` the sum of
    the weights and ``effective_n`` the effective sample size (Kish, 1965). If the total weight is 0, ``ks`` and
    ``acc`` are null and the other metrics are 0.
    """
    valid_weight = when(
        is_finite(weight) & (weight > 0), weight.cast("double")
    ).otherwise(0.0)
    weighted_df = filter_valid_scores(scored).select(
        *group_cols,
        col(SCORE).cast("double").alias(SCORE),
        LABEL,
        valid_weight.alias("_weight"),
    )
    terms = {
        "rows": "1",
        "pos": f"_weight * {LABEL}",
        "neg": f"_weight * (1 - {LABEL})",
        "squares": "pow(_weight, 2)",
    }
    sums_df = weighted_df.groupBy(*group_cols, SCORE).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )
    curve_df = running_totals(
        assign_ranges(sums_df, SCORE), group_cols, SCORE, ["pos", "neg"]
    )
    aggregated_df = curve_df.groupBy(*group_cols).agg(
        total("rows").alias("rows"),
        ratio_or_zero(expr("pow(sum(pos + neg), 2)"), F.sum("squares")).alias(
            "effective_n"
        ),
        _concordant_pair_fraction(expr("pos * (2 * cum_neg - neg)")).alias("auc"),
        ks_from_curve().alias("ks"),
        *_confusion_counts(col(SCORE) > threshold),
    )
    metrics_df = _with_class_sizes(aggregated_df).drop("positives", "negatives")
    return metrics_df.withColumnRenamed("n", "total_weight").withColumnRenamed(
        "rows", "n"
    )


def confusion_by_threshold(
    scored: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and rates at each of the increasing ``thresholds``, numbered from 1 as ``threshold_no``.

    Rows are binned between consecutive thresholds and counted once, rather than once per threshold.
    """
    edges = [math.nextafter(threshold, math.inf) for threshold in thresholds]
    bin_counts_df = (
        with_bin(filter_valid_scores(scored), SCORE, edges, "_exceeded")
        .groupBy(*group_cols, "_exceeded")
        .agg(
            count_if(col(LABEL) == 1).alias("pos"),
            count_if(col(LABEL) == 0).alias("neg"),
        )
        .withColumn("threshold_no", explode(sequence(lit(1), lit(len(thresholds)))))
    )
    is_flagged = col("_exceeded") >= col("threshold_no")
    return _with_precision_recall_f1(
        bin_counts_df.groupBy(*group_cols, "threshold_no").agg(
            *_confusion_counts(is_flagged)
        )
    )


def band_gains(
    scored: DataFrame, group_cols: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Build a gains table by score quantile ``band``.

    Each band has its predicted and observed default rates, and the share of defaults captured at or above it.
    """
    counts_df = class_counts(filter_valid_scores(scored), group_cols)
    bands_df = (
        join_groups(
            counts_df,
            quantile_edges(counts_df, group_cols, SCORE, num_bands),
            group_cols,
        )
        .groupBy(*group_cols, bin_index(SCORE, "edges", num_bands).alias("band"))
        .agg(
            (F.sum(col(SCORE) * col("n")) / F.sum("n")).alias("mean_probs"),
            F.sum("pos").alias("positives"),
            F.sum("n").alias("n"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    captured_defaults = F.sum("positives").over(group_window.orderBy(desc("band")))
    total_defaults = F.sum("positives").over(group_window)
    return bands_df.select(
        *group_cols,
        "band",
        "n",
        "positives",
        "mean_probs",
        (col("positives") / col("n")).alias("default_rate"),
        try_divide(captured_defaults, total_defaults).alias("caught_share"),
    )


def calibration(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each group's mean score, observed ``default_rate``, Brier score and expected calibration error.

    ``brier`` is the mean squared error between score and outcome. ``calibration_error`` is the absolute
    difference between predicted and observed default rates, averaged over equal-width bins by row count.
    """
    error = col(SCORE) - col(LABEL)
    bins_df = (
        with_bin(
            filter_valid_scores(scored),
            SCORE,
            [step / num_bins for step in range(1, num_bins)],
            "_bin",
        )
        .groupBy(*group_cols, "_bin")
        .agg(
            count("*").alias("rows"),
            F.sum(SCORE).alias("predicted"),
            F.sum(LABEL).alias("observed"),
            F.sum(error * error).alias("squares"),
        )
    )
    numerators = {
        "mean_probs": col("predicted"),
        "default_rate": col("observed"),
        "brier": col("squares"),
        "calibration_error": F.abs(col("predicted") - col("observed")),
    }
    row_count = F.sum("rows")
    return bins_df.groupBy(*group_cols).agg(
        row_count.alias("n"),
        *(
            (F.sum(numerator) / row_count).alias(name)
            for name, numerator in numerators.items()
        ),
    )


def application_scores(
    scored: DataFrame, group_cols: Sequence[str] = (), model_col: str = "model_name"
) -> DataFrame:
    """Deduplicate valid scores to one row per group, ``apply_no`` and model.

    Keeps the model's highest score and the application's highest label across all models.
    """
    return (
        filter_valid_scores(scored)
        .filter(col("apply_no").isNotNull() & col(model_col).isNotNull())
        .groupBy(*group_cols, "apply_no", model_col)
        .agg(F.max(SCORE).alias(SCORE), F.max(LABEL).alias(LABEL))
        .withColumn(
            LABEL, F.max(LABEL).over(Window.partitionBy(*group_cols, "apply_no"))
        )
    )


def compare_model_pairs(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute AUCs and disagreement counts for each pair of models on the applications that both scored.

    Each application is first deduplicated to its highest score per model and its highest label, so it
    contributes one row per model pair, regardless of how often it was scored.
    """
    scores_df = application_scores(scored)
    other_scores_df = scores_df.select(
        "apply_no", col("model_name").alias("rival"), col(SCORE).alias("rival_score")
    )
    pairs_df = scores_df.join(other_scores_df, "apply_no").filter(
        col("model_name") != col("rival")
    )

    pair_cols = ["model_name", "rival"]
    label = col(LABEL)
    is_flagged_exclusively = (col(SCORE) > threshold) & (
        col("rival_score") <= threshold
    )
    counts_df = value_counts(
        pairs_df,
        pair_cols,
        SCORE,
        {"pos": label == 1, "neg": label == 0, "alone": is_flagged_exclusively},
    )
    metrics_df = merge_range_summaries(
        summarise_ranges(counts_df, pair_cols, F.sum("alone").alias("only")), pair_cols
    )
    is_model_a = col("model_name") < col("rival")
    return metrics_df.groupBy(
        least(*pair_cols).alias("model_a"), greatest(*pair_cols).alias("model_b")
    ).agg(
        expr("max(pos + neg) AS n"),
        *(
            F.max(when(condition, col(metric))).alias(f"{metric}_{suffix}")
            for metric in ("auc", "only")
            for suffix, condition in (("a", is_model_a), ("b", ~is_model_a))
        ),
    )
