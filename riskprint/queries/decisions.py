"""Queries for selecting the model, checkpoint and score cut-off to deploy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from riskprint.functions.basic import is_before
from riskprint.operators import breakdowns, comparisons, cut_offs, epochs, ordering
from riskprint.operators.comparisons import BASELINE
from riskprint.operators.joins import join_groups
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.queries.quality import select_best_epoch
from riskprint.session import materialize
from riskprint.sources.tables import read_table

_MODEL = ["model_name"]
_EPOCH = ["run_name", "epoch_no"]

# Loss scenarios, expressed as the number of good loans needed to offset one default.
LOSS_RATIOS = (1, 2, 3, 5, 10, 20)


def _load_challenger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join backtest scores to those of the champion, defined as the model that served the most live calls."""
    call_counts_df = (
        read_table(spark, data_dir, "score_log")
        .groupBy(*_MODEL)
        .agg(count_distinct("score_id").alias("calls"))
    )
    champion_df = call_counts_df.orderBy(desc("calls"), *_MODEL).limit(1)
    backtest_df = read_table(spark, data_dir, "backtest_scores")
    return comparisons.join_baseline_scores(backtest_df, [], "model_name", champion_df)


def challenger_auc_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each challenger's AUC gain over the champion on shared applications, with a 95% confidence interval."""
    return comparisons.compute_auc_gain(
        _load_challenger_scores(spark, data_dir), [*_MODEL, BASELINE]
    )


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each challenger's swap sets against the champion, with default rates, at approval rates of 10% to 90%."""
    swap_sets_df = comparisons.compute_swap_sets(
        _load_challenger_scores(spark, data_dir), [*_MODEL, BASELINE], parts=10
    )
    return swap_sets_df.withColumn("step", col("step") * 10).withColumnRenamed(
        "step", "approval_pct"
    )


def epoch_auc_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each epoch's AUC differs significantly from that of its run's best checkpoint.

    The checkpoint was selected on these same applications, so the comparison is slightly biased in its favour.
    """
    scored_df = epochs.add_scores_from_logits(
        read_table(spark, data_dir, "eval_logits")
    )
    best_epochs_df = select_best_epoch(spark, data_dir).filter("best")
    paired_df = comparisons.join_baseline_scores(
        scored_df, ["run_name"], "epoch_no", best_epochs_df
    )
    return comparisons.compute_auc_gain(paired_df, [*_EPOCH, BASELINE])


def weighted_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, KS and classification metrics per run and epoch, using the training sample weights."""
    metrics_df = epochs.weighted_metrics_from_logits(
        read_table(spark, data_dir, "eval_logits"), _EPOCH
    )
    return metrics_df.select(
        *_EPOCH,
        "n",
        "total_weight",
        "effective_n",
        "auc",
        "ks",
        "acc",
        "f1",
        "precision",
        "recall",
    )


def profitable_cut_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most profitable cut-off on in-time applications and evaluate it on the out-of-time set."""
    backtest_df = read_table(spark, data_dir, "backtest_scores")
    is_in_time = is_before("apply_time", OOT_CUTOFF)
    best_cut_offs_df = materialize(
        cut_offs.find_best_cut_offs(backtest_df.filter(is_in_time), _MODEL, LOSS_RATIOS)
    )
    oot_df = cut_offs.evaluate_cut_offs(
        backtest_df.filter(~is_in_time), best_cut_offs_df, _MODEL
    ).drop("cut_off")
    prefixed_oot_df = oot_df.withColumnsRenamed(
        {name: f"oot_{name}" for name in ("n", "approved", "defaults", "profit")}
    )
    return join_groups(best_cut_offs_df, prefixed_oot_df, [*_MODEL, "loss_ratio"])


def live_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live score's exact percentile rank within its model, making scores comparable across models."""
    scores_df = materialize(
        breakdowns.deduplicate_scores(read_table(spark, data_dir, "score_log")).drop(
            "scored_at"
        )
    )
    return ordering.with_percentile(scores_df, _MODEL, "probs")
