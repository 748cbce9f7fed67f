"""Evaluation metrics for models and training runs, computed on rows with a finite score and a known label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from riskprint.functions.basic import is_before, month_of
from riskprint.functions.scores import predict_label, default_probability
from riskprint.operators import (
    bootstrap,
    breakdowns,
    epochs,
    ranking,
    recalibration,
    sketches,
)
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.sources.tables import read_table

_MODEL = ["model_name"]
_EPOCH = ["run_name", "epoch_no"]


def _read_valid_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.filter_valid_scores(read_table(spark, data_dir, "backtest_scores"))


def logits_to_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logit pair to a default probability and a predicted label; both are null for invalid logits."""
    logits_df = read_table(spark, data_dir, "eval_logits")
    probabilities_df = logits_df.select(
        "apply_no", *_EPOCH, default_probability("logits").alias("probs")
    )
    return probabilities_df.withColumn("pred", predict_label("probs"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, accuracy, F1, precision and recall per training run and epoch."""
    metrics_df = epochs.metrics_from_logits(
        read_table(spark, data_dir, "eval_logits"), _EPOCH
    )
    return metrics_df.select(*_EPOCH, "n", "auc", "acc", "f1", "precision", "recall")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and sample-weighted cross-entropy per training run and epoch."""
    return epochs.compute_log_losses(read_table(spark, data_dir, "eval_logits"), _EPOCH)


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's best checkpoint by AUC, using early stopping with a patience of two epochs."""
    auc_df = classification_metrics(spark, data_dir).select(*_EPOCH, "auc")
    return epochs.apply_early_stopping(
        auc_df, "run_name", "epoch_no", "auc", patience=2
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model. Ties count as half, and AUC is 0 if either class is absent."""
    return ranking.auc_metrics(
        _read_valid_backtest_scores(spark, data_dir), _MODEL
    ).select(*_MODEL, "positives", "negatives", "auc")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov statistic between defaulted and non-defaulted loans."""
    return ranking.separation(
        _read_valid_backtest_scores(spark, data_dir), _MODEL
    ).select(*_MODEL, "n", "ks")


def cumulative_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC and KS curve: cumulative class counts, TPR and FPR at every distinct score."""

    def rate_above_threshold(class_suffix: str) -> Column:
        return try_divide(
            col(f"total_{class_suffix}") - col(f"cum_{class_suffix}"),
            col(f"total_{class_suffix}"),
        )

    curve_df = ranking.score_curve(_read_valid_backtest_scores(spark, data_dir), _MODEL)
    return curve_df.select(
        *_MODEL,
        "probs",
        "n",
        "cum_pos",
        "cum_neg",
        rate_above_threshold("pos").alias("tpr"),
        rate_above_threshold("neg").alias("fpr"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 at thresholds from 1% to 99%."""
    thresholds = [percent / 100 for percent in range(1, 100)]
    sweep_df = ranking.confusion_by_threshold(
        _read_valid_backtest_scores(spark, data_dir), _MODEL, thresholds
    )
    return sweep_df.withColumnRenamed("threshold_no", "threshold_pct")


def score_band_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed default rates per score decile, with cumulative gains from the top decile."""
    return ranking.band_gains(_read_valid_backtest_scores(spark, data_dir), _MODEL)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration against observed default rates, which pricing needs and AUC does not show."""
    return ranking.calibration(_read_valid_backtest_scores(spark, data_dir), _MODEL)


def recalibrate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate live scores with a per-model isotonic regression fitted on backtest scores before the cutoff."""
    calibration_steps = recalibration.fit_isotonic(
        _read_valid_backtest_scores(spark, data_dir).filter(
            is_before("apply_time", OOT_CUTOFF)
        ),
        _MODEL,
    )
    live_scores_df = breakdowns.deduplicate_scoring_calls(
        read_table(spark, data_dir, "score_log").select("score_id", *_MODEL, "probs")
    )
    return recalibration.apply_calibration(live_scores_df, calibration_steps, _MODEL)


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AUC and count prediction disagreements for each model pair on the applications both scored."""
    return ranking.compare_model_pairs(_read_valid_backtest_scores(spark, data_dir))


def metrics_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC, KS, accuracy and F1 by sales channel, by month and by both."""
    monthly_scores_df = (
        _read_valid_backtest_scores(spark, data_dir)
        .filter(col("apply_time").isNotNull())
        .withColumn("month", month_of("apply_time"))
    )
    grains = {
        "channel": ["channel"],
        "month": ["month"],
        "channel_month": ["channel", "month"],
    }
    metrics_df = breakdowns.metrics_by_grain(monthly_scores_df, _MODEL, grains)
    return metrics_df.select(
        *_MODEL, "grain", "channel", "month", "n", "positives", "auc", "ks", "acc", "f1"
    )


def metrics_by_known_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and KS, bucketed by the applicant's number of in-vocabulary apps."""
    encoded_lists_df = read_table(spark, data_dir, "encoded_lists")
    metrics_df = breakdowns.metrics_by_list_size(
        _read_valid_backtest_scores(spark, data_dir),
        encoded_lists_df,
        _MODEL,
        floors=(0, 1, 20, 40, 200),
    )
    return metrics_df.select(*_MODEL, "min_known", "n", "positives", "auc", "ks")


def live_score_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate application-time scores against each loan's latest label, by model and month."""
    metrics_df = breakdowns.compute_live_metrics(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "loan_labels"),
    )
    auc = when(col("n") > 0, col("auc")).alias("auc")
    return metrics_df.select(
        *_MODEL, "month", "scored", col("n").alias("labelled"), "positives", auc, "ks"
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC and KS to within 0.001 in a single pass, without sorting the scores."""
    return sketches.approximate_ranking_metrics(
        _read_valid_backtest_scores(spark, data_dir), _MODEL
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-time AUC with a 95% confidence interval from 1,000 bootstrap resamples."""
    return bootstrap.bootstrap_auc(
        _read_valid_backtest_scores(spark, data_dir).filter(
            ~is_before("apply_time", OOT_CUTOFF)
        ),
        _MODEL,
    )
