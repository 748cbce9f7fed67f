"""Logistic regression on app presence features to predict loan default, used as the baseline for the encoder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from riskprint.functions.basic import array_literal
from riskprint.functions.scores import log_loss
from riskprint.functions.sequences import distinct_app_tokens
from riskprint.operators.labels import OUTCOME
from riskprint.operators.logistic import LogisticModel, Presence, fit_logistic
from riskprint.operators.ranking import LABEL, SCORE, ranking_metrics
from riskprint.session import materialize
from riskprint.tokens import TOKENS_COL
from riskprint.vocabulary import MAX_VOCABULARY_SIZE

# The column that holds the distinct in-vocabulary tokens of an app list.
APPS_COLUMN = "apps"


class Trial(NamedTuple):
    """The training filter, sample weight and test filter for one model."""

    trains_on: Column
    weight: Column
    tests_on: Column


def infer_vocab_size(df: DataFrame) -> int:
    """Return the highest token ID in the ``apps`` column plus one."""
    max_token = df.agg(F.max(array_max(APPS_COLUMN))).first()[0] or 0
    if max_token >= MAX_VOCABULARY_SIZE:
        raise ValueError(f"token {max_token} lies outside any vocabulary")
    return max_token + 1


def fit_presence_models(
    df: DataFrame, weight_cols: Sequence[Column], label_col: str = OUTCOME
) -> list[LogisticModel | None]:
    """Fit one model per weight column on the ``apps`` features, with coefficients indexed by token."""
    return fit_logistic(
        df, APPS_COLUMN, Presence, infer_vocab_size(df), label_col, weight_cols
    )


def coefficient_table(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Return each ``token`` in ``df`` with its row count ``n`` and ``coefficient``. Token -1 is the intercept."""
    features_df = df.select(explode(array_prepend(APPS_COLUMN, -1)).alias("token"))
    token_counts_df = features_df.groupBy("token").agg(count("*").alias("n"))
    if model is None:
        return token_counts_df.withColumn("coefficient", lit(0.0)).filter(lit(False))
    coefficients = array_literal(
        [model.intercept, *model.coefficients.tolist()], "double"
    )
    return token_counts_df.withColumn("coefficient", coefficients[col("token") + 1])


def run_trials(
    labelled_df: DataFrame, trials: Sequence[Trial], label_col: str = OUTCOME
) -> DataFrame:
    """Fit and evaluate one presence model per trial, sharing the passes over the data across trials.

    Returns one row per zero-based ``trial_no`` with ``n_train``, ``total_weight``, ``n_test``, and the test
    set's ``auc`` and ``log_loss``. The two metrics are null if there are no test rows or no model was fitted.
    """
    weights = array(
        *(when(trial.trains_on, trial.weight.cast("double")) for trial in trials)
    ).alias("weights")
    test_flags = array(*(trial.tests_on for trial in trials)).alias("tested")
    features_df = materialize(
        labelled_df.select(
            distinct_app_tokens(TOKENS_COL).alias(APPS_COLUMN),
            col(label_col).alias(LABEL),
            weights,
            test_flags,
        )
    )
    train_df = features_df.filter(array_max("weights") > 0)
    models = fit_presence_models(
        train_df, [col("weights")[trial_no] for trial_no in range(len(trials))], LABEL
    )

    def predict_log_odds(trial_no: int) -> Column:
        model = models[trial_no]
        return (
            when(col("tested")[trial_no], model.log_odds(APPS_COLUMN))
            if model
            else lit(None).cast("double")
        )

    def summarise_trial(trial_no: int) -> Column:
        weight = col("weights")[trial_no]
        return struct(
            lit(trial_no).alias("trial_no"),
            count(weight).alias("n_train"),
            coalesce(F.sum(weight), lit(0.0)).alias("total_weight"),
            count_if(col("tested")[trial_no]).alias("n_test"),
            avg(log_loss(col("log_odds")[trial_no], LABEL)).alias("log_loss"),
        )

    scored_df = features_df.withColumn(
        "log_odds", array(*map(predict_log_odds, range(len(trials))))
    )
    summary_df = scored_df.agg(
        array(*map(summarise_trial, range(len(trials)))).alias("trials")
    ).select(inline("trials"))
    metrics_df = ranking_metrics(
        scored_df.select(LABEL, posexplode("log_odds").alias("trial_no", SCORE)),
        ["trial_no"],
    )
    return summary_df.join(metrics_df.select("trial_no", "auc"), "trial_no", "left")
