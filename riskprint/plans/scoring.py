"""Batch scoring with a saved classifier, and its evaluation on the out-of-time set."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskprint.functions.app_lists import AppListSchema, app_names
from riskprint.model.weights import BACKBONE, CLASSIFIER, Model
from riskprint.operators.encoding import APP_NAME_COLUMN
from riskprint.operators.inference import BATCH_SIZE, Scorer, check_vocabulary
from riskprint.operators.labels import OUTCOME
from riskprint.operators.ranking import LABEL, SCORE, ranking_metrics
from riskprint.sources.tables import repartition_input, write_table
from riskprint.tokens import TOKENS_COL
from riskprint.vocabulary import Vocabulary

log = logging.getLogger(__name__)

CLASSIFIER_PARTS = (*BACKBONE, CLASSIFIER)


def score_lists(
    lists: DataFrame, model: Model, output_path: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replace the tokens column with ``probs``, overwrite ``output_path`` and return the written table."""
    probability = Scorer(lists.sparkSession, model, batch_size).default_probability(
        TOKENS_COL
    )
    return write_table(
        repartition_input(lists).withColumn(SCORE, probability).drop(TOKENS_COL),
        output_path,
    )


def embed_lists(
    lists: DataFrame, model: Model, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replace the tokens column with the encoder's ``embedding``."""
    embedding = Scorer(lists.sparkSession, model, batch_size).embedding(TOKENS_COL)
    return repartition_input(lists).withColumn("embedding", embedding).drop(TOKENS_COL)


def score_uploads(
    uploads_df: DataFrame,
    vocabulary: Vocabulary,
    model: Model,
    batch_size: int = BATCH_SIZE,
    list_schema: AppListSchema = AppListSchema(),
) -> DataFrame:
    """Replace each upload's raw text with ``probs`` and its counts of total ``apps`` and ``unknown`` apps.

    Unparseable text is scored as an empty list. ``uploads_df`` may be a streaming DataFrame.
    """
    check_vocabulary(model, vocabulary)
    score_struct = Scorer(uploads_df.sparkSession, model, batch_size).name_scores(
        "_names", vocabulary
    )
    scored_df = uploads_df.withColumn(
        "_names", app_names(APP_NAME_COLUMN, list_schema)
    ).withColumn("_figures", score_struct)
    output_cols = {name: col("_figures")[name] for name in ("apps", "unknown", SCORE)}
    return scored_df.withColumns(output_cols).drop(
        APP_NAME_COLUMN, "_names", "_figures"
    )


def evaluate(
    labelled_df: DataFrame,
    model: Model,
    output_path: str,
    label_col: str = OUTCOME,
    batch_size: int = BATCH_SIZE,
) -> dict[str, Any]:
    """Score labelled lists, write their ``order_id``, ``labels`` and ``probs``, and return the ranking metrics."""
    lists_df = labelled_df.select(
        "order_id", col(label_col).cast("bigint").alias(LABEL), TOKENS_COL
    )
    metrics = (
        ranking_metrics(score_lists(lists_df, model, output_path, batch_size))
        .first()
        .asDict()
    )
    log.info("scored %(n)s rows: AUC %(auc)s, KS %(ks)s", metrics)
    return metrics
