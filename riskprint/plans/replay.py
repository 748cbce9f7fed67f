"""Point-in-time replay of historical scoring calls, using only the uploads available at the time of each call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from riskprint.functions.scores import DECISION_THRESHOLD, predict_label
from riskprint.model.weights import Model
from riskprint.operators.as_of import as_of_join
from riskprint.operators.breakdowns import deduplicate_scoring_calls
from riskprint.operators.encoding import APP_NAME_COLUMN
from riskprint.operators.inference import BATCH_SIZE
from riskprint.operators.joins import distinct_join_keys, salted_join
from riskprint.operators.ranking import SCORE
from riskprint.plans.scoring import score_uploads
from riskprint.session import materialize
from riskprint.sources.tables import repartition_input
from riskprint.vocabulary import Vocabulary

_UPLOAD_KEY = ["apply_no", "uploaded_at"]


def replay_calls(
    score_log_df: DataFrame,
    uploads_df: DataFrame,
    vocabulary: Vocabulary,
    model: Model,
    batch_size: int = BATCH_SIZE,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Rescore each deduplicated call and return its ``live_probs``, ``replay_probs`` and decision ``change``.

    Each call uses its application's latest upload as of the call time, with ties broken by the greatest raw
    text. ``age_seconds`` is that upload's age at the call. ``change`` is ``flagged`` if only the replayed score
    exceeds the threshold, ``cleared`` if only the live score does, ``same`` otherwise, and null if either is missing.

    The as-of join uses only upload keys and timestamps. Only matched uploads are parsed and scored, once each.
    """
    calls_df = as_of_join(
        deduplicate_scoring_calls(score_log_df),
        uploads_df.select(*_UPLOAD_KEY),
        "apply_no",
        "scored_at",
        "uploaded_at",
    )
    calls_df = materialize(calls_df.withColumnRenamed(SCORE, "live_probs"))
    join_key = struct(*_UPLOAD_KEY).alias("_upload")
    matched_df = uploads_df.join(
        distinct_join_keys(calls_df, *_UPLOAD_KEY), _UPLOAD_KEY, "left_semi"
    )
    deduplicated_df = matched_df.groupBy(*_UPLOAD_KEY).agg(
        F.max(APP_NAME_COLUMN).alias(APP_NAME_COLUMN)
    )
    scored_df = score_uploads(
        repartition_input(deduplicated_df), vocabulary, model, batch_size
    )
    replay_scores_df = materialize(
        scored_df.select(join_key, col(SCORE).alias("replay_probs"))
    )

    label_diff = predict_label("replay_probs", threshold) - predict_label(
        "live_probs", threshold
    )
    return salted_join(
        calls_df.select("*", join_key), replay_scores_df, "_upload", "left"
    ).select(
        "score_id",
        "apply_no",
        "model_name",
        "live_probs",
        (col("scored_at") - col("uploaded_at")).cast("long").alias("age_seconds"),
        "replay_probs",
        when(label_diff > 0, "flagged")
        .when(label_diff < 0, "cleared")
        .when(label_diff == 0, "same")
        .alias("change"),
    )
