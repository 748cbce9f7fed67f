"""Leave-one-out score explanations: rescore a list with each of the applicant's apps removed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode, sort_array

from riskprint.functions.sequences import truncate_tokens
from riskprint.operators.inference import Scorer
from riskprint.operators.joins import salted_join
from riskprint.operators.ranking import SCORE
from riskprint.session import materialize, get_shuffle_parallelism
from riskprint.tokens import TOKENS_COL
from riskprint.vocabulary import Vocabulary


def explain_flagged_lists(
    lists: DataFrame, scorer: Scorer, vocabulary: Vocabulary, threshold: float = 0.5
) -> DataFrame:
    """For each list scoring above ``threshold``, return one row per known app in the truncated model input.

    ``probs_without`` is the score with all occurrences of that app removed, without backfilling older apps.
    ``reason_rank`` 1 is the app whose removal gives the lowest score, with ties going to the lower token.
    Identical lists are deduplicated, so each is explained once however many applications share it.
    """
    spark = lists.sparkSession
    truncated = lists.select(
        "apply_no",
        truncate_tokens(TOKENS_COL, scorer.architecture.max_len).alias("kept"),
    )
    # Scoring costs far more than a shuffle, so repartition in case the input files are few or skewed.
    scored = truncated.repartition(get_shuffle_parallelism(spark)).withColumn(
        SCORE, scorer.default_probability("kept")
    )
    flagged = materialize(scored.filter(col(SCORE) > threshold))

    distinct_lists = (
        flagged.select("kept").distinct().repartition(get_shuffle_parallelism(spark))
    )
    reasons = materialize(
        distinct_lists.withColumn(
            "reasons", sort_array(scorer.probabilities_without("kept"))
        )
    )

    ranked = salted_join(flagged, reasons, "kept").select(
        "*", posexplode("reasons").alias("place", "reason")
    )
    explanations = ranked.select(
        "apply_no", SCORE, "reason.*", (col("place") + 1).alias("reason_rank")
    )
    app_to_token = vocabulary.as_mapping()
    app_lookup = spark.createDataFrame(
        pa.table(
            {
                "app": list(app_to_token),
                "token": pa.array(app_to_token.values(), pa.int32()),
            }
        )
    )
    return explanations.join(broadcast(app_lookup), "token", "left").select(
        "apply_no", SCORE, "token", "app", "probs_without", "reason_rank"
    )
