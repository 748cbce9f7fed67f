"""Profile encoded lists by position and by app, and measure drift between the training and out-of-time sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from riskprint.functions.basic import total
from riskprint.functions.scores import stability_term
from riskprint.functions.sequences import (
    known_count,
    known_tokens,
    list_length,
    unknown_count,
)
from riskprint.operators.drift import stability
from riskprint.operators.labels import OOT, OUTCOME, TRAIN
from riskprint.operators.ordering import assign_ranges, running_totals
from riskprint.tokens import FIRST_APP_TOKEN, TOKENS_COL, UNK
from riskprint.vocabulary import Vocabulary


def profile_by_position(lists: DataFrame) -> DataFrame:
    """Return the list count, unknown-app count, most frequent app and cumulative token share for each position."""
    counts_df = (
        lists.select(posexplode(TOKENS_COL).alias("place", "token"))
        .groupBy("place", "token")
        .count()
    )
    token, count = col("token"), col("count")
    positions_df = counts_df.groupBy((col("place") + 1).alias("pos")).agg(
        F.sum(count).alias("lists"),
        total(when(token == UNK, count)).alias("unknown"),
        F.min(when(token >= FIRST_APP_TOKEN, struct(-count, token)))["token"].alias(
            "top_token"
        ),
    )
    cumulative_df = running_totals(
        assign_ranges(positions_df, "pos"), [], "pos", ["lists"]
    )
    return cumulative_df.select(
        *positions_df.columns,
        (col("cum_lists") / col("total_lists")).alias("kept_share"),
    )


def compute_feature_drift(labelled_df: DataFrame) -> DataFrame:
    """Compute the means and ``psi`` of list length, known-app count and unknown share, excluding empty lists."""
    length = list_length(TOKENS_COL)
    features = {
        "length": length,
        "known": known_count(TOKENS_COL),
        "unknown_share": try_divide(unknown_count(TOKENS_COL), length),
    }
    feature_cols = [expr.cast("double").alias(name) for name, expr in features.items()]
    non_empty_df = labelled_df.filter(col("split").isin(TRAIN, OOT) & (length > 0))
    unpivoted_df = non_empty_df.select("split", *feature_cols).unpivot(
        "split", list(features), "feature", "value"
    )
    drift_df = stability(unpivoted_df, ["feature"], "value", col("split") == TRAIN)
    feature_names_df = labelled_df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    return feature_names_df.join(drift_df, "feature", "left").select(
        "feature",
        col("mean_expected").alias("train_mean"),
        col("mean_actual").alias("oot_mean"),
        "psi",
    )


def _join_app_names(per_token_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return per_token_df.join(
        broadcast(vocabulary.all_tokens(per_token_df.sparkSession)), "token", "left"
    )


def compute_token_share_drift(
    labelled_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each token's training and out-of-time counts and its contribution to the PSI over all tokens."""
    counts_df = (
        labelled_df.filter(col("split").isin(TRAIN, OOT))
        .select("split", explode(TOKENS_COL).alias("token"))
        .groupBy("token")
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_count")
                for split in (TRAIN, OOT)
            )
        )
    )
    # There is one row per token, so this unpartitioned window is bounded by the vocabulary size.
    shares = (
        try_divide(name, F.sum(name).over(Window.partitionBy()))
        for name in ("train_count", "oot_count")
    )
    drift_df = counts_df.withColumn("psi_term", stability_term(*shares))
    return _join_app_names(drift_df, vocabulary).select(
        "token", "app", "train_count", "oot_count", "psi_term"
    )


def compute_app_default_rates(
    labelled_df: DataFrame, vocabulary: Vocabulary, label_column: str = OUTCOME
) -> DataFrame:
    """Compute each known app's ``default_rate`` among the rows containing it, and its ``lift`` over the overall rate."""
    # Append a null token to every row, so that the null group yields the overall totals in the same pass.
    apps = coalesce(
        array_distinct(known_tokens(TOKENS_COL)), array().cast("array<int>")
    )
    exploded_df = labelled_df.select(
        label_column, explode(array_append(apps, lit(None).cast("int"))).alias("token")
    )
    rates_df = (
        exploded_df.groupBy("token")
        .agg(
            F.count("*").alias("n"), count_if(col(label_column) == 1).alias("positives")
        )
        .withColumn("default_rate", col("positives") / col("n"))
    )
    # There is one row per token, so this unpartitioned window is bounded by the vocabulary size.
    overall_rate = F.max(when(col("token").isNull(), col("default_rate"))).over(
        Window.partitionBy()
    )
    lift_df = rates_df.withColumn(
        "lift", try_divide("default_rate", overall_rate)
    ).filter(col("token").isNotNull())
    return _join_app_names(lift_df, vocabulary).select(
        "token", "app", "n", "positives", "default_rate", "lift"
    )
