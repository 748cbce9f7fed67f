"""Count app names, and use the counts to fit and evaluate vocabularies.

Names are matched exactly. Counts use map-side aggregation, so an app installed on every device
does not cause data skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from riskprint.functions.basic import day_of, month_of, total
from riskprint.operators.encoding import APP_NAME_COLUMN
from riskprint.session import get_core_count, materialize
from riskprint.tokens import FIRST_APP_TOKEN, SPECIAL_TOKEN_NAMES
from riskprint.vocabulary import MAX_VOCABULARY_SIZE, Vocabulary

# Minimum occurrences for an app to get a token, and the maximum vocabulary size including special tokens.
MIN_COUNT, MAX_SIZE = 200, 10_000

# Size each partition to hold the (app, application) pairs from this many lists.
LISTS_PER_TASK = 25_000


def count_app_occurrences(
    lists: DataFrame, names_col: str = APP_NAME_COLUMN
) -> DataFrame:
    """Count the ``occurrences`` of each ``app``. Null names, if any, are grouped into one row."""
    # An inner explode would make Spark add a filter on the array, which parses every upload twice.
    exploded_df = lists.select(posexplode_outer(names_col).alias("_place", "app"))
    return (
        exploded_df.groupBy("app")
        .agg(count("_place").alias("occurrences"))
        .filter(col("occurrences") > 0)
    )


def compute_app_reach(
    lists: DataFrame,
    names_col: str = APP_NAME_COLUMN,
    lists_per_partition: int = LISTS_PER_TASK,
) -> DataFrame:
    """Count each app's ``occurrences``, the ``lists`` that contain it and their distinct ``applications``.

    Nearly all (app, application) pairs are unique, so map-side aggregation would only waste memory.
    The pairs are repartitioned first, with a partition count that scales with the number of lists.
    """
    num_partitions = max(
        math.ceil(lists.count() / lists_per_partition),
        get_core_count(lists.sparkSession),
    )
    sorted_df = lists.select("apply_no", sort_array(names_col).alias("_names"))
    exploded_df = sorted_df.select(
        "*", posexplode_outer("_names").alias("_place", "app")
    ).filter(col("app").isNotNull())
    is_first_in_list = ~get("_names", col("_place") - 1).eqNullSafe(col("app"))
    pairs_df = exploded_df.select(
        "app", "apply_no", is_first_in_list.alias("_is_first")
    ).repartition(num_partitions, "app", "apply_no")
    return pairs_df.groupBy("app").agg(
        count("*").alias("occurrences"),
        count_if("_is_first").alias("lists"),
        count_distinct("apply_no").alias("applications"),
    )


def _is_token_eligible() -> Column:
    return col("app").isNotNull() & ~col("app").isin(*SPECIAL_TOKEN_NAMES)


def most_frequent_apps(
    counts_df: DataFrame, min_count: int = MIN_COUNT, max_size: int = MAX_SIZE
) -> dict[str, int]:
    """Return the counts of the apps that qualify for a token, in descending order with ties in code point order."""
    if not FIRST_APP_TOKEN <= max_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"the vocabulary limit must be from {FIRST_APP_TOKEN} to {MAX_VOCABULARY_SIZE:,}"
        )
    frequent_df = counts_df.filter(
        _is_token_eligible() & (col("occurrences") >= min_count)
    )
    top_apps = (
        frequent_df.orderBy(desc("occurrences"), "app")
        .limit(max_size - FIRST_APP_TOKEN)
        .toArrow()
    )
    return dict(zip(top_apps["app"].to_pylist(), top_apps["occurrences"].to_pylist()))


def fit_vocabulary(
    counts_df: DataFrame, min_count: int = MIN_COUNT, max_size: int = MAX_SIZE
) -> Vocabulary:
    return Vocabulary(tuple(most_frequent_apps(counts_df, min_count, max_size)))


def compare_vocabularies(
    old: Vocabulary, new: Vocabulary, counts_df: DataFrame
) -> DataFrame:
    """Return each app in either vocabulary with its old and new token, ``change`` type and ``occurrences``."""
    spark = counts_df.sparkSession
    tokens_df = old.known_apps(spark).withColumnRenamed("token", "old_token")
    tokens_df = tokens_df.unionByName(
        new.known_apps(spark).withColumnRenamed("token", "new_token"),
        allowMissingColumns=True,
    )
    matched_counts_df = counts_df.join(broadcast(tokens_df), "app", "left_semi")
    apps_df = (
        tokens_df.unionByName(matched_counts_df, allowMissingColumns=True)
        .groupBy("app")
        .agg(
            *(F.max(name).alias(name) for name in ("old_token", "new_token")),
            total("occurrences").alias("occurrences"),
        )
    )
    change_type = (
        when(col("old_token").isNull(), "added")
        .when(col("new_token").isNull(), "dropped")
        .when(col("old_token") == col("new_token"), "same")
        .otherwise("moved")
    )
    return apps_df.select(
        "app", "old_token", "new_token", change_type.alias("change"), "occurrences"
    )


def sweep_vocabulary_coverage(
    counts_df: DataFrame, min_counts: Sequence[int], max_sizes: Sequence[int]
) -> DataFrame:
    """Return the number of ``apps``, ``covered`` occurrences and ``coverage`` for each (min_count, max_size) pair.

    Names with the same count are interchangeable here, so they are grouped into one bucket. N occurrences
    produce fewer than sqrt(2N) buckets, few enough to rank in an unpartitioned window.
    """
    buckets_df = counts_df.groupBy("occurrences").agg(
        count_if(_is_token_eligible()).alias("names"), count("*").alias("all_names")
    )
    higher_counts_window = Window.orderBy(desc("occurrences")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_df = buckets_df.withColumn(
        "ahead", coalesce(F.sum("names").over(higher_counts_window), lit(0))
    )

    def build_coverage_stats(min_count: int, max_size: int) -> Column:
        remaining_slots = greatest(max_size - FIRST_APP_TOKEN - col("ahead"), lit(0))
        num_selected = when(
            col("occurrences") >= min_count, least("names", remaining_slots)
        )
        covered = total(num_selected * col("occurrences"))
        return struct(
            lit(min_count).alias("min_count"),
            lit(max_size).alias("max_size"),
            total(num_selected).alias("apps"),
            covered.alias("covered"),
            try_divide(covered, F.sum(col("all_names") * col("occurrences"))).alias(
                "coverage"
            ),
        )

    coverage_stats = array(
        *(build_coverage_stats(*params) for params in product(min_counts, max_sizes))
    )
    return ranked_df.agg(coverage_stats.alias("outcomes")).select(inline("outcomes"))


def unknown_apps_by_month(
    lists: DataFrame, vocabulary: Vocabulary, time_col: str, top_n: int = 5
) -> DataFrame:
    """Count out-of-vocabulary app occurrences per ``month`` and list the ``top_n`` most frequent names among them."""
    exploded_df = lists.filter(col(time_col).isNotNull()).select(
        trunc(day_of(time_col), "month").alias("month"),
        posexplode_outer(APP_NAME_COLUMN).alias("_place", "app"),
    )
    counts_df = exploded_df.groupBy("month", "app").agg(
        count_if(coalesce("_place", lit(0)) == 0).alias("uploads"),
        count("_place").alias("apps"),
    )
    counts_df = materialize(
        counts_df.join(
            broadcast(vocabulary.known_apps(lists.sparkSession)), "app", "left"
        )
    )
    is_unknown = col("token").isNull()
    monthly_df = counts_df.groupBy("month").agg(
        F.sum("uploads").alias("uploads"),
        total(when(is_unknown, col("apps"))).alias("unknown"),
        F.sum("apps").alias("apps"),
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a month's names.
    rank = row_number().over(Window.partitionBy("month").orderBy(desc("apps"), "app"))
    top_unknown_df = (
        counts_df.filter(is_unknown & col("app").isNotNull())
        .withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .groupBy("month")
        .agg(
            sort_array(collect_list(struct("rank", "app")))["app"].alias("top_unknown")
        )
    )
    return monthly_df.join(top_unknown_df, "month", "left").select(
        month_of("month").alias("month"),
        "uploads",
        "apps",
        "unknown",
        try_divide("unknown", "apps").alias("unknown_share"),
        coalesce("top_unknown", array().cast("array<string>")).alias("top_unknown"),
    )


def vocabulary_candidates(
    lists: DataFrame, vocabulary: Vocabulary, time_col: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return out-of-vocabulary apps with their ``occurrences``, ``eligible`` flag and first and last seen dates."""
    exploded_df = lists.select(
        day_of(time_col).alias("_day"), explode_outer(APP_NAME_COLUMN).alias("app")
    ).filter(_is_token_eligible())
    unknown_df = exploded_df.join(
        broadcast(vocabulary.known_apps(lists.sparkSession)), "app", "left_anti"
    )
    return unknown_df.groupBy("app").agg(
        count("*").alias("occurrences"),
        (count("*") >= min_count).alias("eligible"),
        F.min("_day").alias("first_seen"),
        F.max("_day").alias("last_seen"),
    )
