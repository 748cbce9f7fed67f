"""Bootstrap confidence intervals for AUC, at the cost of a single AUC computation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    pandas_udf,
    sort_array,
    struct,
)

from riskprint.functions.basic import total
from riskprint.operators.ranking import (
    filter_valid_scores,
    score_curve,
    twice_concordant_pairs,
)
from riskprint.session import ship_package

# A bucket of the score curve holds either a single tied score or at most 1 / BUCKETS_PER_CLASS of each class.
BUCKETS_PER_CLASS = 1_000


def bootstrap_auc(
    scored: DataFrame,
    by: Sequence[str],
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile interval (``auc_low``, ``auc_high``) per group with both classes.

    Sampling n rows with replacement is equivalent to a multinomial draw of the counts per score bucket
    and class. Spark aggregates each group to a few thousand such counts, which are then resampled,
    so no rows are duplicated. Pairs within a bucket keep their observed concordance rate; excluding
    ties, they make up at most 0.1% of all pairs.
    """

    def class_bucket_index(class_col: str) -> Column:
        cum_count = col(f"cum_{class_col}")
        class_total = col(f"total_{class_col}")
        return floor(
            (cum_count - col(class_col)) / class_total * BUCKETS_PER_CLASS
        ) + floor(cum_count / class_total * BUCKETS_PER_CLASS)

    buckets = (
        score_curve(filter_valid_scores(scored), by)
        .where((col("total_pos") > 0) & (col("total_neg") > 0))
        .groupBy(
            *by,
            (class_bucket_index("pos") + class_bucket_index("neg")).alias("stretch"),
        )
        .agg(
            total(twice_concordant_pairs()).alias("twice_won"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
    )
    bucket_stats = struct(
        "stretch", "pos", "neg", (col("twice_won").cast("double") / 2).alias("won")
    )
    groups = buckets.groupBy(*by).agg(
        (F.sum("pos") + F.sum("neg")).alias("n"),
        (F.sum("twice_won").cast("double") / (2.0 * F.sum("pos") * F.sum("neg"))).alias(
            "auc"
        ),
        sort_array(collect_list(bucket_stats)).alias("curve"),
    )
    ship_package(scored.sparkSession)

    @pandas_udf("array<double>")
    def percentile_interval(
        positives: pd.Series, negatives: pd.Series, concordant: pd.Series
    ) -> pd.Series:
        quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
        curves = zip(positives, negatives, concordant)
        return pd.Series(
            [
                np.quantile(_resampled_aucs(*curve, resamples, seed), quantiles)
                for curve in curves
            ]
        )

    with_bounds = groups.where(col("n") > 0).withColumn(
        "bounds", percentile_interval("curve.pos", "curve.neg", "curve.won")
    )
    return with_bounds.select(
        *by,
        "n",
        "auc",
        col("bounds")[0].alias("auc_low"),
        col("bounds")[1].alias("auc_high"),
    )


def _resampled_aucs(
    positives: np.ndarray,
    negatives: np.ndarray,
    concordant: np.ndarray,
    resamples: int,
    seed: int,
) -> np.ndarray:
    counts = np.concatenate([positives, negatives])
    concordant_in_bucket = concordant - positives * (
        np.cumsum(negatives) - negatives
    ).astype(float)
    concordance_rate = np.clip(
        concordant_in_bucket / np.maximum(positives * negatives.astype(float), 1), 0, 1
    )
    rng, aucs = np.random.default_rng(seed), []
    while len(aucs) < resamples:
        pos, neg = np.split(
            rng.multinomial(counts.sum(), counts / counts.sum()).astype(float), 2
        )
        if pos.any() and neg.any():
            aucs.append(
                pos
                @ (np.cumsum(neg) - neg * (1 - concordance_rate))
                / (pos.sum() * neg.sum())
            )
    return np.clip(aucs, 0, 1)
