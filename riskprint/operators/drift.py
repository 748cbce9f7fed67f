"""Population stability index (PSI): distribution drift between an expected and an actual sample.

Bin edges are quantiles of the expected sample, and a value on an edge falls into the higher bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    trunc,
    try_divide,
)

from riskprint.functions.basic import day_of, is_finite, month_of, total
from riskprint.functions.scores import (
    bin_index,
    histogram_counts,
    population_stability_index,
)
from riskprint.operators.joins import join_groups, lookup_table
from riskprint.operators.ordering import quantile_edges, value_counts, with_bin
from riskprint.operators.sketches import (
    coalesce_for_sketching,
    approximate_quantiles_agg,
)

DEFAULT_BINS = 10


def stability(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    is_expected: Column,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute each group's ``psi`` using exact bin edges, along with the size and mean of both samples.

    Rows where ``is_expected`` is false form the actual sample; rows where it is null are dropped.
    ``psi`` is null if either sample is empty.
    """
    sample_filters = {"expected": is_expected, "actual": ~is_expected}
    counts = value_counts(
        df.filter(is_expected.isNotNull()), by, value_col, sample_filters
    )
    return _compute_psi(
        counts,
        quantile_edges(counts, by, value_col, bins, "expected"),
        by,
        value_col,
        bins,
    )


def approximate_psi(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    is_expected: Column,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Like ``stability``, but without a sort: ``edges`` come from a quantile sketch, and ``psi`` is exact for them."""
    valid_df = df.filter(is_finite(value_col) & is_expected.isNotNull())
    fractions = [step / bins for step in range(1, bins)]
    edges = lookup_table(
        coalesce_for_sketching(valid_df.filter(is_expected))
        .groupBy(*by)
        .agg(approximate_quantiles_agg(value_col, fractions).alias("edges"))
    )
    counts = valid_df.select(
        *by,
        value_col,
        is_expected.cast("long").alias("expected"),
        (~is_expected).cast("long").alias("actual"),
    )
    return join_groups(_compute_psi(counts, edges, by, value_col, bins), edges, by)


def monthly_psi(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    time_col: str,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute ``stability`` for each non-empty ``month`` against the previous calendar month."""
    exploded = df.select(
        *by, value_col, time_col, explode(array(lit(0), lit(1))).alias("_months_ahead")
    )
    month = add_months(trunc(day_of(time_col), "month"), col("_months_ahead"))
    psi_df = stability(
        exploded.withColumn("month", month),
        [*by, "month"],
        value_col,
        col("_months_ahead") == 1,
        bins,
    )
    return psi_df.filter(col("month").isNotNull() & (col("n_actual") > 0)).withColumn(
        "month", month_of("month")
    )


def baseline(
    expected: DataFrame, by: Sequence[str], value_col: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute each group's exact ``edges`` and ``expected_counts``, which suffice to compute PSI for later samples."""
    counts = value_counts(expected, by, value_col)
    edges = quantile_edges(counts, by, value_col, bins)
    bin_counts = (
        _assign_bins(counts, edges, by, value_col, bins)
        .groupBy(*by)
        .agg(histogram_counts("_bin", bins, "n").alias("expected_counts"))
    )
    return join_groups(bin_counts, edges, by)


def histogram(
    df: DataFrame, by: Sequence[str], value_col: str, edges: Sequence[float]
) -> DataFrame:
    """Compute row count ``n`` and ``share`` per group and ``bin_no``, including empty bins; outer bins are unbounded."""
    groups = (
        with_bin(df.filter(is_finite(value_col)), value_col, edges, "_bin")
        .groupBy(*by)
        .agg(
            count("*").alias("_rows"),
            histogram_counts("_bin", len(edges) + 1).alias("_counts"),
        )
    )
    bins = groups.select(*by, "_rows", posexplode("_counts").alias("bin_no", "n"))
    return bins.select(*by, "bin_no", "n", try_divide("n", "_rows").alias("share"))


def _assign_bins(
    counts: DataFrame, edges: DataFrame, by: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    return join_groups(counts, edges, by).withColumn(
        "_bin", bin_index(value_col, "edges", bins)
    )


def _compute_psi(
    counts: DataFrame, edges: DataFrame, by: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    agg_exprs = []
    for sample in ("expected", "actual"):
        agg_exprs += [
            total(sample).alias(f"n_{sample}"),
            try_divide(F.sum(col(value_col) * col(sample)), F.sum(sample)).alias(
                f"mean_{sample}"
            ),
            histogram_counts("_bin", bins, sample).alias(f"_{sample}"),
        ]
    sample_stats = (
        _assign_bins(counts, edges, by, value_col, bins).groupBy(*by).agg(*agg_exprs)
    )
    return sample_stats.withColumn(
        "psi", population_stability_index("_expected", "_actual")
    ).drop("_expected", "_actual")
