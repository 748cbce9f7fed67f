"""Broadcast and salted join helpers for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskprint.session import materialize, get_shuffle_parallelism

# Row limits for broadcasting a narrow table and a key-only table, respectively.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 5_000_000

# A key is salted when its row count, estimated from a sample, exceeds ROWS_PER_SALT.
ROWS_PER_SALT = 20_000
SAMPLE_FRACTION = 0.01

# A key sampled at least this often on both sides is also salted, because its many-to-many join fans out.
MIN_SAMPLED_KEY_COUNT = 5

# Beyond this many hot keys, each remaining key holds too small a share of the rows to skew a join.
MAX_SALTED_KEYS = 10_000


def lookup_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow join side and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def distinct_join_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` of ``df``, for semi-joins that filter a large table without shuffling it."""
    return lookup_table(df.select(*keys).distinct(), MAX_BROADCAST_KEYS)


def join_groups(
    df: DataFrame, per_group_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a table with one row per group. If ``by`` is empty, all rows form one group."""
    if not by:
        (global_row,) = per_group_df.collect()
        return df.withColumns(
            {
                field.name: lit(global_row[field.name]).cast(field.dataType)
                for field in per_group_df.schema.toNullable()
            }
        )
    key_aliases = {name: f"_of_{name}" for name in by}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        per_group_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` equi-join, salting hot keys to spread their rows across tasks.

    A hot key's rows are split into salt buckets on the skewed side, and each bucket is joined to
    every bucket on the other side. Other keys are neither salted nor replicated. Hot keys are
    detected by sampling, which affects only load balancing, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a join of type {how}")
    right = right.filter(col(key).isNotNull())
    if how == "inner":
        salt_counts = _compute_salt_counts(
            left.filter(col(key).isNotNull()), right, key, rows_per_salt
        )
    else:
        # Salt only the left side, since a left row must find all its matches in one task.
        # Null keys are kept by a left join and can be skewed too.
        salt_counts = _compute_salt_counts(left, right.limit(0), key, rows_per_salt)
    if salt_counts.num_rows == 0:
        return left.join(right, key, how)
    hot_keys_df = broadcast(left.sparkSession.createDataFrame(salt_counts))

    def add_salt_columns(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_salts, other_num_salts = (
            coalesce(f"{side}_parts", lit(1)) for side in (salt_col, other_salt_col)
        )
        # Adding the partition ID spreads exact duplicates round-robin across salts and is stable on task retry.
        salt = (
            pmod(xxhash64(*df.columns), num_salts) + spark_partition_id()
        ) % num_salts
        salted_df = join_groups(df, hot_keys_df, [key]).withColumn(
            salt_col, when(num_salts > 1, salt).otherwise(0)
        )
        return salted_df.select(
            *df.columns,
            salt_col,
            explode(sequence(lit(0), other_num_salts - 1)).alias(other_salt_col),
        )

    sides, join_keys = [
        add_salt_columns(left, "_left", "_right"),
        add_salt_columns(right, "_right", "_left"),
    ], [key, "_left", "_right"]
    if any(
        min(row["_left_parts"], row["_right_parts"]) > 1
        for row in salt_counts.to_pylist()
    ):
        # Keys salted on both sides fan out, so stop Spark from coalescing their partitions based on input size.
        sides = [
            side.repartition(get_shuffle_parallelism(left.sparkSession), *join_keys)
            for side in sides
        ]
    return sides[0].join(sides[1], join_keys, how).drop("_left", "_right")


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> pa.Table:
    """Return the hot keys with the number of salt buckets for each side of the join."""
    keys_df = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    max_count = greatest("_left", "_right")
    min_count = least("_left", "_right")
    hot_keys = (
        keys_df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(
            count_if("_is_left").alias("_left"),
            count_if(~col("_is_left")).alias("_right"),
        )
        .filter(
            (max_count > rows_per_salt * SAMPLE_FRACTION)
            | (min_count >= MIN_SAMPLED_KEY_COUNT)
        )
        .orderBy(max_count.desc())
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    max_salts = 4 * get_shuffle_parallelism(left.sparkSession)

    def estimate_num_salts(counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
        estimated_rows = counts / SAMPLE_FRACTION
        # A many-to-many key outputs far more rows than it reads, so also size its buckets by the output.
        fanout_salts = np.minimum(
            estimated_rows / math.sqrt(rows_per_salt), math.sqrt(max_salts)
        ) * (other_counts >= MIN_SAMPLED_KEY_COUNT)
        return (
            np.ceil(np.maximum(estimated_rows / rows_per_salt, fanout_salts))
            .clip(1, max_salts)
            .astype(np.int64)
        )

    left_counts = hot_keys["_left"].to_numpy()
    right_counts = hot_keys["_right"].to_numpy()
    return pa.table(
        {
            key: hot_keys[key],
            "_left_parts": estimate_num_salts(left_counts, right_counts),
            "_right_parts": estimate_num_salts(right_counts, left_counts),
        }
    )
