"""Skew-tolerant as-of (point-in-time) join.

An equi-join on the key alone would produce a Cartesian product for each hot key, and a window over the key
would sort its rows in a single task. Instead, both tables are unioned and range-partitioned by key and time, so
a hot key spans multiple tasks, and the last right row of the preceding partitions is carried into each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when, xxhash64

from riskprint.session import materialize, get_shuffle_parallelism


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    The right columns are null if there is no match; null keys and null timestamps never match. Ties on key and
    timestamp go to the right row that sorts last by its other columns. The key must be the only shared column.
    """
    right_cols = [name for name in right.columns if name != key]
    if duplicate_cols := set(right_cols) & set(left.columns):
        raise ValueError(f"both tables have the column {min(duplicate_cols)}")
    state = struct(right_time, *(name for name in right_cols if name != right_time))
    right_events = right.dropna(subset=[key, right_time]).select(
        key, col(right_time).alias("_time"), state.alias("_state")
    )
    left_events = left.select(
        key, col(left_time).alias("_time"), struct("*").alias("_row")
    )

    # Right rows have a null salt, so they sort first. Salting lets left rows with one timestamp span partitions.
    salt = when(col("_row").isNotNull(), xxhash64(spark_partition_id(), "_row"))
    events = left_events.unionByName(
        right_events.distinct(), allowMissingColumns=True
    ).withColumn("_draw", salt)
    partitioned = events.repartitionByRange(
        get_shuffle_parallelism(left.sparkSession), key, "_time", "_draw"
    ).drop("_draw")
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))

    last_state = F.max(when(col("_state").isNotNull(), struct(key, "_time", "_state")))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_states = (
        partitioned.groupBy("_range")
        .agg(F.max(last_state).over(preceding_window).alias("_last"))
        .select("_range", "_last.*")
    )
    forward_fill_window = Window.partitionBy("_range", key).orderBy("_time")
    return (
        partitioned.unionByName(carried_states, allowMissingColumns=True)
        .withColumn("_state", F.max("_state").over(forward_fill_window))
        .filter(col("_row").isNotNull())
        .select("_row.*", *(col("_state")[name].alias(name) for name in right_cols))
    )
