"""Temporary storage for the intermediate tables of multi-step jobs."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from riskprint.operators.joins import salted_join
from riskprint.session import scratch_folder, ship_package
from riskprint.sources import files

# Maximum number of document ids to broadcast to the executors.
MAX_BROADCAST_IDS = 3_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of this setting's previous values, with one entry per open workspace.
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)
_cleanup_lock = threading.Lock()


def broadcast_if_small(
    ids_df: DataFrame, max_rows: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Count a materialized id table and add a broadcast hint if it is small; larger tables use a shuffle join."""
    return broadcast(ids_df) if ids_df.count() <= max_rows else ids_df


class Workspace:
    """Intermediate tables written to shared storage so that they survive executor loss."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._paths: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = files.join(self._folder, uuid.uuid4().hex)
        df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of materialized tables that no later step reads."""
        for table in tables:
            files.remove_own(self._spark, self._paths.pop(table))

    def keep_recurring(
        self, df: DataFrame, key: str, occurrences: Column | None = None
    ) -> DataFrame:
        """Materialize the rows whose ``key`` occurs more than once, weighting each row by ``occurrences`` if given."""
        total = count("*") if occurrences is None else F.sum(occurrences)
        duplicate_keys = self.keep(
            df.groupBy(key).agg(total.alias("_total")).filter("_total > 1").select(key)
        )
        duplicates_df = self.keep(salted_join(df, duplicate_keys, key))
        self.release(duplicate_keys)
        return duplicates_df

    def only(self, docs: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Semi-join ``docs`` to ``ids_df`` on ``doc_id``. A small id set is broadcast to avoid shuffling the texts."""
        return docs.join(
            broadcast_if_small(self.keep(ids_df.select("doc_id").distinct())),
            "doc_id",
            "left_semi",
        )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit; results must be materialized before then.

    While it is open, Spark deletes each step's shuffle files as soon as the step is written, so a job only
    needs disk space for its largest step. The setting is restored when the last open workspace closes.
    """
    ship_package(spark)
    with _cleanup_lock:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_folder(spark, purpose) as folder:
            yield Workspace(spark, folder)
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings[spark].pop())
