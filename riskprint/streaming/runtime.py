"""File sources, sinks and trigger settings shared by the streaming jobs.

No job sets a watermark, because late data must count toward its event date however late it arrives.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskprint.sources import files
from riskprint.sources.keyed_table import KeyedTable
from riskprint.sources.tables import schema_of

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Each micro-batch reads up to ``files_per_batch`` files per source.

    With an ``interval`` such as ``"1 minute"`` the job keeps running; without one it processes the available data and stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def read_file_stream(
    spark: SparkSession,
    paths: Sequence[str],
    column_types: Mapping[str, str],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read existing and new Parquet files as one stream. Each of ``paths`` is a landing directory or a single file."""
    reader = spark.readStream.schema(schema_of(column_types)).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # By default Spark ignores files whose timestamp is more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")

    def to_glob_pattern(path: str) -> str:
        """Convert the path to a glob pattern, since a file stream only accepts a single file in that form."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"there is no landing folder or file at {path}")
        parent, name = posixpath.split(files.qualify_path(spark, path))
        return files.join(parent, f"{{{name}}}")

    return reduce(
        DataFrame.unionByName, (reader.parquet(to_glob_pattern(path)) for path in paths)
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", files.join(output_dir, "progress"))
        .trigger(**trigger_options)
        .start()
    )


def start_append_stream(
    df: DataFrame, output_dir: str, trigger_config: TriggerConfig
) -> RunningJob:
    """Append every row to a Parquet table exactly once."""
    spark = df.sparkSession
    table_path = files.join(output_dir, "table")
    query = start(
        df.writeStream.format("parquet").option("path", table_path),
        output_dir,
        trigger_config,
    )
    return RunningJob(query, lambda: spark.read.schema(df.schema).parquet(table_path))


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> RunningJob:
    """Upsert a streaming aggregation into a keyed table, writing only the rows changed by each micro-batch.

    State is kept in RocksDB on executor disks rather than on the heap, unless the session configures its own state store.
    """
    spark = aggregated_df.sparkSession
    table = KeyedTable(
        spark,
        files.join(output_dir, "table"),
        aggregated_df.schema.toNullable().toDDL(),
        keys,
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
    with _query_start_lock, _temporary_conf_defaults(spark, ROCKSDB_STATE_CONF):
        return RunningJob(start(writer, output_dir, trigger_config), table.read)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that a query can copy them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
