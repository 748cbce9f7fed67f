"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, min_by

from riskprint.operators.joins import MAX_BROADCAST_KEYS
from riskprint.sources import files

# Deltas are compacted into the base (oldest) segment only once they reach this fraction of its size.
COMPACTION_RATIO = 0.25


class _Segment(NamedTuple):
    """A directory holding the merged result of upsert versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


class KeyedTable:
    """A table in which each upsert appends a segment and reads return the latest row for each key.

    A segment becomes visible only once its marker is in ``_commits``, so an interrupted upsert leaves
    the table unchanged, and upserts are idempotent. Segments are compacted when there are more than
    ``max_parts``. Files are sorted by the first key column, so filters on it can skip most of the
    data. The table assumes a single writer and non-null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._max_parts = max_parts
        self._written_here: set[str] = set()

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined with ``filter_df`` on all its columns.

        The filter columns must be immutable for a given key. Each segment is filtered before merging, so with
        a filter from ``distinct_join_keys`` only the matching rows are shuffled, regardless of table size.
        """
        return self._net_rows(self._live_parts(), filter_df)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._live_parts()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        segments = self._live_parts()
        version = segments[-1].last + 1 if segments else 0
        segments.append(self._commit(df, version, version))
        if len(segments) > self._max_parts:
            self._fold(segments)

    def superseded(self) -> list[str]:
        """List the segment and commit marker paths made obsolete by compaction, for a retention job to delete."""
        commits_dir = files.join(self.path, "_commits")
        obsolete_names = set(files.list_names(self.spark, commits_dir)) - {
            segment.name for segment in self._live_parts()
        }
        return [
            files.join(parent, name)
            for name in sorted(obsolete_names)
            for parent in (commits_dir, self.path)
        ]

    def _live_parts(self) -> list[_Segment]:
        """Return the committed segments not superseded by compaction, oldest first."""
        names = files.list_names(self.spark, files.join(self.path, "_commits"))
        committed = [_Segment(*map(int, name.split("-")[:2]), name) for name in names]
        live: list[_Segment] = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not live or segment.first > live[-1].last:
                live.append(segment)
        return live

    def _commit(self, df: DataFrame, first_version: int, last_version: int) -> _Segment:
        name = f"{first_version:010d}-{last_version:010d}-{uuid.uuid4().hex}"
        df.sortWithinPartitions(self.keys[0]).write.parquet(files.join(self.path, name))
        files.write_bytes(self.spark, files.join(self.path, "_commits", name), b"")
        self._written_here.add(name)
        return _Segment(first_version, last_version, name)

    def _net_rows(
        self, segments: Sequence[_Segment], filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge segments by key. Only the deltas are deduplicated; the large base is anti-joined on their keys."""
        reader = self.spark.read.schema(self.schema)
        if not segments:
            return reader.parquet().limit(0)
        segment_dfs = [
            reader.parquet(files.join(self.path, segment.name)) for segment in segments
        ]
        if filter_df is not None:
            segment_dfs = [
                df.join(filter_df, filter_df.columns, "left_semi").select(*df.columns)
                for df in segment_dfs
            ]
        base_df, *delta_dfs = segment_dfs
        if not delta_dfs:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(delta_dfs)),
        )
        agg_exprs = [
            min_by(name, "_age").alias(name)
            for name in base_df.columns
            if name not in self.keys
        ]
        latest_df = (
            changes_df.groupBy(*self.keys).agg(*agg_exprs)
            if agg_exprs
            else changes_df.select(*self.keys).distinct()
        )
        changed_keys_df = changes_df.select(*self.keys)
        if filter_df is None and changed_keys_df.count() <= MAX_BROADCAST_KEYS // len(
            self.keys
        ):
            changed_keys_df = broadcast(changed_keys_df)
        return (
            base_df.join(changed_keys_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )

    def _fold(self, segments: Sequence[_Segment]) -> None:
        """Compact segments into one. The old segments are retained until the next compaction for in-flight readers."""
        for name in self._written_here - {segment.name for segment in segments}:
            files.remove_own(self.spark, files.join(self.path, "_commits", name))
            files.remove_own(self.spark, files.join(self.path, name))
            self._written_here.remove(name)
        base_size, *delta_sizes = (
            files.get_disk_usage(self.spark, files.join(self.path, segment.name)).size
            for segment in segments
        )
        to_compact = (
            segments
            if sum(delta_sizes) >= COMPACTION_RATIO * base_size
            else segments[1:]
        )
        self._commit(
            self._net_rows(to_compact), to_compact[0].first, to_compact[-1].last
        )
