"""Sum fixed-size per-task vectors, such as the gradients and model updates of iterative training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskprint.session import get_core_count, materialize, ship_package

# Per-task vectors are collected directly to the driver only if their combined length is within this limit.
MAX_FETCHED_VALUES = 1 << 24
MIN_PIECE_VALUES = 1 << 10
MAX_PIECE_VALUES = 1 << 16

_CHUNK_SCHEMA = "piece int, task int, values binary"


def sum_over_tasks(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    num_tasks: int,
    dtype: type = np.float64,
    max_fetched_values: int = MAX_FETCHED_VALUES,
) -> np.ndarray:
    """Apply ``partition_fn`` to each of the ``num_tasks`` partitions and sum the resulting length-``size`` vectors.

    Vectors are split into chunks. If their combined length exceeds ``max_fetched_values``, the chunks
    are shuffled and summed on the executors, so the driver collects only one vector. Either way they
    are summed in task order, which makes the result deterministic.
    """
    ship_package(rows.sparkSession)
    chunk_size = min(
        max(math.ceil(size / num_tasks), MIN_PIECE_VALUES), MAX_PIECE_VALUES
    )

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(dtype, copy=False).reshape(size)
        for chunk_id, start in enumerate(range(0, size, chunk_size)):
            yield _make_chunk_batch(
                chunk_id,
                TaskContext.get().partitionId(),
                vector[start : start + chunk_size],
            )

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk_sum in _sum_chunks(batches, dtype):
            yield _make_chunk_batch(chunk_id, 0, chunk_sum)

    chunks_df = rows.mapInArrow(emit_chunks, _CHUNK_SCHEMA)
    if size * num_tasks > max_fetched_values:
        num_reducers = min(num_tasks, math.ceil(size / chunk_size))
        chunks_df = (
            chunks_df.repartitionById(num_reducers, "piece")
            .sortWithinPartitions("piece", "task")
            .mapInArrow(reduce_chunks, _CHUNK_SCHEMA)
        )
    total = np.zeros(size, dtype)
    table = chunks_df.toArrow()
    for chunk_id, _, row_idx in sorted(
        zip(table["piece"].to_pylist(), table["task"].to_pylist(), range(len(table)))
    ):
        total[chunk_id * chunk_size :][:chunk_size] += np.frombuffer(
            table["values"][row_idx].as_buffer(), dtype
        )
    return total


class MaterialisedBatches:
    """A dataset materialised for repeated training passes, with one task per core.

    Rows are stored in the shared directory as serialised Arrow batches to avoid converting them on every pass.
    """

    def __init__(self, rows: DataFrame):
        self._tasks = get_core_count(rows.sparkSession)
        ship_package(rows.sparkSession)
        self._packed = materialize(
            rows.repartition(self._tasks).mapInArrow(_packed, "batch binary")
        )

    def sum(
        self,
        batch_fn: Callable[[pa.RecordBatch, Any], np.ndarray],
        params: Any,
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Broadcast ``params`` and return the sum of ``batch_fn(batch, params)`` over all batches."""
        broadcast_params = self._packed.sparkSession.sparkContext.broadcast(params)

        def sum_partition(serialised_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(shape)
            for payload in (
                payload for batch in serialised_batches for payload in batch["batch"]
            ):
                sums += batch_fn(
                    pa.ipc.open_stream(payload.as_buffer()).read_next_batch(),
                    broadcast_params.value,
                )
            return sums

        try:
            return sum_over_tasks(
                self._packed, sum_partition, math.prod(shape), self._tasks
            ).reshape(shape)
        finally:
            broadcast_params.destroy()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _make_chunk_batch(
    chunk_id: int, task_id: int, values: np.ndarray
) -> pa.RecordBatch:
    key_arrays = [pa.array([key], pa.int32()) for key in (chunk_id, task_id)]
    return pa.record_batch(
        [*key_arrays, pa.array([values.tobytes()])], ["piece", "task", "values"]
    )


def _sum_chunks(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["piece"].to_pylist(), batch["values"])
    )
    for chunk_id, chunk_rows in groupby(rows, key=lambda row: row[0]):
        yield chunk_id, sum(
            np.frombuffer(values.as_buffer(), dtype) for _, values in chunk_rows
        )
