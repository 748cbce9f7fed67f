"""Approximate nearest neighbour search by cosine similarity for every application, without a cross join.

The index is hierarchical: one in ``cell_rows`` vectors is sampled as a pivot, one in ``cell_rows`` pivots as a
pivot of the next level, and so on. Each is assigned to the cell of its nearest pivot one level up. A beam
search runs top-down: at each level it probes the cells of the ``depth`` nearest pivots from the level above.
Cell size is independent of table size, so a query costs about ``depth * cell_rows`` comparisons per level.
The depth grows with the fourth root of the number of cells.

The pivots are broadcast, so cell assignment needs no shuffle. Nearby leaf cells are grouped into districts,
and a query is shuffled once per district, regardless of how many cells it probes there. Skewed districts
are split into blocks on both the query and the candidate side. A query's nearest cell is searched first,
and its k-th best similarity there is used as a lower bound to prune candidates in the other cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
)

from riskprint.functions.basic import deterministic_uniform
from riskprint.functions.vectors import is_nonzero
from riskprint.model.batches import Ragged, vectors_to_matrix, matrix_to_vectors
from riskprint.session import (
    get_core_count,
    materialize,
    ship_package,
    get_shuffle_parallelism,
)

# The number of similarities a task holds in memory at once, and the floating-point tolerance for comparing them.
MAX_SIMILARITIES_PER_BATCH = 1 << 18
ROUNDING_TOLERANCE = 1e-12

# The configured search depth is used unscaled up to this number of cells.
CELLS_AT_DEPTH = 500

# A district has many cells, so several Arrow batches are concatenated to give each cell enough queries.
BATCHES_PER_CHUNK = 4

_ASSIGNED_SCHEMA = "apply_no bigint, vector array<double>, level bigint, cells array<int>, comparisons bigint"
_NEAREST_TYPE = "array<struct<remoteness: double, neighbour_no: bigint>>"
_RESULT_SCHEMA = (
    f"apply_no bigint, nearest {_NEAREST_TYPE}, comparisons bigint, compared bigint"
)

# Parallel arrays of query indices, candidate indices and cosine similarities.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Search settings. A higher ``depth`` improves recall at a proportional cost.

    Each task holds about ``block_rows`` vectors in memory, plus the pivots (one in ``cell_rows`` of all vectors).
    ``block_rows`` does not affect the results.
    """

    depth: int = 16
    cell_rows: int = 200
    block_rows: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.depth, self.cell_rows - 1, self.block_rows) < 1:
            raise ValueError(
                "depth and block_rows must be positive, and cell_rows at least 2"
            )

    def depth_among(self, num_cells: int) -> int:
        """Return the number of cells to probe in an index of ``num_cells`` cells.

        Each cell has more adjacent cells as the index grows, so recall would drop at a fixed depth.
        This scaling keeps recall stable for 16-dimensional app vectors.
        """
        return math.ceil(self.depth * max(num_cells / CELLS_AT_DEPTH, 1) ** 0.25)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    size: int,
    k: int = 10,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``apply_no`` with a non-zero ``vector``.

    Ties are broken by the lowest ``apply_no``. ``comparisons`` is the number of vectors and pivots that an
    application was compared with.
    """
    ship_package(vectors_df.sparkSession)
    points_df = materialize(vectors_df.select("apply_no", "vector")).filter(
        is_nonzero("vector")
    )
    levels_df = materialize(_assign_levels(points_df, k, search))

    # Skip levels whose pivots all fit in the beam, so the search starts from a single root cell.
    level_counts = dict(levels_df.groupBy("level").count().collect())
    beam_width = max(
        search.depth_among(
            sum(num_pivots for level, num_pivots in level_counts.items() if level > 0)
        ),
        k + 1,
    )
    cumulative_counts = np.cumsum(
        [
            level_counts.get(level, 0)
            for level in range(max(level_counts, default=0), 0, -1)
        ]
    )
    top_level = int((cumulative_counts > beam_width).sum())
    pivots_df = materialize(
        points_df.join(broadcast(levels_df.filter("level > 0")), "apply_no")
    )
    index = []
    for level in range(top_level, 0, -1):
        index.append(
            _CellIndex(
                _assign_cells(
                    pivots_df.filter(col("level") >= level), index, size, beam_width
                ).toArrow(),
                size,
            )
        )

    # Size districts slightly below one block to leave headroom for uneven cell sizes.
    cells_per_district = max(3 * search.block_rows // (4 * search.cell_rows), 1)
    cell_labels = (
        np.argsort(_order_pivots_by_locality(index[-1].units, cells_per_district))
        if index
        else None
    )
    assigned_df = materialize(
        _assign_cells(
            points_df.join(levels_df, "apply_no", "left"),
            index,
            size,
            beam_width,
            cell_labels,
        )
    )
    nearest_df = _find_nearest_by_partition(
        assigned_df, cells_per_district, size, k + 1, search.block_rows
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour_no"] != col("apply_no")), 1, k
    )
    ranked_df = nearest_df.select(
        "apply_no", "comparisons", posexplode(neighbours).alias("place", "one")
    )
    rank = col("place") + 1
    similarity = 0.0 - col("one.remoteness")
    return ranked_df.select(
        "apply_no",
        rank.alias("rank_no"),
        "one.neighbour_no",
        similarity.alias("similarity"),
        "comparisons",
    )


def _assign_levels(
    points_df: DataFrame, k: int, search: NeighbourSearchConfig
) -> DataFrame:
    """Assign each candidate application its highest index ``level``. Those above level 0 are pivots.

    Among duplicate vectors, only the k + 1 with the lowest ``apply_no`` can be returned as neighbours, and
    only the first can be a pivot. Spark also applies the rank limit before the shuffle.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("apply_no"))
    sampled_level = floor(
        -log1p(-deterministic_uniform(lit(search.seed), "apply_no"))
        / math.log(search.cell_rows)
    )
    candidates_df = points_df.withColumn("place", duplicate_rank).filter(
        col("place") <= k + 1
    )
    return candidates_df.select(
        "apply_no", when(col("place") == 1, sampled_level).otherwise(0).alias("level")
    )


class _CellIndex:
    """In-memory index of candidate vectors, sorted by their primary (nearest) cell."""

    def __init__(self, candidates: pa.Table, size: int):
        primary_cells = pc.list_element(candidates["cells"], 0).to_numpy()
        apply_nos = candidates["apply_no"].to_numpy()
        order = np.lexsort((apply_nos, primary_cells))
        self.homes = primary_cells[order]
        self.numbers = apply_nos[order]
        self.units = np.empty((len(order), size))
        positions, offset = np.argsort(order), 0
        for chunk in candidates["vector"].chunks:
            self.units[positions[offset : offset + len(chunk)]] = _to_unit_vectors(
                chunk, size
            )
            offset += len(chunk)

    def nearest(
        self, queries: np.ndarray, cells: Ragged, count: int
    ) -> tuple[_Pairs, np.ndarray]:
        """Return each query's top ``count`` candidates in its ``cells``, best first, and the total size of those cells.

        The queries must be unit vectors.
        """
        query_idx = cells.row_numbers()
        thresholds = np.full(len(queries), -1.0)
        is_first = np.arange(len(query_idx)) == cells.starts[query_idx]
        best = self._best(
            [
                *self._near(
                    queries,
                    query_idx[is_first],
                    cells.values[is_first],
                    thresholds,
                    count,
                )
            ],
            count,
        )
        match_counts = np.bincount(best[0], minlength=len(queries))
        thresholds[match_counts == count] = best[2][
            match_counts.cumsum()[match_counts == count] - 1
        ]
        best = self._best(
            [
                best,
                *self._near(
                    queries,
                    query_idx[~is_first],
                    cells.values[~is_first],
                    thresholds,
                    count,
                ),
            ],
            count,
        )
        cell_sizes = np.bincount(self.homes, minlength=cells.values.max(initial=0) + 1)[
            cells.values
        ]
        return best, np.bincount(query_idx, cell_sizes, len(queries)).astype(np.int64)

    def _near(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        cells: np.ndarray,
        thresholds: np.ndarray,
        count: int,
    ) -> Iterator[_Pairs]:
        """For each (query, cell) pair, yield the cell's top candidates that meet the query's similarity threshold."""
        order = np.argsort(cells)
        probed_cells, offsets = np.unique(cells[order], return_index=True)
        bounds = (
            self.homes.searchsorted(probed_cells, side).tolist()
            for side in ("left", "right")
        )
        for cell_query_idx, cell_start, cell_end in zip(
            np.split(query_idx[order], offsets[1:]), *bounds
        ):
            candidates = self.units[cell_start:cell_end]
            batch_size = max(
                16, MAX_SIMILARITIES_PER_BATCH // max(cell_end - cell_start, 1)
            )
            for start in range(
                0, len(cell_query_idx) if len(candidates) else 0, batch_size
            ):
                batch_idx = cell_query_idx[start : start + batch_size]
                batch = queries[batch_idx]
                similarities = batch @ candidates.T
                mask = similarities >= thresholds[batch_idx, None] - ROUNDING_TOLERANCE
                if len(overflow_idx := np.flatnonzero(mask.sum(axis=1) > count)):
                    overflow = similarities[overflow_idx]
                    mask[overflow_idx] = (
                        overflow
                        >= np.partition(overflow, -count, axis=1)[:, [-count]]
                        - ROUNDING_TOLERANCE
                    )
                row_idx, col_idx = np.divmod(np.flatnonzero(mask), len(candidates))
                # Recompute similarities pairwise so that identical vectors tie exactly, regardless of the block.
                pairs = (
                    batch_idx[row_idx],
                    col_idx + cell_start,
                    np.einsum("ij,ij->i", batch[row_idx], candidates[col_idx]).clip(
                        -1, 1
                    ),
                )
                yield (
                    self._best([pairs], count)
                    if len(row_idx) > 2 * count * len(batch_idx)
                    else pairs
                )

    def _best(self, matches: Sequence[_Pairs], count: int) -> _Pairs:
        """Return each query's top ``count`` pairs by descending cosine, breaking ties by the lowest ``apply_no``."""
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query_idx, candidate_idx, cosines = map(np.concatenate, zip(empty, *matches))
        # Sorting by cosine and then by query is much faster than a three-key sort, and equivalent except for ties.
        order = np.argsort(-cosines)
        order = order[
            np.argsort(
                query_idx[order].astype(np.min_scalar_type(query_idx.max(initial=0))),
                kind="stable",
            )
        ]
        is_run_start = (np.diff(query_idx[order], prepend=-1) != 0) | (
            np.diff(cosines[order], prepend=2) != 0
        )
        tied = np.flatnonzero(~is_run_start | ~np.roll(is_run_start, -1))
        order[tied] = order[tied][
            np.lexsort(
                (self.numbers[candidate_idx[order[tied]]], is_run_start.cumsum()[tied])
            )
        ]
        match_counts = np.bincount(query_idx)
        order = order[
            np.arange(len(order))
            - np.repeat(match_counts.cumsum() - match_counts, match_counts)
            < count
        ]
        return query_idx[order], candidate_idx[order], cosines[order]


def _assign_cells(
    points_df: DataFrame,
    index: Sequence[_CellIndex],
    size: int,
    beam_width: int,
    cell_labels: np.ndarray | None = None,
) -> DataFrame:
    """Add each point's ``cells`` by beam search, nearest first, as pivot indices or as ``cell_labels`` if given."""
    broadcast_index = points_df.sparkSession.sparkContext.broadcast(
        (list(index), cell_labels)
    )

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        (levels, labels), queries = broadcast_index.value, _to_unit_vectors(
            batch["vector"], size
        )
        cells = matrix_to_vectors(np.zeros((len(batch), 1), np.int32))
        comparisons = np.zeros(len(batch), np.int64)
        for level in levels:
            (query_idx, pivots, _), level_comparisons = level.nearest(
                queries, Ragged(cells), beam_width
            )
            pivots = (
                labels[pivots] if labels is not None and level is levels[-1] else pivots
            )
            cells = _group_by_probe(query_idx, pivots.astype(np.int32), len(batch))
            comparisons = comparisons + level_comparisons
        return batch.append_column("cells", cells).append_column(
            "comparisons", pa.array(comparisons)
        )

    return points_df.select("apply_no", "vector", "level").mapInArrow(
        lambda batches: map(assign_batch, batches), _ASSIGNED_SCHEMA
    )


def _order_pivots_by_locality(pivots: np.ndarray, group_size: int) -> np.ndarray:
    """Return an ordering that groups nearby pivots into runs of ``group_size``, by recursive principal-axis bisection."""
    if len(pivots) <= group_size:
        return np.arange(len(pivots))
    centred = pivots - pivots.mean(axis=0)
    order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    halves = np.split(order, [math.ceil(len(pivots) / group_size) // 2 * group_size])
    return np.concatenate(
        [half[_order_pivots_by_locality(pivots[half], group_size)] for half in halves]
    )


def _find_nearest_by_partition(
    assigned_df: DataFrame,
    cells_per_district: int,
    size: int,
    count: int,
    block_rows: int,
) -> DataFrame:
    """Return each point's ``count`` ``nearest`` candidates.

    Candidates are the points with a non-null ``level`` whose primary cell is one of the query's ``cells``.
    """
    spark = assigned_df.sparkSession

    def get_district(cell: Column) -> Column:
        return (cell / cells_per_district).cast("int")

    exploded_df = assigned_df.withColumn(
        "district", explode(array_distinct(transform("cells", get_district)))
    )
    queries_df = exploded_df.withColumn(
        "cells", F.filter("cells", lambda cell: get_district(cell) == col("district"))
    )
    primary_cell_cols = {
        "district": get_district(col("cells")[0]),
        "cells": F.slice("cells", 1, 1),
    }
    candidates_df = assigned_df.filter(col("level").isNotNull()).withColumns(
        primary_cell_cols
    )

    is_candidate = col("level").isNotNull() & (
        primary_cell_cols["district"] == col("district")
    )
    district_sizes = exploded_df.groupBy("district").agg(
        F.count("*").alias("probes"), count_if(is_candidate).alias("members")
    )
    district_sizes = district_sizes.toArrow()
    query_counts = district_sizes["probes"].to_numpy()
    candidate_counts = district_sizes["members"].to_numpy()
    queries_per_task = min(
        max(query_counts.sum() // get_core_count(spark), 1), block_rows
    )
    query_blocks, candidate_blocks = (
        np.maximum(side, 1)
        for side in (
            query_counts // queries_per_task,
            -(-candidate_counts // block_rows),
        )
    )
    task_counts = query_blocks * candidate_blocks
    blocks = {
        "district": district_sizes["district"],
        "rows": query_blocks,
        "columns": candidate_blocks,
        "first": task_counts.cumsum() - task_counts,
    }
    blocks = broadcast(spark.createDataFrame(pa.table(blocks)))

    def assign_tasks(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        """Hash each point to one block on ``hash_axis`` and replicate it to every block on ``replicate_axis``."""
        replica_idx = explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
            replicate_axis
        )
        replicated_df = df.join(blocks, "district").select(
            "*", pmod(F.hash("apply_no"), f"{hash_axis}s").alias(hash_axis), replica_idx
        )
        task_id = (
            (col("first") + col("row") * col("columns") + col("column"))
            .cast("int")
            .alias("task")
        )
        return replicated_df.select(
            "apply_no",
            "vector",
            "cells",
            "comparisons",
            lit(hash_axis == "row").alias("asks"),
            task_id,
        )

    combined_df = assign_tasks(candidates_df, "column", "row").union(
        assign_tasks(queries_df, "row", "column")
    )
    partitioned_df = combined_df.repartitionById(
        max(int(task_counts.sum()), 1), "task"
    ).sortWithinPartitions("asks")
    matches_df = partitioned_df.mapInArrow(
        partial(_search_block, size=size, count=count), _RESULT_SCHEMA
    )
    nearest = F.slice(sort_array(flatten(collect_list("nearest"))), 1, count).alias(
        "nearest"
    )
    # A point's rows are in different tasks, so partial aggregation before the shuffle would not help.
    grouped = matches_df.repartition(
        max(get_shuffle_parallelism(spark), int(task_counts.sum())), "apply_no"
    ).groupBy("apply_no")
    return grouped.agg(
        nearest, (F.max("comparisons") + F.sum("compared")).alias("comparisons")
    )


def _search_block(
    batches: Iterator[pa.RecordBatch], size: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Index a block's candidates, which must arrive first, then stream its queries against the index.

    ``remoteness`` is the negated cosine similarity, so the best matches sort first.
    """
    candidate_batches = []
    for batch in batches:
        candidate_batches.append(batch.filter(pc.invert(batch["asks"])))
        if batch["asks"].true_count:
            break
    else:
        return
    index = _CellIndex(pa.Table.from_batches(candidate_batches), size)
    batches = chain([batch.filter(batch["asks"])], batches)
    candidate_batches.clear()
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        queries = pa.concat_batches(chunk)
        (query_idx, candidate_idx, cosines), comparisons = index.nearest(
            _to_unit_vectors(queries["vector"], size), Ragged(queries["cells"]), count
        )
        pairs = pa.StructArray.from_arrays(
            [-cosines, index.numbers[candidate_idx]], ["remoteness", "neighbour_no"]
        )
        columns = [
            queries["apply_no"],
            _group_by_probe(query_idx, pairs, len(queries)),
            queries["comparisons"],
            comparisons,
        ]
        yield pa.record_batch(
            columns, ["apply_no", "nearest", "comparisons", "compared"]
        )


def _group_by_probe(
    query_idx: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.Array:
    """Group ``values`` into one list for each of ``count`` queries. The inputs must be sorted by ``query_idx``."""
    return pa.ListArray.from_arrays(
        query_idx.searchsorted(np.arange(count + 1)).astype(np.int32), values
    )


def _to_unit_vectors(vectors: pa.Array, size: int) -> np.ndarray:
    matrix = vectors_to_matrix(vectors, size)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
