"""Exact top-k vector search using a vector-approximation file (Weber, Schek and Blott, 1998).

Each vector is quantized to a grid cell, one byte per dimension. Blocks of queries scan blocks of
cells to compute lower and upper distance bounds, which prune nearly all rows. The exact vectors of
the remaining candidates are read in lower-bound order, until no unread candidate can improve on
the k-th result.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    forall,
    isnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    rint,
    row_number,
    sequence,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from riskprint.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize, ship_package

METRICS = ("inner_product", "euclidean")
MAX_DIMENSIONS = 16_384

# Number of values per cell block, and number of distance bounds a task computes per batch.
BLOCK_VALUES, _BOUNDS_AT_ONCE = 1 << 20, 1 << 19

# Each scan round grows the total number of scanned blocks by this factor.
_BATCH_GROWTH_FACTOR = 8

# Bounds are widened by this fraction of the largest possible distance to absorb rounding error.
_BOUND_TOLERANCE = 1e-11


class ApproximationFile(NamedTuple):
    """VA-file index: ``rows`` has ``vec_id``, exact ``vector`` and ``cell``; ``marks`` has per-dimension cell edges."""

    rows: DataFrame
    marks: np.ndarray
    size: int
    max_k: int


def build_approximation_file(
    vectors: DataFrame, max_k: int, bits: int = 8
) -> ApproximationFile:
    """Build an index over ``vec_id`` and ``vector`` for searches of up to ``max_k`` results.

    Each dimension is split into ``2 ** bits`` cells with roughly equal row counts. Rows with a null id,
    a null vector or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
    vector that sorts first, and short vectors are treated as zero-padded. Other columns are not read. Among
    many identical vectors only those with the smallest ids are stored, since the rest lose every tie-break.
    """
    if max_k < 1 or not 1 <= bits <= 8:
        raise ValueError("max_k must be positive, and bits from 1 to 8")
    ship_package(vectors.sparkSession)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked = _clean_vectors(vectors, "vec_id").withColumn("place", duplicate_rank)
    rows = materialize(
        ranked.filter(col("place") <= max_k + 1).select("vec_id", "vector")
    )

    quantiles = percentile_approx(
        "value", [step / 2**bits for step in range(1, 2**bits)], 4 << bits
    )
    edges = concat(array(F.min("value")), quantiles, array(F.max("value")))
    by_dimension = rows.select(
        posexplode("vector").alias("dimension", "value")
    ).groupBy("dimension")
    edge_rows = (
        by_dimension.agg(edges.alias("marks"))
        .orderBy("dimension")
        .limit(MAX_DIMENSIONS + 1)
        .collect()
    )
    if len(edge_rows) > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} components")
    marks = np.sort([row["marks"] for row in edge_rows] or np.zeros((1, 2**bits + 1)))
    marks[:, 0], marks[:, -1] = np.minimum(marks[:, 0], 0), np.maximum(marks[:, -1], 0)

    @arrow_udf("binary")
    def quantize(batch: pa.Array) -> pa.Array:
        values = _to_matrix(batch, len(marks))
        codes = [
            dim_marks[1:-1].searchsorted(column, "right")
            for dim_marks, column in zip(marks, values.T)
        ]
        return pack_binary(
            np.stack(codes, axis=1).astype(np.uint8),
            np.arange(len(batch) + 1) * len(marks),
        )

    return ApproximationFile(
        materialize(rows.withColumn("cell", quantize("vector"))),
        marks,
        rows.count(),
        max_k,
    )


def search(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` rows for each ``query_id`` and ``vector``, excluding the row with the query's own id.

    ``rank`` starts at 1. ``score`` is the inner product (descending) or the squared ``euclidean`` distance
    (ascending), in double precision. For integer-valued vectors it is computed and ranked exactly, as
    ``whole_score``, if it fits in a long. Ties are broken by the smaller ``vec_id``. Queries are cleaned like
    indexed rows, and get fewer than ``k`` results only if there are too few rows.
    """
    if metric not in METRICS or not 1 <= k <= index.max_k:
        raise ValueError(
            f"metric must be one of {METRICS}, and k from 1 to the index's max_k"
        )
    with workspace(queries.sparkSession, "vector-search") as work:
        clean_queries = work.keep(_clean_vectors(queries, "query_id"))
        candidates = _candidates(work, index, clean_queries, k, metric, block_values)
        nearest = _refine_candidates(
            work, candidates, clean_queries, index.rows, k, metric
        )
        sign = -1 if metric == "inner_product" else 1
        score_exprs = (
            f"{sign} * distance + 0 AS score",
            f"try_multiply(whole, {sign}) AS whole_score",
        )
        return materialize(
            nearest.selectExpr("query_id", "rank", "vec_id", *score_exprs)
        )


def _clean_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias(id_col),
        col("vector").cast("array<double>").alias("vector"),
    )
    df = df.filter(
        col(id_col).isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
    )
    return df.groupBy(id_col).agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with at least ``width`` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    matrix[offsets_to_row_indices(sizes_to_offsets(sizes)), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _top_k_per_query(df: DataFrame, count: int, *order_by: str) -> DataFrame:
    """Return each query's top ``count`` rows with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(*order_by, "vec_id")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def _candidates(
    work: Workspace,
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    metric: str,
    block_values: int,
) -> DataFrame:
    """Generate candidates by scanning every cell block against every query block.

    Cells are scanned in rounds of increasing size. A query's k-th upper bound so far becomes its pruning
    threshold (``ceiling``) in the next round, so its candidate count grows only logarithmically with the row count.
    """
    rows_per_block = max(block_values // len(index.marks), 1)
    num_cell_blocks = max(math.ceil(index.size / rows_per_block), 1)
    num_query_blocks = max(math.ceil(8 * queries.count() / rows_per_block), 1)
    cells = index.rows.select(
        "vec_id",
        "cell",
        pmod(F.hash("vec_id"), lit(num_cell_blocks)).alias("cell_block"),
    )
    queries = queries.withColumn(
        "query_block", pmod(F.hash("query_id"), lit(num_query_blocks))
    )
    scan = partial(_scan_block, marks=index.marks, k=k, metric=metric)

    def replicate(df: DataFrame, block: str, start: int, end: int) -> GroupedData:
        block_ids = explode(sequence(lit(start), lit(end - 1)))
        return df.withColumn(block, block_ids).groupBy("cell_block", "query_block")

    results = []
    scanned = 0
    bounded = queries.withColumn("ceiling", lit(math.inf))
    while scanned < num_cell_blocks:
        end = min(max(scanned, 1) * _BATCH_GROWTH_FACTOR, num_cell_blocks)
        cell_groups = replicate(
            cells.filter(col("cell_block").between(scanned, end - 1)),
            "query_block",
            0,
            num_query_blocks,
        )
        tiles = cell_groups.cogroup(replicate(bounded, "cell_block", scanned, end))
        schema = "query_id long, vec_id long, lower double, upper double"
        results.append(
            work.keep(
                tiles.applyInArrow(
                    lambda block, query_block: scan(block, query_block), schema
                )
            )
        )
        candidates = reduce(DataFrame.union, results)
        scanned = end
        ceilings = (
            _top_k_per_query(candidates, k, "upper")
            .filter(col("rank") == k)
            .select("query_id", "upper")
        )
        bounded = queries.join(
            ceilings.toDF("query_id", "ceiling"), "query_id", "left"
        ).fillna({"ceiling": math.inf})
    return candidates.drop("upper")


def _scan_block(
    block: pa.Table, queries: pa.Table, marks: np.ndarray, k: int, metric: str
) -> pa.Table:
    """Return the rows whose lower bound exceeds neither a query's k-th upper bound in this block nor its ``ceiling``.

    Among rows whose bounds both equal that threshold, only the k smallest ids can win the tie-break.
    """
    block = block.sort_by("vec_id")
    width = len(marks)
    ids = block["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    codes = unpack_binary(block["cell"])[0].reshape(-1, width)
    dimensions = np.arange(width)
    centres = (marks[:, 1:] / 2 + marks[:, :-1] / 2)[dimensions, codes]
    radii = (np.diff(marks) / 2)[dimensions, codes]
    radii += _BOUND_TOLERANCE * (np.abs(centres) + radii)
    centre_norms = (centres**2).sum(axis=1)
    half_diagonals = np.sqrt((radii**2).sum(axis=1))
    query_vectors = _to_matrix(queries["vector"].combine_chunks(), width)
    ceilings = queries["ceiling"].to_numpy()

    results = [(query_ids[:0], ids[:0], np.zeros(0), np.zeros(0))]
    batch_size = max(_BOUNDS_AT_ONCE // max(len(ids), 1), 1)
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        batch = query_vectors[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        products = batch[:, :width] @ centres.T
        if metric == "inner_product":
            max_error = np.abs(batch[:, :width]) @ radii.T
            lower = -products - max_error
            upper = max_error - products
        else:
            norms = (batch**2).sum(axis=1)[:, None] + centre_norms
            min_dist, max_dist = (
                np.sqrt(np.maximum(norms * (1 + tol) - 2 * products, 0))
                for tol in (-_BOUND_TOLERANCE, _BOUND_TOLERANCE)
            )
            lower = np.maximum(min_dist - half_diagonals, 0) ** 2
            upper = (max_dist + half_diagonals) ** 2
        not_self = ids != batch_ids[:, None]
        upper[~not_self] = np.inf
        kth = min(k, len(ids)) - 1
        thresholds = np.minimum(
            np.partition(upper, kth, axis=1)[:, kth],
            ceilings[start : start + batch_size],
        )
        query, row = np.divmod(
            np.flatnonzero((lower <= thresholds[:, None]) & not_self), len(ids)
        )
        tied = np.flatnonzero(
            (lower[query, row] == thresholds[query])
            & (upper[query, row] == thresholds[query])
        )
        excess_ties = tied[concat_ranges(0, np.bincount(query[tied])) >= k]
        query = np.delete(query, excess_ties)
        row = np.delete(row, excess_ties)
        results.append(
            (batch_ids[query], ids[row], lower[query, row], upper[query, row])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "lower", "upper"],
    )


def _refine_candidates(
    work: Workspace,
    candidates: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str,
) -> DataFrame:
    """Re-rank candidates by exact distance in growing batches, until none left can enter a query's top k."""

    def float_term(left: Column, right: Column) -> Column:
        left = coalesce(left, lit(0.0))
        right = coalesce(right, lit(0.0))
        return (
            -left * right
            if metric == "inner_product"
            else (left - right) * (left - right)
        )

    def integer_term(left: Column, right: Column) -> Column:
        left, right = (
            when(isnull(x), 0).when(x == rint(x), x.try_cast("long"))
            for x in (left, right)
        )
        if metric == "inner_product":
            return try_subtract(lit(0), try_multiply(left, right))
        return try_multiply(try_subtract(left, right), try_subtract(left, right))

    float_distance = aggregate(
        zip_with("query", "vector", float_term), lit(0.0), lambda acc, x: acc + x
    )
    integer_distance = aggregate(
        zip_with("query", "vector", integer_term), lit(0).cast("long"), try_add
    )
    distance = coalesce(col("whole").cast("double"), float_distance).alias("distance")
    nearest = None
    for count in (4 * k, 64 * k, None):
        batch = (
            candidates
            if count is None
            else work.keep(_top_k_per_query(candidates, count, "lower"))
        )
        with_vectors = salted_join(batch, vectors.drop("cell"), "vec_id").join(
            queries.toDF("query_id", "query"), "query_id"
        )
        scored = with_vectors.withColumn("whole", integer_distance).select(
            "query_id", "vec_id", distance, "whole"
        )
        merged = scored if nearest is None else scored.union(nearest.drop("rank"))
        nearest = work.keep(_top_k_per_query(merged, k, "distance", "whole"))

        kth_distances = nearest.filter(col("rank") == k).select("query_id", "distance")
        unpruned = (
            candidates.join(kth_distances, "query_id")
            .filter("lower <= distance")
            .drop("distance")
        )
        candidates = work.keep(
            unpruned.join(batch, ["query_id", "vec_id"], "left_anti")
        )
        if candidates.isEmpty():
            break
    return nearest
