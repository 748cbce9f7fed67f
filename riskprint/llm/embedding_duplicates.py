"""Detect near-duplicate embeddings by bucketing vectors with spherical cap filters and verifying each bucket.

The join on filter keys carries only a compact sketch of each vector; full vectors are shuffled only to tiles
where the sketches indicate a candidate match. Pairs never leave a task. A linked pair is counted in the first
filter that both vectors pass, and only each vector's link count and one edge to the minimum id in its local
component are shuffled. Filters and sketches are computed on recentred vectors; see ``centring``.

Two optimizations keep large duplicate clusters cheap. Identical vectors are deduplicated up front and carry a
count. In an oversized filter, the vectors within half the threshold angle of their mean form a ball: all its
pairs are linked by the triangle inequality, so they are never compared. The rest of an oversized filter is
compared exhaustively, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from riskprint.functions.basic import is_finite, total, deterministic_uniform
from riskprint.llm.arrays import (
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from riskprint.llm.centring import estimate_centre, recentre_vectors
from riskprint.llm.components import connected_components
from riskprint.llm.product_codes import (
    SKETCH_BITS,
    design_codes,
    compute_filter_keys,
    sign_sketches,
)
from riskprint.llm.texts import map_chunks
from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize, get_shuffle_parallelism

# Limit each wave of filters to shuffling this multiple of the table size, to bound disk usage.
_COPIES_PER_WAVE, _LEAST_WAVE_BYTES = 2, 1 << 26
_SHARD_BYTES, _ENTRY_BYTES = 4 << 20, 48

_TILE_COLUMNS = ["first_id", "filter", "tile", "part"]

# Safety margin that keeps balls narrower than half the threshold angle; far larger than any rounding error.
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class CapSearchConfig:
    """Settings for the spherical cap search. Vectors are linked only at a cosine of at least ``min_cosine``.

    A pair exactly at the threshold is found with probability of about ``recall``, and closer pairs with higher
    probability. The sizes only affect performance: the codes scale with the table so that a filter holds about
    ``filter_size`` uniformly distributed vectors, and a filter with more than ``tile_size`` is oversized. The
    centre is estimated from about ``centre_sample`` distinct vectors, or is the origin if that is 0. All vectors
    are indexed regardless of the sample.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    filter_size: int = 48
    tile_size: int = 512
    seed: int = 0
    centre_sample: int = 2_000

    def __post_init__(self):
        if (
            not (0 < self.min_cosine < 1 and 0 < self.recall < 1)
            or min(self.filter_size, self.tile_size) < 1
        ):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and both sizes be positive"
            )

    def most_differing_bits(self, cosine: float) -> int:
        """Return the sketch Hamming distance limit at ``cosine``, allowing a tenth of the filters' miss rate."""
        flip_prob = math.acos(cosine) / math.pi
        miss_prob = 0.0
        for bits in range(SKETCH_BITS, 0, -1):
            miss_prob += (
                math.comb(SKETCH_BITS, bits)
                * flip_prob**bits
                * (1 - flip_prob) ** (SKETCH_BITS - bits)
            )
            if miss_prob > (1 - self.recall) / 10:
                return bits
        return 0


def embedding_components(
    vectors: DataFrame,
    search: CapSearchConfig = CapSearchConfig(),
    column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components, returning one row per ``vec_id``.

    ``n_links`` is the number of other vectors it is linked to, ``component_id`` is the minimum id in its
    component, and ``kept`` marks the vector with that id. Cosine similarity is computed in double precision.
    Vectors that are null, empty or all zero, or that contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked.

    Rows are deduplicated by id; if their vectors differ, the valid one with the smallest digest is used. Rows
    with a null id are dropped, other columns are not read, and empty input gives empty output.
    """
    dtype = (
        np.float32
        if vectors.schema[column].dataType.simpleString() == "array<float>"
        else np.float64
    )
    with workspace(vectors.sparkSession, "embedding-duplicates") as work:
        rows = work.keep(_deduplicate_vectors(vectors, column, dtype))
        agg_exprs = (
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
        distinct_vectors = work.keep(
            rows.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
        )
        first_ids = distinct_vectors.select("digest", "first_id")
        id_mapping = work.keep(
            salted_join(
                rows.select("vec_id", "digest"), first_ids, "digest", "left"
            ).drop("digest")
        )
        work.release(rows)

        count = distinct_vectors.count()
        centres = _estimate_centres(distinct_vectors, count, dtype, search)
        buckets = math.ceil(count / search.filter_size)
        index_batch = partial(
            _compute_filters_and_sketches,
            dtype=dtype,
            centres=centres,
            buckets=buckets,
            search=search,
        )
        schema = "first_id long, copies long, vector binary, sketch binary, slack int, filters array<long>"
        indexed_vectors = work.keep(
            map_chunks(
                distinct_vectors.hint("rebalance"), index_batch, schema, "vector"
            )
        )
        work.release(distinct_vectors)
        points = work.keep(_assign_balls(work, indexed_vectors, dtype, search))
        work.release(indexed_vectors)

        verified_links = _verified(work, points, dtype, search)
        edges = verified_links.filter("low < ball").select(
            col("ball").alias("high"), "low"
        )
        balls = points.groupBy("ball").agg(F.sum("copies").alias("size"))
        balls = work.keep(
            balls.join(
                connected_components(work, edges).toDF("ball", "low"), "ball", "left"
            )
        )
        cross_ball_counts = verified_links.groupBy("first_id").agg(
            F.sum("n_links").alias("outside")
        )
        link_stats = salted_join(points.select("first_id", "ball"), balls, "ball").join(
            cross_ball_counts, "first_id", "left"
        )
        link_stats = work.keep(
            link_stats.selectExpr(
                "first_id",
                "size - 1 + coalesce(outside, 0) AS n_links",
                "coalesce(low, ball) AS least",
            )
        )
        component_id = coalesce("least", "vec_id")
        return materialize(
            salted_join(id_mapping, link_stats, "first_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _deduplicate_vectors(vectors: DataFrame, column: str, dtype: type) -> DataFrame:
    """Return one row per id with its binary ``vector`` and ``digest``, both null if it has no valid vector."""
    values = col(column).cast(
        "array<float>" if dtype is np.float32 else "array<double>"
    )
    is_valid = forall(values, is_finite) & exists(values, lambda value: value != 0)
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, values).alias("values"),
    )

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = sizes_to_offsets(
            batch["values"].value_lengths().fill_null(0).to_numpy()
        )
        vector = pack_binary(batch["values"].flatten().to_numpy(), offsets)
        return pa.record_batch({"vec_id": batch["vec_id"], "vector": vector})

    rows = rows.dropna(subset="vec_id").mapInArrow(
        lambda batches: map(pack_batch, batches), "vec_id long, vector binary"
    )
    hashed_vector = when(
        length("vector") > 0,
        struct(unhex(sha2("vector", 256)).alias("digest"), "vector"),
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.min(hashed_vector).alias("chosen"))
        .select("vec_id", "chosen.*")
    )


def _iter_matrices_by_dimension(
    column: pa.Array, dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices, float64 matrix and norms.

    Each vector is rescaled by a power of two to a magnitude near 1. This preserves cosines and keeps the
    squares from overflowing or underflowing.
    """
    values, offsets = unpack_binary(column, dtype)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            values[np.repeat(dims == dim, dims)].reshape(-1, dim).astype(np.float64)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix, np.linalg.norm(matrix, axis=1)


def _estimate_centres(
    distinct_vectors: DataFrame, count: int, dtype: type, search: CapSearchConfig
) -> dict[int, np.ndarray]:
    """Estimate a centre for each vector dimension present in a sample of the ``count`` distinct vectors."""
    sample = distinct_vectors.filter(
        deterministic_uniform(lit(search.seed), "digest") * count < search.centre_sample
    )
    matrices = _iter_matrices_by_dimension(
        sample.select("digest", "vector").toArrow().sort_by("digest")["vector"], dtype
    )
    return {
        matrix.shape[1]: estimate_centre(matrix / norms[:, None], search.min_cosine)
        for _, matrix, norms in matrices
    }


def _compute_filters_and_sketches(
    rows: pa.RecordBatch,
    dtype: type,
    centres: dict,
    buckets: int,
    search: CapSearchConfig,
) -> dict:
    """Add each vector's ``filters``, ``sketch`` and ``slack`` (the max Hamming distance to a linked vector's sketch).

    Either vector's angle bound holds for a pair, so the smaller number of codes and the smaller slack suffice.
    """
    order = []
    filter_lists = []
    sketches = []
    slacks = []
    for indices, matrix, norms in _iter_matrices_by_dimension(rows["vector"], dtype):
        dim = matrix.shape[1]
        unit_vectors, bounds = recentre_vectors(
            centres.get(dim, np.zeros(dim)), matrix / norms[:, None], search.min_cosine
        )
        cosines, inverse = np.unique(bounds, return_inverse=True)
        codes = [
            design_codes(dim, buckets, cosine, search.recall, search.seed)
            for cosine in cosines
        ]
        row_idx, keys = compute_filter_keys(
            unit_vectors, max(codes, key=len), np.take(list(map(len, codes)), inverse)
        )
        order.append(indices)
        sketches.append(sign_sketches(unit_vectors, search.seed))
        slacks.append(np.take(list(map(search.most_differing_bits, cosines)), inverse))
        filter_lists.append(
            pa.ListArray.from_arrays(run_offsets(row_idx).astype(np.int32), keys)
        )
    rows = rows.take(np.concatenate(order))
    sketches = pack_binary(
        np.concatenate(sketches), np.arange(len(rows) + 1) * SKETCH_BITS // 8
    )
    new_columns = {
        "filters": pa.concat_arrays(filter_lists),
        "sketch": sketches,
        "slack": np.concatenate(slacks),
    }
    return dict(zip(rows.column_names, rows.columns)) | new_columns


def _assign_balls(
    work: Workspace, indexed_vectors: DataFrame, dtype: type, search: CapSearchConfig
) -> DataFrame:
    """Add each vector's ``ball``, identified by its minimum member id. Unassigned vectors form singleton balls.

    Vectors are grouped by their largest oversized filter (``home``), and each ball is centred on a group's mean.
    """
    entries = indexed_vectors.select("first_id", explode("filters").alias("filter"))
    oversized_filters = work.keep(
        entries.groupBy("filter").count().filter(col("count") > search.tile_size)
    )
    largest_filter = F.max(struct("count", "filter"))["filter"].alias("home")
    assignments = (
        salted_join(entries, oversized_filters, "filter")
        .groupBy("first_id")
        .agg(largest_filter)
    )
    assigned_vectors = work.keep(
        indexed_vectors.select("first_id", "vector").join(assignments, "first_id")
    )

    def normalize_batch(rows: pa.RecordBatch) -> dict:
        values, offsets = unpack_binary(rows["vector"], dtype)
        values = values.astype(np.float64)
        for indices, matrix, norms in _iter_matrices_by_dimension(
            rows["vector"], dtype
        ):
            values[offsets[indices, None] + np.arange(matrix.shape[1])] = (
                matrix / norms[:, None]
            )
        normalized = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        return {"first_id": rows["first_id"], "home": rows["home"], "unit": normalized}

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    unit_vectors = map_chunks(
        assigned_vectors,
        normalize_batch,
        "first_id long, home long, unit array<double>",
        "vector",
    )
    sums = (
        unit_vectors.select("home", posexplode("unit"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    direction = sort_array(collect_list(struct("pos", "sum")))["sum"]
    means = work.keep(sums.groupBy("home").agg(direction.alias("mean")))
    min_ball_cosine = math.cos(math.acos(search.min_cosine) / 2) + _ANGLE_MARGIN
    is_in_ball = dot("unit", "mean") > sqrt(dot("mean", "mean")) * min_ball_cosine
    ball_members = work.keep(
        salted_join(unit_vectors, means, "home")
        .filter(is_in_ball)
        .select("first_id", "home")
    )
    ball_ids = work.keep(
        ball_members.groupBy("home").agg(F.min("first_id").alias("ball"))
    )
    balls = salted_join(ball_members, ball_ids, "home").drop("home")
    return indexed_vectors.join(balls, "first_id", "left").withColumn(
        "ball", coalesce("ball", "first_id")
    )


def tiled_entries(
    work: Workspace, points: DataFrame, search: CapSearchConfig
) -> DataFrame:
    """Assign vectors to comparison tiles, with one row per vector, ``filter`` and ``tile``, plus its ``part``.

    An oversized filter is split into parts, numbering those of its largest ball (the core) first. A tile pairs
    two parts, or one part with itself. Core parts are never paired with each other, so core vectors are
    replicated only once per non-core part, and a filter containing only its core produces no tiles.
    """
    entries = points.select(
        "first_id", "ball", "sketch", "slack", explode("filters").alias("filter")
    )
    ball_counts = entries.groupBy("filter", "ball").count()
    filter_sizes = ball_counts.groupBy("filter").agg(
        F.sum("count").alias("size"), F.max(struct("count", "ball")).alias("core")
    )
    split_plan = filter_sizes.filter(
        f"size > {search.tile_size} OR size > 1 AND size = core.count"
    ).select(
        "filter",
        col("core.ball").alias("core"),
        ceil(col("core.count") / search.tile_size).alias("core_parts"),
        ceil((col("size") - col("core.count")) / search.tile_size).alias("other_parts"),
    )
    entries = salted_join(entries, work.keep(split_plan), "filter", "left").fillna(
        {"core_parts": 0, "other_parts": 1}
    )

    in_core = col("ball").eqNullSafe(col("core"))
    entry_hash = xxhash64("first_id", "filter")
    core_parts = col("core_parts")
    num_parts = col("core_parts") + col("other_parts")
    part = when(in_core, pmod(entry_hash, core_parts)).otherwise(
        core_parts + pmod(entry_hash, col("other_parts"))
    )
    partners = sequence(when(in_core, core_parts).otherwise(0), num_parts - 1)
    replicated = entries.filter("other_parts > 0").select(
        "*", part.alias("part"), explode(partners).alias("partner")
    )
    tile = shiftleft(least("part", "partner"), 32) + greatest("part", "partner")
    return replicated.withColumn("tile", tile).select(
        *_TILE_COLUMNS, "ball", "sketch", "slack"
    )


def _verified(
    work: Workspace, points: DataFrame, dtype: type, search: CapSearchConfig
) -> DataFrame:
    """Return partial counts of each vector's links outside its ``ball`` (``n_links``) and a connected ball (``low``)."""
    count, table_bytes = points.agg(
        F.count("*"), total(length("vector") + 8 * size("filters"))
    ).first()
    num_partitions = get_shuffle_parallelism(points.sparkSession)

    def apply_by_tile(
        entries: DataFrame, with_vectors: bool, func: Callable, schema: str
    ) -> DataFrame:
        shuffle_bytes = entries.count() * (
            _ENTRY_BYTES + with_vectors * table_bytes // max(count, 1)
        )
        num_waves = max(
            math.ceil(
                shuffle_bytes / max(_COPIES_PER_WAVE * table_bytes, _LEAST_WAVE_BYTES)
            ),
            1,
        )
        results = []
        shard = pmod(
            xxhash64("filter", "tile"),
            lit(max(shuffle_bytes // num_waves // _SHARD_BYTES, 4 * num_partitions)),
        )
        for wave in range(num_waves):
            wave_entries = entries.filter(
                pmod(F.hash("filter", "tile"), lit(num_waves)) == wave
            ).withColumn("shard", shard)
            partitioned = (
                wave_entries.join(points, "first_id") if with_vectors else wave_entries
            ).repartition(num_partitions, "shard")
            results.append(
                work.keep(partitioned.groupBy("shard").applyInArrow(func, schema))
            )
        return reduce(DataFrame.union, results)

    entries, schema = work.keep(tiled_entries(work, points, search)), ", ".join(
        f"{name} long" for name in _TILE_COLUMNS
    )
    candidates = apply_by_tile(entries, False, _filter_by_sketch, schema)
    work.release(entries)
    schema = "first_id long, ball long, n_links long, low long"
    return apply_by_tile(
        candidates,
        True,
        lambda rows: _verify_links(rows, dtype, search.min_cosine),
        schema,
    )


def _iter_tiles(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile. They are identical for a single-part tile."""
    keys, tiles, parts = numbers(rows, "filter", "tile", "part")
    order = np.lexsort((parts, tiles, keys))
    for tile_rows in np.split(order, run_offsets(keys[order], tiles[order])[1:-1]):
        left, right = (
            tile_rows[parts[tile_rows] == part]
            for part in divmod(int(tiles[tile_rows[0]]), 1 << 32)
        )
        if len(left) and len(right):
            yield left, right


def _filter_by_sketch(rows: pa.Table) -> pa.Table:
    """Keep the entries with a sketch match in their tile; only these need their full vectors for verification."""
    sketches, (balls,) = unpack_binary(rows["sketch"], np.uint64)[0].reshape(
        len(rows), -1
    ).T, numbers(rows, "ball")
    is_candidate = np.zeros(len(rows), bool)
    slacks = rows["slack"].to_numpy().astype(np.uint8)
    for left, right in _iter_tiles(rows):
        hamming_distances = sum(
            np.bitwise_count(bits[left, None] ^ bits[right]) for bits in sketches
        )
        is_similar = hamming_distances <= np.minimum(slacks[left, None], slacks[right])
        is_similar &= balls[left, None] != balls[right]
        is_candidate[left], is_candidate[right] = is_similar.any(
            axis=1
        ), is_similar.any(axis=0)
    return rows.select(_TILE_COLUMNS).filter(is_candidate)


def _verify_links(rows: pa.Table, dtype: type, min_cosine: float) -> pa.Table:
    """Verify a shard's candidates by exact cosine similarity, using one matrix multiplication per tile."""
    first_ids, balls, copies, keys = numbers(
        rows, "first_id", "ball", "copies", "filter"
    )
    filter_lists = rows["filters"].combine_chunks()
    filters = filter_lists.values.to_numpy()
    offsets = filter_lists.offsets.to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    min_ids = balls.copy()
    for indices, matrix, norms in _iter_matrices_by_dimension(rows["vector"], dtype):
        for left, right in _iter_tiles(rows.select(_TILE_COLUMNS).take(indices)):
            is_linked = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                >= min_cosine
            )
            left, right = indices[left], indices[right]
            is_linked &= balls[left, None] != balls[right]
            is_linked &= ~_share_earlier_filter(
                left, right, filters, offsets, keys[left[0]]
            )
            if is_linked.any():
                n_links[left], n_links[right] = (
                    is_linked @ copies[right],
                    copies[left] @ is_linked,
                )
                min_ids[left], min_ids[right] = _min_component_ids(
                    balls[left], balls[right], is_linked
                )
    return pa.table(
        {"first_id": first_ids, "ball": balls, "n_links": n_links, "low": min_ids}
    ).filter(n_links > 0)


def _share_earlier_filter(
    left: np.ndarray,
    right: np.ndarray,
    filters: np.ndarray,
    offsets: np.ndarray,
    key: int,
) -> np.ndarray:
    """Return a boolean matrix of the ``left`` and ``right`` row pairs that share a filter key less than ``key``."""
    indices = np.append(left, right)
    sizes = offsets[indices + 1] - offsets[indices]
    row_idx = offsets_to_row_indices(sizes_to_offsets(sizes))
    filter_keys = filters[concat_ranges(offsets[indices], sizes)]
    earlier_keys, col_idx = np.unique(
        filter_keys[filter_keys < key], return_inverse=True
    )
    membership = np.zeros((len(indices), len(earlier_keys)), np.float32)
    membership[row_idx[filter_keys < key], col_idx] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0


def _min_component_ids(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in the connected component of each ``left`` and ``right`` id, using union-find."""
    ids, inverse = np.unique(np.append(left, right), return_inverse=True)
    src, dst = np.nonzero(adjacency)
    src = inverse[src]
    dst = inverse[len(left) + dst]
    parent = np.arange(len(ids))
    while len(unmerged := np.flatnonzero(src != dst)):
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return ids[parent[inverse[: len(left)]]], ids[parent[inverse[len(left) :]]]
