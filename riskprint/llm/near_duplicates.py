"""Group near-duplicate documents into classes by the weighted Jaccard similarity of their word shingles.

Documents that share an LSH band of their BagMinHash signatures are candidates. The result is identical to
verifying every candidate pair, but buckets are never exploded into pairs:

1. Deduplicate documents with identical shingle bags.
2. Verify each document against the first document of each of its buckets, which resolves groups of any size.
3. In buckets that still contain multiple classes, use the shingles a document shares with other classes as an
   upper bound on its similarity to them. This prunes buckets caused by a common passage or template.
4. Pick a few probe documents that cover every unresolved pair, and verify them against their bucket in tiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from riskprint.llm.arrays import combine, mix64, numbers, offsets_to_row_indices
from riskprint.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from riskprint.llm.components import connected_components
from riskprint.llm.texts import (
    select_id_and_text,
    deduplicate_by_doc_id,
    map_chunks,
    clean_text,
)
from riskprint.llm.workspace import Workspace, broadcast_if_small, workspace
from riskprint.operators.joins import salted_join
from riskprint.session import materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. By default, LSH misses a pair at the threshold about once in 300,000."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    # Approximate number of short documents on each side of a comparison tile. Does not affect results.
    tile_documents: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes must be positive"
            )


# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_POSITION = 1000

# Added to the summed overlap fraction so that rounding error never prunes a valid candidate.
_ROUNDING_TOLERANCE = 1e-6


def near_duplicate_classes(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per document with its ``class_id``, the smallest ``doc_id`` in its connected component.

    Matching ignores case and whitespace differences. A text shorter than one shingle matches only identical
    texts, and all empty and null texts form one class. Rows with the same id are treated as duplicates of one
    document and counted in ``n_rows``; if their texts differ, the one that sorts first is verified.
    Rows with a null id are ignored. Texts may be of any length, and other columns are not read.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    with workspace(docs.sparkSession, "near-duplicates") as work:
        schema = "doc_id long, bag binary, size long, buckets array<long>"
        signatures = work.keep(
            map_chunks(texts, partial(_compute_signatures, likeness=likeness), schema)
        )
        bag_aggs = (first(name).alias(name) for name in ("size", "buckets"))
        bags = work.keep(
            signatures.groupBy("bag").agg(F.min("doc_id").alias("doc_id"), *bag_aggs)
        )

        doc_buckets = bags.select("doc_id", "size", explode("buckets").alias("bucket"))
        bucket_bounds = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        members = work.keep(
            salted_join(
                doc_buckets,
                work.keep(bucket_bounds.filter("first < last").drop("last")),
                "bucket",
            )
        )
        candidates = work.keep(deduplicate_by_doc_id(work.only(texts, members)))

        is_first = col("doc_id") == col("first")
        initial_groups = members.select(
            col("first").alias("group"),
            "doc_id",
            "size",
            col("doc_id").alias("class_id"),
            is_first.alias("probe"),
        )
        edges = connected_components(
            work, _verified(work, initial_groups.distinct(), candidates, likeness)
        )

        remaining_members = _with_class_id(
            members.filter(~is_first).drop("first"), edges
        )
        unresolved = _get_unresolved_bucket_members(
            work, remaining_members.withColumn("may_be_smaller", lit(True))
        )
        if not unresolved.isEmpty():
            filtered_candidates = _filter_candidate_docs(
                work, _with_class_id(work.only(candidates, unresolved), edges), likeness
            )
            unresolved = _get_unresolved_bucket_members(
                work,
                unresolved.drop("may_be_smaller", "probe").join(
                    filtered_candidates, "doc_id"
                ),
            )
        if not unresolved.isEmpty():
            new_edges = _verified(
                work,
                unresolved.withColumnRenamed("bucket", "group"),
                candidates,
                likeness,
            )
            edges = connected_components(work, edges.union(new_edges))

        bag_classes = work.keep(_with_class_id(bags, edges).select("bag", "class_id"))
        by_doc = salted_join(
            signatures.select("doc_id", "bag"), bag_classes, "bag"
        ).groupBy("doc_id")
        return materialize(
            by_doc.agg(F.min("class_id").alias("class_id"), count("*").alias("n_rows"))
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each class, with all its columns. Rows with a null id are kept.

    Among rows with the same id, keep the first when sorted by text and then by the remaining values.
    """
    classes = near_duplicate_classes(docs, likeness)
    duplicate_ids = classes.filter("doc_id != class_id OR n_rows > 1").select("doc_id")
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = classes.filter("doc_id = class_id AND n_rows > 1").select("doc_id")
    if not repeated_ids.isEmpty():
        rows = docs.select(
            "doc_id", clean_text().alias("text"), struct("*").alias("row")
        )
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        first_row = min_by("row", struct("text", col("row").cast("string")))
        deduplicated = deduplicated.unionByName(
            repeated_rows.agg(first_row.alias("row")).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _compute_signatures(batch: pa.RecordBatch, likeness: NearDuplicateConfig) -> dict:
    bags = build_shingle_bags(batch["text"], likeness.shingle_words)
    component_idx = np.arange(likeness.bands * likeness.band_size, dtype=np.uint64)
    hashes = mix64(
        component_idx << 32 | compute_minhash_signatures(bags, len(component_idx))
    )
    buckets = reduce(combine, np.hsplit(hashes, likeness.band_size))
    weighted_shingles = np.stack([bags.elements, bags.weights.view(np.uint64)], axis=1)
    return {
        "doc_id": batch["doc_id"],
        "bag": [
            xxhash.xxh3_128_digest(bag)
            for bag in np.split(weighted_shingles, bags.offsets[1:-1])
        ],
        "size": bags.sizes(),
        "buckets": pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), likeness.bands
        ),
    }


def _with_class_id(rows: DataFrame, edges: DataFrame) -> DataFrame:
    joined = rows.join(edges.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _get_unresolved_bucket_members(work: Workspace, members: DataFrame) -> DataFrame:
    """Return members of buckets that may still connect two classes, with ``probe`` marking an endpoint of each such edge.

    Every edge has an endpoint outside the largest class and an endpoint flagged ``may_be_smaller``.
    Whichever of those two sets is smaller becomes the probes.
    """
    members = work.keep(members)
    count_aggs = count("*").alias("n"), count_if("may_be_smaller").alias("smaller")
    class_counts = members.groupBy("bucket", "class_id").agg(*count_aggs)
    bucket_stats = class_counts.groupBy("bucket").agg(
        max_by("class_id", "n").alias("largest"),
        (F.sum("n") - F.max("n")).alias("outside"),
        F.sum("smaller").alias("smaller"),
    )
    unresolved = salted_join(
        members, work.keep(bucket_stats.filter("outside > 0 AND smaller > 0")), "bucket"
    )
    is_outside_largest = col("class_id") != col("largest")
    is_probe = when(col("smaller") < col("outside"), col("may_be_smaller")).otherwise(
        is_outside_largest
    )
    return work.keep(unresolved.select(*members.columns, is_probe.alias("probe")))


def _filter_candidate_docs(
    work: Workspace, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return documents that may match one in another class, flagging those that may be the smaller of the pair.

    At similarity ``t``, the overlap of two bags is at least ``t`` of the larger and ``2t / (1 + t)`` of the
    smaller. Only shingles that occur in multiple classes can contribute to that overlap.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], likeness.shingle_words)
        doc_idx = offsets_to_row_indices(bags.offsets)
        id_cols = {name: batch[name].take(doc_idx) for name in ("doc_id", "class_id")}
        return {
            **id_cols,
            "shingle": bags.elements,
            "share": bags.weights / bags.sizes()[doc_idx],
        }

    doc_shingles = work.keep(
        map_chunks(
            texts,
            explode_shingles,
            "doc_id long, class_id long, shingle long, share double",
        )
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("several")
    )
    shared_shingles = work.keep(shingle_stats.filter("several").select("shingle"))
    by_doc = salted_join(
        doc_shingles.drop("class_id"), shared_shingles, "shingle"
    ).groupBy("doc_id")
    overlaps = by_doc.agg((F.sum("share") + _ROUNDING_TOLERANCE).alias("shared"))
    threshold = likeness.threshold
    may_be_smaller = (col("shared") >= 2 * threshold / (1 + threshold)).alias(
        "may_be_smaller"
    )
    candidates = work.keep(
        overlaps.filter(col("shared") >= threshold).select("doc_id", may_be_smaller)
    )
    work.release(doc_shingles, shared_shingles)
    return candidates


def _verified(
    work: Workspace, members: DataFrame, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return edges between classes by comparing each ``probe`` with all members of its ``group`` in bounded tiles."""
    members = work.keep(members)
    tile_fraction = (1 + col("size") / _SHINGLES_PER_POSITION) / likeness.tile_documents
    grid_sizes = members.groupBy("group").agg(
        ceil(F.sum(when(col("probe"), tile_fraction))).alias("rows"),
        ceil(F.sum(tile_fraction)).alias("columns"),
    )
    tile_row = pmod(xxhash64("doc_id"), "rows")
    tile_col = pmod(xxhash64("doc_id"), "columns")
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: array(i, tile_col)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda j: array(tile_row, j)
    )
    tiled_docs = (
        salted_join(members, work.keep(grid_sizes), "group")
        .join(texts, "doc_id")
        .withColumn(
            "tile",
            explode(
                when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
    )
    side_flags = (col("probe") & (col("tile")[0] == tile_row)).alias("left"), (
        col("tile")[1] == tile_col
    ).alias("right")
    tiles = tiled_docs.select("group", "tile", "class_id", "text", *side_flags).groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, likeness), "high long, low long"
    )


def _find_tile_links(tile: pa.Table, likeness: NearDuplicateConfig) -> pa.Table:
    """Return edges that connect all similar pairs in a tile, with at most one edge per class."""
    left, right = map(np.flatnonzero, numbers(tile, "left", "right"))
    class_ids, class_idx = np.unique(tile["class_id"].to_numpy(), return_inverse=True)
    labels = np.arange(len(class_ids))
    if len(left) and len(right):
        bags = build_shingle_bags(tile["text"], likeness.shingle_words)
        src, dst = np.nonzero(weighted_jaccard(bags, left, right) >= likeness.threshold)
        src = class_idx[left[src]]
        dst = class_idx[right[dst]]
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
            np.minimum.at(labels, dst, labels[src])
    is_merged = class_ids[labels] != class_ids
    return pa.table({"high": class_ids[is_merged], "low": class_ids[labels[is_merged]]})
