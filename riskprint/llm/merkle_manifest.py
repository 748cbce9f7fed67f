"""A Merkle manifest of a corpus: one root hash that commits to every row, with a short inclusion proof per row.

Every row is a leaf. Each source has a tree over its leaves ordered by id, and a top-level tree combines the sources'
subroots. Trees are built level by level and stored as node rows that reference their parent. A recursive query
follows those references from all leaves at once. All digests are SHA-256 and are hex-encoded as input to their parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    overlay,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from riskprint.llm.workspace import Workspace, workspace
from riskprint.operators.joins import join_groups, salted_join
from riskprint.session import get_core_count, materialize, get_shuffle_parallelism
from riskprint.sources import files

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node's id is its first leaf's id plus its height above that leaf, so leaf ids are spaced this far apart.
MAX_HEIGHT = 128

_TABLES = ("leaves", "nodes", "sources")
_SUMMARY = "manifest.json"

# The proof query shuffles twice per level. With fewer leaves per task, shuffle blocks get too small to compress.
_LEAVES_PER_TASK = 250_000

# The few top nodes are hot join keys, so each node is replicated with one salt per this many leaves below it.
LEAVES_PER_SALT = 256

_SALT_SQL = "pmod(xxhash64(origin), parent_leaves div {leaves_per_salt} + 1)"
_PARENT_HASH_SQL = "unhex(sha2(lower(hex(overlay(siblings PLACING folded FROM 32 * slot + 1 FOR 0))), 256))"

# Each step emits its siblings as a separate row and passes only the running hash (`folded`) to the next step.
# Accumulating the proof instead would make shuffle size quadratic in the tree height. LIMIT ALL lifts Spark's
# row limit for recursive CTEs.
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb (origin, step, node, salt, slot, siblings, folded) MAX RECURSION LEVEL {MAX_HEIGHT} AS (
    SELECT origin, 0, coalesce(parent, origin), {_SALT_SQL}, slot, siblings, if(parent IS NULL, folded, {_PARENT_HASH_SQL})
    FROM {{claims}}
    UNION ALL
    SELECT /*+ COALESCE({{tasks}}) */ origin, step + 1, parent, {_SALT_SQL}, slot, siblings, {_PARENT_HASH_SQL}
    FROM (SELECT /*+ COALESCE({{tasks}}) */ origin, step, node, salt, folded FROM climb)
    JOIN {{inner_nodes}} USING (node, salt)
)
SELECT * FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """A saved manifest. ``root`` and ``root_node`` are None for an empty corpus.

    ``leaves`` has each row's ``doc_id``, ``node``, ``digest`` and ``tree``. ``sources`` has each tree's
    ``source``, ``n_leaves`` and ``subroot``. ``nodes`` has each ``node`` with its ``digest``, its ``parent``,
    the digests of its ``siblings``, its index among the parent's children (``slot``), and the leaf counts
    under the node (``n_leaves``) and under its parent (``parent_leaves``).
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame
    root: str | None
    root_node: int | None
    fields: tuple[str, ...]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the row hash. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return unhex(
        sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)
    )


def write_manifest(
    docs: DataFrame, path: str, fields: Sequence[str] = FIELDS, fan_out: int = 3
) -> Manifest:
    """Build the manifest of ``docs`` over ``fields`` and write it to the new directory ``path``.

    While a level has multiple nodes, every ``fan_out`` consecutive nodes get a parent, even a trailing group of one.
    Sources are sorted bytewise, with null as a separate source that sorts first. Every row becomes a leaf
    regardless of text length. Rows with duplicate ids are ordered by hash, and null ids sort first.
    Columns outside ``fields`` are not read.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    spark = docs.sparkSession
    with workspace(spark, "manifest") as work:
        hashed = docs.select(
            col("source").cast("string"), "doc_id", leaf_digest(fields).alias("digest")
        )
        leaves = _with_group_positions(
            work, hashed, ["source"], ["doc_id", "digest"]
        ).withColumn("node", col("row") * MAX_HEIGHT)
        source_levels, subroots = _build_trees(
            work, leaves.withColumn("n_leaves", lit(1).cast("long")), fan_out
        )
        sources = work.keep(
            subroots.join(
                leaves.filter("position = 0").select("tree", "source"), "tree"
            )
        )
        top_levels, root_df = _build_trees(
            work,
            _with_group_positions(work, sources.drop("tree"), [], ["source"]),
            fan_out,
        )

        parent_col_types = {
            "parent": "long",
            "parent_leaves": "long",
            "slot": "int",
            "siblings": "binary",
        }
        root_level = root_df.drop("tree").withColumns(
            {name: lit(None).cast(dtype) for name, dtype in parent_col_types.items()}
        )
        tables = (
            leaves.select("doc_id", "tree", "node", "digest"),
            reduce(
                DataFrame.unionByName, [*source_levels, *top_levels, root_level]
            ).hint("rebalance"),
            sources.select(
                "tree", "source", "n_leaves", _to_hex("digest").alias("subroot")
            ),
        )
        for name, table in zip(_TABLES, tables):
            table.write.parquet(files.join(path, name))
        root, root_node = root_df.select(_to_hex("digest"), "node").first() or (
            None,
            None,
        )
    # Write the summary last so that it marks the directory as complete.
    summary = {
        "root": root,
        "root_node": root_node,
        "fields": list(fields),
        "fan_out": fan_out,
    }
    files.write_json(spark, files.join(path, _SUMMARY), summary)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    summary = files.read_json(spark, files.join(path, _SUMMARY))
    tables = (spark.read.parquet(files.join(path, name)) for name in _TABLES)
    return Manifest(
        *tables, summary["root"], summary["root_node"], tuple(summary["fields"])
    )


def audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against the manifest, returning one row per ``leaf`` with its ``doc_id``.

    ``proof`` lists the sibling digests ``before`` and ``after`` each node on the path through ``subroot`` to ``root``.
    ``folded_root`` is recomputed from the proof and the hash of the copy's row; ``verified`` is true if it equals ``root``.

    A leaf is matched to an identical row if the copy has one, and otherwise to the row with the same id (the
    smallest hash if there are several); null ids match each other. With no match, ``folded_root`` is null and the
    leaf is not verified. Duplicate rows do not affect the result; use ``diff_against_manifest`` to compare row counts.
    """
    with workspace(docs.sparkSession, "audit") as work:
        leaves = materialize(
            _get_leaves_to_verify(work, manifest, docs).withColumnRenamed(
                "node", "origin"
            )
        )
    num_tasks = max(
        manifest.leaves.count() // _LEAVES_PER_TASK, get_core_count(docs.sparkSession)
    )
    salts = expr(f"explode(sequence(0L, n_leaves div {LEAVES_PER_SALT}))")
    inner_nodes = manifest.nodes.filter(
        f"node % {MAX_HEIGHT} != 0 AND parent IS NOT NULL"
    ).withColumn("salt", salts)
    steps = docs.sparkSession.sql(
        PROOF_PATH_SQL,
        claims=leaves.coalesce(num_tasks),
        inner_nodes=inner_nodes,
        tasks=num_tasks,
        leaves_per_salt=LEAVES_PER_SALT,
    )

    def split_siblings(step: Column) -> Column:
        siblings = _to_hex(step["siblings"])
        offset = 64 * step["slot"]
        return struct(
            left(siblings, offset).alias("before"),
            substr(siblings, offset + 1).alias("after"),
        )

    computed_root = when(col("node") == manifest.root_node, col("folded"))
    proof_steps = collect_list(
        when(col("slot").isNotNull(), struct("step", "slot", "siblings"))
    )
    proofs = (
        steps.withColumn("folded", computed_root)
        .coalesce(num_tasks)
        .repartition("origin")
        .groupBy("origin")
        .agg(
            sort_array(proof_steps).alias("steps"),
            _to_hex(any_value("folded", True)).alias("folded_root"),
        )
    )
    root = lit(manifest.root).cast("string")
    return leaves.join(proofs, "origin").select(
        "doc_id",
        _to_hex("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        transform("steps", split_siblings).alias("proof"),
        "folded_root",
        col("folded_root").eqNullSafe(root).alias("verified"),
    )


def verify_inclusion_proof(
    root: str, proof_col: str = "proof", fields: Sequence[str] = FIELDS
) -> Column:
    """Check that a row is included under a published ``root``, using its fields and its proof from ``audit``.

    Needs neither the manifest nor a shuffle, so it works on any subset of a corpus and on streams.
    The result is false for a null or corrupt proof. An empty proof corresponds to a single-row corpus.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        before, after = step["before"], step["after"]
        # Accept only complete hex digests as siblings, or a text containing another row's hash could forge its proof.
        is_well_formed = (
            (length(before) % 64 == 0)
            & (length(after) % 64 == 0)
            & ~concat(before, after).rlike("[^0-9a-f]")
        )
        return when(is_well_formed, sha2(concat(before, digest, after), 256))

    return coalesce(
        aggregate(proof_col, _to_hex(leaf_digest(fields)), hash_parent) == root,
        lit(False),
    )


def diff_against_manifest(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``leaf`` whose row count differs, with ``surplus`` as ``docs`` minus the manifest."""
    doc_hashes = docs.select(
        "doc_id", leaf_digest(manifest.fields).alias("digest"), lit(1).alias("surplus")
    )
    combined = doc_hashes.union(manifest.leaves.select("doc_id", "digest", lit(-1)))
    net_counts = combined.groupBy("doc_id", "digest").agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.filter("surplus != 0").select(
        "doc_id", _to_hex("digest").alias("leaf"), "surplus"
    )


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _get_leaves_to_verify(
    work: Workspace, manifest: Manifest, docs: DataFrame
) -> DataFrame:
    """Return each leaf's node row and subroot, with the hash of its matching row in ``docs`` as ``folded``."""
    join_key = coalesce(col("doc_id").cast("string"), lit("")).alias("key")
    doc_hashes = work.keep(
        docs.select(join_key, leaf_digest(manifest.fields).alias("digest"))
    )
    distinct_hashes = doc_hashes.select("digest", lit(True).alias("intact")).distinct()
    leaves = work.keep(
        salted_join(
            manifest.leaves.select("*", join_key), distinct_hashes, "digest", "left"
        )
    )
    leaves = work.keep(
        salted_join(
            leaves,
            doc_hashes.groupBy("key").agg(F.min("digest").alias("other")),
            "key",
            "left",
        )
    )
    actual_digest = (
        when(col("intact"), col("digest")).otherwise(col("other")).alias("folded")
    )
    return (
        salted_join(leaves, manifest.sources.select("tree", "subroot"), "tree")
        .select("doc_id", "node", "subroot", actual_digest)
        .join(manifest.nodes, "node")
    )


def _with_group_positions(
    work: Workspace, rows: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add each row's ``position`` in its group and the group size (``width``), without sorting a group in one task.

    ``row`` is a unique id that increases with the sort order, and ``tree`` is the id of the group's first row.
    """
    # A unique tiebreaker lets range partitioning split equal rows across partitions.
    with_ids = work.keep(rows.withColumn("row", monotonically_increasing_id()))
    partitioned = with_ids.repartitionByRange(
        get_shuffle_parallelism(rows.sparkSession), *group_cols, *order_cols, "row"
    )
    id_cols = {"row": monotonically_increasing_id(), "part": spark_partition_id()}
    sorted_rows = work.keep(
        partitioned.sortWithinPartitions(*group_cols, *order_cols).withColumns(id_cols)
    )

    running_window = Window.partitionBy(*group_cols).orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_stats = sorted_rows.groupBy(*group_cols, "part").agg(
        F.min("row").alias("first"), count("*").alias("size")
    )
    offsets = partition_stats.select(
        *group_cols,
        "part",
        (F.sum("size").over(running_window) - col("size") - col("first")).alias(
            "position"
        ),
        F.sum("size").over(full_window).alias("width"),
        F.min("first").over(full_window).alias("tree"),
    )
    numbered = join_groups(
        sorted_rows, offsets, [*group_cols, "part"], "inner"
    ).withColumn("position", expr("position + row"))
    numbered = work.keep(numbered.drop("part"))
    work.release(with_ids, sorted_rows)
    return numbered


def _build_trees(
    work: Workspace, leaves: DataFrame, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees at once from numbered leaves. Return the non-root node rows per level, and each tree's root."""
    level = leaves.select("tree", "position", "width", "node", "digest", "n_leaves")
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    levels, roots = [], [level.filter("width = 1")]
    child = struct("position", "node", "n_leaves", _to_hex("digest").alias("hex"))
    while max_width > 1:
        parents = work.keep(
            level.filter("width > 1")
            .groupBy("tree", "width", expr(f"position div {fan_out}").alias("run"))
            .agg(
                sort_array(collect_list(child)).alias("children"),
                F.sum("n_leaves").alias("parent_leaves"),
            )
            .select(
                "tree",
                col("run").alias("position"),
                expr(f"(width + {fan_out - 1}) div {fan_out}").alias("width"),
                "parent_leaves",
                transform("children", lambda x: x.dropFields("position", "hex")).alias(
                    "children"
                ),
                unhex(array_join("children.hex", "")).alias("digests"),
            )
        )
        parents = parents.withColumn("parent", col("children")[0]["node"] + 1)
        digest_start = 32 * col("slot") + 1
        child_digest = substring("digests", digest_start, 32).alias("digest")
        sibling_digests = overlay("digests", lit(b""), digest_start, 32).alias(
            "siblings"
        )
        children = parents.select("*", posexplode("children").alias("slot", "child"))
        levels.append(
            children.select(
                "child.*",
                child_digest,
                "parent",
                "parent_leaves",
                "slot",
                sibling_digests,
            )
        )
        parent_digest = unhex(sha2(_to_hex("digests"), 256))
        level = parents.select(
            "tree", "position", "width", "parent", parent_digest, "parent_leaves"
        ).toDF(*level.columns)
        roots.append(level.filter("width = 1"))
        max_width = -(-max_width // fan_out)
    return levels, reduce(DataFrame.union, roots).drop("position", "width")
