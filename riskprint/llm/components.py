"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, greatest, least, when

from riskprint.llm.workspace import Workspace
from riskprint.operators.joins import salted_join


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """Given edges with ``high`` > ``low``, return one edge from each non-root id to the minimum id in its component.

    Each iteration makes every id's smallest neighbour its parent. The edge to the parent is redirected to the
    grandparent, and every other edge is redirected to the parents of its endpoints. Path lengths halve and the
    edge count never grows (Liu and Tarjan, "Simple concurrent connected components algorithms").
    """
    edges = work.keep(edges.select("high", "low").distinct())
    while True:
        parents = work.keep(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.select(
            col("high").alias("low"), col("parent").alias("low_parent")
        )
        with_parents = salted_join(
            edges.join(parents, "high"), low_parents, "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        src = when(is_parent_edge, col("high")).otherwise(col("parent"))
        dst = coalesce("low_parent", "low")
        next_edges = work.keep(
            with_parents.filter(src != dst)
            .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
            .agg(bool_and(is_parent_edge & col("low_parent").isNull()).alias("settled"))
        )
        work.release(edges, parents)
        edges = next_edges
        if edges.filter("NOT settled").isEmpty():
            return edges.select("high", "low")
