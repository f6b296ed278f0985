"""Graph algorithms implemented as iterative joins. No step collects all of a node's neighbours in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit

from strongroom.operators.frames import union_all
from strongroom.operators.joins import lookup_join
from strongroom.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Edges are rewired until every component is a star, using the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    node_columns = edges.columns
    oriented_edges = edges.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = scratch.keep(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_large_star(edges))
        edges = scratch.keep(_small_star(edges))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points_down)")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), bool_or("points_down").alias("points_down"))
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()


def compute_hop_counts(
    edges: DataFrame, start_nodes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return every node reachable from ``start_nodes`` with its minimum ``hops``, using breadth-first search.

    Nodes are identified by the columns of ``start_nodes``. ``edges`` has those columns plus a ``neighbour``
    struct with the same fields, contains each edge in both directions, and should be materialized. In an
    undirected graph a neighbour is at most one level away, so only the last two levels are checked for
    visited nodes. Each iteration drops the edges it traverses, so the next reads only those of unvisited nodes.
    """
    node_columns: Sequence[str] = start_nodes.columns
    levels = [scratch.keep(start_nodes.distinct().withColumn("hops", lit(0)))]
    for hops in count(1):
        if levels[-1].isEmpty():
            break
        joined = scratch.keep(lookup_join(edges, levels[-1], node_columns, "left"))
        neighbours = joined.filter("hops IS NOT NULL").select("neighbour.*")
        edges = joined.filter("hops IS NULL").drop("hops")
        min_hops = (
            union_all([*levels[-2:], neighbours.withColumn("hops", lit(hops))])
            .groupBy(*node_columns)
            .agg(F.min("hops").alias("hops"))
        )
        levels.append(scratch.keep(min_hops.filter(col("hops") == hops)))
    return union_all(levels)
