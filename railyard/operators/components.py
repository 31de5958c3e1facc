"""Connected components of an undirected graph given as an edge DataFrame.

The edges are rewritten in rounds until every component is a star around its
smallest id.  A round has two steps.  The first hangs each node's larger
neighbours on the smallest id the node can see; the second hangs a node and
its smaller neighbours on the smallest of them.  Both steps keep components
together, and since roots are joined as well as leaves, the number of rounds
grows with the logarithm of the longest path, not with its length.  The loop
ends when nothing is left to rewrite; there is no limit on rounds.

Every round is a written table in the session's shared folder, and the table
of the round before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import Scratch


def _all_stars(edges: DataFrame) -> bool:
    """Whether each ``hi`` hangs on one ``lo`` and no ``lo`` hangs on another node."""
    end = lambda column, leaf: F.struct(F.col(column).alias("id"), F.lit(leaf).alias("leaf"))
    ends = edges.select(F.explode(F.array(end("hi", 1), end("lo", 0))).alias("end")).select("end.*")
    roles = ends.groupBy("id").agg(F.sum("leaf").alias("leaf"), F.count(F.lit(1)).alias("ends"))
    return roles.filter((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("ends") > 1))).isEmpty()


def _hang_larger_neighbours(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("root")).select("u", F.least("u", "root").alias("root"))
    return both.join(smallest, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("root").alias("lo")).distinct()


def _hang_smaller_neighbours(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(smallest, "hi").filter("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return smallest.select("hi", F.col("root").alias("lo")).unionByName(moved).distinct()


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)``.

    ``component`` is the smallest id in the node's component.  Edge endpoints
    missing from ``nodes`` are added, and without ``nodes`` they are all there
    is; edges with a null end are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    start = edges.filter("src <> dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    done = 0
    current = scratch.write(start.distinct(), "round-0")
    while not _all_stars(current):
        following = _hang_smaller_neighbours(_hang_larger_neighbours(current))
        current = scratch.write(following, f"round-{done + 1}")
        scratch.drop(f"round-{done}")
        done += 1
    labels = current.unionByName(current.select(F.col("lo").alias("hi"), "lo").distinct())
    known = labels.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    if nodes is None:
        return known
    alone = nodes.select("id").distinct().select("id", F.col("id").alias("component"))
    return known.unionByName(alone).groupBy("id").agg(F.min("component").alias("component"))
