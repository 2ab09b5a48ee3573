"""Connected components of a graph too large for one machine (distributed union-find).

Alternates the large-star and small-star steps: every node hands its neighbours to the smallest
node it knows, which halves the depth of the trees each round until every node points straight
at the smallest node of its component. Minima are aggregated before they are shuffled, and the
joins have no operator above that needs a node's links together, so adaptive execution can
split a node that holds a large part of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import Stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that a link leads down from: columns ``node`` and ``component``.

    ``component`` is the smallest node reachable; that node itself and nodes without a link to
    another have no row. Links may repeat, run either way or join a node to itself; links with a
    null end are ignored, and no links give an empty table.
    """
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    current = Stored(edges, "links")
    while not _is_stars(current.df):
        following = Stored(_small_star(_large_star(current.df)), "links")
        current.drop()
        current = following
    return current.df.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _is_stars(edges: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent."""
    ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    unsettled = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))
    return unsettled.isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(smallest.select("u", F.col("m").alias("v"))).distinct()
