"""Connected components of a graph given by links, for graphs of any size.

Links are rewired in turns until each component is a star around its least
node: first every node hands its greater neighbours on to its least neighbour,
then its lesser ones.  Nodes with many links are no trouble, as each turn needs
only the least neighbour of a node, never all of them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.session import shared_dir


def _rewire(links: DataFrame) -> DataFrame:
    """One turn over links (a, b) with a > b."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    greater = (both.where("b > a").join(least, "a")
               .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
    lesser = links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")
    handed = lesser.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return greater.union(lesser.select("a", F.col("m").alias("b"))).union(handed).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links (a, b); the component is its least node."""
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Done when every node has one link and no centre links further.
        state = links.groupBy("a").agg(F.count("*").alias("n"))
        open_nodes = (state.where("n > 1").select("a")
                      .union(links.select(F.col("b").alias("a")).join(state, "a", "left_semi")))
        if open_nodes.isEmpty():
            break
        links = _rewire(links).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
