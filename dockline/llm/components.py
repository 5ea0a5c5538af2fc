"""Connected components of a table of links, by contracting the graph round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """Give every node of the links (a, b) its component.

    Returns (node, component): each node that has a link to another one, and
    the smallest node that can be reached from it.  Each round merges every
    node into its first neighbour under an order that is drawn anew, which
    leaves a fraction of the nodes, so the rounds grow with the logarithm of
    the longest chain.  A node with very many links is no burden: its
    neighbours are reduced before they are sent.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = kept(both)
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    turn = 0
    while not edges.isEmpty():
        # The first order is that of the ids, which at once settles groups around their smallest member.
        order = (lambda c: F.xxhash64(c, F.lit(turn))) if turn else (lambda c: c)
        first = edges.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("b"))
        parents = kept(
            first.select(F.col("a").alias("child"), F.when(order(F.col("b")) < order(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("parent"))
        )
        labels = kept(
            labels.join(parents, labels.label == parents.child, "left").select("node", F.coalesce("parent", "label").alias("label"))
        )
        one = edges.join(parents, edges.a == parents.child).select(F.col("parent").alias("a"), "b")
        edges = kept(one.join(parents, one.b == parents.child).select("a", F.col("parent").alias("b")).where("a <> b").distinct())
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
