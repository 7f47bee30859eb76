"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component`` for every node of the links ``a``, ``b``.

    Each round replaces every node by its smallest neighbour and drops the links
    that this closes.  Nodes should be random numbers such as hashes: then a
    round closes a constant share of the links, whatever the graph's shape.
    """
    links = materialize(links.where("a <> b").select("a", "b"))
    assigned = None
    while links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")))
        if assigned is None:
            assigned = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            assigned = assigned.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        ends = [parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))
        links = materialize(moved.where("a <> b").distinct())
    if assigned is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return materialize(assigned)
