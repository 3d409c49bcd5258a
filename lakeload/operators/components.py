"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a`` to ``b``.

    Each round puts the nodes in a new order and merges every node into the neighbour that
    comes first in it. The first round begins with the nodes that have most links, which
    takes in whole stars at once; the others draw a random order, so that chains shrink
    fast, too. Links within a merged node vanish; the rounds end when none is left, after
    a number that grows with the logarithm of the longest chain. A component is named by
    one of its nodes.
    """
    left = materialize(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("b", "a"))
        own_links = F.lit(0).cast("long")
        if turn == 1:
            own_links = F.count("*")
            both = both.join(both.groupBy(F.col("a").alias("b")).agg(own_links.alias("links")), "b")
        else:
            both = both.withColumn("links", own_links)

        def place(node: str) -> Column:
            return F.struct((-F.col("links")).alias("links"), F.xxhash64(F.lit(turn), node).alias("drawn"), F.col(node).alias("into"))

        merged = both.groupBy("a").agg(F.min(place("b")).alias("first"), own_links.alias("links"))
        merged = merged.select("a", F.least(place("a"), "first")["into"].alias("into"))
        merged = materialize(merged, "merged")
        if labels is None:
            labels = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            labels = labels.join(merged, labels["component"] == merged["a"], "left").select(
                "node", F.coalesce("into", "component").alias("component")
            )
        labels = materialize(labels, "labels")
        left = (
            left.join(merged.withColumnRenamed("into", "a2"), "a")
            .join(merged.select(F.col("a").alias("b"), F.col("into").alias("b2")), "b")
            .filter("a2 <> b2")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
            .distinct()
        )
        left = materialize(left, "links")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
