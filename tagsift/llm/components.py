"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links ``(a, b)`` connect it to.

    Nodes without links don't appear.  Each pass hangs the larger neighbours of
    every node on its smallest neighbour, then the smaller ones too, until every
    component is a star around its smallest node; the number of passes grows
    with the logarithm of the longest chain.  No neighbour list is ever gathered: minima are
    combined before the shuffle, and joins have one row per node on one side, so
    that Spark can split a node with very many links.  Each pass is written out.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        outer = (both.join(hub, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct())
        low = outer.groupBy("a").agg(F.min("b").alias("hub"))
        inner = outer.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("hub").alias("b")), F.struct(F.col("b").alias("a"), F.col("hub").alias("b")))).alias("x"))
        links = checkpointed(inner.select("x.*").where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
