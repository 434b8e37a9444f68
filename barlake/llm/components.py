"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import settle


# A node with more than this fraction of all links is a hot one; there are at most twice as many as the fraction allows.
HOT_SHARE = 1 / 1000


def _hubs(edges: DataFrame) -> DataFrame:
    """The least neighbour of every node and its number of links."""
    return edges.groupBy("a").agg(F.min("b").alias("hub"), F.count("*").alias("links"))


def _rewire(edges: DataFrame, hubs: DataFrame, total: int) -> DataFrame:
    """Hang every neighbour of a node on the least node around it.

    The links of hot nodes stay where they are and meet their few hubs by
    broadcast; only the other links are shuffled by node, so no task gets a
    large share of them.
    """
    hot = F.broadcast(hubs.where(F.col("links") > total * HOT_SHARE).select("a", F.col("hub").alias("near")))
    marked = edges.join(hot, "a", "left")
    rest = marked.where("near is null").join(hubs.where(F.col("links") <= total * HOT_SHARE), "a").select("b", "hub")
    return (marked.where("near is not null").select("b", F.col("near").alias("hub")).unionByName(rest).where("b <> hub")
            .select(F.greatest("b", "hub").alias("a"), F.least("b", "hub").alias("b")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has a single smaller neighbour, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("roles")).where("ups > 0 and roles > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of a link table.

    ``links`` has two columns of one orderable type. Each pass hangs the
    neighbours of every node on the least node around it, first the greater
    neighbours, then the smaller ones, which flattens chains in a number of
    passes that grows with the logarithm of their length. Links of a node to
    itself and null ends are ignored.
    """
    links = links.toDF("x", "y").where("x is not null and y is not null")
    edges = settle(links.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
                   .where("a <> b").distinct())
    while not _are_stars(edges):
        total = edges.count()
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = _hubs(both).withColumn("hub", F.least("a", "hub"))
        large = _rewire(both.where("b > a"), hubs, total).distinct()
        # Every node also keeps its link to the least node around it.
        hubs = _hubs(large)
        small = _rewire(large, hubs, total).unionByName(hubs.select("a", F.col("hub").alias("b"))).distinct()
        edges = settle(small)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
