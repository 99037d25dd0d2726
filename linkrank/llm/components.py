"""Connected components of an undirected graph, by alternating large and small stars.

Each step links every node to the smallest node it knows, so the number of steps grows with the
logarithm of the longest path. Nodes with very many neighbours are joined by broadcast, so that no task holds
all edges of one. Only a count and those few nodes reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import written

#: Hubs are the nodes with most neighbours, so many at most and with so many neighbours at least. Every other node has less than a 64th of all edges, or few.
HUBS, CROWDED = 64, 1000


def with_lowest(edges: DataFrame) -> DataFrame:
    """edges (a, b) with low, the smallest of a and its neighbours."""
    low = written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n")))
    hubs = [(r.a, r.low) for r in low.where(F.col("n") > CROWDED).orderBy(F.desc("n"), "a").limit(HUBS).collect()]
    if not hubs:
        return edges.join(low.drop("n"), "a")
    hub = F.col("a").isin([a for a, _ in hubs])
    few = edges.sparkSession.createDataFrame(hubs, low.drop("n").schema)
    return edges.where(~hub).join(low.drop("n"), "a").unionByName(edges.where(hub).join(F.broadcast(few), "a"))


def stars(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a, b): neighbours above a (large) or up to a (small) move to a's smallest neighbour."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    known = with_lowest(both)
    moved = known.where(F.col("b") > F.col("a") if large else F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (moved if large else moved.unionByName(known.select("a", F.col("low").alias("b")))).where("a != b").distinct()


def settled(edges: DataFrame) -> bool:
    """Whether edges (a > b) are separate stars already: each a has one edge, and no b is an a elsewhere."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of edges (a, b); component is the smallest id that it reaches."""
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not settled(edges):
        edges = written(stars(written(stars(edges, large=True)), large=False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
