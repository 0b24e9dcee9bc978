"""Connected components of a graph of any shape, with few passes over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (the smallest vertex reachable) for edges ``a``, ``b``.

    Each pass links every vertex to the smallest of its neighbours, first on the side of
    larger vertices, then on that of smaller ones. Paths shrink to stars in a number of
    passes that grows with the logarithm of their length; the loop ends only when a pass
    changes nothing. Vertices may be numbers or text. Edges with a null end are ignored; an
    edge from a vertex to itself makes it a vertex.
    """
    given = edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = checkpointed(given.distinct())
    alone = links.where("u = v").select("u", "v")
    links, state = links.where("u != v"), None
    while (now := _state(links)) != state:
        state = now
        links = checkpointed(_to_smallest(_to_smallest(links, larger=True), larger=False))
    roots = links.select(F.col("v").alias("u"), "v").union(alone)
    # A vertex with an edge to itself may also have others; its smallest component counts.
    return links.union(roots).groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component"))


def _state(links: DataFrame) -> tuple:
    """A number of rows and a sum of hashes, which change when any link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest vertex around each vertex: its larger neighbours, or
    itself and its smaller ones."""
    around = links.union(links.select("v", "u")) if larger else links
    lowest = around.groupBy("u").agg(F.min("v").alias("low"))
    # The second key makes the join shuffle both sides, so that Spark can split a vertex
    # with very many edges over several tasks.
    pairs = around.withColumn("key", F.hash("u")).join(lowest.withColumn("key", F.hash("u")), ["u", "key"])
    if larger:
        moved = pairs.where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
    else:
        moved = pairs.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
    return moved.where("u != v").distinct()
