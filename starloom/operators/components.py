"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lineage import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``; the component is its smallest id.

    Alternates two rounds until nothing changes.  The first ties each node's
    larger neighbours to the smallest node it knows, the second does the same
    with its smaller neighbours.  The number of links never grows, and chains
    shrink to stars in a logarithmic number of rounds.  Neighbour lists are
    only ever reduced to their minimum, so a node with very many links needs
    no more memory than any other.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        inner = outer.join(_lowest_neighbour(outer), "a")
        links = stored(
            inner.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*")
            .where("a <> b")
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
