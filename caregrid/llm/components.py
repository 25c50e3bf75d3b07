"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.storage import stored


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Alternates the large-star and small-star steps of distributed connected
    components until the links no longer change: each node's larger, then its
    smaller neighbours are linked to its smallest one. Minimums are combined
    before the shuffle and hot nodes are only ever joined, so adaptive execution
    can split them. Loops, repeated links and nulls are ignored; no links give no rows.
    """
    first, second = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.filter(F.col("a") != F.col("b")).select(second.alias("a"), first.alias("b")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbours(both).select("a", F.least("a", "m").alias("m"))
        large = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = _smallest_neighbours(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least.select("a", F.col("m").alias("b"))).filter(F.col("a") != F.col("b")).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest: Column = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())
