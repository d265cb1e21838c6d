"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankwatch.llm.frames import settle


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id that occurs in ``links`` (a, b): ``id`` and the smallest id it reaches.

    Alternating star contractions: first each id's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour, until every id points straight at the
    smallest of its component. The number of steps grows with the logarithm of the longest
    chain. A step is a grouped minimum, combined before the shuffle, and a join, so an id
    with very many links is never gathered in one place. Each step's links are kept in the
    shared checkpoint folder. NULL ids and links of an id to itself connect nothing.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = settle(
        links.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(high, low)
        .distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter(F.col("b") > F.col("a")).join(smallest, "a")
        large = large.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").filter(F.col("b") != F.col("m"))
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settle(small.union(smallest.toDF("a", "b")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return edges.toDF("id", "smallest").union(roots.select(F.col("b").alias("id"), F.col("b").alias("smallest")))
