"""Connected components of a link table, found by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.frames import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _nearest_to_root(pairs: DataFrame) -> DataFrame:
    """``pairs (a, b)`` with the smallest of each ``a`` and its ``b``.

    The minima are written out first: adaptive execution can then split the
    rows of a node with very many links.
    """
    low = stored(pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "component-minima")
    return pairs.join(low, "a")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``: the smallest node it is linked with, however far.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its smallest neighbour, then smaller ones do.  The number of rounds grows
    with the logarithm of the longest chain, not with its length.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        large = _nearest_to_root(_both_ways(edges)).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The move keeps one link per larger neighbour; the node itself hangs on its own smaller neighbours' moves.
        large = large.filter("a <> b").distinct()
        down = _nearest_to_root(large)
        small = down.select("b", "m").unionAll(down.select(F.col("a").alias("b"), "m"))
        edges = stored(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
