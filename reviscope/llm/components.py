"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviscope.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every linked node but roots.

    ``links`` has columns ``a`` and ``b``.  Each round ties a node's neighbours to the
    smallest of them, first the larger ones and then the smaller ones, until only
    stars are left, after a number of rounds about logarithmic in the longest path.
    Minima are taken before shuffling and joins may be split, so a node may have any
    number of links.  Every round is written down, which keeps plans short.
    """
    edges = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.select(F.col("node").alias("a"), F.col("root").alias("b")).union(
            edges.select(F.col("root").alias("a"), F.col("node").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(
            F.col("b").alias("node"), F.col("least").alias("root")).distinct()
        larger = stored(larger, "links")
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").filter("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.union(smallest).distinct(), "links")
