"""Connected components of links between rows, by alternating large and small stars.

Each step replaces links by links to the smallest neighbour, with a grouped minimum (combined in
each task before the shuffle) and a join that Spark can split where one row has very many links.
Links stay in tables throughout; every step is written, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kassa.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself: the larger neighbours
    in a large star, the smaller ones and the node in a small star. Links may come out repeated."""
    if large:
        near = links.union(links.select("b", "a"))  # a: node, b: neighbour
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    moved = joined.where("b > a") if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.union(least)
    return out.where("a > b")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b: long) that isn't the smallest of its
    component; root is the smallest node. Links may repeat and point either way."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        seen = Observation()  # counted while the links are written, so that they aren't read for it
        links = stored(links.distinct().observe(
            seen, F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")), "links")
        # When every node has one link, to a node without any, the stars are the components.
        if seen.get == state or not seen.get["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen.get
        links = _star(_star(links, large=True), large=False)
