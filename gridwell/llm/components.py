"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.llm.common import staged


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and the node) to the
    smallest node among them."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if only_smaller:
        both = both.where(F.col("b") < F.col("a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    if not only_smaller:
        both = both.where(F.col("b") > F.col("a"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if only_smaller:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Stars are contracted from both sides in turn until nothing changes, which takes a number of
    rounds that grows with the logarithm of the graph. Each round is written to the shared folder.
    Nodes without a link to another node are not returned.
    """
    total = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = staged(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    before = total(links)
    while before[0]:
        links = staged(_to_smallest(_to_smallest(links, only_smaller=False), only_smaller=True), "links")
        after = total(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
