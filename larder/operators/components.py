"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); component is the smallest node reachable.

    Each pass links every node's neighbours to the smallest one around it, first
    for larger and then for smaller neighbours.  The number of passes grows with
    the logarithm of the longest chain, and every pass is a grouped minimum
    (combined before the shuffle) and a join, so a node with very many links
    does not gather in one task.  ``keep`` stores a table under a name and returns
    it as read back; each pass goes on from stored links.
    """
    stars = keep(
        links.filter("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        around = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = around.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        wide = around.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = wide.groupBy("u").agg(F.min("v").alias("low"))
        narrow = wide.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("link")
        )
        stars = keep(narrow.select("link.u", "link.v").filter("u <> v").distinct(), "stars")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
