"""Connected components of a graph that is given as a table of links, by alternating stars.

Each round ties every node's larger neighbours, then its smaller ones, to its least neighbour, until
each component is a star around its least node. Rounds grow with the logarithm of a component's
size. Only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelindex.llm.stored import stored


def _tied(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (high, low), low < high, after one star operation; some may be there twice."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        around = around.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high <> low")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: long): root is the least node reachable.

    Links of a node to itself, with a null end, or given twice change nothing. A node without a link
    to another node isn't returned.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        now = stored(_tied(_tied(now, True), False).distinct(), "stars")
    roots = now.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
