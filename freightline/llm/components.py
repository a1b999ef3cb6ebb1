"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.session import stage


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself.

    One step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): over all
    neighbours but moving only the larger ones, or over the smaller neighbours.
    """
    around = links.select("node", "other")
    if larger_only:
        around = around.union(links.select("other", "node"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("at"), F.least("node", "least").alias("least"))
    moved = around.join(least, around["node"] == least["at"])
    if larger_only:
        linked = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        linked = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            moved.select("node", F.col("least").alias("other"))
        )
    return linked.where("node > other").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The least node that each linked node can reach, as ``(node, component)``.

    Links lead both ways. A node that is itself the least, or has no links, gives no row. The
    links are written to the shared folder after each round; there are few rounds, as the
    distance to the least node shrinks by a factor in each.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other")
    links, before = stage(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("other", "component")
        before = state
        links = stage(_towards_least(_towards_least(links, True), False), "components")
