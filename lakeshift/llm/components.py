"""Connected components of a link table, by the large-star and small-star algorithm.

Each step reconnects neighbours to the smallest id around them, so that chains of any length become
stars in a few steps. Links stay in Spark, and every step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Neighbours of each node connected to the smallest id among them and the node: the larger
    neighbours (large star), or the smaller ones and the node itself (small star)."""
    if large:
        links = links.union(links.select("low", "high")).toDF("node", "other")
    else:
        links = links.toDF("node", "other")
    least = links.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    near = links.join(least, "node")
    near = near.where("other > node") if large else near.union(least.select("node", "node", "least"))
    return near.where("other != least").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `links`, a table of two id columns; a component is named
    by its smallest node. Links of a node to itself and repeated links change nothing."""
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                   "components")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = stored(_star(_star(links, large=True), large=False), "components")
        before, now = now, links.agg(state).first()[0]
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
