"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.workspace import fresh_folder


HUB_LINKS = 100  # of one node, from which on they may be looked up where they are
HUBS = 10_000  # looked up that way, at most: each must have more than this part of all links


def _beside_least(links: DataFrame, hub_links: int) -> DataFrame:
    """Each link (a, b) with the smallest neighbour of a; the links of a hub stay spread over all tasks."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    hubs = F.broadcast(least.where(F.col("links") > hub_links).drop("links"))
    others = least.where(F.col("links") <= hub_links).drop("links")
    return links.join(hubs, "a").union(links.join(hubs, "a", "left_anti").join(others, "a"))


def _stars(links: DataFrame, hub_links: int) -> DataFrame:
    """One large-star and one small-star step: nodes move towards the smallest neighbour they know."""
    both = links.union(links.select("b", "a"))
    large = _beside_least(both, hub_links).where("b > a") \
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    return _beside_least(large, hub_links) \
        .select(F.expr("if(b = least, a, b)").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; a component is named by its smallest node.

    ``edges`` has two long columns. Each step is written to shared storage, so
    that a lost executor costs one step only.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    links = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a != b").distinct()
    before = None
    while True:
        folder = fresh_folder(spark, "components")
        links.write.parquet(folder)
        links = spark.read.parquet(folder)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, links = now, _stars(links, max(HUB_LINKS, 2 * now[0] // HUBS))
