"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either direction). Rounds
    alternate two steps that keep connectivity: the large star links every larger neighbour of a
    node to the least node of its neighbourhood, the small star does the same for the smaller
    neighbours. The edges turn into one star per component within a number of rounds that grows
    with the logarithm of its size, also for long chains. Each round is written to the shared work
    folder, so a lost executor costs one round at most; Spark's driver receives a count and a
    checksum of the edges, which stay the same once all stars are complete.
    """
    links = written(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct(),
        "component-links",
    )
    before = None
    while (now := _checksum(links)) != before:
        before = now
        links = written(_small_star(_large_star(links)), "component-links")
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("_root"))
    return (
        nodes.select("id")
        .distinct()
        .join(roots, "id", "left")
        .select("id", F.coalesce("_root", "id").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger to the smaller node; so does the result."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_least"))
    larger = links.select(F.col("dst").alias("src"), F.col("src").alias("_node"))
    return larger.join(least, "src").select(F.col("_node").alias("src"), F.col("_least").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = links.join(least, "src").filter(F.col("dst") != F.col("_least")).select(
        F.col("dst").alias("src"), F.col("_least").alias("dst")
    )
    return moved.unionByName(least.withColumnRenamed("_least", "dst")).distinct()


def _checksum(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
