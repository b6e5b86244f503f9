"""Connected components of a graph given as links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node reachable from it.

    Returns (node, component). Alternates two steps until nothing changes:
    each node hands its smallest neighbour to its larger neighbours, then to
    its smaller ones. The number of rounds grows with the logarithm of the
    longest chain. Links of a node with itself or with NULL are ignored; no
    links give no rows.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        narrow = narrow.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        links = stored(narrow, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
