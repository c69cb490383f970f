"""Connected components of an edge table by alternating star contractions.

Every round is two joins with a per-node minimum, so a node with very many links is
combined before the shuffle and no task gathers a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on links ``a > b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame, job: str) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: its component's smallest node.

    Links to itself and repeated links have no effect; nodes without other links have no row.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), job)
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark, links = now, stored(_contract(links), job)
