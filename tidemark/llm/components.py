"""Connected components of links between whole numbers, found with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node that isn't its own root.

    ``links`` has ``a`` and ``b``, in any order. Each round hangs the larger neighbours of a
    node, and then the smaller ones, on the smallest neighbour, until every component is a
    star. The number of rounds grows with the logarithm of the longest path.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(smaller.union(smallest.select("node", "least")).distinct(), "links")
    return stars
