"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node it reaches, for all nodes of ``a``-``b`` links.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones. Each step keeps
    at most as many links as there were, so hubs never multiply them, and the
    number of steps grows with the logarithm of the graph's size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = stored(
            small.select("a", F.col("m").alias("b"))
            .unionAll(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
