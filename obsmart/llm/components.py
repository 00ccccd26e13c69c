"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and
    self-links do not matter, and links with a null are ignored. Each round
    points the neighbours of every node at the smallest one near it, first the
    larger neighbours, then the smaller, until only stars are left. The rounds
    grow with the logarithm of the longest chain. A node with very many links is
    reduced to its minimum before any shuffle; rounds are cut by checkpoints.
    """
    a, b = (F.col(c) for c in links.columns)
    at = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours of a node point at the smallest node among itself and its neighbours.
        both = at.union(at.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m")).withColumn("m", F.least("m", "node"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        # A node and its smaller neighbours point at the smallest of these.
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").where("low > m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        at = small.union(least).distinct().checkpoint()
        now = at.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return at.union(at.select("low", "low").distinct()).select("node", F.col("low").alias("component"))
        before = now
