"""The nearest known values before and after points in time, for each key.

A key's history is cut into blocks of time, so that no task holds all of it; what a
block cannot answer comes from the first or last known values of the blocks around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 86400


def with_nearest(points: DataFrame, known: DataFrame, by: str, at: str, values: Sequence[str], block: int = BLOCK_SECONDS) -> DataFrame:
    """``points`` with the structs ``before`` and ``after``: time ``at`` and ``values`` of the nearest rows of ``known``.

    ``before`` is at or before the point, ``after`` strictly after it; each is NULL if there
    is no such row. Of several known rows at one time the greatest by ``values`` counts.
    ``by`` names the key and ``at`` whole seconds, in both tables; rows with a NULL in either
    have no neighbours. Every point gives one row.
    """
    fact = F.struct(F.col(at).alias("at"), *values)
    part = F.floor(F.col(at) / block).alias("_block")
    usable = known.where(F.col(by).isNotNull() & F.col(at).isNotNull())
    facts = usable.select(F.col(by).alias("_by"), part, F.col(at).alias("_at"), fact.alias("_fact"))
    asked = points.select(F.col(by).alias("_by"), part, F.col(at).alias("_at"), F.struct("*").alias("_point"))
    rows = facts.unionByName(asked, allowMissingColumns=True)

    # First and last known row of each block, carried over to the blocks after and before it.
    edges = rows.groupBy("_by", "_block").agg(F.min("_fact").alias("first"), F.max("_fact").alias("last"))
    blocks = Window.partitionBy("_by").orderBy("_block")
    edges = edges.select(
        F.col("_by").alias("by"),
        F.col("_block").alias("block"),
        F.last("last", ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    # At equal times known rows stand before points.
    order: list[Column] = [F.col("_at").asc(), F.col("_point").isNotNull().asc(), F.col("_fact").asc()]
    within = Window.partitionBy("_by", "_block").orderBy(*order)
    # The least row of the next known time is wanted by its greatest values, so times are compared first.
    ahead = Window.partitionBy("_by", "_block").orderBy(F.col("_at").desc(), F.col("_point").isNotNull().desc(), F.col("_fact").asc())
    found = rows.select(
        "*",
        F.last("_fact", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
        F.last("_fact", ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, 0)).alias("_after"),
    ).where(F.col("_point").isNotNull())
    same = found["_by"].eqNullSafe(edges["by"]) & found["_block"].eqNullSafe(edges["block"])
    side = lambda near, far: F.when(F.col("_by").isNotNull() & F.col("_at").isNotNull(), F.coalesce(near, far))
    return found.join(edges, same, "left").select("_point.*", side("_before", "earlier").alias("before"), side("_after", "later").alias("after"))
