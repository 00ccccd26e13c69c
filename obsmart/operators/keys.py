"""Surrogate keys and insert-if-absent on append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.operators.dedup import keep_first


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Greatest id of a table, 0 when it is empty (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(df: DataFrame, order: Sequence[str], base: int, id_col: str = "id") -> DataFrame:
    """Number rows base+1, base+2, ... in ``order``; ``order`` must be unique per row.

    Rows are dealt to ranges of ``order``, sorted and checkpointed, which fixes
    every row's range and its place there. The number of rows in the ranges
    before (one small row per range) is added to that place. The result equals a
    global ``row_number`` and does not depend on the input partitioning.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits hold the partition, the lower 33 the place in it.
    ranged = ranged.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded broadcast.
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(id_col, F.lit(base + 1) + F.col("_offset") + place)
    return numbered.drop("_at", "_range", "_offset")


BROADCAST_KEYS = 1_000_000


def restrict_to_keys(
    stored: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEYS, at_most: int | None = None
) -> DataFrame:
    """``stored`` cut down to rows whose ``key`` occurs in ``keys``, when that is cheap.

    A load's batch is usually far smaller than a stored table that grows with
    the facts. When the batch has at most ``limit`` distinct keys (counted),
    they are broadcast and the stored table is filtered map-side, so only its
    matching rows reach the following join; otherwise ``stored`` is returned
    as is and the join shuffles both sides. ``at_most`` is a known upper
    bound of the key count (such as the batch's row count) that saves the count.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    count = at_most if at_most is not None and at_most <= limit else distinct.count()
    if count <= limit:
        return stored.join(F.broadcast(distinct), key, "left_semi")
    return stored


def new_keys(
    candidates: DataFrame, stored: DataFrame, key: str | Sequence[str], order: Sequence[Column | str], few_stored: bool = False
) -> DataFrame:
    """Rows to insert: the first candidate per natural key that ``stored`` lacks.

    Equivalent to ``INSERT ... ON CONFLICT (key) DO NOTHING``: stored rows never
    change and a key repeated within the candidates is added once. ``few_stored`` tells that
    ``stored`` is small whatever the data: every task then gets its keys and drops their
    candidates before any is sorted or moved.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = candidates
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    known = stored.select(*keys)
    if few_stored:
        return keep_first(present.join(F.broadcast(known), keys, "left_anti"), keys, order)
    return keep_first(present, keys, order).join(known, keys, "left_anti")
