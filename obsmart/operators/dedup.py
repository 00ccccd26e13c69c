"""Keep-first deduplication with an explicit, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order``; NULL keys group together.

    Expressed as ``row_number() == 1``, which Spark plans with a partial
    per-key limit before the shuffle, so a hot key is cut down to one row per
    map task before it moves; the survivor does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).where(F.col("_keep_rank") == 1).drop("_keep_rank")
