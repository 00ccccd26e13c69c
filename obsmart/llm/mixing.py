"""Mix sources to target weights, measured in words and fitted to the word where the lengths allow.

Each source gets a share of the total by weight, up to ``MOST_REPEATS`` times its
own size. Its documents are taken whole: all of them as often as the target holds
them all, and some of them once more. Which lengths these are is a subset-sum
problem over the counts of documents by exact length: an even share of every
length first, then a bounded-knapsack table for the small budget that remains.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obsmart.config import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEED = 11
#: Documents of one source and length are dealt to this many seeded buckets, so that no task ranks them all.
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Targets by weight that sum to the total size, none above ``most_repeats`` times its size."""
    caps = np.array(sizes, float) * most_repeats
    weights_left, targets = np.array(weights, float), np.zeros(len(sizes))
    left, open_ = float(sum(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        shares = left * weights_left / weights_left[open_].sum()
        over = open_ & (shares > caps)
        if not over.any():
            targets[open_] = shares[open_]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return targets.tolist()


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    ``sizes`` are distinct and positive, and at most ``counts`` of each can be taken.
    """
    sizes, counts = sizes.astype(np.int64), counts.astype(np.int64)
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    # An even share of every length, rounded down in exact integers.
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int(sizes @ taken)
    room = 2 * int(sizes.max())
    for k in np.argsort(-sizes):  # bring what is left down to a few of the longest documents
        more = min(int(counts[k] - taken[k]), max(left - room, 0) // int(sizes[k]))
        taken[k] += more
        left -= more * int(sizes[k])
    # Bit s of ``reach`` is set once s words can be reached; ``item_of`` keeps the item that reached it first.
    items: list[tuple[int, int]] = []
    item_of = np.full(left + 1, -1, np.int64)
    reach, mask = 1, (1 << (left + 1)) - 1
    for k in np.argsort(-sizes):
        size, rest, part = int(sizes[k]), min(int(counts[k] - taken[k]), left // int(sizes[k])), 1
        while rest > 0 and not reach >> left:
            part = min(part, rest)
            fresh = (reach << size * part) & mask & ~reach
            if fresh:
                bits = np.unpackbits(np.frombuffer(fresh.to_bytes(left // 8 + 1, "little"), np.uint8), bitorder="little")
                item_of[np.flatnonzero(bits)] = len(items)
                reach |= fresh
            items.append((int(k), part))
            rest, part = rest - part, part * 2
    at = reach.bit_length() - 1
    while at:
        k, part = items[item_of[at]]
        taken[k] += part
        at -= part * int(sizes[k])
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source: how often all its documents are taken, and how many of each length once more."""
    lengths = lengths.sort_values("size", ignore_index=True)
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    full = min(int(target // size), MOST_REPEATS)
    budget = round(target) - full * size if full < MOST_REPEATS else 0
    extra = fit_budget(lengths["size"].to_numpy(), lengths["docs"].to_numpy(), max(budget, 0))
    return pd.DataFrame({"place": lengths["place"], "size": lengths["size"], "full": full, "extra": extra})


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS, order: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from the source), ``times`` (0 to 3) and ``taken`` (words taken),
    a row for each row of ``docs``; other columns are ignored. ``weights`` go to the
    sources in code-point order, null last, and start over when they run out. The
    choice depends on a seeded hash of ``order`` (by default the key), so reruns agree. Texts without words
    are never taken; rows with equal keys, sizes and sources are interchangeable.
    """
    seeded = F.xxhash64(F.lit(SEED), F.col(order or key))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), seeded.alias("order"))
    # Sizes cost a pass over all texts; what follows only needs these narrow rows.
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(BUCKETS))).checkpoint()
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    targets = share_out([r["size"] for r in found], [weights[k % len(weights)] for k in range(len(found))])
    # One row for each source.
    sources = docs.sparkSession.createDataFrame(
        [(k, r["source"], r["size"], t) for k, (r, t) in enumerate(zip(found, targets, strict=True))], "place long, source string, source_size long, target double"
    )
    placed = rows.join(sources, rows.source.eqNullSafe(sources.source)).drop(sources.source)
    lengths = placed.where("size > 0").groupBy("place", "source_size", "target", "size").agg(F.count("*").alias("docs"))
    plan = lengths.groupBy("place").applyInPandas(_plan_source, "place long, size long, full long, extra long")
    # Buckets are taken whole in order; only the one in which the count runs out needs a ranking.
    before = Window.partitionBy("place", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.where("size > 0").groupBy("place", "size", "bucket").agg(F.count("*").alias("docs")).withColumn("earlier", F.coalesce(F.sum("docs").over(before), F.lit(0)))
    quotas = buckets.join(plan, ["place", "size"]).select("place", "size", "bucket", "full", (F.col("extra") - F.col("earlier")).alias("quota"))
    rank = F.row_number().over(Window.partitionBy("place", "size", "bucket").orderBy("order", "key"))
    chosen = placed.where("size > 0").join(quotas, ["place", "size", "bucket"]).withColumn("times", F.col("full") + F.when(rank <= F.col("quota"), 1).otherwise(0))
    columns = [F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target"]
    empty = placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("times"))
    return chosen.select(*columns, "times").unionByName(empty).withColumn("taken", F.col("times") * F.col("size"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times")
