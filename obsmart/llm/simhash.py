"""Near-duplicate groups by SimHash, with candidates filtered by chains of segments.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's
word shingles. Two fingerprints are linked if they differ in at most ``max_bits``
bits. To find such pairs without comparing all, the bits are cut into twice
``max_bits`` segments on a ring. If the total difference stays within the limit,
then some segment starts a chain whose first k segments, for every k, differ in
at most k/2 bits: none in the first segment, one in the first three. So a pair
meets under a key made of three segments of one fingerprint, or of those segments
with a single set bit cleared outside the first. Longer chains are checked against
their budgets next, and only pairs that pass get the full bit count.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.llm.components import components

BITS = 64
SEED = 42


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` lower-cased words; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(joined, SEED)], np.uint64)
    starts = [0, *accumulate([len(w) + 1 for w in words])]
    return np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:], strict=False)], np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little")
    return int(ones.view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit number; 0 if it has no words or is null."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        raw = pc.fill_null(texts, "").cast(pa.binary())
        return pa.array([majority(h) if len(h := shingle_hashes(t.as_py(), shingle_words)) else 0 for t in raw], pa.int64())

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(text.cast("string"))


def _segments(max_bits: int) -> list[int]:
    """Widths of the segments; the first ones take the bits left over."""
    n = max(2 * max_bits, 1)
    return [BITS // n + (k < BITS % n) for k in range(n)]


def _cleared(key: Column, flips: Column) -> Column:
    """``key`` once for each bit of ``flips`` that it has set, without that bit."""
    return F.transform(F.filter(flips, lambda f: key.bitwiseAND(f) != 0), lambda f: key.bitwiseXOR(f))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of different fingerprints within ``max_bits`` bits.

    ``prints`` has a distinct ``fingerprint`` and a ``rep`` on each row; the
    result has ``left`` and ``right``, the reps of each pair, maybe repeated.
    """
    if max_bits == 0:
        return prints.select(F.col("rep").alias("left"), F.col("rep").alias("right")).limit(0)
    widths = _segments(max_bits)
    chain = widths * 2
    fp = F.col("fingerprint")
    keys = []
    for k, offset in enumerate([0, *accumulate(widths)][:-1]):
        # Turn the ring so that segment k holds the lowest bits.
        turned = F.shiftrightunsigned(fp, offset).bitwiseOR(F.shiftleft(fp, BITS - offset)) if offset else fp
        own = min(sum(chain[k : k + 3]), BITS)
        key = turned.bitwiseAND(F.lit((1 << own) - 1 if own < BITS else -1))
        flips = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(widths[k], own)])
        keys.append(F.struct(F.lit(k).alias("start"), F.concat(F.array(key), _cleared(key, flips)).alias("found")))
    spread = prints.select("fingerprint", "rep", F.explode(F.array(*keys)).alias("k"))
    spread = spread.select("fingerprint", "rep", "k.start", F.posexplode("k.found").alias("place", "key"))
    own = spread.where("place = 0").select("start", "key", F.col("fingerprint").alias("fa"), F.col("rep").alias("left"))
    met = own.join(spread.select("start", "key", "place", F.col("fingerprint").alias("fb"), F.col("rep").alias("right")), ["start", "key"])
    met = met.where("place > 0 OR fa < fb")
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    return met.where(_within_budgets(differ, widths)).where(F.bit_count(differ) <= max_bits).select("left", "right")


def _within_budgets(differ: Column, widths: list[int]) -> Column:
    """Whether the chain from segment ``start`` keeps to half a bit per segment at every length."""
    offsets = [0, *accumulate(widths)][:-1]
    in_segment = [F.bit_count(F.shiftrightunsigned(differ, o).bitwiseAND(F.lit((1 << w) - 1))) for o, w in zip(offsets, widths, strict=True)]
    n = len(widths)
    ok = F.lit(True)
    for length in range(4, n):
        sums = F.lit(False)
        for start in range(n):
            total = sum((in_segment[(start + j) % n] for j in range(1, length)), in_segment[start])
            sums = sums | ((F.col("start") == start) & (total <= length // 2))
        ok = ok & sums
    return ok


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns ``key``, ``fingerprint`` (signed 64-bit) and ``component_id``, a row for each row of ``docs``.

    ``component_id`` is the smallest key reachable over linked fingerprints, a
    row's own included. Texts without words have fingerprint 0 and are linked like
    others. Repeated keys are kept. Rows whose key is null form groups too and
    have a null ``component_id`` only if no member of their group has a key.
    Other columns of ``docs`` are ignored. Equal fingerprints count as one node,
    so copies cost nothing beyond their own rows.
    """
    marked = docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
    # Fingerprints are the nodes: they are unique and never null.
    joined = components(close_pairs(prints.withColumn("rep", F.col("fingerprint")), max_bits))
    group = prints.join(joined, prints.fingerprint == joined.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    merged = group.join(group.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("fingerprint", "component_id")
    return marked.join(merged, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
