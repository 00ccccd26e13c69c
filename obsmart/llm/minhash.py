"""Document fingerprints by MinHash, and near copies found through bands of them.

A text is the set of its five-word shingles. Each of ``PERMUTATIONS`` universal
hash functions keeps the least value over that set; two texts agree in a value
with a probability equal to the Jaccard similarity of their sets. Near copies share
at least one band of values; pairs that meet in a band are compared by their true sets.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.storagelevel import StorageLevel

from obsmart.config import read_table
from obsmart.llm.components import components
from obsmart.llm.textblocks import GOLDEN, blocks, mix

PERMUTATIONS = 128
SHINGLE_WORDS = 5
#: Two texts of similarity 0.8 share one of 18 bands of 7 values with a probability of 98.5 %, two of 0.9 almost surely;
#: texts of similarity 0.4 hardly ever do (3 %), so bands hold little but near copies.
BAND_VALUES = 7
BANDS = PERMUTATIONS // BAND_VALUES
#: Groups of up to so many texts are compared pair by pair.
FEW = 16
#: So many nodes of each region of large groups tell which shingles are frequent there.
SAMPLE = 200
NEAR = 0.8
#: Texts that a task unpacks and compares at a time.
UNPACKED = 500
#: Bits of the filter that keeps sets of texts without a partner from being moved.
FILTER_BITS = 1 << 23
_rng = np.random.default_rng(5)
FACTORS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def signatures(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The kept 16 bits of each text's least hash values, one row per text; null counts as empty."""
    rows = [np.zeros((0, PERMUTATIONS), np.uint16)]
    for block in blocks(texts):
        shingles, first = block.shingles(shingle_words, block.hashes)
        shingles = mix(shingles)
        out, value = np.empty((block.size, PERMUTATIONS), np.uint16), np.empty_like(shingles)
        for k in range(PERMUTATIONS):
            np.multiply(shingles, FACTORS[k], out=value)
            np.add(value, SHIFTS[k], out=value)
            out[:, k] = mix(np.minimum.reduceat(value, first[:-1])).astype(np.uint16)
        rows.append(out)
    return np.concatenate(rows)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two arrays of signatures, row by row."""
    return (a == b).mean(axis=1)


def as_hex(found: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in found.astype(">u2")]


def as_binary(found: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in found.astype(">u2")], pa.binary())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Signature of each text as a binary column."""

    def run(texts: pa.Array) -> pa.Array:
        return as_binary(signatures(texts, shingle_words))

    return F.arrow_udf(run, "binary").asNondeterministic()(text.cast("string"))


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(texts):
        shingles, first = block.shingles(shingle_words, block.hashes)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(shingles[a:b])


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles; texts with equal sets share it."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _banded(text: Column) -> Column:
    """``node``, the number of each text's set, and ``bands`` of its signature as 64-bit numbers."""

    def run(texts: pa.Array) -> pa.Array:
        nodes = pa.array([set_id(s) for s in shingle_sets(texts)], pa.int64())
        found = signatures(texts).astype(np.uint64)
        bands = np.zeros((len(found), BANDS), np.uint64)
        for k in range(BAND_VALUES):
            bands = mix(bands * GOLDEN + found[:, k : BANDS * BAND_VALUES : BAND_VALUES])
        bands = bands.view(np.int64)
        ends = pa.array(np.arange(len(bands) + 1) * bands.shape[1], pa.int32())
        return pa.StructArray.from_arrays([nodes, pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))], ["node", "bands"])

    return F.arrow_udf(run, "node long, bands array<long>").asNondeterministic()(text)


def _stored_sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``items``, the set of shingles, for the given nodes and a few others.

    Half of each hash is enough to compare two sets, and halves what is stored and moved. The sets are kept on disk,
    dealt by ``node``, so that joins on it leave them where they are; the caller unpersists them.
    """
    places = nodes.select(F.pmod("node", F.lit(FILTER_BITS)).alias("place"))
    bits = places.groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits"))
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    for word, found in bits.collect():  # at most FILTER_BITS / 64 rows
        wanted[word] = found

    def run(column: pa.Array) -> pa.Array:
        nodes, sets, known = [], [], set()
        for found in shingle_sets(column):
            node = set_id(found)
            nodes.append(node)
            needed = node not in known and int(wanted[node % FILTER_BITS // 64]) >> (node % 64) & 1
            known.add(node)
            sets.append(np.unique(found >> np.uint64(32)).astype(np.uint32).view(np.int32) if needed else None)
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int32()))], ["node", "items"])

    described = texts.select(F.arrow_udf(run, "node long, items array<int>").asNondeterministic()("text").alias("s")).select("s.*")
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = described.where("items IS NOT NULL").repartition(partitions, "node")
    return dealt.groupBy("node").agg(F.first("items").alias("items")).persist(StorageLevel.DISK_ONLY)


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (left, right) of nodes whose sets have a Jaccard similarity of ``NEAR`` or more."""
    # Sizes alone rule out many pairs before any set is moved.
    sizes = sets.select("node", F.size("items").alias("size"))
    sized = pairs.distinct().join(sizes.toDF("left", "p"), "left").join(sizes.toDF("right", "q"), "right").where(F.least("p", "q") >= NEAR * F.greatest("p", "q"))
    both = sized.select("left", "right").join(sets.toDF("left", "a"), "left").join(sets.toDF("right", "b"), "right")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= NEAR * (F.size("a") + F.size("b") - common)).select("left", "right")


def _frequent(rows: pa.Table) -> pa.Table:
    """The shingles that several of one region's nodes have, the rarest first."""
    found, counts = np.unique(pc.list_flatten(rows["items"]).to_numpy(), return_counts=True)
    several = counts > 1
    ordered = found[several][np.lexsort((found[several], counts[several]))]
    return pa.table({"region": rows["region"][:1], "often": pa.array([ordered], pa.list_(pa.int32()))})


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node``, ``region``, ``class`` and the class's number ``n`` of nodes, for regions that hold several classes.

    A region is all large groups whose centres are of one class, and is named by that class.
    """
    own, centres = classes.toDF("node", "class"), classes.toDF("centre", "region")
    placed = members.join(own, "node", "left").join(centres, "centre", "left")
    placed = placed.select("node", F.coalesce("region", "centre").alias("region"), F.coalesce("class", "node").alias("class")).distinct().checkpoint()
    mixed = placed.where("class <> region").select("region").distinct()
    return placed.join(mixed, "region", "left_semi").join(placed.groupBy("class").agg(F.count("*").alias("n")), "class").select("node", "region", "class", "n")


def _finer_groups(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal the nodes of each region to finer groups (``key``) by their rarest shingles, with the ``size`` of each set.

    Two near sets share most shingles, so with all shingles in one order, the first few of both have one in
    common. Any order will do, and the rarest come first: what many texts of a region share then hardly ever
    brings two of them together. How rare a shingle is gets counted among ``SAMPLE`` nodes of each region, which decides how many
    pairs are compared but never which are found. ``place`` is where the key's shingle stands in the order of the node's shingles.
    """
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node"), "node"))
    some = placed.withColumn("rank", rank).where(F.col("rank") <= SAMPLE).select("region", "node").join(sets, "node").select("region", "items")
    often = some.groupBy("region").applyInArrow(_frequent, "region long, often array<int>")
    known = placed.join(sets, "node").join(often, "region")
    size = F.size("items")
    ordered = F.concat(F.array_except("items", "often"), F.array_intersect("often", "items"))
    first = F.slice(ordered, 1, (size - F.ceil(NEAR * size - 1e-6) + 1).cast("int"))
    keys = F.transform(first, lambda item: F.xxhash64("region", item))
    return known.select("node", "class", "n", size.alias("size"), F.posexplode(keys).alias("place", "key"))


def _across(groups: DataFrame) -> DataFrame:
    """Pairs (left, right) of nodes that share a finer group (``key``) but no ``class``, and may be near.

    Near sets of p and q shingles share at least NEAR / (1 + NEAR) * (p + q) of them, and all these stand at or after the
    first one they share. Nodes of the greatest class in a group only meet the others.
    """
    group = Window.partitionBy("key")
    greatest = F.max(F.struct("n", "class")).over(group)["class"]
    marked = groups.withColumns({"main": F.col("class") == greatest, "c": F.min("class").over(group), "d": F.max("class").over(group)})
    # Groups that are one class are settled.
    mixed = marked.where("c < d").select("key", "node", "class", "size", "place", "main").checkpoint()
    other = mixed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "class", "size", "place", "main")])
    shared = NEAR / (1 + NEAR) * (F.col("size") + F.col("other_size")) - 1e-6
    possible = (F.col("size") - F.col("place") >= shared) & (F.col("other_size") - F.col("other_place") >= shared)
    once = F.col("other_main") | (F.col("node") < F.col("other_node"))
    met = mixed.where(~F.col("main")).join(other, "key").where(once & (F.col("class") != F.col("other_class")) & possible)
    return met.select(F.least("node", "other_node").alias("left"), F.greatest("node", "other_node").alias("right"))


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between near nodes that share a group (``key``, ``node``), enough of them to join all that are linked.

    Groups of up to ``FEW`` nodes are compared pair by pair. In a larger one all nodes are compared with its centre, the
    node that meets most others. That joins most near copies. Where a region of such groups still holds several classes,
    its nodes are dealt to finer groups by their rarest shingles, and only nodes of different classes meet there.
    """
    counts = groups.groupBy("key").agg(F.count("*").alias("n"))
    counted = groups.join(counts, "key").checkpoint()
    few = counted.where(F.col("n") <= FEW)
    pairs = few.select("key", F.col("node").alias("left")).join(few.select("key", F.col("node").alias("right")), "key").where("left < right").select("left", "right")
    many = counted.where(F.col("n") > FEW)
    weight = many.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = many.join(weight, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    members = many.join(centres, "key").where("node <> centre").select("centre", "node").distinct().checkpoint()
    classes = components(_near(pairs.union(members), sets))
    finer = _finer_groups(_unsettled(members, classes), sets)
    return classes.union(_near(_across(finer), sets).checkpoint())


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``node`` and ``class_id`` for each set of shingles that several rows of ``docs`` have or are near to.

    ``class_id`` is the smallest key reachable over near copies: texts that share a band of
    values and have a true similarity of ``NEAR`` or more. No such link is lost, however many texts share a band.
    Null texts count as empty, repeated rows as copies; an empty table has no classes.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    marked = rows.select("key", _banded(F.col("text")).alias("s")).select("key", "s.*")
    nodes = marked.groupBy("node").agg(F.min("key").alias("least"), F.count("*").alias("n"), F.first("bands").alias("bands")).checkpoint()
    spread = nodes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("key")).repartition("key")
    ends = spread.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = spread.join(ends, "key").select("key", "node").checkpoint()
    sets = _stored_sets(shared.select("node").distinct(), rows)
    joined = components(_links(shared, sets))
    sets.unpersist()
    group = nodes.join(joined, "node", "left").where("n > 1 OR component IS NOT NULL").select("node", "least", F.coalesce("component", "node").alias("group"))
    return group.join(group.groupBy("group").agg(F.min("least").alias("class_id")), "group").select("node", "class_id")


def _edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


COMPARED = pa.schema(
    [("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary())]
    + [("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("node", pa.int64())]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the row after it; rows marked as copied only serve the row before."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        held = batch.take(pa.array([batch.num_rows - 1]))
        # A few texts at a time are unpacked; each part begins with the row that ended the one before.
        for at in range(0, table.num_rows - 1, UNPACKED):
            rows = table.slice(at, UNPACKED + 1).combine_chunks().to_batches()[0]
            own = np.flatnonzero(~rows.column("copied").to_numpy(zero_copy_only=False)[: rows.num_rows - 1])
            if not len(own):
                continue
            strings = [zlib.decompress(t).decode() if t else "" for t in rows.column("text").to_pylist()]
            texts = pa.array(strings, pa.string())
            edited = [_edited(strings[k], strings[k + 1]) for k in own]
            found, changed = signatures(texts), signatures(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("key").take(pa.array(own)),
                    pa.array([len(strings[k]) for k in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    as_binary(found[own]),
                    as_binary(changed),
                    pa.array(likeness(found[own], changed)),
                    pa.array(likeness(found[own], found[own + 1])),
                    pa.array([set_id(s) for s in shingle_sets(texts.take(pa.array(own)))], pa.int64()),
                ],
                schema=COMPARED,
            )


def _packed(text: Column) -> Column:
    """Texts compressed, for they are moved whole."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else zlib.compress(t.encode(), 1) for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def _range_of(key: Column, cuts: list[float]) -> Column:
    """Number of the range between ``cuts`` that holds each key, the greatest keys first and null last."""

    def run(keys: pa.Array) -> pa.Array:
        above = len(cuts) - np.searchsorted(cuts, keys.fill_null(0).to_numpy(zero_copy_only=False).astype(float), side="right")
        return pa.array(np.where(keys.is_null().to_numpy(zero_copy_only=False), len(cuts) + 1, above).astype(np.int32))

    return F.arrow_udf(run, "int").asNondeterministic()(key)


def _readable(compared: DataFrame) -> DataFrame:
    """Fingerprints as hexadecimal digits, which take twice the room."""
    return compared.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited form of it and the next text, by descending ``key``.

    The edited form ends with the start of the next text; after the smallest key
    comes the largest again. ``node`` is the number of the text's set of shingles. The order
    of equal keys depends on their texts alone, null keys come last, and a null text counts as empty. ``key`` must be an integer column; other
    columns are ignored. An empty table gives no rows.

    Rows are dealt to ranges of keys with about as many rows each, whatever the keys are.
    Texts move compressed. Every range is sorted and streamed, so no task holds more than a batch. The first row of every range also goes to the range before.
    """
    return _readable(_compared(docs, key, text))


def _compared(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of :func:`compare_with_next` with binary fingerprints."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("key", [k / ranges for k in range(1, ranges)], 0.25 / ranges)
    placed = rows.select("key", _packed(F.col("text")).alias("text"), _range_of(F.col("key"), cuts).alias("place"))
    # One row for each range that has rows: its first key, and the range before it (the last range for the first).
    firsts = placed.groupBy("place").agg(F.max("key").alias("first")).orderBy("place").collect()
    heads = docs.sparkSession.createDataFrame([(r["first"], firsts[k - 1]["place"]) for k, r in enumerate(firsts)], "first long, earlier int")
    placed = placed.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("first")), "left")
    own = F.struct("place", F.lit(False).alias("copied"))
    copy = F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("place"), F.lit(True).alias("copied")))
    dealt = placed.select("key", "text", F.explode(F.array_compact(F.array(own, copy))).alias("to")).select("key", "text", "to.*").repartition("place")
    ordered = dealt.sortWithinPartitions("place", "copied", F.desc_nulls_last("key"), F.asc_nulls_first("text"))
    return ordered.mapInArrow(_compare, from_arrow_schema(COMPARED)).withColumnRenamed("key", key)


def fingerprint_and_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``compare_with_next``, with ``class_id``, the smallest key among a text's near copies and itself, in place of ``node``."""
    compared = _compared(docs, key, text).join(near_copy_classes(docs, key, text), "node", "left")
    return _readable(compared).withColumn("class_id", F.coalesce("class_id", key)).drop("node")


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited form, how alike it is to that form and to the next document, and its class of near copies."""
    return fingerprint_and_group(read_table(spark, sf_dir, "documents"))
