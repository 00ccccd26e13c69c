"""The phrases of each language whose words stand together far more often than chance.

A phrase of two to five words scores by its count times all words, divided by the
counts of its two parts, for the worst place to part it. No phrase can score more than
all words divided by the count of its first word, or of its last. So the search begins
with the words of the best bounds, grows phrases from pairs that are frequent enough,
and then adds only the words whose bound reaches the lowest score that made the list:
nothing else can enter it. Very frequent words, which begin and end most word
sequences, are left out this way as soon as a language has enough good phrases.

Texts are cut into pieces at punctuation and line ends, and no phrase goes beyond one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obsmart.config import read_table
from obsmart.llm.textblocks import GOLDEN, TextBlock, blocks, mix

MIN_COUNT = 100
MOST_WORDS = 5
TOP = 2000
#: The search begins with words of up to this many times the least count.
FIRST_REACH = 8
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
#: Hashes of frequent words and pairs share tables of 2**TABLE_BITS entries, whatever the corpus.
#: Two that share an entry cost time, never a wrong count.
TABLE_BITS = 22
#: Texts counted at once; larger groups hold fewer distinct phrases in all.
GROUP_BYTES = 8 << 20
#: Phrases are ranked in this many parts before the best of all parts are.
PARTS = 64
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Pieces(TextBlock):
    """Texts whose words end at blanks and punctuation; ``numbers`` tell equal words of different languages apart."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        super().__init__(texts)
        self.inside = ~GAPS[self.data]
        self.numbers = mix(self.folded_hashes + languages.view(np.uint64)[self.owner])
        breaks = np.cumsum(BREAKS[self.data], dtype=np.int32)[self.spans[0]] if len(self.data) else self.owner
        #: Whether each word and the next stand in one piece.
        self.joined = np.append((breaks[1:] == breaks[:-1]) & (self.owner[1:] == self.owner[:-1]), False)[: len(breaks)]

    def strings(self, words: np.ndarray) -> pa.Array:
        """The given words, A to Z in lower case."""
        starts, sizes = self.spans[0][words], (self.spans[1] - self.spans[0])[words]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(FOLD[self.data[at]]))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * GOLDEN + second)


def _entry(number: np.ndarray, table_size: int) -> np.ndarray:
    """Place of each hash in a table whose size is a power of two."""
    return number >> np.uint64(65 - table_size.bit_length())


def _over_pieces(docs: DataFrame, run: Callable[[Pieces, pa.Array], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, languages = 0, batch.column(1).to_numpy(zero_copy_only=False)
            for part in blocks(batch.column(2), GROUP_BYTES):
                rows = slice(at, at + part.size)
                yield from run(Pieces(part.texts, languages[rows]), batch.column(0)[rows])
                at += part.size

    return docs.mapInArrow(each, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``number`` (a hash of both) and ``count``."""

    def run(part: Pieces, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        number, at, count = np.unique(part.numbers, return_index=True, return_counts=True)
        columns = [langs.take(pa.array(part.owner[at])), part.strings(at), number.view(np.int64), count]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "word", "number", "count"])

    counted = _over_pieces(docs, run, "lang string, word string, number long, count long")
    return counted.groupBy("lang", "word", "number").agg(F.sum("count").alias("count"))


def count_phrases(docs: DataFrame, sizes: range, words: np.ndarray, pairs: np.ndarray | None, min_count: int) -> DataFrame:
    """``phrase`` (numbers of its words) and ``count`` of phrases that begin or end with an open word.

    ``words`` holds 0 for rare words, 1 for frequent ones and 2 for open ones; ``pairs``
    tells which neighbours are frequent, if one of them is open. Phrases with a rare word
    or such a rare pair are left out. Pairs of other words can stand within a phrase.
    """
    tables = docs.sparkSession.sparkContext.broadcast((words, pairs))
    names = [f"w{k}" for k in range(sizes[-1])]

    def run(part: Pieces, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        words, pairs = tables.value
        number, kind = part.numbers, words[_entry(part.numbers, len(words))]
        follows = part.joined & (kind > 0)
        follows[:-1] &= kind[1:] > 0
        if pairs is not None:
            inner = (kind[:-1] != 2) & (kind[1:] != 2)
            follows[:-1] &= inner | pairs[_entry(_pair(number[:-1], number[1:]), len(pairs))]
        whole = follows
        for size in range(2, sizes[-1] + 1):
            if size > 2:
                whole = whole[:-1] & follows[size - 2 :]
            if size not in sizes or len(number) < size:
                continue
            last = len(number) - size + 1
            at = np.flatnonzero(whole[:last] & ((kind[:last] == 2) | (kind[size - 1 :] == 2)))
            key = number[at]
            for k in range(1, size):
                key = _pair(key, number[at + k])
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            found = [pa.array(number[at[first] + k].view(np.int64)) if k < size else pa.nulls(len(first), pa.int64()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*found, pa.array(count)], [*names, "count"])

    counted = _over_pieces(docs, run, ", ".join(f"{n} long" for n in names) + ", count long").groupBy(*names).agg(F.sum("count").alias("count"))
    return counted.where(F.col("count") >= min_count).select(F.array_compact(F.array(*names)).alias("phrase"), "count")


def _table(entries: DataFrame, kind: type) -> np.ndarray:
    """A table of 2**TABLE_BITS entries from rows of ``entry`` and ``value``; the greatest value counts."""
    table = np.zeros(1 << TABLE_BITS, kind)
    found = entries.groupBy("entry").agg(F.max("value").alias("value")).toPandas()
    table[found["entry"].to_numpy(np.int64)] = found["value"].to_numpy(kind)
    return table


def _pair_entries(phrases: DataFrame) -> DataFrame:
    size = 1 << TABLE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in range(2))
            yield pa.RecordBatch.from_pydict({"entry": _entry(_pair(first, second), size).astype(np.int64), "value": np.ones(len(first), np.int32)})

    return phrases.select(F.col("phrase")[0], F.col("phrase")[1]).mapInArrow(run, "entry long, value int")


def score_phrases(phrases: DataFrame, words: DataFrame, limits: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the phrases that begin and end with open words.

    Phrases that are always part of one longer phrase are left out.
    """
    known = words.select(F.array("number").alias("phrase"), "count").unionByName(phrases)
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.slice("phrase", 1, F.col("cut"))).withColumn("right", F.slice("phrase", F.col("cut") + 1, size))
    cuts = cuts.join(known.select(F.col("phrase").alias("left"), F.col("count").alias("l")), "left")
    cuts = cuts.join(known.select(F.col("phrase").alias("right"), F.col("count").alias("r")), "right")
    languages = words.select("lang", F.col("number").alias("first")).join(F.broadcast(limits), "lang")
    cuts = cuts.withColumn("first", F.col("phrase")[0]).join(languages, "first")
    # Products pass 64 bits; decimals hold them exactly.
    score = F.expr("1000 * cast(a as decimal(15,0)) * cast(n as decimal(15,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.withColumn("score", score).groupBy("phrase", "a", "lang", "n", "most").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst"),
        F.count("*").alias("cuts"),
        F.max(F.when(F.col("cut") == 1, F.col("l"))).alias("begins"),
        F.max(F.when(F.col("cut") == size - 1, F.col("r"))).alias("ends"),
    )
    scored = scored.where((F.col("cuts") == size - 1) & (F.greatest("begins", "ends") <= F.col("most")))
    parts = F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1)))
    longer = phrases.where(size > 2).select(parts.alias("phrase"), F.col("count").alias("a")).distinct()
    return scored.join(longer, ["phrase", "a"], "left_anti").select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def _best(rows: DataFrame, top: int, *order: Column) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``; parts are ranked first, so that no task gets all rows."""
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def _spell(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` with the words of each phrase joined by spaces in place of their numbers."""
    letters = rows.select("phrase", F.posexplode("phrase").alias("at", "number")).join(words.select("number", "word"), "number")
    spelled = letters.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    return rows.join(spelled, "phrase").withColumn("phrase", F.array_join("words.word", " ")).drop("words")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS
) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then spelling.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its
    parts where it scores least; the earliest such place), ``n`` (words of the language) and
    ``score``, 1000 * a * n / (l * r) rounded down. Phrases of under ``min_count``
    occurrences, and those that only occur inside one longer phrase, are left out. A null
    language counts as ``und``; null and empty texts have no words; repeated rows count each
    time. Languages without such a phrase, and empty tables, give no rows.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    docs = docs.select(language.alias("lang"), F.xxhash64(language).alias("number"), F.col(text).cast("string").alias("text"))
    counted = count_words(docs).checkpoint()
    # One row for each language.
    totals = {r.lang: r.n for r in counted.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    words = counted.where(F.col("count") >= min_count)
    reach = dict.fromkeys(totals, min_count * FIRST_REACH)
    settled = []
    while reach:
        limits = docs.sparkSession.createDataFrame([(k, totals[k], v) for k, v in reach.items()], "lang string, n long, most long")
        kinds = words.join(F.broadcast(limits), "lang").select(
            F.shiftrightunsigned("number", 64 - TABLE_BITS).alias("entry"), F.when(F.col("count") <= F.col("most"), 2).otherwise(1).alias("value")
        )
        kinds, open_docs = _table(kinds, np.uint8), docs.where(F.col("lang").isin(list(reach)))
        phrases = count_phrases(open_docs, range(2, 3), kinds, None, min_count).checkpoint()
        if most_words > 2:
            pairs = _table(_pair_entries(phrases), np.bool_)
            phrases = phrases.unionByName(count_phrases(open_docs, range(3, most_words + 1), kinds, pairs, min_count).checkpoint())
        scored = score_phrases(phrases, words, limits, min_count).checkpoint()
        lowest = {r.lang: r for r in _best(scored, top, F.desc("score"), F.desc("a")).where(F.col("rank") == top).collect()}
        # A word can begin or end a phrase of the list only if its own bound reaches the lowest score there.
        needed = {k: 1000 * totals[k] // lowest[k].score if k in lowest and lowest[k].score else totals[k] for k in reach}
        done = [k for k in reach if needed[k] <= reach[k]]
        if done:
            floor = docs.sparkSession.createDataFrame([(k, lowest[k].score if k in lowest else 0) for k in done], "lang string, floor long")
            good = scored.join(F.broadcast(floor), "lang").where(F.col("score") >= F.col("floor")).drop("floor")
            settled.append(_best(_spell(good, words), top, F.desc("score"), F.desc("a"), F.asc("phrase")))
        reach = {k: needed[k] for k in reach if k not in done}
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"]
    if not settled:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    out = settled[0].select(*columns)
    for more in settled[1:]:
        out = out.unionByName(more.select(*columns))
    return out


def phrases_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
