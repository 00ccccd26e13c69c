"""Find and remove passages of test sets in training texts.

Test items are cut into windows of ten consecutive words; their hashes form a set
that every task holds. Documents are scanned window by window against that set in
one pass, and what it lets through is verified word by word. Whole documents or only
the words inside found windows can then be removed. Everything runs on Spark's own
functions.

Words are runs of letters, digits and characters beyond ASCII; A to Z equal a to z.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table

WINDOW = 10
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Where a word of a text in upper and lower case ends and a gap begins.
WORD_END = r"(?<=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
#: Marks that end a sentence, at the start of a gap.
SENTENCE_END = r"^[.!?]+"
#: Most window hashes that are sent to every task; a larger set is joined by shuffling all windows of the documents.
MOST_BROADCAST = 4_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case; null has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() changes letters beyond ASCII too, so it serves ASCII texts only.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))
    return F.array_remove(F.split(folded, GAP), "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def item_windows(items: DataFrame, text: str = "text", key: str = "item_id", size: int = WINDOW) -> DataFrame:
    """Each distinct window of the items with the ids (as strings) of the items that hold it: ``window``, ``items``.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    last = lambda words: F.greatest(F.size(words) - size, F.lit(0))
    cut = _with(words_of(F.col(text)), lambda words: F.transform(F.sequence(F.lit(0), last(words)), lambda at: F.slice(words, at + 1, size)))
    windows = items.select(F.col(key).cast("string").alias("item"), F.explode(cut).alias("window")).where(F.size("window") > 0)
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _hash(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from place ``at`` on; places past the end add nothing."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_key: str = "item_id", size: int = WINDOW, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with a struct column ``found``; an existing column of that name is replaced.

    ``found`` holds ``n_words``, ``hit_words`` (places of the words inside any occurrence
    of an item's window, from 0, ascending) and ``items`` (ids of the items with an
    occurring window, sorted as strings). Every row of ``docs`` gives one row, repeated rows
    included. Null and empty texts, and an empty table of items, give empty lists. Items
    with a null id are searched for but not listed. ``keep`` names the columns of ``docs``
    to return, all by default; leaving the text out saves shuffling it.
    """
    windows = item_windows(items, item_text, item_key, size).checkpoint()
    sizes = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect()) or [size]  # at most ``size`` numbers
    hashes = windows.select(_hash(F.col("window"), F.lit(0), size).alias("hash"), F.lit(True).alias("known")).distinct()
    few = windows.count() <= MOST_BROADCAST
    kept = F.struct(*[F.col(c) for c in keep or docs.columns if c != "found"])
    rows = docs.select(kept.alias("doc"), F.monotonically_increasing_id().alias("row"), words_of(F.col(text)).alias("words"))

    # One entry for each place and window size, and a first one, -1, that stands for the text itself.
    words, spot, kinds = F.col("words"), F.col("spot"), len(sizes)
    spots = rows.select("doc", "row", "words", F.explode(F.sequence(F.lit(-1), F.size(words) * kinds - 1)).alias("spot"))
    at, whole = F.floor(spot / kinds).cast("int") if kinds > 1 else spot, spot < 0
    hashed, length = F.lit(None).cast("long"), F.lit(0)
    for k, n in enumerate(sizes):
        this = ~whole & (F.pmod(spot, F.lit(kinds)) == k) & (at + n <= F.size(words))
        hashed, length = F.when(this, _hash(words, at, n)).otherwise(hashed), F.when(this, F.lit(n)).otherwise(length)
    # The entry of the text itself gets a key of its own, so that no task receives all of them.
    spots = spots.withColumn("hash", F.when(whole, F.xxhash64("row")).otherwise(hashed)).where(F.col("hash").isNotNull())

    def narrow(rows: DataFrame, *more: str) -> DataFrame:
        """Entries with the words of their own window instead of those of the text."""
        window = F.slice(words, at + 1, F.greatest(length, F.lit(0)))
        return rows.select(
            "row",
            F.when(whole, F.col("doc")).alias("doc"),
            F.when(whole, F.size(words)).alias("n_words"),
            at.alias("at"),
            F.when(whole, F.array(F.col("row").cast("string"), F.lit(""))).otherwise(window).alias("window"),
            *more,
        )

    if few:
        hits = narrow(spots.join(F.broadcast(hashes), "hash", "left").where(F.col("known") | whole))
    else:
        hits = narrow(spots, "hash").join(hashes, "hash", "left").where("known or n_words is not null")
    # Equal hashes may come from other words: only equal windows count.
    hits = hits.join(windows, "window", "left")
    covered = F.when(F.col("items").isNotNull(), F.sequence("at", F.col("at") + F.size("window") - 1))
    found = hits.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"), F.max("n_words").alias("n_words"), F.collect_list(covered).alias("covered"), F.collect_set("items").alias("items")
    )
    lists = F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten("covered"))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    return found.select("doc.*", lists.alias("found"))


def remove_documents(docs: DataFrame, items: DataFrame, text: str = "text", **names) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item, with their columns as they are, but for ``found``."""
    return find_passages(docs, items, text, **names).where(F.size("found.hit_words") == 0).drop("found")


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", **names) -> DataFrame:
    """``docs`` without the words inside found windows; a removed word takes the gap before it along.

    Marks that end the sentence before a removed passage belong to that sentence and stay.

    Other texts stay as they are, null included. A column named ``found`` is dropped.
    """
    marked = find_passages(docs, items, text, **names)
    # A last part without a word is the gap at the end of the text.
    hit = F.col("found.hit_words")
    kept = F.array_except(F.sequence(F.lit(0), F.col("found.n_words").cast("int")), hit)
    begins = F.array_intersect(F.transform(kept, lambda at: at + 1), hit)
    # Even numbers stand for whole parts, odd ones for the marks at the start of a removed part.
    pieces = F.array_sort(F.concat(F.transform(kept, lambda at: 2 * at), F.transform(begins, lambda at: 2 * at + 1)))

    def piece(parts: Column, number: Column) -> Column:
        part = F.get(parts, F.shiftright(number, 1))
        return F.when(number % 2 == 0, part).otherwise(F.regexp_extract(part, SENTENCE_END, 0))

    cut = _with(F.split(F.col(text), WORD_END), lambda parts: F.array_join(F.transform(pieces, lambda number: piece(parts, number)), ""))
    return marked.withColumn(text, F.when(F.size("found.hit_words") > 0, cut).otherwise(F.col(text))).drop("found")


def searched_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words lie in such passages."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hit_words") > 0).alias("contaminated"),
    )
