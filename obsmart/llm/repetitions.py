"""Passages of a text that repeat themselves over and over: all its periodic runs.

A run is a stretch of words in which words one period apart are equal, at least two
periods long, that no neighbouring word extends. To find them, every completed block
of 1, 2, 4, 8, ... words leaves a catcher behind. It waits for its words to come back
at the end of the text read so far, one to four block lengths later: each square (a
passage followed by itself) holds a block of fitting size that does. What a catcher
reports is compared further to both sides; squares of one period that adjoin are one
run. The catchers of one size are all advanced at once, for many texts side by side.

A word is a run of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from obsmart.llm.textblocks import GOLDEN, TextBlock, blocks, mix

SHORTEST = 12
#: Two primes under 2**31 and a base for each, for hashes of stretches of any length.
PRIMES = ((2147483647, 1103515245), (2147483629, 1812433253))
#: Places of one block size that are compared at a time.
PLACES = 1 << 20


class StretchHashes:
    """Compares any two stretches of equal length in constant time, after one pass over the words."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in PRIMES:
            powers = np.ones(len(words) + 1, np.int64)
            known = 1
            while known < len(powers):  # base**0 .. base**(2k-1) from the first k powers
                step = int(powers[known - 1]) * base % prime
                powers[known : 2 * known] = powers[: min(known, len(powers) - known)] * step % prime
                known *= 2
            terms = (words % np.uint64(prime)).astype(np.int64) * powers[:-1] % prime
            self.powers.append(powers)
            self.sums.append(np.concatenate([[0], np.cumsum(terms)]) % prime)

    def equal(self, start: np.ndarray, apart: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretch from each ``start`` equals the one ``apart`` words later; both must lie inside the text."""
        same = np.ones(len(start), bool)
        for (prime, _), sums, powers in zip(PRIMES, self.sums, self.powers, strict=True):
            here = (sums[start + length] - sums[start]) % prime * powers[apart] % prime
            same &= here == (sums[start + apart + length] - sums[start + apart]) % prime
        return same


def caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring catchers of one block size that report the same distance: first and last block, and distance.

    ``hashes`` are those of the ``size`` words from each place on. A catcher looks 2 * size - 1
    to 4 * size - 2 words ahead, so that the sizes 1, 2, 4, ... cover every distance once.
    """
    nearest, reach = 2 * size - 1, 2 * size
    last = (len(hashes) - 1 - nearest) // size + 1  # catchers with a place to look at
    if last <= 0:
        return (np.zeros(0, np.int64),) * 3
    padded = np.concatenate([hashes, np.zeros(size + reach, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, reach)[nearest::size]
    found = []
    for at in range(0, last, max(PLACES // reach, 1)):
        stop = min(at + max(PLACES // reach, 1), last)
        block, offset = np.nonzero(ahead[at:stop] == hashes[at * size : (stop - 1) * size + 1 : size, None])
        found.append((block + at, offset + nearest))
    block, apart = (np.concatenate(part) for part in zip(*found, strict=True))
    inside = block * size + apart < len(hashes)
    block, apart = block[inside], apart[inside]
    order = np.lexsort((block, apart))
    block, apart = block[order], apart[order]
    new = np.ones(len(block), bool)
    new[1:] = (apart[1:] != apart[:-1]) | (block[1:] != block[:-1] + 1)
    heads = np.flatnonzero(new)
    return block[heads], block[np.append(heads[1:], len(block)) - 1] if len(heads) else block, apart[heads]


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``shortest`` words, by start and period.

    ``words`` are hashes; words of different texts must differ. ``longest`` is the number
    of words of the longest text.
    """
    size, hashes, stretches = 1, words, None
    runs = []
    while 2 * (2 * size - 1) <= longest:
        first, last, period = caught(hashes, size)
        # Equal words beyond the reporting blocks number less than a block on each side.
        enough = (last - first + 3) * size - 2 >= np.maximum(period, shortest - period)
        start, end, period = first[enough] * size, (last[enough] + 1) * size, period[enough]
        if len(start):
            stretches = stretches or StretchHashes(words)
            step = size // 2
            while step:
                fits = np.flatnonzero(start >= step)
                fits = fits[stretches.equal(start[fits] - step, period[fits], np.full(len(fits), step))]
                start[fits] -= step
                fits = np.flatnonzero(end + period + step <= len(words))
                fits = fits[stretches.equal(end[fits], period[fits], np.full(len(fits), step))]
                end[fits] += step
                step //= 2
            length = end - start + period
            whole = length >= np.maximum(2 * period, shortest)
            runs.append(np.stack([start[whole], length[whole], period[whole]]))
        hashes = mix(hashes[:-size] * GOLDEN + hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
    if not runs:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch under a multiple of its period is the same run.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(texts: TextBlock, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words joined by single spaces, without what runs repeat after their first period."""
    depth = np.zeros(len(texts.hashes) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    owner = texts.owner[kept]
    begins, ends = texts.spans[0][kept], texts.spans[1][kept]
    # The byte after a word becomes the space before the next word of the same text.
    more = np.zeros(len(kept), bool)
    more[:-1] = owner[1:] == owner[:-1]
    data = texts.data.copy()
    data[ends[more]] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    edge[begins] += 1
    edge[ends + more] -= 1
    taken = np.cumsum(edge[: len(data)], dtype=np.int8).astype(bool)
    bounds = np.concatenate([[0], np.cumsum(texts.sums(taken))]).astype(np.int32)
    return pa.StringArray.from_buffers(texts.size, pa.py_buffer(bounds), pa.py_buffer(data[taken]))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _search(texts: TextBlock, shortest: int) -> pa.Array:
    words = mix(texts.hashes + texts.owner.astype(np.uint64) * GOLDEN)  # no word equals one of another text
    start, length, period = find_runs(words, int(texts.n_words.max(initial=0)), shortest)
    collapsed = collapse(texts, start, length, period)
    first = np.searchsorted(start, texts.first).astype(np.int32)
    from_text = start - texts.first[:-1][texts.owner[start]] if len(start) else start
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (from_text, length, period)], fields=list(RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(first), runs), collapsed], fields=list(FOUND))


def repetitions(text: Column, shortest: int = SHORTEST) -> Column:
    """A struct of each text's ``runs`` and its words without the repetitions, ``collapsed``.

    ``runs`` lists ``start`` (place of the first word, from 0), ``length`` and ``period`` in
    words, by start, then period. Null and empty texts have no runs and collapse to ''.
    """

    def search(column: pa.Array) -> pa.Array:
        parts = [_search(block, shortest).cast(FOUND) for block in blocks(column)]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    return F.arrow_udf(search, from_arrow_type(FOUND)).asNondeterministic()(text.cast("string"))


def mark_repetitions(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with the struct column ``repeated`` of ``repetitions``; an existing column of that name is replaced."""
    return docs.withColumn("repeated", repetitions(F.col(text), shortest))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: how many runs it has, the longest, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller
    period. Without a run its columns are null.
    """
    found = mark_repetitions(docs.select(F.col(key).alias(key), F.col(text).alias("text")), "text").select(key, "repeated.*")
    order = lambda run: F.struct((-run["length"]).alias("length"), run["start"].alias("start"), run["period"].alias("period"))
    longest = F.array_min(F.transform("runs", order))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = found.select(key, "runs", "collapsed", longest.alias("longest"))
    length = -F.col("longest.length")
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
