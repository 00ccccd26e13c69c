"""Toxic language by a support vector machine with a gapped-subsequence string kernel.

Words are compared by the letter triples they hold in order, gaps allowed: "ido" is
in "idiot" and, with more weight lost to gaps, in "i-xd-io-t". The kernel of two
words is the dot product of their weighted triples. Landmark words span the space in
which the machine is trained (Nyström's method); since triples are a finite alphabet,
the trained machine folds into one table of a weight for each triple.

Labels exist for whole texts, while a few words make a text toxic. So each labelled
sentence is a bag of words, stands or falls by its most suspicious one, and the
machine is trained in rounds that choose these words anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.llm.textblocks import TextBlock, blocks
from obsmart.llm.training import fold, labelled_sample

#: Most labelled texts used for fitting, of each label.
SAMPLE_TEXTS = 6_000
LANDMARKS = 400
ROUNDS = 3
#: Words of clean sentences that stand for the rest, and of toxic ones to begin with.
CLEAN_WORDS, FIRST_WITNESSES = 12_000, 300
SPAN = 5
DECAY = 0.6
FLAG = 0.7

BORDER = 27
#: Sign of each byte: letters without case, digits and symbols as the letters they imitate; 0 is skipped.
SIGN = np.zeros(256, np.int64)
SIGN[97:123] = SIGN[65:91] = np.arange(1, 27)
for _mark, _letter in zip("013457@$", "oieastas", strict=True):
    SIGN[ord(_mark)] = SIGN[ord(_letter)]
#: Other characters share the signs from 28 on, so the letters of one alphabet stay apart.
SIGN_BITS, OTHER = 7, 100
TRIPLES = 1 << 3 * SIGN_BITS
GAPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]


class Units(NamedTuple):
    """Words as signs between border signs, end to end; runs of single letters are one word."""

    signs: np.ndarray
    starts: np.ndarray
    owner: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def _signs(data: np.ndarray) -> np.ndarray:
    """Sign of each byte of UTF-8. A character beyond ASCII has one at its first byte, and one more at the second if it has three bytes or more."""
    signs = SIGN[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        second, third, fourth = (data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 63 for k in (1, 2, 3))
        two, three = (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third
        code = np.where(first < 0xE0, two, np.where(first < 0xF0, three, (first & 7) << 18 | second << 12 | third << 6 | fourth))
        # Capitals of Latin-1, Greek and Cyrillic stand 32 or 80 places before their small letters.
        capital = (code >= 0xC0) & (code <= 0xDE) | (code >= 0x391) & (code <= 0x3A9) | (code >= 0x410) & (code <= 0x42F)
        code += 32 * capital + 80 * ((code >= 0x400) & (code <= 0x40F))
        mark = (code < 0xC0) | (code >= 0x2000) & (code < 0x2070) | (code >= 0x3000) & (code < 0x3004)
        signs[lead] = np.where(mark, 0, BORDER + 1 + code % OTHER)
        long = (first >= 0xE0) & ~mark
        signs[lead[long] + 1] = BORDER + 1 + code[long] // OTHER % OTHER
    return signs


def units(texts: TextBlock) -> Units:
    signs = _signs(texts.data)
    kept = np.flatnonzero((signs > 0) & texts.inside)
    starts, ends = texts.spans
    word = np.searchsorted(starts, kept, side="right") - 1
    length = np.bincount(word, minlength=len(starts))
    joins = np.zeros(len(starts), bool)
    joins[1:] = (length[1:] == 1) & (length[:-1] == 1) & (texts.owner[1:] == texts.owner[:-1])
    unit = np.cumsum(~joins) - 1
    first = np.flatnonzero(~joins)
    out = np.full(len(kept) + 2 * len(first), BORDER)
    out[np.arange(len(kept)) + 2 * unit[word] + 1] = signs[kept]
    sizes = np.add.reduceat(length, first) + 2 if len(first) else np.zeros(0, np.int64)
    return Units(out, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), texts.owner[first], starts[first], ends[np.append(first[1:], len(starts))[: len(first)] - 1])


def _triples(found: Units) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gap pattern and every place a triple may begin: which triple it is, and its weight (0 beyond the word)."""
    signs = found.signs.astype(np.int32)
    high, middle = signs << 2 * SIGN_BITS, signs << SIGN_BITS
    room = np.repeat(found.starts[1:], np.diff(found.starts)) - np.arange(len(signs))
    weights = {b: (room > b) * np.float32(DECAY ** (b - 2)) for b in range(2, SPAN + 1)}
    for a, b in GAPS:
        n = max(len(signs) - b, 0)
        yield high[:n] + middle[a : a + n] + signs[b : b + n], weights[b][:n]


def _listed(found: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, triple and weight of every triple within a word."""
    row = np.repeat(found.owner, np.diff(found.starts))
    rows, triples, weights = [], [], []
    for triple, weight in _triples(found):
        at = np.flatnonzero(weight)
        rows.append(row[at])
        triples.append(triple[at])
        weights.append(weight[at])
    return np.concatenate(rows), np.concatenate(triples), np.concatenate(weights)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's vector of triples, were they all different; a function of the word's length."""
    squares = np.zeros(len(sizes))
    for _, b in GAPS:
        squares += np.maximum(sizes - b, 0) * DECAY ** (2 * (b - 2))
    return np.sqrt(np.maximum(squares, 1))


def unit_scores(found: Units, table: np.ndarray) -> np.ndarray:
    """Normalised dot product of each word's triples with a table of weights."""
    sums, table = np.zeros(len(found.signs), np.float32), table.astype(np.float32, copy=False)
    for triple, weight in _triples(found):
        sums[: len(triple)] += table[triple] * weight
    upto = np.concatenate([[0.0], np.cumsum(sums, dtype=float)])
    return (upto[found.starts[1:]] - upto[found.starts[:-1]]) / _norms(np.diff(found.starts))


def _vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalised triple weights of a few words, one row per word, and which triple each column is."""
    found = units(TextBlock(pa.array(words, pa.string())))
    at, triple, weight = _listed(found)
    triples, column = np.unique(triple, return_inverse=True)
    out = np.zeros((len(words), len(triples)), np.float32)
    np.add.at(out, (at, column), weight)
    sizes = np.bincount(found.owner, np.diff(found.starts), len(words))
    return out / _norms(sizes)[:, None], triples


def _kernel(words: list[str], landmarks: np.ndarray, triples: np.ndarray) -> np.ndarray:
    """Kernel values of words and landmarks, summed over the triples that a word has."""
    columns, parts = np.ascontiguousarray(landmarks.T), []
    place = np.full(TRIPLES, -1, np.int32)
    place[triples] = np.arange(len(triples))
    for k in range(0, len(words), 200):
        some = words[k : k + 200]
        found = units(TextBlock(pa.array(some, pa.string())))
        at, triple, weight = _listed(found)
        column = place[triple]
        known = np.flatnonzero(column >= 0)  # triples of no landmark add nothing
        at, column, weight = at[known], column[known], weight[known]
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        out = np.zeros((len(some), len(landmarks)), np.float32)
        if len(first):
            out[at[order][first]] = np.add.reduceat(columns[column[order]] * weight[order, None], first)
        parts.append(out / _norms(np.bincount(found.owner, np.diff(found.starts), len(some)))[:, None])
    return np.concatenate(parts)


def train_machine(toxic: list[str], clean: list[str]) -> np.ndarray:
    """Weight of each triple, the last entry the offset, from example words of both classes."""
    rng = np.random.default_rng(1)
    chosen = [str(w) for part in (toxic, clean) for w in rng.permutation(sorted(set(part)))[: LANDMARKS // 2]]
    landmarks, triples = _vectors(chosen)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    use = values > 1e-4 * values[-1]
    root = vectors[:, use] / np.sqrt(values[use])
    x = np.column_stack([_kernel(toxic + clean, landmarks, triples) @ root, np.ones(len(toxic) + len(clean))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, len(y) / (2 * max(len(toxic), 1)), len(y) / (2 * max(len(clean), 1)))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(12):  # Newton steps on the squared hinge loss; only rows inside the margin count
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (xi * ci[:, None]).T @ xi, xi.T @ (ci * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    machine = np.zeros(TRIPLES + 1, np.float32)
    machine[triples], machine[-1] = landmarks.T @ (root @ w[:-1]), w[-1]
    return machine


def worst_units(texts: TextBlock, machine: np.ndarray) -> tuple[np.ndarray, np.ndarray, Units]:
    """Greatest score of each text, the word that has it (-1: none), and all words."""
    found = units(texts)
    scores = unit_scores(found, machine[:-1]) + machine[-1]
    best, which = np.full(texts.size, -3.0), np.full(texts.size, -1)
    first = np.flatnonzero(np.diff(found.owner, prepend=-1))
    if len(first):
        top = np.maximum.reduceat(scores, first)
        hit = np.flatnonzero(scores == np.repeat(top, np.diff(first, append=len(scores))))
        best[found.owner[first]] = top
        which[found.owner[hit[::-1]]] = hit[::-1]  # of equal words the first
    return np.clip(best, -3, 3), which, found


def _worst(text: Column, machine: np.ndarray) -> Column:
    """Greatest score of each text, and the word that has it."""

    def run(texts: pa.Array) -> pa.Array:
        scores, words = [], []
        for block in blocks(texts):
            best, which, found = worst_units(block, machine)
            scores += best.tolist()
            words += [_spelled(block.data[found.begins[k] : found.ends[k]]) if k >= 0 else "" for k in which]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(words, pa.string())], ["score", "word"])

    return F.arrow_udf(run, "score double, word string").asNondeterministic()(text)


#: A character for each sign of ASCII, which has that sign again.
LETTER = np.frombuffer(b"\0" + bytes(range(97, 123)), np.uint8)


def _spelled(data: np.ndarray) -> str:
    """A word as it stands, but with ASCII reduced to the letters that it stands for."""
    kept = data[(data > 127) | (SIGN[data] > 0)]
    return np.where(kept > 127, kept, LETTER[SIGN[kept]]).astype(np.uint8).tobytes().decode()


class Detector(NamedTuple):
    machine: np.ndarray
    slope: float
    offset: float


def _suspects(counts: DataFrame) -> list[str]:
    """Words found in more toxic sentences than chance allows, the most telling first.

    The measure is the log-likelihood ratio against the overall share of toxic
    sentences; with so many words, chance alone reaches the logarithm of their number.
    """
    total = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not total[0] or not total[1]:
        return []
    share = F.lit(total[0] / (total[0] + total[1]))
    both = F.col("toxic") + F.col("clean")
    ratio = F.col("toxic") * F.log(F.col("toxic") / both / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - share))).otherwise(0)
    found = counts.where(F.col("toxic") > share * both).withColumn("ratio", ratio).orderBy(F.desc("ratio"), "word").limit(FIRST_WITNESSES).collect()
    return [r.word for k, r in enumerate(found) if r.ratio > math.log(total[2]) or k < 10]


def fit(sample: DataFrame) -> Detector:
    """Learn from texts with columns ``text`` and ``label``; without both labels every text scores a half."""
    sample = sample.checkpoint()
    sentences = sample.select("label", F.explode(F.split(F.lower("text"), r"[.!?\n\u3002\uff01\uff1f\u061f]+")).alias("sentence"))
    words = sentences.select("label", F.explode(F.array_distinct(F.split("sentence", r"[\x20\x09-\x0D]+"))).alias("word")).where("length(word) > 2 OR octet_length(word) > 4")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).cache()
    toxic = _suspects(counts)
    clean = [r.word for r in counts.where("clean > 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).collect()]
    counts.unpersist()
    if not toxic or not clean:
        return Detector(np.zeros(TRIPLES + 1, np.float32), 0.0, 0.0)
    machine = train_machine(toxic, clean)
    hard: list[str] = []
    for _ in range(ROUNDS):
        worst = sample.select("label", _worst(F.col("text"), machine).alias("w")).select("label", "w.*").collect()
        hard += [r.word for r in worst if not r.label and r.word and r.score > -1]
        toxic = [r.word for r in worst if r.label and r.word]
        machine = train_machine(toxic, clean + hard)
    worst = sample.select("label", _worst(F.col("text"), machine).alias("w")).select("label", "w.score").collect()
    return Detector(machine, *_calibrate(np.array([r.score for r in worst]), np.array([r.label for r in worst], float)))


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to probabilities, both labels weighing the same."""
    x, w = np.column_stack([score, np.ones(len(score))]), np.zeros(2)
    cost = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (cost * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (cost * (p - label)) + 1e-4 * w)
    return float(w[0]), float(w[1])


def toxicity(text: Column, detector: Detector) -> Column:
    """Probability that each text is toxic; null and empty texts get the least score there is."""

    def run(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.zeros(0), *(worst_units(b, detector.machine)[0] for b in blocks(texts))])
        return pa.array(1 / (1 + np.exp(-(scores * detector.slope + detector.offset))), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("string"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    samples = [labelled_sample(docs, labels.where(F.col("toxic") == k), "toxic", held_out, SAMPLE_TEXTS) for k in (0, 1)]
    detector = fit(samples[0].union(samples[1]))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), detector).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= FLAG).cast("int"))
