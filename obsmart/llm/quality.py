"""Text quality by logistic regression on hashed word n-grams.

The model has one weight for each of ``BUCKETS`` hash buckets. A text is the mean
of its n-grams, so its score is a sparse dot product. Weights come from
follow-the-regularised-leader updates, run on shards of a bounded labelled sample
and averaged. N-grams are single words and pairs, of the words themselves and of
their outlines: letters, capitals and digits each shortened to one sign, so that
"EDTH!!" counts as "A!!". A word equal to the one before becomes a repeat sign.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.llm.textblocks import GOLDEN, TextBlock, blocks, hash_spans, mix
from obsmart.llm.training import fold, labelled_sample

BUCKETS = 1 << 18
#: Most labelled texts used for fitting.
SAMPLE_TEXTS = 20_000
SHARDS = 8
PASSES = 3
REPEAT = np.uint64(0x1B873593CC9E2D51)
#: How strongly one n-gram of a text counts; a text's values sum to this.
SCALE = 20.0
KEEP = 0.7

OUTLINE = np.arange(256, dtype=np.uint8)
OUTLINE[97:123], OUTLINE[65:91], OUTLINE[48:58], OUTLINE[128:] = 97, 65, 48, 97


def _outlines(texts: TextBlock) -> np.ndarray:
    """Hash of each word's outline: classes of characters, runs of one class as a single sign."""
    starts, ends = texts.spans
    signs = OUTLINE[texts.data]
    kept = np.ones(len(signs), bool)
    kept[1:] = signs[1:] != signs[:-1]
    kept[starts] = True
    upto = np.concatenate([[0], np.cumsum(kept)])
    return hash_spans(signs[kept], upto[starts], upto[ends])


def ngrams(texts: TextBlock) -> np.ndarray:
    """Buckets of the n-grams that end at each word, one column per kind."""
    words, outlines = texts.hashes.copy(), _outlines(texts)
    first = np.zeros(len(words), bool)
    first[texts.first[:-1][texts.n_words > 0]] = True
    same = np.zeros(len(words), bool)
    same[1:] = texts.hashes[1:] == texts.hashes[:-1]
    same &= ~first
    words[same] = outlines[same] = REPEAT
    columns = []
    for kind, h in enumerate((words, outlines)):
        before = np.concatenate([[np.uint64(0)], h[:-1]]) if len(h) else h
        before[first] = 0
        columns += [mix(h + np.uint64(2 * kind)), mix(before * GOLDEN + h + np.uint64(2 * kind + 1))]
    return (np.stack(columns, axis=1) % np.uint64(BUCKETS)).astype(np.int64)


def score_texts(texts: TextBlock, weights: np.ndarray, bias: float) -> np.ndarray:
    sums = texts.word_sums(weights[ngrams(texts)].sum(axis=1))
    return sums * SCALE / np.maximum(4 * texts.n_words, 1) + bias


class Leader:
    """Follow-the-regularised-leader state of a logistic regression, one pair of sums per weight."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        sigma = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] += gradient**2


def _fit_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights learnt from one shard of the sample; the last one is the bias."""
    rows = rows.sort_values("key", ignore_index=True)
    features = []
    for block in blocks(pa.array(rows["text"], pa.string())):
        grams = ngrams(block)
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            at, counts = np.unique(grams[a:b], return_counts=True)
            features.append((np.append(at, BUCKETS), np.append(counts * SCALE / max(4 * (b - a), 1), 1.0)))
    leader, order = Leader(), np.random.default_rng(3)
    labels = rows["label"].to_numpy(float)
    for _ in range(PASSES):
        for k in order.permutation(len(features)):
            leader.update(*features[k], labels[k])
    return pd.DataFrame({"weights": [leader.weights().astype(np.float32).tobytes()], "texts": [len(rows)]})


def fit(sample: DataFrame) -> np.ndarray:
    """Mean of the shards' weights, weighted by their texts; all zero without a sample."""
    sharded = sample.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "key"), F.lit(SHARDS)))
    found = sharded.groupBy("shard").applyInPandas(_fit_shard, "weights binary, texts long").collect()
    if not found:
        return np.zeros(BUCKETS + 1, np.float32)
    return np.average([np.frombuffer(r.weights, np.float32) for r in found], axis=0, weights=[r.texts for r in found]).astype(np.float32)


def quality(text: Column, weights: np.ndarray) -> Column:
    """Probability that each text is good; a null text counts as empty and gets the model's bias."""

    def run(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0), *(score_texts(b, weights[:-1], weights[-1]) for b in blocks(texts))]
        return pa.array(1 / (1 + np.exp(-np.concatenate(scores))), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("string"))


def train(spark: SparkSession, sf_dir: str) -> np.ndarray:
    """Fit on labelled documents outside fold 2 of 4."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return fit(labelled_sample(docs, labels, "quality", fold(F.col("doc_id"), 4) == 2, SAMPLE_TEXTS))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), quality(F.col("text"), train(spark, sf_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))
