"""Text likelihood under a hidden Markov language model.

Each word is emitted in two steps: the latent state emits one of ``CLASSES`` hashed
word classes, and the class emits the word by its smoothed corpus count. Word counts
cover the whole training part and grow with it; the state model has a fixed size. It
is trained by Baum-Welch: every task computes expected counts for its whole texts, Spark
adds them up, and the next round starts from the sums. A text's likelihood is computed
exactly over its whole length by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.llm.textblocks import TextBlock, blocks
from obsmart.llm.training import fold

STATES = 8
CLASSES = 4096
ROUNDS = 4
#: Tokens of a text that training goes through one after the other; longer texts are cut.
PIECE = 1024
#: Words whose counts are sent to every task; the counts of all others are joined.
FREQUENT = 65_536
END = np.uint64(0x51ED270B7A3F9D15)
GROUP_BYTES = 4 << 20


def tokens(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words without case, then its end; and where each text begins."""
    first = texts.first + np.arange(texts.size + 1)
    out = np.full(first[-1], END)
    out[np.arange(len(texts.folded_hashes)) + texts.owner] = texts.folded_hashes
    return out, first


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def initial(totals: np.ndarray) -> Model:
        """Class frequencies with seeded noise for each state, and a tendency to stay in a state."""
        emit = (totals + 0.1) * np.exp(np.random.default_rng(6).normal(0, 0.5, (STATES, CLASSES)))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=1, keepdims=True))

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


class Lanes(NamedTuple):
    """Pieces of texts side by side, the longest first: place ``t`` of all pieces that long stands together."""

    order: np.ndarray
    size: np.ndarray
    place: np.ndarray
    """First row of every place, and the end."""

    tokens: np.ndarray

    @staticmethod
    def of(begins: np.ndarray, length: np.ndarray) -> Lanes:
        order = np.argsort(-length, kind="stable")
        size = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), side="right")
        place = np.concatenate([[0], np.cumsum(size)])
        lane = np.arange(place[-1]) - np.repeat(place[:-1], size)
        return Lanes(order, size, place, begins[order][lane] + np.repeat(np.arange(len(size)), size))


def _passages(emit: np.ndarray, lanes: Lanes, move: np.ndarray) -> np.ndarray:
    """For every piece, how each state before its first word leads to each state at its last word, up to a factor."""
    out = np.empty((len(lanes.order), STATES, STATES), move.dtype)
    now = np.broadcast_to(np.eye(STATES, dtype=move.dtype), out.shape)
    for t, n in enumerate(lanes.size.tolist()):
        now = now[:n] @ move if t else now
        now = now * emit[lanes.place[t] : lanes.place[t + 1], None]
        now /= now.sum(axis=(1, 2), keepdims=True)
        out[:n] = now
    back = np.empty_like(out)
    back[lanes.order] = out
    return back


def expected_counts(classes: np.ndarray, first: np.ndarray, model: Model, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state starts a text, follows another, and emits each class, given the texts.

    Forward and backward recursion run over whole texts, many side by side. Texts of more
    than ``piece`` tokens are cut; the states at every cut are found first, from how each
    piece leads from state to state, so the counts are those of the uncut text.
    """
    pieces = -(-np.diff(first) // piece)
    text = np.repeat(np.arange(len(pieces)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = first[text] + number * piece
    length = np.minimum(first[text + 1] - begins, piece)
    move, emits = model.move.astype(np.float32), np.ascontiguousarray(model.emit.T.astype(np.float32)) * CLASSES

    # The states before each piece and what follows it.
    before = np.tile(model.start.astype(np.float32), (len(text), 1))
    after, ahead_of = np.ones((2, len(text), STATES), np.float32)
    cut = np.flatnonzero(pieces[text] > 1)
    later = np.flatnonzero(number > 0)
    if len(cut):
        some = Lanes.of(begins[cut], length[cut])
        passage = dict(zip(cut.tolist(), _passages(emits[classes[some.tokens]], some, move), strict=True))
        for k in later.tolist():
            state = before[k - 1] @ passage[k - 1] @ move
            before[k] = state / state.sum()
        for k in later[::-1].tolist():
            ahead_of[k] = passage[k] @ after[k]
            state = move @ ahead_of[k]
            after[k - 1] = state / state.sum()

    lanes = Lanes.of(begins, length)
    seen = classes[lanes.tokens]
    emit = emits[seen]
    share = np.empty_like(emit)
    spans = list(zip(lanes.place[:-1].tolist(), lanes.place[1:].tolist(), strict=True))
    state = before[lanes.order]
    for t, (a, b) in enumerate(spans):
        state = (state[: b - a] @ move if t else state) * emit[a:b]
        state /= state.sum(axis=1, keepdims=True)
        share[a:b] = state
    last = np.empty_like(before)
    last[lanes.order] = share[lanes.place[length[lanes.order] - 1] + np.arange(len(text))]
    moves = np.zeros((STATES, STATES))
    joints = last[later - 1][:, :, None] * move * ahead_of[later][:, None]
    moves += (joints / joints.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    # From here on ``after`` belongs to the place at hand, in the order of the lanes.
    after = (after / (last * after).sum(axis=1, keepdims=True))[lanes.order]
    for t in range(len(spans) - 1, -1, -1):
        a, b = spans[t]
        if t + 1 < len(spans):
            c, d = spans[t + 1]
            state, ahead = share[a : a + d - c], emit[c:d] * after[: d - c]
            ahead /= ((state @ move) * ahead).sum(axis=1, keepdims=True)
            moves += (state.T @ ahead) * move
            after[: d - c] = ahead @ move.T
            # The place ahead is settled, so its forward states can become shares.
            share[c:d] *= settled
        settled = after[: b - a].copy()
    if spans:
        share[: spans[0][1]] *= settled
    emitted = np.stack([np.bincount(seen, share[:, k], CLASSES) for k in range(STATES)])
    return share[: len(text)][number[lanes.order] == 0].sum(axis=0, dtype=float), moves, emitted


def likelihood(classes: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Log10 probability of each text's classes: the forward recursion over all texts side by side, the longest first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begins, alive = first[:-1][order], np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), side="right")
    emit, logs = np.ascontiguousarray(model.emit.T), np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), STATES))
    for t, n in enumerate(alive.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * emit[classes[begins[:n] + t]]
        total = state.sum(axis=1)
        logs[:n] += np.log10(total)
        state = state / total[:, None]
    out = np.empty(len(order))
    out[order] = logs
    return out


def _over_texts(docs: DataFrame, run: Callable[[Iterator[TextBlock]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(block for batch in batches for block in blocks(batch.column(0), GROUP_BYTES))

    return docs.mapInArrow(each, schema)


def count_words(texts: DataFrame) -> DataFrame:
    """Columns ``word`` (a hash) and ``count`` over one column of texts; ends of texts are counted as a word."""

    def run(parts: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            word, count = np.unique(tokens(part)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "count": count})

    return _over_texts(texts, run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows above the lowest frequency, in steps of a sixteenth of a doubling, that leaves at most ``most``."""
    step = F.floor(F.log2("count") * 16)
    left, lowest = most, None
    for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        left -= r.words
        if left < 0:
            break
        lowest = r.step
    return counts.where(step >= lowest) if lowest is not None else counts.limit(0)


def train(texts: DataFrame, totals: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts; ``totals`` are the tokens of each class."""
    model = Model.initial(totals)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):

        def run(parts: Iterator[TextBlock], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((CLASSES + STATES + 1, STATES))
            for part in parts:
                words, first = tokens(part)
                start, move, emit = expected_counts((words % np.uint64(CLASSES)).astype(np.int64), first, model)
                sums += np.concatenate([emit.T, move, start[None]])
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(sums), dtype=np.int32)} | dict(zip(names, np.ascontiguousarray(sums.T), strict=True)))

        counted = _over_texts(texts, run, "row int, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
        # A fixed number of rows, however many texts there are.
        sums = np.zeros((CLASSES + STATES + 1, STATES))
        for row, *values in counted.collect():
            sums[row] = values
        model = Model.from_counts(sums[-1], sums[CLASSES:-1], sums[:CLASSES].T)
    return model


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under the model learnt from the rows where ``learn`` holds.

    Returns ``key``, ``learnt`` (whether the row was learnt from), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a unigram
    model with one added to every count) and ``score``, a row for each row of ``docs``.
    Null and empty texts have the end as their only token. Without training texts every
    token is unknown. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text).cast("string").alias("text"))
    texts = rows.where("learnt").select("text")
    counts = count_words(texts).checkpoint()
    # Hashes are unsigned, and CLASSES divides 2**64, so the signed remainder is the same class.
    by_class = counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
    totals, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_class:
        totals[r["class"]], kinds[r["class"]] = r.n, r.v
    model = train(texts, totals)
    class_size = np.log10(totals + kinds + 1)
    top = most_frequent(counts, FREQUENT).toPandas().sort_values("word")
    known, logs = top["word"].to_numpy(np.int64), np.log10(top["count"].to_numpy(float) + 1)

    def run(column: pa.Array) -> pa.Array:
        parts = []
        for part in blocks(column, GROUP_BYTES):
            words, first = tokens(part)
            classes = (words % np.uint64(CLASSES)).astype(np.int64)
            signed = words.view(np.int64)
            at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            found = known[at] == signed if len(known) else np.zeros(len(signed), bool)
            sums = lambda values, first=first: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
            rare = np.concatenate([[0], np.cumsum(~found)])[first]
            columns = {
                "n_tokens": pa.array(np.diff(first)),
                "found": pa.array(sums(found)),
                "logs": pa.array(sums(np.where(found, logs[at] if len(known) else 0.0, 0.0))),
                "states": pa.array(likelihood(classes, first, model) - sums(class_size[classes])),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(signed[~found])),
            }
            parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    partial = F.arrow_udf(run, "n_tokens long, found long, logs double, states double, rare array<long>").asNondeterministic()
    scored = rows.select("key", "learnt", partial("text").alias("p")).select("key", "learnt", "p.*").checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())  # fixed, since the rows are stored
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    n, v = int(totals.sum()), int(kinds.sum())
    every = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "learnt",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (every - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (every + F.col("states")).alias("score"),
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document; fold 2 of 7 is held out from learning."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
