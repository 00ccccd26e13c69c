"""Byte-pair encoding by speculation: longest matches first, checked pair by pair.

For each new word a greedy longest match proposes tokens. A proposal is the exact
encoding if no merge can cross the border of any two adjacent tokens. That test
looks at the tokens' own merge history and runs on arrays of pairs. Words with a
failing pair are merged step by step, many words at a time.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from obsmart.config import read_table
from obsmart.llm.textblocks import blocks

#: How byte-level vocabularies split text before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space that may belong to a longer run of white space.
GAP = re.compile(r" (?:\s|\Z)")
#: A stretch of text with fixed borders, and the tokens of each as bytes.
Piece = str | tuple[str]
Known = dict[Piece, bytes]
GROUP_BYTES = 2 << 20
NEVER = np.int64(2**62)
#: Encoded pieces of text that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Words merged side by side, and the longest that are; longer ones are merged one by one.
SIDE_BY_SIDE, SIDE_BY_SIDE_BYTES = 16_384, 64


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself, or the next one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _as_bytes(names: Iterable[str]) -> dict[str, bytes]:
    byte = _byte_of()
    return {name: bytes(byte[c] for c in name) for name in names}


@lru_cache(maxsize=2)
def _token_bytes(spec: str) -> dict[int, bytes]:
    """Text of each token id, special tokens included."""
    found = json.loads(spec)
    as_bytes = _as_bytes(found["model"]["vocab"])
    return {k: as_bytes[name] for name, k in found["model"]["vocab"].items()} | {t["id"]: t["content"].encode() for t in found["added_tokens"]}


class Vocabulary:
    """Tokens and merges of a byte-level BPE file in the JSON form of the tokenizers library."""

    def __init__(self, spec: str):
        found = json.loads(spec)
        as_bytes = _as_bytes(found["model"]["vocab"])
        self.ids = {as_bytes[name]: k for name, k in found["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.size = size
        self.single = np.array([self.ids[bytes([b])] for b in range(256)])
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(found["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b = as_bytes[a], as_bytes[b]
            whole = self.ids[a + b]
            self.merges[self.ids[a], self.ids[b]] = (rank, whole)
            self.left[whole], self.right[whole], self.rank[whole] = self.ids[a], self.ids[b], rank
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], np.array([r for r, _ in self.merges.values()])[order]
        # A token may be proposed only if merging its own bytes arrives at it.
        made = np.flatnonzero(self.rank >= 0)
        lost = set(made[self.first_crossing(self.left[made], self.right[made]) != self.rank[made]].tolist())
        self.proposals = {t: k for t, k in self.ids.items() if k not in lost}
        self.made = np.array([whole for _, whole in self.merges.values()], np.int64)
        #: Longest proposal that begins with certain bytes, for up to three of them.
        self.longest: dict[bytes, int] = {}
        for token in self.proposals:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._ranks[at], NEVER)

    def first_crossing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first merge that would join the end of token ``a`` to the start of ``b``; NEVER if none does.

        The piece of ``a`` at the border grows along its last parts, that of ``b``
        along its first parts. Two such pieces merge if neither has yet been taken
        into a larger one; of equal merges the leftmost comes first.
        """
        out = np.full(len(a), NEVER)
        rows, x, x_until = np.arange(len(a)), np.asarray(a), np.full(len(a), NEVER)
        while len(rows):
            inner, y, y_until = np.arange(len(rows)), np.asarray(b)[rows], np.full(len(rows), NEVER)
            while len(inner):
                rank = self._merge_rank(x[inner], y)
                hits = (rank < x_until[inner]) & (rank <= y_until) & (rank < NEVER)
                where = rows[inner[hits]]
                out[where] = np.minimum(out[where], rank[hits])
                more = self.left[y] >= 0
                inner, y_until, y = inner[more], self.rank[y[more]], self.left[y[more]]
            more = self.right[x] >= 0
            rows, x_until, x = rows[more], self.rank[x[more]], self.right[x[more]]
        return out

    def propose(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        found, at, size, ids, longest = [], 0, len(word), self.proposals, self.longest
        while at < size:
            end = min(at + longest.get(word[at : at + 3], 2), size)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of one word: always the merge of lowest rank, the leftmost of equals."""
        tokens = [int(self.single[b]) for b in word]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(*m, k, tokens[k], tokens[k + 1]) for k in range(len(tokens) - 1) if (m := self.merges.get((tokens[k], tokens[k + 1])))]
        heap = [(rank, k, whole, a, b) for rank, whole, k, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, k, whole, a, b = heapq.heappop(heap)
            nxt = after[k]
            if tokens[k] != a or nxt >= len(tokens) or tokens[nxt] != b:
                continue  # one of the two has been merged elsewhere
            tokens[k], tokens[nxt], after[k] = whole, -1, after[nxt]
            if after[k] < len(tokens):
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and after[at] < len(tokens) and (m := self.merges.get((tokens[at], tokens[after[at]]))):
                    heapq.heappush(heap, (m[0], at, m[1], tokens[at], tokens[after[at]]))
        return [t for t in tokens if t >= 0]

    def merge_side_by_side(self, words: list[bytes]) -> list[list[int]]:
        """As ``merge`` for words of two bytes or more: one merge in every word at each step."""
        width = max(map(len, words))
        padded = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        length = np.fromiter(map(len, words), np.int64, len(words))
        place = np.arange(width)
        tokens = np.where(place < length[:, None], self.single[padded], -1)
        rank = np.where(place[1:] < length[:, None], self._merge_rank(tokens[:, :-1], tokens[:, 1:]), NEVER)
        out, rows = np.full_like(tokens, -1), np.arange(len(words))
        while len(rows):
            at, row = rank.argmin(axis=1), np.arange(len(rows))
            best = rank[row, at]
            done = best == NEVER
            if done.any():
                out[rows[done], : tokens.shape[1]] = tokens[done]
                rows, tokens, rank, at, best = rows[~done], tokens[~done], rank[~done], at[~done], best[~done]
                row = np.arange(len(rows))
            tokens[row, at] = self.made[best]
            # Close the gap that the merged token leaves, then look up the two pairs around it.
            shift = np.minimum(place[: tokens.shape[1]] + (place[: tokens.shape[1]] > at[:, None]), tokens.shape[1] - 1)
            last = np.take_along_axis(tokens, shift, 1)
            last[:, -1] = -1
            rank = np.take_along_axis(rank, np.minimum(shift[:, :-1], rank.shape[1] - 1), 1)
            rank[:, -1] = NEVER
            tokens = last
            for k in (at - 1, at):
                valid = (k >= 0) & (k < rank.shape[1])
                r, c = row[valid], k[valid]
                right = tokens[r, c + 1]
                rank[r, c] = np.where(right >= 0, self._merge_rank(tokens[r, c], right), NEVER)
        return [[t for t in row if t >= 0] for row in out.tolist()]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Exact encodings of distinct words."""
        raw = [w.encode() for w in words]
        found = [self.propose(w) for w in raw]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        owner = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64, len(found)))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        fails = self.first_crossing(pairs // self.size, pairs % self.size) < NEVER
        failed = sorted(np.unique(owner[inside[fails[place]]]).tolist(), key=lambda k: len(raw[k]))
        short = [k for k in failed if len(raw[k]) <= SIDE_BY_SIDE_BYTES]
        for group in batched(short, SIDE_BY_SIDE):
            for k, tokens in zip(group, self.merge_side_by_side([raw[k] for k in group]), strict=True):
                found[k] = tokens
        for k in failed[len(short) :]:
            found[k] = self.merge(raw[k])
        return found


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    """The vocabulary, built once for the life of a Python worker."""
    return Vocabulary(spec)


def _cut(text: str, special: Sequence[str]) -> list[Piece]:
    """Cut a text into pieces whose words do not depend on what stands beside them.

    Cuts lie at single spaces and around special tokens. A string stands for itself
    after a space, a tuple for a text with no space before it.
    """
    if any(token in text for token in special):
        parts = re.split(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})", text)
        return [piece for k, part in enumerate(parts) for piece in ([(part,)] if k % 2 else _cut_plain(part))]
    return _cut_plain(text)


def _cut_plain(text: str) -> list[Piece]:
    if GAP.search(text):
        return [(word,) for word in WORDS.findall(text)]
    first, *rest = text.split(" ")
    return [(first,), *rest]


def _words(piece: Piece) -> list[str]:
    if isinstance(piece, tuple):
        return WORDS.findall(piece[0])
    if piece.isalpha():
        return [" " + piece]
    if piece[:-1].isalpha() and piece[-1] in ".,":
        return [" " + piece[:-1], piece[-1]]
    return WORDS.findall(" " + piece)


def _encode_group(texts: list[str], vocabulary: Vocabulary, known: Known) -> list[bytes]:
    """Tokens of each text as 32-bit integers; pieces not seen before are encoded together."""
    cut = [_cut(t, vocabulary.special) for t in texts]
    fresh = set().union(*cut).difference(known)
    if len(known) + len(fresh) > REMEMBERED:
        known.clear()
        fresh = set().union(*cut)
    for token, k in vocabulary.special.items():
        known[(token,)] = np.int32(k).tobytes()
    fresh = [*fresh.difference(known)]
    split = [_words(p) for p in fresh]
    place = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    coded = [array("i", tokens).tobytes() for tokens in vocabulary.encode_words([*place])]
    known.update((p, coded[place[w[0]]] if len(w) == 1 else b"".join([coded[place[x]] for x in w])) for p, w in zip(fresh, split, strict=True))
    return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]


def _vocabulary_text(path: str) -> str:
    """The vocabulary file, read once where the job is planned; tasks get its text."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary, known: Known) -> pa.ListArray:
    gc.disable()  # millions of small lists and no cycles: the collector would only walk them again and again
    try:
        found = [tokens for block in blocks(texts, GROUP_BYTES) for tokens in _encode_group(block.texts.to_pylist(), vocabulary, known)]
    finally:
        gc.enable()
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decode_batch(arrays: pa.Array, token_bytes: dict[int, bytes]) -> pa.Array:
    texts = []
    for ids in arrays:
        found = ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
        texts.append(b"".join([token_bytes.get(k, b"") for k in found]).decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids of each text as an array; null and empty texts have none.

    Strings of special tokens become those tokens, and no others are added.
    """
    spec = _vocabulary_text(vocabulary_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = _vocabulary(spec), {}
        for texts in batches:
            yield _encode_batch(texts, vocabulary, known)

    return F.arrow_udf(run, ArrayType(IntegerType())).asNondeterministic()(text.cast("string"))


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text of each array of token ids, special tokens included; null and empty arrays give an empty text.

    Bytes that are not valid UTF-8 become replacement characters; ids outside the vocabulary have no text.
    """
    spec = _vocabulary_text(vocabulary_path)

    def run(arrays: pa.Array) -> pa.Array:
        return _decode_batch(arrays, _token_bytes(spec))

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def encode_and_decode(text: Column, vocabulary_path: str) -> Column:
    """What ``encode`` gives for each text, and what ``decode`` gives for that: a struct of ``ids`` and ``decoded``.

    One Python process does both, so a task holds one vocabulary and ids cross to Spark once.
    """
    spec = _vocabulary_text(vocabulary_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = _vocabulary(spec), {}
        for texts in batches:
            ids = _encode_batch(texts, vocabulary, known)
            yield pa.StructArray.from_arrays([ids, _decode_batch(ids, _token_bytes(spec))], ["ids", "decoded"])

    return F.arrow_udf(run, "ids array<int>, decoded string").asNondeterministic()(text.cast("string"))


def token_digests(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens and digests of the ids and of the text decoded from them, a row for each row of ``docs``."""
    coded = docs.select(key, encode_and_decode(F.col(text), vocabulary_path).alias("coded")).select(key, "coded.*")
    return coded.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of every document under the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
