"""Periodic runs of words, against a plain search of every period."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmart.llm import repetitions

RNG = np.random.default_rng(5)
FEW = [" ".join(RNG.choice(["a", "b"], n)) for n in (11, 12, 13, 40, 200, 900)]
THUE = "".join(str(bin(k).count("1") % 2) for k in range(512))
TEXTS = [
    None, "", " \n\t ", "one", "spam " * 11, "spam " * 12, "spam\n" * 3000, "x y  z " * 4, "é ü " * 7 + "é end", *FEW,
    "a " * 50 + "b " + "a " * 50, "a b c d e f " * 2, "a b c d e f " * 2 + "a b g", " ".join(THUE),
    " ".join(f"w{k % 700}" for k in range(1500)) + " tail", " ".join(f"w{k}" for k in range(3000)),
    " ".join([*(f"u{k}" for k in range(60)), *(["p", "q", "r"] * 9), *(f"v{k % 31}" for k in range(100)), "p", "q"]),
]


def brute_force(words, shortest=12):
    """Every maximal stretch for every period, the smallest period of each stretch only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(2 * period, shortest):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted((s, n, p) for (s, n), p in found.items())
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, a null id, and a column named like the result."""
    rows = [(k, t, 1) for k, t in enumerate(TEXTS)] + [(4, TEXTS[5], None), (4, TEXTS[5], None), (None, TEXTS[7], 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, repeated int")


def test_runs_and_collapsed_texts_equal_brute_force(docs):
    got = repetitions.mark_repetitions(docs).select("text", "repeated.*").collect()
    assert len(got) == docs.count()
    for r in got:
        runs, rest = brute_force(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == rest


def test_random_words_side_by_side_and_in_small_portions(monkeypatch):
    monkeypatch.setattr(repetitions, "PLACES", 64)
    for seed in range(60):
        rng = np.random.default_rng(seed)
        words = rng.integers(0, 2 + seed % 3, rng.integers(1, 120)).astype(np.uint64)
        got = list(zip(*(x.tolist() for x in repetitions.find_runs(words, len(words), 1 + seed % 14)), strict=True))
        assert got == brute_force([str(w) for w in words], 1 + seed % 14)[0]


def test_digests_name_the_longest_run(spark, docs):
    rows = {r.doc_id: r for r in repetitions.run_digests(docs.where("doc_id <> 4")).collect()}
    spam = rows[6]
    assert (spam.n_runs, spam.start, spam.length, spam.period, spam.exponent_milli) == (1, 0, 3000, 1, 3_000_000)
    assert rows[0].n_runs == 0 and rows[0].start is None and rows[0].exponent_milli is None
    empty = spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert rows[0].runs_sha256 == empty and rows[1].collapsed_sha256 == empty
    assert rows[5].runs_sha256 == spark.range(1).select(F.sha2(F.lit("0,12,1\n"), 256)).first()[0]
    assert repetitions.run_digests(docs.limit(0)).count() == 0
