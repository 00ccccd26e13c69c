"""The hidden Markov model against a listing of all paths of states, and word counts against a plain count."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmart.llm import markov

CLASSES = np.random.default_rng(3).integers(0, 40, 12)
FIRST = np.array([0, 5, 6, 10, 12])


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(5)
    return markov.Model.from_counts(rng.random(8), rng.random((8, 8)) ** 3, rng.random((8, markov.CLASSES)) ** 4)


@pytest.fixture(scope="module")
def listed(model):
    """Expected counts and log10 probabilities from every path of states through every text."""
    start, move, emit, logs = np.zeros(8), np.zeros((8, 8)), np.zeros((8, markov.CLASSES)), []
    for a, b in itertools.pairwise(FIRST):
        paths = {}
        for path in itertools.product(range(8), repeat=b - a):
            p = model.start[path[0]] * math.prod(model.emit[k, c] for k, c in zip(path, CLASSES[a:b], strict=True))
            paths[path] = p * math.prod(model.move[k] for k in itertools.pairwise(path))
        total = sum(paths.values())
        logs.append(math.log10(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for k in itertools.pairwise(path):
                move[k] += p / total
            for k, c in zip(path, CLASSES[a:b], strict=True):
                emit[k, c] += p / total
    return start, move, emit, logs


@pytest.mark.parametrize("piece", [1, 2, 3, 100])
def test_expected_counts_equal_all_paths_however_texts_are_cut(model, listed, piece):
    for got, want in zip(markov.expected_counts(CLASSES, FIRST, model, piece), listed, strict=False):
        assert np.allclose(got, want, atol=1e-5)


def test_likelihood_equals_all_paths(model, listed):
    assert np.allclose(markov.likelihood(CLASSES, FIRST, model), listed[3])


def test_base_scores_equal_a_plain_count(spark):
    texts = [None, "", " \x0b ", "One one ONE two", "two\x00three É é", "é É", "unseen words", "one " * 3000, "One one ONE two"]
    rows = markov.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") != 6).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for k, t in enumerate(texts)}
    counts = Counter(w for k, ws in words.items() if k != 6 for w in ws)
    n, v = counts.total(), len(counts)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        mine = words[r.doc_id]
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id != 6, len(mine), sum(w in counts for w in mine), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in mine), rel_tol=1e-9)


def test_no_texts_and_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert markov.score_texts(none, F.lit(True)).count() == 0
    assert markov.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first().n_known == 0
