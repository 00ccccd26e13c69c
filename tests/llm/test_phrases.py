"""The strongest phrases of each language, against a plain count of all of them."""

import re
from collections import Counter

import numpy as np
import pytest

from obsmart.llm import phrases


def brute_force(rows, top, min_count, most_words=5):
    counts, totals = {}, Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            seen = counts.setdefault(lang or "und", Counter())
            seen.update(tuple(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        good = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        covered = {(part, a) for p, a in good.items() for part in (p[1:], p[:-1])}
        scored = []
        for p, a in good.items():
            if (p, a) not in covered:
                score, _, left, right = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = np.array([*"abcdefgh", "É", "Z", *(f"w{k}" for k in range(60))])
    chance = 1 / np.arange(1, len(words) + 1)
    made = []
    for k in range(300):
        text = " ".join(rng.choice(words, 40, p=chance / chance.sum()))
        made.append((["en", "de", None, "und"][k % 4], text + [". ", "\n", " , ", "  "][k % 4] + ["New York City hall", "w7 w8 w9 w10 w11 w12", "É é ", ""][k % 4]))
    return [*made, ("en", None), ("en", ""), ("fr", "only once"), ("xx", "?!"), *made[:3] * 20]


@pytest.mark.parametrize(("top", "min_count"), [(10, 5), (10_000, 3), (40, 12)])
def test_phrases_equal_brute_force(spark, rows, top, min_count):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, phrase string")
    got = phrases.collocations(docs, top=top, min_count=min_count).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, top, min_count)


def test_shared_table_entries_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 4)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, top=25, min_count=5).collect())) == brute_force(rows, 25, 5)


def test_very_frequent_words_can_stand_side_by_side_within_a_phrase(spark):
    fillers = [("en", f"salt{k % 12} pepper{k % 12} . the of") for k in range(120)]
    rows = [*fillers, *[("en", "lord of the rings")] * 8, *[("en", "of the of a the of")] * 100]
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = brute_force(rows, 10, 8)
    assert "lord of the rings" in {r[2] for r in expected}
    assert sorted(map(tuple, phrases.collocations(docs, top=10, min_count=8).collect())) == expected


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
