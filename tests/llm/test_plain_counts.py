"""Counts, spans, fingerprints and targets of the text operators, against plain Python over whole texts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from obsmart.llm import mixing, pii, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the River ran past #old stones & quiet fields $5 while Éva watched boats | drift <toward> town".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(12)
    texts = [None, "", " \n\t ", "one", "One TWO", "a\n\na\n \na\r\nb", "same line\n" * 70, "x y " * 400]
    texts += [" ".join(rng.choice(WORDS, n)) for n in (3, 49, 50, 51, 700, 3000)]
    texts += ["\n".join(" ".join(rng.choice(WORDS[:4], 2)) for _ in range(40)), texts[-1]]
    return spark.createDataFrame([(k, t, [None, "a", "b", "ü"][k % 4]) for k, t in enumerate(texts)], "doc_id long, text string, source string")


def test_bit_majorities_of_shingle_hashes(docs):
    for r in docs.select("text", simhash.simhash(F.col("text")).alias("found")).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.found & (2**64 - 1) == want


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_strict_spans_of_personal_data(spark):
    # Made-up addresses and numbers; the card numbers are public test numbers.
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+49 (30) 123-4567", "+1 2", "é😀", ",", "12", "+"]
    rng = np.random.default_rng(6)
    texts = [None, "", *[rng.choice(["", " ", ". "]).join(rng.choice(parts, rng.integers(1, 9))) for _ in range(300)]]
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.span_digests(pii.find_personal_data(table)).collect():
        found = {kind: [m.span() for m in re.finditer(p, texts[r.doc_id] or "") if ok(m[0])] for kind, (p, ok) in patterns.items()}
        spans = ",".join(f"{kind}:{a}:{b}" for kind, places in found.items() for a, b in places)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, found.values())), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_targets_share_all_words_by_weight(docs):
    rows = mixing.mix_sources(docs).collect()
    texts = {r.doc_id: r for r in docs.collect()}
    sizes = Counter()
    for r in texts.values():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, rest, open_sources = {}, sum(sizes.values()), set(order)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if rest * weights[s] / total > 3 * sizes[s]}
        for s in full or open_sources:
            target[s] = 3.0 * sizes[s] if full else rest * weights[s] / total
        rest -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = Counter()
    for r in rows:
        source = texts[r.doc_id].source
        taken[source] += r.taken
        assert r.size == len(WORD.findall(texts[r.doc_id].text or "")) and r.source_size == sizes[source]
        assert r.target == pytest.approx(target[source])
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in order)
