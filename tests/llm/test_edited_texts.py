"""Fingerprints of texts, their edited forms and the next texts, against a plain walk through all rows."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from obsmart.llm import minhash

SCHEMA = "doc_id long, text string, fingerprint string"


def test_edited_texts_equal_a_plain_walk(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", "é", "ab", "😀 abc", "x" * 50_000, *[" ".join(rng.choice(["oak", "elm", "ash", "yew"], n)) for n in range(60)]]
    # One key far away from all others, and negative ones.
    keys = [2**60, *range(-30, len(texts) - 31)]
    rows = sorted(zip(keys, texts, strict=True), reverse=True)
    want = {}
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        own, changed, after = minhash.signatures(pa.array([text, edited, following]))
        want[key] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *minhash.as_hex(np.stack([own, changed])), (own == changed).mean(), (own == after).mean())
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], SCHEMA).repartition(5)
    found = minhash.compare_with_next(docs).drop("node").collect()
    assert len(found) == len(rows) and {r[0]: tuple(r)[1:] for r in found} == want


@pytest.mark.parametrize("rows", [[(None, "a b", "")], [(1, None, "")], [(1, "a b c", "")] * 3 + [(None, None, "")] * 2])
def test_null_and_repeated_keys_keep_their_rows(spark, rows):
    assert minhash.compare_with_next(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
