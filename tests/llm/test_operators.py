"""Text operators on small tables with odd rows, against brute force, other libraries and round trips."""

import json
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from obsmart.llm import bpe, chat, markov, minhash, mixing, pii, quality, simhash, toxicity
from obsmart.llm.components import components

WORDS = "the river ran past old stones and quiet fields while children watched boats drift toward town".split()
TEXTS = [
    None, "", " \n ", "one", "one two", "Ünï 😀 wörd",
    *[" ".join(np.random.default_rng(k).choice(WORDS, 80)) for k in range(12)],
    "same line here\n" * 40, "spam " * 200, "x" * 30_000, " ".join(WORDS * 800),
]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, a null and a repeated key, nulls, and columns named like results."""
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "clash", 1) for k, t in enumerate(TEXTS)]
    rows += [rows[6], (6, TEXTS[7], "s1", None, None), (None, "no key " * 60, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, verdict int")


def test_encoding_matches_the_tokenizers_library(docs):
    reference = Tokenizer.from_file(VOCABULARY)
    coded = docs.select("text", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
    for r in coded.select("text", "ids", bpe.decode(F.col("ids"), VOCABULARY).alias("back")).collect():
        assert r.ids == reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    both = docs.select("text", bpe.encode_and_decode(F.col("text"), VOCABULARY).alias("c"))
    for r in both.collect():
        assert r.c.ids == reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.c.decoded == (r.text or "")


def test_texts_with_thousands_of_special_tokens_are_encoded(spark):
    text = "one two<|endoftext|>" * 5000
    row = spark.createDataFrame([(text,)], "t string").select(bpe.encode(F.col("t"), VOCABULARY).alias("ids")).first()
    assert row.ids == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_mix_keeps_to_targets_and_limits(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.times <= 3 and r.taken == r.times * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


@pytest.mark.parametrize("budget", [0, 1, 17, 100, 249, 1000])
def test_budget_is_met_as_well_as_lengths_allow(budget):
    sizes, counts = np.array([3, 5, 20]), np.array([10, 4, 10])
    reach = {3 * a + 5 * b + 20 * c for a in range(11) for b in range(5) for c in range(11)}
    assert sizes @ mixing.fit_budget(sizes, counts, budget) == max(s for s in reach if s <= budget)


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(r.fingerprint, r.doc_id) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (a, _) in enumerate(prints):
            for j, (b, _) in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    for k, r in enumerate(rows):
        assert r.component_id == min((d for g, (_, d) in zip(group, prints, strict=True) if g == group[k] and d is not None), default=None)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_segment_chains_lose_no_pair(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    base = [int(x) for x in rng.integers(-(2**63), 2**63, 20)]
    near = {b ^ sum(1 << int(k) for k in rng.choice(63, rng.integers(0, 5), replace=False)) for b in base for _ in range(8)}
    df = spark.createDataFrame([(x, x) for x in near], "fingerprint long, rep long")
    got = {frozenset((r.left, r.right)) for r in simhash.close_pairs(df, max_bits).collect()}
    assert got == {frozenset((a, b)) for a in near for b in near if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 51), (60, 60), (None, 1)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {k: 0 for k in range(31)} | {50: 50, 51: 50}


def test_fingerprints_follow_similarity(docs):
    rows = minhash.compare_with_next(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))
    assert minhash.compare_with_next(docs.limit(0)).collect() == []


def test_near_copies_are_classes_wherever_they_stand(spark):
    words = [np.random.default_rng(k).permutation(np.repeat(WORDS, 12)).tolist() for k in range(12)]
    chain = [words[0][: len(words[0]) - 12 * k] + words[1][: 12 * k] for k in range(8)]
    lists = words[2:] + chain + [words[5][:-4], words[3], [*words[3], "end"], [], ["few"]]
    docs = spark.createDataFrame([(7 * k % 101, " ".join(w)) for k, w in enumerate(lists)], "doc_id long, text string")
    rows = docs.collect()
    sets = [{tuple(r.text.split()[k : k + 5]) for k in range(max(len(r.text.split()) - 4, 1))} for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if len(a & b) >= 0.8 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = {r.doc_id: min(s.doc_id for s, h in zip(rows, group, strict=True) if h == g) for r, g in zip(rows, group, strict=True)}
    assert {r.doc_id: r.class_id for r in minhash.fingerprint_and_group(docs).collect()} == want
    assert len(set(want.values())) == len(words[2:]) + 3


def test_loose_candidates_are_judged_by_format_and_surroundings(spark):
    # Made-up numbers and addresses.
    accepted = ["call 555 123 4567 now", "write to bob [at] host [dot] com"]
    refused = ["they counted 555 123 4567 stones", "order 555 123 4567 came", "stand (at) home. Then go"]
    docs = spark.createDataFrame([(t,) for t in accepted + refused], "text string")
    got = {r.doc.text: r.redacted for r in pii.redact(docs).collect()}
    assert [got[t] for t in accepted] == ["call [PHONE] now", "write to [EMAIL]"]
    assert [got[t] for t in refused] == refused


def test_phone_numbers_of_other_countries_are_found(spark):
    # Made-up numbers.
    texts = ["tel: 06 12 34 56 78", "Telefon 030 1234567 bitte", "mobile 612 345 678.", "on 2024-01-15 it", "id ab06123456789cd"]
    got = {r.doc.text: r.redacted for r in pii.redact(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert [got[t] for t in texts] == ["tel: [PHONE]", "Telefon [PHONE] bitte", "mobile [PHONE].", *texts[3:]]


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    texts = ["😀 me@x.io or 1.2.3.4, not 1.2.3.999", "4111 1111 1111 1111 and +1 (212) 555-1234", None, "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.span_digests(pii.find_personal_data(docs)).collect()}
    assert spans == {0: "email:2:9,ip:13:20", 1: "card:0:19,phone:24:41", 2: "", 3: ""}
    assert [r.redacted for r in pii.redact(docs).orderBy("doc.doc_id").collect()] == ["😀 [EMAIL] or [IP], not 1.2.3.999", "[CARD] and [PHONE]", None, "plain"]


def test_likelihood_of_states_sums_over_all_paths():
    rng = np.random.default_rng(0)
    model = markov.Model.from_counts(rng.random(8), rng.random((8, 8)), rng.random((8, markov.CLASSES)))
    classes, first = np.array([5, 9, 5, 7]), np.array([0, 3, 4])
    state = model.start * model.emit[:, 5]
    for c in (9, 5):
        state = state @ model.move * model.emit[:, c]
    assert np.allclose(markov.likelihood(classes, first, model), np.log10([state.sum(), (model.start * model.emit[:, 7]).sum()]))


def test_likelihood_of_odd_texts(docs):
    rows = markov.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_classifiers_learn_and_handle_odd_texts(spark, docs):
    good = [(k, " ".join(np.random.default_rng(k).choice(WORDS, 60)), 1) for k in range(120)]
    bad = [(k + 500, t.upper().replace(" ", "!! "), 0) for k, t, _ in good]
    weights = quality.fit(spark.createDataFrame(good[:80] + bad[:80], "key long, text string, label int"))
    held = spark.createDataFrame(good[80:] + bad[80:], "key long, text string, label int")
    assert all((r.s > 0.5) == bool(r.label) for r in held.select("label", quality.quality(F.col("text"), weights).alias("s")).collect())
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality(F.col("text"), weights)).collect())
    # Made-up insults; the last texts hold forms that were never learnt.
    rude = [(k, f"{t} you zorgwit. {t}", 1) for k, t, _ in good]
    detector = toxicity.fit(spark.createDataFrame(rude[:80] + [(k, t, 0) for k, t, _ in good], "key long, text string, label int"))
    score = lambda t: spark.createDataFrame([(t,)], "t string").select(toxicity.toxicity(F.col("t"), detector)).first()[0]
    assert min(score("you z-o-r-g-w-i-t"), score("old zorgxwit"), score("z o r g w i t")) > score("quiet fields and boats")
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity.toxicity(F.col("text"), detector)).collect())


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрстуфхцчшыэюя", "αβγδεζηθικλμνξοπρστυφχψω"])
def test_insults_in_other_scripts_are_learnt(spark, letters):
    # Made-up words and insults.
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list(letters), 6)) for _ in range(40)]
    insult = "".join(rng.choice(list(letters), 8))
    clean = [" ".join(np.random.default_rng(k).choice(made, 30)) for k in range(120)]
    rows = [(t, 0) for t in clean] + [(f"{t} {insult} {t}", 1) for t in clean[:80]]
    detector = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    tried = [f"{clean[90]} {insult.upper()}", clean[91]]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in tried], "t string").select(toxicity.toxicity(F.col("t"), detector)).collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up turns and calls.
    schema = json.dumps({"properties": {"n": {"type": "integer"}}, "required": ["n"]})
    calls = [(1, 1, "b", "f", '{"n": 2}', ["a"]), (1, 1, "a", "f", '{ "n":1 }', None), (1, 2, "c", "f", '{"n": "x"}', ["c"]), (1, 3, None, "g", "{", None)]
    out = chat.format_conversations(
        spark.createDataFrame([(1, 0, "user", 'say "é"')], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame([("a", "one"), ("b", None), ("z", "lost")], "call_id string, content string"),
        spark.createDataFrame([("f", schema)], "name string, schema string"),
    ).orderBy("turn", "step", "call_id").collect()
    assert out[0].json == '{"content":"say \\"é\\"","role":"user"}'
    assert [(r.call_id, r.step, r.error) for r in out[1:]] == [("a", 0, None), ("b", 1, None), ("c", None, "n is not integer"), (None, None, "no identifier")]
    assert out[1].json == '{"arguments":{"n":1},"id":"a","name":"f","result":"one"}'


def test_pipeline_stages_keep_columns(spark, docs, scratch):
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    keys = [(k, k % 2) for k in range(20) if zlib.crc32(str(k).encode()) % 4 != 2]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(keys, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
    assert all(r.round_trip for r in corpus_pipeline.run(spark, scratch).collect())
