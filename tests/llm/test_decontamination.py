"""Passages of test items in texts, against a plain search of every window."""

import re

import pytest

from obsmart.llm import decontamination

ITEMS = [
    (1, "What is the largest river that flows through the old town of stones and mills?"),
    (2, "the largest river that flows through the OLD town of stones and bridges"),
    (3, "Short item"), (4, "!!! ???"), (5, None), (6, "Short item"), (None, "an item that nobody gave a number and yet is long enough to count"),
    (7, " ".join(f"w{k}" for k in range(300))),
]
LONG = " ".join(f"filler{k % 977}" for k in range(3000))
TEXTS = [
    None, "", "...", "short", "A short item, twice: SHORT ITEM.", "nothing to see here, move on please and do not look back again",
    "Quiz! What is the largest river that flows through the old town of stones and mills? Nobody knew.",
    "the largest river that-flows/through the OLD town of stones", "the largest river that flows through the old town",
    LONG + " " + ITEMS[0][1] + " " + LONG, "w1 " * 50, " ".join(f"W{k}" for k in range(250)), "Éé ïtem short item É",
    "an item that nobody gave a number and yet is long enough",
]


def brute_force(text, items, size=10):
    def words(t):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    own, hit, found = words(text), set(), set()
    for key, item in items:
        theirs = words(item)
        for at in range(max(len(theirs) - size, 0) + 1) if theirs else []:
            window = theirs[at : at + size]
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {str(key)} if key is not None else set()
    return len(own), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows and ids, a null id, and columns named like those of the result."""
    rows = [(k, t, "clash", "row") for k, t in enumerate(TEXTS)] + [(6, TEXTS[6], "clash", "row"), (6, TEXTS[4], None, None), (None, TEXTS[6], None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, row string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_windows_are_found_like_brute_force(docs, items):
    got = decontamination.find_passages(docs, items).collect()
    assert len(got) == docs.count() and got[0].__fields__ == ["doc_id", "text", "row", "found"]
    known = {}
    for r in got:
        if r.text not in known:
            known[r.text] = brute_force(r.text, ITEMS)
        assert (r.found.n_words, r.found.hit_words, r.found["items"]) == known[r.text]


def test_a_large_set_of_items_is_joined_without_broadcast(docs, items, monkeypatch):
    few = decontamination.find_passages(docs, items, keep=["doc_id"]).collect()
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", 0)
    assert sorted(map(str, decontamination.find_passages(docs, items, keep=["doc_id"]).collect())) == sorted(map(str, few))


def test_removal_takes_documents_or_only_the_words(docs, items):
    clean = decontamination.remove_documents(docs, items)
    assert {r.text for r in clean.collect()} == {t for t in TEXTS if not brute_force(t, ITEMS)[1]}
    texts = {r.text for r in decontamination.remove_passages(docs, items).collect()}
    assert {"Quiz!? Nobody knew.", "A, twice.", "Éé ïtem É", "", None, LONG + "? " + LONG, "the largest river that flows through the old town"} <= texts


def test_empty_tables(docs, items):
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    found = decontamination.find_passages(docs, items.limit(0)).collect()
    assert len(found) == docs.count() and not any(r.found.hit_words or r.found["items"] for r in found)
