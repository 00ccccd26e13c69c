"""Near copies found through bands, against the true similarity of all pairs of texts."""

import itertools

import numpy as np

from obsmart.llm import minhash
from obsmart.llm.components import components

WORDS = np.array([f"word{k}" for k in range(400)])


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_most_pairs_over_the_limit_share_a_class_and_no_others(spark):
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(60):
        base = rng.choice(WORDS, 200)
        for edits in (0, 2, 4, 8, 20):
            changed = base.copy()
            changed[rng.choice(200, edits, replace=False)] = "edited"
            texts.append(" ".join(changed))
    # One large group, each text a little different from the others.
    base = rng.choice(WORDS, 300)
    texts += [" ".join([*base[:k], "odd", *base[k:]]) for k in range(0, 300, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in minhash.fingerprint_and_group(docs).collect()}
    sets, parent = [_shingles(t) for t in texts], list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in near:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert sum(classes[a] == classes[b] for a, b in near) >= 0.97 * len(near)
    assert all(root(k) == root(c) for k, c in classes.items())


def test_no_link_is_lost_in_a_group_of_alike_sets_that_are_mostly_not_near(spark):
    rng = np.random.default_rng(3)
    base, fresh, sets = np.arange(80), itertools.count(1000), []
    for k in range(250):
        kept = base[rng.random(80) > rng.choice([0.02, 0.1, 0.2])]
        own = [next(fresh) for _ in range(rng.integers(0, 20))]
        sets.append({*kept.tolist(), *own})
        if k % 10 == 0:  # one that is near to a set far from the centre
            sets.append({*kept[3:].tolist(), *own})
    table = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "node long, items array<int>")
    links = minhash._links(table.selectExpr("0L AS key", "node"), table)
    found = {r.node: r.component for r in components(links).collect()}
    least = list(range(len(sets)))
    near = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert 1 < len(set(least)) < len(sets)
    assert [found.get(k, k) for k in range(len(sets))] == least


def test_alike_sets_that_are_not_near_are_hardly_compared(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Each set has some of the base's items replaced, every item by one of two others, so edits are shared by many sets.
    base, sets = np.arange(150), []
    for _ in range(600):
        edited = rng.random(150) < rng.choice([0.01, 0.15, 0.3])
        unique = rng.random(150) < 0.8
        other = np.where(unique, rng.integers(10_000, 2**30, 150), 1000 + base * 2 + rng.integers(0, 2, 150))
        sets.append(sorted(set(np.where(edited, other, base).tolist())))
    table = spark.createDataFrame(list(enumerate(sets)), "node long, items array<int>")
    compared, near = [], minhash._near

    def counted(pairs, stored):
        compared.append(pairs.distinct().count())
        return near(pairs, stored)

    monkeypatch.setattr(minhash, "_near", counted)
    minhash._links(table.selectExpr("0L AS key", "node"), table).count()
    assert sum(compared) < 20 * len(sets)


def test_nodes_of_several_large_groups_are_dealt_to_finer_groups_once(spark, monkeypatch):
    # Nodes 0 to 38 are compared with two centres, 39 and 40, which are near to each other; nodes 0 to 4 are near to none.
    sets = [[*range(80), 1000 + k] if k > 4 else [*range(50), *range(2000 + 40 * k, 2030 + 40 * k)] for k in range(140)]
    table = spark.createDataFrame(list(enumerate(sets)), "node long, items array<int>")
    groups = [(0, k) for k in range(41)] + [(1, k) for k in range(40)] + [(2, k) for k in range(40, 140)]
    dealt, across = [], minhash._across

    def kept(finer):
        dealt.extend(finer.select("node", "place").collect())
        return across(finer)

    monkeypatch.setattr(minhash, "_across", kept)
    found = {r.node: r.component for r in components(minhash._links(spark.createDataFrame(groups, "key long, node long"), table)).collect()}
    assert {r.node for r in dealt} >= set(range(39)) and len(dealt) == len(set(dealt))
    assert [found.get(k, k) for k in range(140)] == [min(k, 5) for k in range(140)]
