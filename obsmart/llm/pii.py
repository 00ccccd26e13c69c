"""Personal data: strict patterns, and looser candidates judged by boosted trees.

Everything runs as column expressions. Strict patterns with a format check give the
spans that always count. Looser patterns propose further candidates, which may
overlap. Each match becomes a few small features of its format and surroundings, so the
whole corpus shrinks to one count for each combination of features. What the strict
patterns accept and refuse in the corpus, and labelled examples of loose candidates in
typical surroundings, serve as training data. Boosted two-level trees are fitted to that
table and turned back into a column expression. A threshold for each kind, calibrated on
the examples, decides which candidates are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import read_table

KINDS = ("email", "ip", "card", "phone")
#: Patterns whose matches count if they pass the check of their kind. Runs are matched without
#: backtracking and only from their start, or from where the last match ended, so time is linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns that also take disguised and unusual forms.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?:at|@)[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[\[(](?:dot|\.)[\])])\x20?[A-Za-z0-9-]{1,64}){1,6}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{1,3}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:0[1-9](?:[\x20.-][0-9]{2}){4}|(?:00[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4})(?![0-9])"
    r"|(?<![0-9][\x20()./-]{0,2})\(?[0-9](?:[\x20()./-]{0,2}[0-9]){7,14}(?![\x20()./-]{0,2}[0-9])",
}
#: Words that announce personal data shortly before it, and words that announce other numbers.
FILLER = r"(?:[^A-Za-z0-9]+(?:me|us|at|on|is|under|number|no|nr|le|au|est|unter|ist|al|es)){0,3}[^A-Za-z0-9]*$"
ANNOUNCED = (
    r"(?i)(?<![A-Za-z])(?:e?mail|contact|(?:tele)?phone|call|t[e\u00e9]l|telefon(?:nummer)?|tel[e\u00e9]fono|fono|mobile?|m[o\u00f3]vil|portable|handy|rufnummer"
    r"|appele[rz]|fax|card|visa|carte|karte|tarjeta|address|adresse|host|ip)" + FILLER
)
DENIED = (
    r"(?i)(?<![A-Za-z])(?:order|invoice|isbn|issn|ref|reference|id|serial|token|ticket|tracking|account|version|section|total"
    r"|bestellung|bestellnummer|rechnung|commande|facture|pedido|factura)" + FILLER
)
DATE = r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])"
CONTEXT = 24
ROUNDS = 40
RATE = 0.5
PRECISION = 0.95
#: Matches in the corpus with the same features weigh as much as this many examples at most, or they would drown them.
MOST = 3
SPAN = "struct<kind:int,strict:boolean,valid:boolean,start:int,end:int,form:int,digits:int,style:int,before:int,after:int,announced:int>"
#: Features of a candidate and how many values each has; their product bounds the table of counts.
FEATURES = {"kind": 4, "form": 4, "digits": 6, "style": 3, "before": 3, "after": 3, "announced": 3}


def _examples() -> list[tuple[int, str, bool]]:
    """Kind, text and label of invented loose candidates in typical surroundings."""
    marked = ["06 12 34 56 78", "06.12.34.56.78", "030 1234567", "0171/2345678", "(212) 555-1234", "0049 30 1234567"]
    bare = ["0612345678", "612 345 678", "555 123 4567", "555-123-4567", "12345678", "491712345678"]
    dates = ["2024-01-15", "15.01.2024"]
    cards = ["4111.1111.1111.1111", "4111/1111/1111/1111", "4111 - 1111 - 1111 - 1111"]
    spaced = ["10 . 20 . 30 . 40", "192 .168 .100 .101"]
    hidden = ["ann [at] mail [dot] org", "ann(at)mail.org", "ann.lee [@] mail.org"]
    said, alone = ["tel: {}", "call {}.", "(phone {})"], ["saw {} there", "saw {}, then"]
    other = ["order {} came", "invoice {}.", "a{}b", "a{} b", "saw #{} there", "={};"]
    table = [
        ("phone", marked, said + alone, other),
        ("phone", bare, said, alone + other),
        ("phone", dates, [], said + alone + other),
        ("card", cards, said + alone, other),
        ("ip", spaced, said, alone + other),
        ("email", hidden, said + alone, []),
        ("email", ["look (at) this. Then"], [], said + alone),
    ]
    return [(KINDS.index(kind), t.format(x), good) for kind, found, yes, no in table for x in found for good, around in ((True, yes), (False, no)) for t in around]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(F.regexp_replace(hit, r"[^0-9.]", ""), r"\.")
        return F.forall(parts, lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _form(kind: str, hit: Column) -> Column:
    """Phone numbers: 1 with a country code, 2 with an area code, 3 a date. Addresses: 1 if a sentence ends inside."""
    if kind == "phone":
        return F.when(hit.rlike(DATE), 3).when(hit.rlike(r"^(?:\+|00)"), 1).when(hit.rlike(r"^[0(]"), 2).otherwise(0)
    return hit.rlike(r"\.\x20").cast("int") if kind == "email" else F.lit(0)


def _neighbour(character: Column) -> Column:
    """0: none or white space, 1: letter or digit, 2: other."""
    return F.when(character.rlike(r"^[\p{L}\p{N}]"), 1).when(character.rlike(r"^\S"), 2).otherwise(0)


def _matches(text: Column, kind: str, strict: bool) -> Column:
    """All matches of one pattern, with places counted in characters.

    The texts between the matches give the places: a match starts where the lengths
    of all that stands before it end.
    """
    pattern = (STRICT if strict else LOOSE)[kind]
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    zipped = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), F.slice(F.split(text, pattern, -1), 2, 2**31 - 1).alias("next"))

    def step(done: Column, x: Column) -> Column:
        hit, gap = x["hit"], x["gap"]
        start = done["at"] + F.length(gap)
        end = start + F.length(hit)
        n = F.length(F.regexp_replace(hit, "[^0-9]", ""))
        signs = F.regexp_replace(hit, "[A-Za-z0-9+]", "")
        gap_end = F.right(gap, F.lit(CONTEXT))
        found = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.lit(strict).alias("strict"),
            _valid(kind, hit).alias("valid"),
            start.alias("start"),
            end.alias("end"),
            _form(kind, hit).alias("form"),
            F.when(n < 8, 0).when(n < 10, 1).when(n < 12, 2).when(n < 16, 3).when(n < 20, 4).otherwise(5).alias("digits"),
            F.when(signs == "", 0).otherwise(F.least(F.size(F.array_distinct(F.split(signs, ""))), F.lit(2))).alias("style"),
            _neighbour(F.right(gap, F.lit(1))).alias("before"),
            _neighbour(F.left(x["next"], F.lit(1))).alias("after"),
            F.when(gap_end.rlike(DENIED), 2).when(gap_end.rlike(ANNOUNCED), 1).otherwise(0).alias("announced"),
        )
        return F.when(hit.isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(found).cast(f"array<{SPAN}>")).alias("spans")))

    none = F.array().cast(f"array<{SPAN}>")
    return F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def candidates(text: Column) -> Column:
    """Matches of all patterns in a text; texts without a digit or an at sign are not searched further."""
    none = F.array().cast(f"array<{SPAN}>")
    numbers = [_matches(text, kind, strict) for kind in KINDS[1:] for strict in (True, False)]
    return F.concat(
        F.when(text.contains("@"), _matches(text, "email", True)).otherwise(none),
        F.when(text.rlike(r"[\[(](?:at|@)[\])]"), _matches(text, "email", False)).otherwise(none),
        F.when(text.rlike("[0-9]"), F.concat(*numbers)).otherwise(none),
    )


class Tree(NamedTuple):
    """Adds ``gains[a][b]``: a and b tell whether the first and the second feature have the given values."""

    first: tuple[str, int]
    second: tuple[str, int]
    gains: tuple[tuple[float, float], tuple[float, float]]


def boost(cells: Sequence[dict[str, float]], rounds: int = ROUNDS) -> list[Tree]:
    """Fit trees to counts of accepted (``good``) and refused (``bad``) matches by features."""
    scores, trees = [0.0] * len(cells), []
    tests = [(f, v) for f, n in FEATURES.items() for v in range(n)]
    for _ in range(rounds):
        slopes = []
        for cell, score in zip(cells, scores, strict=True):
            p = 1 / (1 + math.exp(-score))
            n = cell["good"] + cell["bad"]
            slopes.append((cell["good"] - n * p, n * p * (1 - p)))

        def gain(first: tuple[str, int], second: tuple[str, int], slopes: list = slopes) -> tuple[float, Tree]:
            g, h = [[0.0, 0.0], [0.0, 0.0]], [[1.0, 1.0], [1.0, 1.0]]
            for cell, (a, b) in zip(cells, slopes, strict=True):
                at = cell[first[0]] == first[1], cell[second[0]] == second[1]
                g[at[0]][at[1]] += a
                h[at[0]][at[1]] += b
            leaves = tuple(tuple(RATE * g[a][b] / h[a][b] for b in (0, 1)) for a in (0, 1))
            return sum(g[a][b] ** 2 / h[a][b] for a, b in product((0, 1), repeat=2)), Tree(first, second, leaves)

        root = max((gain(t, t) for t in tests), key=lambda x: x[0])[1].first
        tree = max((gain(root, t) for t in tests), key=lambda x: x[0])[1]
        trees.append(tree)
        scores = [s + _leaf(tree, c) for s, c in zip(scores, cells, strict=True)]
    return trees


def _leaf(tree: Tree, cell: dict[str, int]) -> float:
    return tree.gains[cell[tree.first[0]] == tree.first[1]][cell[tree.second[0]] == tree.second[1]]


def _total(trees: Sequence[Tree], cell: dict[str, int]) -> float:
    """As ``_score``: the same additions in the same order, so that both round alike."""
    total = 0.0
    for tree in trees:
        total += _leaf(tree, cell)
    return total


def thresholds(cells: Sequence[dict[str, int]], trees: Sequence[Tree], precision: float = PRECISION) -> list[float]:
    """For each kind the lowest score from which on at least ``precision`` of the counted candidates are good.

    A kind without such a score, or without candidates, adds nothing. Equal scores stand or fall together.
    """
    out = []
    for kind in range(len(KINDS)):
        good = bad = 0
        lowest = math.inf
        scored = sorted(((_total(trees, c), c) for c in cells if c["kind"] == kind), key=lambda x: -x[0])
        for score, same in groupby(scored, key=lambda x: x[0]):
            for _, cell in same:
                good, bad = good + cell["good"], bad + cell["bad"]
            if score > 0 and good >= precision * (good + bad):
                lowest = score
        out.append(lowest)
    return out


def _score(span: Column, trees: Sequence[Tree]) -> Column:
    """The trees' sum for a candidate."""
    total = F.lit(0.0)
    for (f, v), (g, w), ((no, b), (a, both)) in trees:
        first, second = span[f].cast("int") == v, span[g].cast("int") == w
        total = total + F.when(first & second, both).when(first, a).when(second, b).otherwise(no)
    return total


def _joined(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


class Judge(NamedTuple):
    """Fitted trees, and the lowest accepted score of each kind."""

    trees: list[Tree]
    least: list[float]


def learn(found: DataFrame) -> Judge:
    """Fit to the examples and to all strict matches in ``found``, a table with the column ``found`` of candidates."""
    features = [F.col(f"s.{f}").alias(f) for f in FEATURES]
    spans = found.select(F.explode("found").alias("s")).where("s.strict").select(*features, F.col("s.valid").alias("good"), F.lit(False).alias("example"))
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(t).alias("text"), F.lit(good).alias("good")) for k, t, good in _examples()])
    shown = found.sparkSession.range(1).select(F.explode(rows).alias("e")).select("e.*")
    shown = shown.select(F.col("kind").alias("of"), "good", F.explode(candidates(F.col("text"))).alias("s")).where("NOT s.strict AND s.valid AND s.kind = of")
    both = spans.union(shown.select(*features, "good", F.lit(True)))
    counted = both.groupBy("example", *FEATURES).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    cells = [r.asDict() for r in counted.orderBy("example", *FEATURES).collect()]  # bounded by the product of FEATURES
    examples = [c for c in cells if c["example"]]
    weights = [1.0 if c["example"] else min(1.0, MOST / (c["good"] + c["bad"])) for c in cells]
    trees = boost([c | {"good": c["good"] * w, "bad": c["bad"] * w} for c, w in zip(cells, weights, strict=True)])
    return Judge(trees, thresholds(examples, trees))


def judged(rows: DataFrame, judge: Judge) -> DataFrame:
    """``rows`` with the column ``found`` replaced by ``base`` and ``added``, as in ``find_personal_data``."""
    rest = [c for c in rows.columns if c != "found"]
    none = F.array().cast(f"array<{SPAN}>")
    least = F.array(*[F.lit(t) for t in judge.least])
    base = F.filter("found", lambda s: s["strict"] & s["valid"])
    loose = F.filter("found", lambda s: ~s["strict"] & s["valid"] & (_score(s, judge.trees) >= least[s["kind"]]))
    rows = rows.select(*rest, base.alias("base"), F.when(F.size("found") > 0, loose).otherwise(none).alias("loose"))
    free = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rows = rows.select(*rest, "base", F.array_sort(free, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"])).alias("free"))
    added = F.aggregate("free", none, lambda done, s: F.when((F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] <= s["start"]), F.concat(done, F.array(s))).otherwise(done))
    return rows.select(*rest, "base", F.when(F.size("free") > 0, added).otherwise(none).alias("added"))


def _candidates_of(text: str) -> Column:
    return candidates(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("found")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``base`` and ``added``: arrays of spans (kind, start, end, ...), a row for each row of ``docs``.

    ``base`` has the strict matches that pass their check, ``added`` the candidates the
    trees accept; these overlap neither base spans nor each other: the earliest wins, of
    these the longest. Null and empty texts have none. Other columns are ignored.
    """
    found = docs.select(F.col(key).alias(key), _candidates_of(text)).checkpoint()
    return judged(found, learn(found))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``doc``, each row of ``docs`` as a struct, and ``redacted``, its text with ``[EMAIL]`` and so on for personal data.

    Spans that overlap become one mark, that of the first. A null text stays null.
    """
    judge = learn(docs.select(_candidates_of(text)).where(F.size("found") > 0).checkpoint())
    rows = judged(docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"), _candidates_of(text)), judge)
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    ordered = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        grown = F.concat(done["out"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), marks[s["kind"]])
        end = F.greatest(done["at"], -s["end"])
        return F.struct(end.alias("at"), F.when(s["start"] >= done["at"], grown).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    changed = F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.lit(2**31 - 1))))
    return rows.select("doc", F.when(F.size(ordered) > 0, changed).otherwise(F.col("text")).alias("redacted"))


def span_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of the strict spans by kind, a digest of them, and all spans as text."""
    counts = [F.size(F.filter("base", _is(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select(key, *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.concat("base", "added")).alias("spans"))


def _is(kind: int) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def searched_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_digests(find_personal_data(read_table(spark, sf_dir, "documents")))
