"""What follows a load: corrected facts, traced files, place histories and comparisons with neighbours."""

import math
import statistics
import unicodedata
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from obsmart import jobs
from obsmart.config import read_table
from obsmart.functions import clock
from obsmart.plans import corrections, history, neighbours
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import Warehouse, resolved_facts
from obsmart.schemas import FACT_MEASURES, OBSERVATION_KEY
from obsmart.sources import landing as L
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def landing_of(spark, rows):
    """Landed files invented for a test: (city_id, fetch time, observation time, name, lat, lon, temperature)."""
    body = F.to_json(F.struct(
        F.struct(F.lit("x").alias("fetch_id"), F.col("fetched_ts")).alias("metadata"),
        F.struct("id", "name", "dt", F.struct("lat", "lon").alias("coord"), F.struct("temp").alias("main")).alias("data"),
    ))
    made = spark.createDataFrame(rows, "id int, fetched_ts long, dt long, name string, lat double, lon double, temp double")
    return made.select(F.lit("raw/2025/10/01/00/x.json").alias("object_key"), F.lit(None).cast("timestamp_ntz").alias("landed_ts"), body.alias("body"))


def plain_history(rows):
    best = {}
    for city, at, name, lat, lon in rows:
        if None not in (city, at, name, lat, lon) and len(name) <= 255:
            place = (unicodedata.normalize("NFC", name).strip(" "), lat, lon)
            best[city, at] = min(best.get((city, at), place), place)
    out = set()
    for city, readings in groupby(sorted(best), key=lambda k: k[0]):
        versions = []
        for key in readings:
            if not versions or versions[-1][0] != best[key]:
                versions.append((best[key], key[1]))
        ends = [at for _, at in versions[1:]] + [None]
        out |= {(city, n, *place, at, end) for n, ((place, at), end) in enumerate(zip(versions, ends, strict=True), 1)}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_place_histories_equal_a_plain_walk(spark, scale):
    rows = jobs.normalize_observations(spark, data_dir(scale)).select("city_id", "fetch_ts", "city_name", "lat", "lon").collect()
    got = list(map(tuple, jobs.location_history(spark, data_dir(scale)).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_history(rows)


def test_an_earlier_name_opens_a_new_version(spark):
    day = 86400
    rows = [
        (1, 9 * day, 0, "Ulm", 1.0, 2.0, 0.0), (1, 5, 0, " Ulm", 1.0, 2.0, 0.0), (1, 3 * day, 0, "Neu-Ulm", 1.0, 2.0, 0.0), (1, 3 * day, 0, "Ulm", 1.0, 2.0, 0.0),
        (2, 7, 0, "Köln", 1.0, 2.0, 0.0), (2, 8, 0, "Köln ", 1.0, 2.0, 0.0), (2, 9, 0, None, 1.0, 2.0, 0.0), (3, 1, 0, "x" * 256, 1.0, 2.0, 0.0),
    ]
    got = sorted(map(tuple, history.location_history(landing_of(spark, rows * 2)).collect()))
    assert got == [
        (1, 1, "Ulm", 1.0, 2.0, 5, 3 * day), (1, 2, "Neu-Ulm", 1.0, 2.0, 3 * day, 9 * day), (1, 3, "Ulm", 1.0, 2.0, 9 * day, None), (2, 1, "Köln", 1.0, 2.0, 7, None),
    ]
    assert history.location_history(landing_of(spark, [])).count() == 0


def plain_neighbours(rows):
    best = {}
    for city, dt, fetched, temp, lat, lon in rows:
        if None not in (city, dt, fetched, temp, lat, lon):
            key, row = (city, dt // 3600 * 3600), (-dt, -fetched, temp, lat, lon)
            best[key] = min(best.get(key, row), row)

    def near(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1))) <= 100

    out = {}
    for (city, hour), (_, _, temp, *place) in best.items():
        around = [r[2] for (c, h), r in best.items() if h == hour and c != city and near(place, r[3:])]
        median = statistics.median_low(around) if around else None
        out[city, hour] = (temp, len(around), median, temp - median if around else None)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_neighbours_equal_a_search_of_all_cities(spark, scale):
    rows = TR.normalize(L.spread(read_table(spark, data_dir(scale), "raw_landing")), extra=("dt",)).select("city_id", "dt", "fetch_ts", "temperature_c", "lat", "lon").collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.neighbour_temperature_check(spark, data_dir(scale)).collect()}
    assert got == plain_neighbours(rows)


def test_neighbours_at_the_poles_and_across_the_date_line(spark):
    places = [(90.0, 0.0), (89.5, 180.0), (89.5, -90.0), (0.0, 179.9), (0.0, -179.9), (0.0, -179.1), (0.0, 0.0), (0.0, 0.0), (0.5, 0.5), (0.0, 0.899)]
    rows = [(n, 1, 3599 - n, "x", *place, float(n)) for n, place in enumerate(places)] + [(0, 1, -(2**63), "x", 0.0, 0.0, 1.0), (0, 1, -1, "x", 0.0, 0.0, 1.0)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in neighbours.neighbour_temperatures(landing_of(spark, rows)).collect() if r[1] > -(2**62)}
    assert got == plain_neighbours([(r[0], r[2], r[1], r[6], r[4], r[5]) for r in rows if r[2] > -(2**62)]) and got[0, 0][1] == 2
    assert neighbours.neighbour_temperatures(landing_of(spark, [])).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_facts_take_the_latest_reading_once(spark, scratch, scale):
    root = data_dir(scale)
    raw, star = L.spread(read_table(spark, root, "raw_landing")), Star.stored(spark, root)
    latest = {}
    for r in S.clean_rows(TR.normalize(raw)).collect():
        key, rank = (r.city_id, r.date, r.time), (-r.fetch_ts, r.fetch_id, r.object_key)
        if key not in latest or rank < latest[key][0]:
            latest[key] = (rank, r)
    fetched = {r[0]: r[1] for r in star.metadata.select("id", clock.epoch_seconds(F.col("fetch_ts"))).collect()}
    want = Counter()
    for f in resolved_facts(star, ("metadata_id",)).collect():
        *row, metadata = f
        _, r = latest.get(tuple(row[:3]), (None, None))
        if r and r.fetch_ts > fetched[metadata]:
            new = [r.fetch_id, r.condition_id, *[r[n] for n, _ in FACT_MEASURES]]
            if new[1:] != row[4:-2] + [x or 0.0 for x in row[-2:]]:
                want[(*row[:3], *new, True)] += 1
                continue
        want[(*row, False)] += 1
    wh = Warehouse(spark, scratch + "/wh").seed(star)
    assert Counter(map(tuple, corrections.corrected_facts(wh, raw, scratch + "/facts").collect())) == want
    assert scale == "odd" or sum(r[-1] for r in want) > 0
    # With the new facts stored there is nothing left to correct, and ids are as they were.
    written = spark.read.parquet(scratch + "/facts")
    assert written.select("id").exceptAll(star.fact.select("id")).count() == 0 == star.fact.select("id").exceptAll(written.select("id")).count()
    again = wh.star()
    again = Star(again.location, again.metadata, written.drop("corrected"), again.condition, again.date, again.time)
    assert corrections.outdated_facts(again, corrections.latest_readings(raw)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_every_file_is_traced(spark, scale):
    root = data_dir(scale)
    raw = read_table(spark, root, "raw_landing")
    before = {tuple(r) for r in resolved_facts(Star.stored(spark, root)).select(*OBSERVATION_KEY).collect()}
    after = {tuple(r)[:3]: r.fetch_id for r in jobs.load_with_quarantine(spark, root).collect()}
    rows = TR.normalize(L.spread(raw), extra=("landed_ts",))
    clean = {(r.object_key, r.landed_ts, r.fetch_id) for r in S.clean_rows(rows).collect()}
    late = lambda x: (x is None, x or "")
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.request_hour, r.city_id, r.date, r.time), []).append(r)
    want, facts = Counter(), set(before)
    for (_, *key), files in sorted(groups.items(), key=lambda g: late(g[0][0])):
        files.sort(key=lambda r: (late(r.fetch_id), (r.fetch_ts is None, r.fetch_ts or 0), r.object_key, str(r.landed_ts)))
        key = tuple(key)
        for n, r in enumerate(files):
            outcome = "repeat" if n else "quarantined" if (r.object_key, r.landed_ts, r.fetch_id) not in clean else "known" if key in facts else "fact"
            if outcome == "fact":
                facts.add(key)
            want[r.object_key, r.landed_ts, outcome, after.get(key)] += 1
    for r in L.parse_objects(raw).where("state != 'valid'").select("object_key", "landed_ts").collect():
        want[(*r, "unreadable", None)] += 1
    got = Counter(map(tuple, jobs.trace_landed_files(spark, root).collect()))
    assert got == want
    assert sum(n for r, n in got.items() if r[2] == "fact") == len(after) - len(before)
