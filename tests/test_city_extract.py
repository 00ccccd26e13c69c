"""The extract from city names to landed files, and retries. All answers are made up for the tests."""

import datetime

from obsmart import jobs
from obsmart.config import read_table
from obsmart.plans import city_extract, extract, geocode
from obsmart.sources import transport
from tests.conftest import data_dir


def _good(call):
    return call.error is None and call.status_code is not None and call.status_code < 400 and (call.body or "").strip().startswith("{")


def test_every_city_has_one_outcome(spark):
    root = data_dir("sf0.01")
    latest = {}
    for call in read_table(spark, root, "fetch_log").collect():
        place = (call.lat, call.lon)
        if place not in latest or (call.request_ts, call.request_id) > (latest[place].request_ts, latest[place].request_id):
            latest[place] = call
    keys = {r.request_id: (r.object_key, r.fetch_id, r.city_id) for r in jobs.extract_batch(spark, root).collect()}
    want = set()
    for c in jobs.geocode_cities(spark, root).collect():
        call = latest.get((c.lat, c.lon)) if c.found else None
        outcome = "not_located" if not c.found else "no_answer" if call is None else "landed" if call.request_id in keys else "failed"
        assert outcome != "failed" or not _good(call)
        told = (call.status_code, call.error, *keys.get(call.request_id, (None,) * 3)) if call else (None,) * 5
        want.add((c.city, c.country_code, outcome, *told))
    got = jobs.extract_configured_cities(spark, root).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert {"landed", "not_located"} <= {r.outcome for r in got}


def test_live_answers_land_once_after_passing_faults(spark, scratch):
    seen = scratch + "/calls"

    def answer(url):
        with open(seen, "a") as calls:  # one test machine runs all tasks
            calls.write(url + "\n")
        if "q=" in url:
            spot = {"Roma": 41.9, "Rome": 41.9, "Lodz": 51.7, "Lost": 10.5}.get(url.split("q=")[1].split(",")[0])
            return 200, f'[{{"lat": {spot}, "lon": 12.5}}]' if spot else "[]", None
        tries = open(seen).read().count(url)
        if "10.5" in url:
            return 404, "{}", None
        return (200, '{"id": 7}', None) if tries == 3 else (503, "busy", None) if tries == 1 else (None, None, "ReadTimeout")

    settings = spark.createDataFrame([(1, "Roma,Rome,Lodz,Lost,Nowhere", "PL")], "setting_id long, cities string, country_code string")
    located = geocode.geocode_cities(settings, transport.fetch_coordinates(geocode.configured_cities(settings), answer, 2))
    waits = []
    found = city_extract.extract_cities(located, lambda places: transport.ask_weather(places, answer, 2, sleep=waits.append), scratch + "/raw")
    rows = {r.city: r for r in found.collect()}
    assert {c: r.outcome for c, r in rows.items()} == {"Roma": "landed", "Rome": "landed", "Lodz": "landed", "Lost": "failed", "Nowhere": "not_located"}
    assert rows["Roma"].object_key == rows["Rome"].object_key and rows["Lost"].status_code == 404
    assert waits == [300, 900]
    assert extract.read_landed(spark, scratch + "/raw").count() == 2
    assert open(seen).read().count("lat=10.5") == 1


def test_retries_equal_a_plain_search(spark, scratch):
    start = datetime.datetime(2025, 11, 6, 8)
    # Each letter is a call for one place: g answers, x fails. The last place fails for good.
    rows = []
    for place, calls in enumerate(["xg", "xxxxg", "gxg", "xxxx", "x", "xxg"]):
        for k, kind in enumerate(calls):
            body = '{"id": 5}' if kind == "g" else "busy"
            rows.append((len(rows), start, start + datetime.timedelta(minutes=k // 2), f"city {k}", "PL", float(place), 1.0, 200 if kind == "g" else 502, None, body))
    ddl = "request_id long, run_ts timestamp_ntz, request_ts timestamp_ntz, city string, country_code string, lat double, lon double, status_code int, error string, body string"
    got = city_extract.retried_calls(spark.createDataFrame(rows + rows[:2], ddl), scratch + "/raw").collect()
    want = {}
    for r in rows:
        if r[7] != 200:
            later = [x for x in rows if x[5] == r[5] and (x[2], x[0]) > (r[2], r[0])][:3]
            good = [k for k, x in enumerate(later) if x[7] == 200]
            want[r[0]] = (good[0] + 1, "recovered", later[good[0]][0]) if good else (len(later), "lost", None)
    assert {r.request_id: (r.attempts, r.outcome, r.answer_id) for r in got} == want and len(got) == len(want)
    assert all((r.object_key is None) == (r.outcome == "lost") for r in got)
    assert extract.read_landed(spark, scratch + "/raw").count() == len({w[2] for w in want.values()} - {None})
