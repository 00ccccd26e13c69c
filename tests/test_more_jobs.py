"""Jobs checked against plain-Python statements or their stated error bounds."""

import math
import urllib.parse
from collections import defaultdict

from obsmart import jobs
from obsmart.config import read_table
from obsmart.plans import transform as TR
from tests.conftest import data_dir
from tests.pyref import get, num, parse_body, text, whole


def test_approx_distinct_cities_within_bounds(spark):
    root = data_dir("sf0.01")
    exact = defaultdict(set)
    files = defaultdict(int)
    for r in TR.normalize(jobs._landing(spark, root)).where("city_id IS NOT NULL").collect():
        exact[r["request_hour"]].add(r["city_id"])
        files[r["request_hour"]] += 1
    got = {r["request_hour"]: (r["files"], r["approx_cities"]) for r in jobs.approx_distinct_cities_per_hour(spark, root).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[h][1] - len(exact[h])) <= 0.05 * len(exact[h]) for h in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[h][0] == files[h] and got[h][1] <= files[h] for h in exact)


def test_approx_percentiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    temps = defaultdict(list)
    for r in jobs.observations_by_city_time(spark, root).collect():
        temps[r["city_id"]].append(r["temperature_celsius"])
    for r in jobs.approx_temperature_percentiles(spark, root).collect():
        values = sorted(temps[r["city_id"]])
        n = len(values)
        assert r["observations"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _form(value):
    """application/x-www-form-urlencoded, UTF-8; '*' stays as is."""
    return urllib.parse.quote_plus(value, safe="*")


def test_request_urls_match_python_encoding(spark):
    root = data_dir("odd")
    calls = {r["request_id"]: r for r in read_table(spark, root, "fetch_log").collect()}
    got = {r["request_id"]: (r["weather_url"], r["geocode_url"]) for r in jobs.request_urls(spark, root).collect()}
    assert set(got) == set(calls)
    for rid, c in calls.items():
        weather = f"https://api.openweathermap.org/data/2.5/weather?lat={c['lat']!r}&lon={c['lon']!r}&units=metric"
        geocode = f"http://api.openweathermap.org/geo/1.0/direct?q={_form(c['city'])},{_form(c['country_code'])}&limit=1"
        assert got[rid] == (weather, geocode)


def test_flatten_nested_keeps_raw_values(spark):
    root = data_dir("odd")
    raw = read_table(spark, root, "raw_landing").collect()
    want = []
    for r in raw:
        doc = parse_body(r["body"])
        if not isinstance(doc, dict):
            continue
        weather = get(doc, "data", "weather")
        arr = None
        if isinstance(weather, list):
            arr = tuple((whole(get(w, "id")), text(get(w, "main")), text(get(w, "description"))) for w in weather)
        want.append((
            r["object_key"], text(get(doc, "metadata", "fetch_id")), whole(get(doc, "metadata", "fetched_ts"), 64),
            whole(get(doc, "data", "id")), whole(get(doc, "data", "dt"), 64), whole(get(doc, "data", "timezone"), 64),
            num(get(doc, "data", "main", "temp")), num(get(doc, "data", "main", "pressure")),
            num(get(doc, "data", "rain", "1h")), arr,
        ))
    got = []
    for r in jobs.flatten_nested(spark, root).collect():
        arr = None if r["data_weather"] is None else tuple(tuple(w) for w in r["data_weather"])
        got.append((
            r["object_key"], r["metadata_fetch_id"], r["metadata_fetched_ts"], r["data_id"], r["data_dt"],
            r["data_timezone"], r["data_main_temp"], r["data_main_pressure"], r["data_rain_1h"], arr,
        ))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


# Checked fields: column name, JSON path in the envelope, rule.
_CHECKED = [
    ("fetch_id", ("metadata", "fetch_id"), "string"), ("fetch_ts", ("metadata", "fetched_ts"), "long"),
    ("source", ("metadata", "source"), "string"), ("city_id", ("data", "id"), "id"),
    ("city_name", ("data", "name"), "string"), ("lat", ("data", "coord", "lat"), "number"),
    ("lon", ("data", "coord", "lon"), "number"), ("main_weather", ("data", "weather", 0, "main"), "string"),
    ("weather_description", ("data", "weather", 0, "description"), "string"),
    ("condition_id", ("data", "weather", 0, "id"), "id"), ("weather", ("data", "weather"), "array"),
    ("temperature_c", ("data", "main", "temp"), "number"),
    ("temperature_feels_like_c", ("data", "main", "feels_like"), "number"),
    ("pressure", ("data", "main", "pressure"), "whole"), ("humidity", ("data", "main", "humidity"), "whole"),
    ("wind_speed", ("data", "wind", "speed"), "number"), ("clouds_percent", ("data", "clouds", "all"), "whole"),
    ("rain_1h", ("data", "rain", "1h"), "number"), ("snow_1h", ("data", "snow", "1h"), "number"),
    ("dt", ("data", "dt"), "long"), ("timezone", ("data", "timezone"), "long"),
]


def _violation(value, rule):
    kind = _kind(value)
    if kind == "null":
        return None
    if rule == "string":
        if kind != "string":
            return "wrong_type"
        return "too_long" if len(value) > 255 else None
    if rule == "array":
        return None if kind == "array" else "wrong_type"
    if kind != "number":
        return "wrong_type"
    if rule == "number":
        return None
    if rule == "whole":
        r = math.floor(abs(value) + 0.5) * (1 if value >= 0 else -1)
        return None if -(2 ** 31) <= r < 2 ** 31 else "out_of_range"
    if value != math.floor(value):
        return "wrong_type"
    if rule == "id":
        return None if -(2 ** 31) <= value < 2 ** 31 else "out_of_range"
    return None


def test_check_types_matches_python_rules(spark):
    root = data_dir("odd")
    want = []
    for r in read_table(spark, root, "raw_landing").collect():
        doc = parse_body(r["body"])
        if not isinstance(doc, dict):
            continue
        for column, path, rule in _CHECKED:
            reason = _violation(get(doc, *path), rule)
            if reason:
                want.append((r["object_key"], column, reason))
    got = [tuple(r) for r in jobs.check_types(spark, root).collect()]
    assert sorted(got) == sorted(want)
