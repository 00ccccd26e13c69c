"""Two hour batches and a replay, on files made up for the test."""

import datetime
import json

from pyspark.sql import functions as F

from obsmart.plans import transform as TR
from obsmart.plans.warehouse import Warehouse, load_batch, resolved_facts


def envelope(fetch_id, hour, fetched, city, name, dt, tz, weather_ids, temp):
    names = {500: "Rain", 741: "Fog", 803: "Clouds", 600: "Snow", 800: "Clear"}
    return json.dumps(
        {
            "metadata": {"fetch_id": fetch_id, "source": "openweathermap", "status_code": 200, "fetched_ts": fetched,
                         "request_hour": hour},
            "data": {"id": city, "name": name, "dt": dt, "timezone": tz, "coord": {"lat": 53.0, "lon": 18.5},
                     "weather": [{"id": w, "main": names[w], "description": names[w].lower()} for w in weather_ids],
                     "main": {"temp": temp, "feels_like": temp - 1, "pressure": 1013, "humidity": 90},
                     "wind": {"speed": 3.5}, "clouds": {"all": 100}, "rain": {"1h": 0.4}},
        }
    )


H1, H2 = "2025/12/31/23", "2026/01/01/00"
FILES = [
    (H1, "0000000a", envelope("0000000a", H1, 1767222005, 101, "Toruń", 1767221400, 3600, [500, 741], 1.5)),
    (H1, "0000000b", envelope("0000000b", H1, 1767222005, 101, "Toruń", 1767221400, 3600, [803], 9.9)),
    (H1, "0000000c", envelope("0000000c", H1, 1767222005, 102, "Racibórz", 1767222000, 3600, [600], -2.0)),
    (H1, "0000000d", envelope("0000000d", H1, 1767222005, 103, "Halfhour", 1767221730, 19800, [800], 18.0)),
    (H1, "0000000e", '{"metadata":'),
    (H2, "00000001", envelope("00000001", H2, 1767225605, 101, "Toruń", 1767221400, 3600, [741], 7.7)),
    (H2, "00000002", envelope("00000002", H2, 1767225605, 102, "Raciborz", 1767225600, 3600, [600], -3.0)),
]

COUNTED = ["staging_weather", "dim_location", "ingest_metadata", "dim_date", "dim_time", "dim_weather_condition", "fact_weather"]


def landing(spark):
    rows = [(f"raw/{h}/{fid}.json", datetime.datetime(2026, 1, 1), body) for h, fid, body in FILES]
    return spark.createDataFrame(rows, "object_key string, landed_ts timestamp_ntz, body string")


def test_two_batches_and_replay(spark, scratch):
    raw = landing(spark)
    wh = Warehouse(spark, scratch + "/wh").create()
    counts = []
    for hour in (H1, H2, H2):
        assert load_batch(wh, TR.transform_batch(raw, hour))
        c = wh.counts()
        counts.append([c[t] for t in COUNTED])
    assert counts == [[3, 3, 3, 2, 3, 3, 3], [5, 3, 5, 2, 4, 4, 4], [7, 3, 5, 2, 4, 4, 4]]
    facts = {(r["city_id"], str(r["date"]), r["time"]): r for r in resolved_facts(wh.star()).collect()}
    assert facts[(101, "2025-12-31", "23:50:00")]["fetch_id"] == "0000000a"
    assert facts[(101, "2025-12-31", "23:50:00")]["condition_id"] == 500
    names = {r["city_id"]: r["city_name"] for r in wh.read("dim_location").collect()}
    assert names[102] == "Racibórz"
    conditions = {r["condition_id"] for r in wh.read("dim_weather_condition").collect()}
    assert 803 not in conditions and 741 in conditions
    ids = [r["id"] for r in wh.read("fact_weather").orderBy("id").collect()]
    assert ids == [1, 2, 3, 4]


def test_rejected_batch_changes_nothing(spark, scratch):
    bad = envelope("0000000f", H1, 1767222005, 104, "x" * 256, 1767221400, 3600, [800], 1.0)
    raw = landing(spark).unionByName(
        spark.createDataFrame([(f"raw/{H1}/0000000f.json", datetime.datetime(2026, 1, 1), bad)], "object_key string, landed_ts timestamp_ntz, body string")
    )
    wh = Warehouse(spark, scratch + "/wh").create()
    assert not load_batch(wh, TR.transform_batch(raw, H1))
    assert all(v == 0 for v in wh.counts().values())
    rejected = wh.read("rejected_hours").collect()
    assert [(r["request_hour"], r["violations"]) for r in rejected] == [(H1, ["city_name"])]


def test_empty_hour_gives_no_rows(spark):
    raw = landing(spark)
    assert TR.transform_batch(raw, "2030/01/01/00").count() == 0
    only_bad = raw.where(F.col("object_key").endswith("0000000e.json"))
    assert TR.transform_batch(only_bad, H1).count() == 0
