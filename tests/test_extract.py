"""Extraction and geocoding jobs checked against plain-Python statements."""

import datetime
import json

from obsmart import jobs
from obsmart.config import read_table
from tests.conftest import data_dir

ROOT = "odd"


def _usable(calls):
    out = {}
    for c in calls:
        if c["error"] is not None or c["status_code"] is None or c["status_code"] >= 400 or c["body"] is None:
            continue
        try:
            body = json.loads(c["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            out[c["request_id"]] = (c, body)
    return out


def test_envelopes_wrap_every_usable_body(spark):
    calls = read_table(spark, data_dir(ROOT), "fetch_log").collect()
    usable = _usable(calls)
    got = {r["request_id"]: json.loads(r["envelope"]) for r in jobs.ingest_envelope(spark, data_dir(ROOT)).collect()}
    assert set(got) == set(usable)
    for rid, (call, body) in usable.items():
        env = got[rid]
        assert env["data"] == body or json.dumps(env["data"], sort_keys=True) == json.dumps(body, sort_keys=True)
        meta = env["metadata"]
        assert meta["source"] == "openweathermap"
        assert meta["status_code"] == call["status_code"]
        assert meta["request_hour"] == call["run_ts"].strftime("%Y/%m/%d/%H")
        assert meta["fetched_ts"] == int(call["request_ts"].replace(tzinfo=datetime.timezone.utc).timestamp())


def test_raw_json_roundtrip_keeps_every_record(spark):
    env = jobs.ingest_envelope(spark, data_dir(ROOT)).collect()
    want = sorted(
        (e["metadata"]["request_hour"], e["metadata"]["fetch_id"], e["metadata"]["fetched_ts"], json.dumps(e["data"], sort_keys=True))
        for e in (json.loads(r["envelope"]) for r in env)
    )
    got = sorted(
        (r["request_hour"], r["fetch_id"], r["fetched_ts"], json.dumps(json.loads(r["data"]), sort_keys=True))
        for r in jobs.raw_json_roundtrip(spark, data_dir(ROOT)).collect()
    )
    assert got == want


def test_geocode_cities_and_failures(spark):
    settings = read_table(spark, data_dir(ROOT), "fetch_settings").collect()
    calls = read_table(spark, data_dir(ROOT), "geocode_log").collect()
    cities = set()
    for s in settings:
        if s["cities"]:
            for item in s["cities"].split(","):
                if item != "":
                    cities.add((item, s["country_code"] or "PL"))
    want, reasons = {}, {}
    for city, cc in cities:
        matching = [c for c in calls if c["city"] == city and c["country_code"] == cc]
        ok = sorted((c for c in matching if c["status_code"] == 200), key=lambda c: (c["request_ts"], c["call_id"]))
        chosen = ok[-1] if ok else None
        try:
            cands = json.loads(chosen["body"]) if chosen and chosen["body"] is not None else []
        except ValueError:
            cands = []
        if chosen and isinstance(cands, list) and cands:
            want[(city, cc)] = (chosen["call_id"], cands[0]["lat"], cands[0]["lon"], True)
        else:
            want[(city, cc)] = (None, None, None, False)
            reasons[(city, cc)] = ("no_call" if not matching else "no_success" if not ok else "empty_answer", len(matching))
    got = {(r["city"], r["country_code"]): (r["call_id"], r["lat"], r["lon"], r["found"])
           for r in jobs.geocode_cities(spark, data_dir(ROOT)).collect()}
    assert got == want
    failures = {(r["city"], r["country_code"]): (r["reason"], r["attempts"])
                for r in jobs.geocode_failures(spark, data_dir(ROOT)).collect()}
    assert failures == reasons


def test_extract_transform_load_adds_first_clean_observations(spark):
    from pyspark.sql import functions as F

    from obsmart.functions.values import is_clean
    from obsmart.plans import extract
    from obsmart.plans import star as S
    from obsmart.plans import transform as TR
    from obsmart.plans.star_model import Star
    from obsmart.plans.warehouse import resolved_facts

    root = data_dir("sf0.01")
    env = extract.envelopes(read_table(spark, root, "fetch_log"))
    landing = env.select(
        extract.raw_object_key(F.col("request_hour"), F.col("fetch_id")).alias("object_key"),
        F.lit(None).cast("timestamp_ntz").alias("landed_ts"),
        F.col("envelope").alias("body"),
    )
    staged = TR.transform_backfill(landing)
    # A batch hour with any violating row loads nothing.
    bad_hours = staged.where(~is_clean()).select("request_hour").distinct()
    clean = staged.join(bad_hours, "request_hour", "left_anti")
    stored = resolved_facts(Star.stored(spark, root))
    new = S.first_facts(clean, S.staged_order(columns=clean.columns)).join(
        stored.select("city_id", "date", "time"), ["city_id", "date", "time"], "left_anti"
    )
    want = sorted(tuple(r) for r in stored.unionByName(S.resolved_fact_rows(new)).collect())
    got = sorted(tuple(r) for r in jobs.extract_transform_load(spark, root).collect())
    assert got == want
