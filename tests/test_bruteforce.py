"""Jobs without reference SQL, checked against plain-Python versions on the odd tables."""

import datetime
import hashlib
import json
import math

from obsmart import jobs
from obsmart.config import read_table
from tests.conftest import data_dir
from tests.pyref import observation, parse_body

ROOT = "odd"


def _observations(spark):
    raw = read_table(spark, data_dir(ROOT), "raw_landing").collect()
    out = []
    for r in raw:
        obs = observation(r["object_key"], r["body"])
        if obs is not None:
            out.append(obs)
    return raw, out


def _key(o):
    return (o["city_id"], o["date"], o["time"])


def _lt(a, b):
    """Ascending with NULLs last."""
    if a is None:
        return False
    if b is None:
        return True
    return a < b


def _first(rows, lead):
    best = {}
    for o in rows:
        k = tuple(o[c] for c in lead[:-4]) + _key(o)
        cur = best.get(k)
        if cur is None:
            best[k] = o
            continue
        for c in lead[-4:]:
            if o[c] == cur[c]:
                continue
            if _lt(o[c], cur[c]):
                best[k] = o
            break
    return best


def test_transform_backfill_dedups_per_hour(spark):
    _, obs = _observations(spark)
    want = _first(obs, ["request_hour", "fetch_id", "fetch_ts", "object_key", "temperature_c"])
    got = jobs.transform_backfill(spark, data_dir(ROOT)).collect()
    got_keys = sorted((r["request_hour"], r["city_id"], str(r["date"]), r["time"], r["fetch_id"]) for r in got)
    want_keys = sorted((o["request_hour"], o["city_id"], str(o["date"]), o["time"], o["fetch_id"]) for o in want.values())
    assert got_keys == want_keys


def test_dedup_observations_keeps_earliest_hour(spark):
    _, obs = _observations(spark)
    best = {}
    for o in obs:
        rank = (o["request_hour"], o["fetch_id"] is None, o["fetch_id"] or "", o["fetch_ts"] is None, o["fetch_ts"] or 0, o["object_key"])
        if _key(o) not in best or rank < best[_key(o)][0]:
            best[_key(o)] = (rank, o)
    got = sorted((r["city_id"], str(r["date"]), r["time"], r["object_key"]) for r in jobs.dedup_observations(spark, data_dir(ROOT)).collect())
    want = sorted((o["city_id"], str(o["date"]), o["time"], o["object_key"]) for _, o in best.values())
    assert got == want


def test_fetch_ids_match_hashlib(spark):
    calls = {r["request_id"]: r for r in read_table(spark, data_dir(ROOT), "fetch_log").collect()}
    got = {r["request_id"]: (r["city_id"], r["fetch_id"]) for r in jobs.fetch_id(spark, data_dir(ROOT)).collect()}
    want = {}
    for rid, c in calls.items():
        if c["error"] is not None or c["status_code"] is None or c["status_code"] >= 400 or c["body"] is None:
            continue
        try:
            body = json.loads(c["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        cid = body.get("id")
        cid = int(cid) if isinstance(cid, (int, float)) and not isinstance(cid, bool) and math.floor(cid) == cid else None
        ts = c["request_ts"].replace(tzinfo=datetime.timezone.utc)
        want[rid] = (cid, hashlib.sha1(f"{cid}{ts}".encode()).hexdigest()[:8])
    assert got == want


def test_hourly_file_inventory_counts(spark):
    raw, _ = _observations(spark)
    want = {}
    for r in raw:
        key = r["object_key"]
        if not key.startswith("raw/") or len(key) < 18:
            continue
        hour = key[4:17]
        start = datetime.datetime.strptime(hour, "%Y/%m/%d/%H")
        state = parse_body(r["body"])
        state = "valid" if isinstance(state, dict) else state
        w = want.setdefault(hour, {"files": 0, "empty": 0, "malformed": 0, "valid": 0, "late": 0, "bytes": 0})
        w["files"] += 1
        w[state] += 1
        w["late"] += r["landed_ts"] >= start + datetime.timedelta(hours=2)
        w["bytes"] += len((r["body"] or "").encode())
    got = {r["request_hour"]: {k: r[k] for k in ("files", "empty", "malformed", "valid", "late", "bytes")}
           for r in jobs.hourly_file_inventory(spark, data_dir(ROOT)).collect()}
    assert got == want
