import pytest

from obsmart.config import read_table
from obsmart.plans import transform as TR
from obsmart.sources import landing as L
from tests.conftest import data_dir
from tests.pyref import observation, parse_body


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_matches_python_rules(spark, scale):
    raw = read_table(spark, data_dir(scale), "raw_landing")
    got = {(r["object_key"], r["landed_ts"]): r.asDict() for r in TR.normalize(raw, extra=("landed_ts",)).collect()}
    for row in got.values():
        del row["landed_ts"]
    want = {}
    for r in raw.select("object_key", "landed_ts", "body").collect():
        obs = observation(r["object_key"], r["body"])
        if obs is not None:
            want[(r["object_key"], r["landed_ts"])] = obs
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [(got[k], want[k]) for k in bad[:1]])


def test_reject_report_is_complement(spark):
    raw = read_table(spark, data_dir("odd"), "raw_landing")
    rejects = sorted((r["object_key"], r["reason"]) for r in L.rejected_objects(raw).collect())
    want = []
    for r in raw.select("object_key", "body").collect():
        state = parse_body(r["body"])
        if not isinstance(state, dict):
            want.append((r["object_key"], state))
    assert rejects == sorted(want)
