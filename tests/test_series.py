"""Nearest values in time and the hourly series, against plain loops."""

import math
import random

from pyspark.sql import functions as F

from obsmart import jobs
from obsmart.operators.nearest import with_nearest
from tests.conftest import data_dir


def test_nearest_rows_equal_a_plain_search(spark):
    rng = random.Random(4)
    known = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(0, 400, 7)]), rng.random()) for _ in range(120)]
    points = [(rng.choice([1, 2, 4, None]), rng.randrange(-50, 500), "x") for _ in range(200)] + [(1, None, "y")]
    found = with_nearest(
        spark.createDataFrame(points, "city int, t bigint, before string"), spark.createDataFrame(known, "city int, t bigint, v double"), "city", "t", ["v"], block=50
    ).toDF("city", "t", "name", "before", "after").collect()
    assert len(found) == len(points)
    for r in found:
        mine = [(t, v) for c, t, v in known if c == r.city and None not in (c, t, r.t)]
        before = max([k for k in mine if k[0] <= r.t], default=None)
        later = [k for k in mine if k[0] > r.t]
        after = max(k for k in later if k[0] == min(later)[0]) if later else None
        assert (r.before and tuple(r.before), r.after and tuple(r.after)) == (before, after)


def test_hourly_series_has_every_hour_on_the_line_between_its_neighbours(spark):
    root = data_dir("sf0.001")
    t = F.unix_date("date") * 86400 + F.substring("time", 1, 2).cast("int") * 3600 + F.substring("time", 4, 2).cast("int") * 60 + F.substring("time", 7, 2).cast("int")
    facts = {}
    for r in jobs.observations_by_city_time(spark, root).select("city_id", t.alias("t"), "temperature_celsius", "pressure_hpa", "humidity_percent").collect():
        facts.setdefault(r.city_id, {})[r.t] = tuple(map(float, r[2:]))
    want = {}
    for city, known in facts.items():
        times = sorted(known)
        k = 0
        for hour in range(-(-times[0] // 3600) * 3600, times[-1] + 1, 3600):
            while k + 1 < len(times) and times[k + 1] <= hour:
                k += 1
            if times[k] == hour:
                want[city, hour] = (*known[hour], 0)
            else:
                a, b = times[k], times[k + 1]
                want[city, hour] = (*(x + (y - x) * (hour - a) / (b - a) for x, y in zip(known[a], known[b], strict=True)), b - a)
    seconds = F.unix_date(F.to_date("local_hour")) * 86400 + F.hour("local_hour") * 3600
    got = {(r.city_id, r.s): tuple(r)[2:6] for r in jobs.hourly_city_series(spark, root).select(
        "city_id", seconds.alias("s"), "temperature_celsius", "pressure_hpa", "humidity_percent", "gap_seconds").collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    assert all(math.isclose(x, y, abs_tol=1e-9) for key in want for x, y in zip(got[key], want[key], strict=True))
