"""The temperature forecast: its error, and that it only uses what was known a day before."""

import math
from dataclasses import replace

from pyspark.sql import functions as F

from obsmart import jobs
from obsmart.plans import forecast
from obsmart.plans.star_model import Star
from tests.conftest import data_dir

DAY = 86400


def _error(rows, name):
    return math.sqrt(sum((r[name] - r.temperature_celsius) ** 2 for r in rows) / len(rows))


def test_forecast_beats_repeating_the_day_before(spark):
    root = data_dir("sf0.01")
    rows = jobs.next_day_temperature_forecast(spark, root).collect()
    t = (F.unix_date("date") * DAY + F.unix_timestamp(F.concat(F.lit("1970-01-01 "), "time")) - F.unix_timestamp(F.lit("1970-01-01 00:00:00"))).alias("t")
    known = {}
    for r in jobs.observations_by_city_time(spark, root).select("city_id", "date", "time", t, "temperature_celsius").collect():
        known.setdefault(r.city_id, {})[r.t] = r
    last = max(r.date for facts in known.values() for r in facts.values())
    held_out = {(c, r.date, r.time): r.t for c, facts in known.items() for r in facts.values() if (last - r.date).days < 5}
    assert {(r.city_id, r.date, r.time) for r in rows} == held_out.keys() and len(rows) == len(held_out)
    for r in rows[::7]:
        older = [k for k in known[r.city_id] if k <= held_out[r.city_id, r.date, r.time] - DAY]
        assert r.baseline_celsius == (known[r.city_id][max(older)].temperature_celsius if older else None)
    assert all(math.isfinite(r.predicted_celsius) for r in rows)
    compared = [r for r in rows if r.baseline_celsius is not None]
    assert len(compared) >= 100 and _error(compared, "predicted_celsius") <= 0.9 * _error(compared, "baseline_celsius")


def test_newer_facts_change_no_forecast(spark):
    star = Star.stored(spark, data_dir("sf0.001"))
    before = {(r.city_id, r.date, r.time): r.predicted_celsius for r in forecast.next_day_temperature(star).collect()}
    last = max(k[1] for k in before)
    dates = star.date.where(F.col("date") >= F.lit(last) - 1).select("id").toPandas()["id"].tolist()
    # Made-up heat on the last two dates: only forecasts over 24 hours later may know of it, and there are none before the last date.
    hot = F.when(F.col("date_id").isin(dates), 99.0).otherwise(F.col("temperature_celsius"))
    star = replace(star, fact=star.fact.withColumn("temperature_celsius", hot))
    after = {(r.city_id, r.date, r.time): r.predicted_celsius for r in forecast.next_day_temperature(star).collect()}
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before if k[1] < last)


def test_no_facts_give_no_forecast(spark):
    star = Star.stored(spark, data_dir("sf0.001"))
    assert forecast.next_day_temperature(replace(star, fact=star.fact.limit(0))).count() == 0
