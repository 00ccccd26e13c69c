"""What loads leave behind: the audit trail, loads from processed files, and revised observations."""

from pyspark.sql import functions as F

from obsmart import jobs
from obsmart.config import read_table
from obsmart.plans import revisions
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import AUDIT_COUNTS, Warehouse, catch_up
from obsmart.schemas import FACT_MEASURES
from obsmart.sources import landing as L
from tests.conftest import data_dir


def test_counts_add_up_and_repeated_loads_add_a_row(spark, scratch):
    root = data_dir("sf0.001")
    raw = read_table(spark, root, "raw_landing")
    staged = TR.transform_backfill(L.spread(raw)).checkpoint()
    hours = raw.select(L.key_hour(F.col("object_key")).alias("request_hour")).distinct()
    wh = Warehouse(spark, scratch + "/wh").seed(Star.stored(spark, root))
    before = wh.counts()
    catch_up(wh, staged, audited_hours=hours)
    after, trail = wh.counts(), wh.read("load_audit").collect()
    assert {r.request_hour for r in trail} == {r.request_hour for r in hours.collect()} and len(trail) == hours.count()
    for table, name in {**AUDIT_COUNTS, "staging_weather": "staged_rows"}.items():
        assert sum(r[name] for r in trail) == after[table] - before[table], table
    assert all(r.new_facts <= r.staged_rows for r in trail)
    assert all(r.outcome == "loaded" or not any(r[n] for n in ("staged_rows", *AUDIT_COUNTS.values())) for r in trail)
    # The growth of a table hour by hour, for the first hours of the landing zone.
    early = sorted(r.request_hour for r in trail if r.outcome == "loaded")[:2]
    alone = Warehouse(spark, scratch + "/alone").seed(Star.stored(spark, root))
    for hour in early:
        had = alone.counts()
        catch_up(alone, staged.where(F.col("request_hour") == hour))
        row = next(r for r in trail if r.request_hour == hour)
        assert {n: row[n] for n in AUDIT_COUNTS.values()} == {n: alone.counts()[t] - had[t] for t, n in AUDIT_COUNTS.items()}
    again = hours.where(F.col("request_hour") == early[0])
    catch_up(wh, staged.where(F.col("request_hour") == early[0]), audited_hours=again)
    more = wh.read("load_audit").collect()
    assert set(trail) < set(more) and len(more) == len(trail) + 1
    assert next(r for r in more if r not in trail).new_facts == 0


def test_loading_from_processed_files_equals_the_hourly_load(spark):
    root = data_dir("sf0.001")
    assert sorted(map(str, jobs.load_processed_hours(spark, root).collect())) == sorted(map(str, jobs.hourly_weather_etl(spark, root).collect()))


def test_revised_measures_equal_a_plain_comparison(spark):
    raw = read_table(spark, data_dir("sf0.01"), "raw_landing")
    names = [n for n, _ in FACT_MEASURES]
    seen = {}
    for r in TR.normalize(L.spread(raw), extra=("dt",)).select("city_id", "dt", "fetch_ts", *names).collect():
        if None not in (r.city_id, r.dt, r.fetch_ts):
            for n in names:
                if r[n] is not None:
                    seen.setdefault((r.city_id, r.dt, n), set()).add((r.fetch_ts, float(r[n])))
    want = set()
    for key, readings in seen.items():
        values = {v for _, v in readings}
        if len(values) > 1:
            first, last = min(readings)[0], max(readings)[0]
            want.add((*key, len(values), min(v for t, v in readings if t == first), min(v for t, v in readings if t == last)))
    assert len(want) > 20
    twice = L.spread(raw.union(raw.withColumn("object_key", F.replace("object_key", F.lit("/0"), F.lit("/1")))))
    assert set(map(tuple, revisions.revised_observations(twice).collect())) == want
