"""Laws of the loaders on a few real hours of the sample landing zone."""

from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import Warehouse, catch_up, load_batch, resolved_facts
from obsmart.sources import landing as L
from tests.conftest import data_dir


def _first_hours(spark, n):
    raw = read_table(spark, data_dir("sf0.01"), "raw_landing")
    hours = [r[0] for r in raw.select(L.key_hour(F.col("object_key")).alias("h")).distinct().orderBy("h").limit(n).collect()]
    return raw.where(L.key_hour(F.col("object_key")).isin(hours)), hours


def _snapshot(wh):
    dims = {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in
            ("dim_location", "ingest_metadata", "dim_date", "dim_time", "dim_weather_condition")}
    facts = sorted(tuple(r) for r in resolved_facts(wh.star()).collect())
    fact_ids = sorted(tuple(r) for r in wh.read("fact_weather").select("id", "location_id", "date_id", "time_id").collect())
    return dims, facts, fact_ids


def test_catch_up_equals_hour_by_hour(spark, scratch):
    raw, hours = _first_hours(spark, 5)
    stored = Star.stored(spark, data_dir("sf0.01"))
    one_by_one = Warehouse(spark, scratch + "/seq").seed(stored)
    for h in hours:
        load_batch(one_by_one, TR.transform_batch(raw, h))
    at_once = Warehouse(spark, scratch + "/all").seed(stored)
    catch_up(at_once, TR.transform_backfill(raw))
    assert _snapshot(one_by_one) == _snapshot(at_once)


def test_replay_and_crash_recovery(spark, scratch):
    raw, hours = _first_hours(spark, 3)
    stored = Star.stored(spark, data_dir("sf0.01"))
    clean = Warehouse(spark, scratch + "/clean").seed(stored)
    load_batch(clean, TR.transform_batch(raw, hours[-1]))
    crashed = Warehouse(spark, scratch + "/crash").seed(stored)
    batch = TR.transform_batch(raw, hours[-1]).checkpoint()
    from obsmart.plans.warehouse import load_steps

    for _, step in load_steps(crashed, batch, S.staged_order(columns=batch.columns))[:4]:
        step()
    load_batch(crashed, batch)
    a, b = _snapshot(clean), _snapshot(crashed)
    assert a[1] == b[1]
    assert a[0] == b[0]
    ids = [r["id"] for r in crashed.read("fact_weather").collect()]
    assert len(ids) == len(set(ids))


def test_quarantine_keeps_clean_rows_of_bad_hours(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "raw_landing")
    staged = TR.transform_backfill(raw)
    wh = Warehouse(spark, scratch + "/q").create()
    catch_up(wh, staged, per_row=True)
    quarantined = wh.read("quarantine").count()
    clean = S.clean_rows(staged).count()
    assert quarantined + clean == staged.count()
    assert wh.read("staging_weather").count() == clean
    facts = resolved_facts(wh.star())
    assert facts.count() == facts.select("city_id", "date", "time").distinct().count()
