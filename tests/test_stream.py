"""The streaming load against a direct statement of its result."""

from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.functions.values import is_clean
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import Warehouse, resolved_facts
from obsmart.sources import landing as L
from obsmart.streaming import incremental, monitors
from obsmart.streaming.feed import read_feed, write_feed
from tests.conftest import data_dir


def test_stream_load_keeps_earliest_landed_new_keys(spark, scratch):
    root = data_dir("sf0.001")
    raw = read_table(spark, root, "raw_landing")
    stored = Star.stored(spark, root)
    write_feed(raw, scratch + "/feed", 3)
    wh = Warehouse(spark, scratch + "/wh").seed(stored)
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), wh, scratch + "/ckpt")
    got = sorted(tuple(r) for r in resolved_facts(wh.star()).collect())

    rows = TR.normalize(raw, extra=("landed_ts",)).where(is_clean())
    firsts = S.first_facts(rows, S.staged_order(["landed_ts", "object_key"], rows.columns))
    stored_facts = resolved_facts(stored)
    new = firsts.join(stored_facts.select("city_id", "date", "time"), ["city_id", "date", "time"], "left_anti")
    want = sorted(tuple(r) for r in stored_facts.unionByName(S.resolved_fact_rows(new)).collect())
    assert got == want


def test_replayed_micro_batch_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    raw = read_table(spark, root, "raw_landing")
    wh = Warehouse(spark, scratch + "/wh").seed(Star.stored(spark, root))
    incremental.load_micro_batch(wh, raw, steps=2, batch_id=7)
    incremental.load_micro_batch(wh, raw, batch_id=7)
    once = Warehouse(spark, scratch + "/once").seed(Star.stored(spark, root))
    incremental.load_micro_batch(once, raw, batch_id=7)
    assert wh.counts() == once.counts()
    assert wh.read("quarantine").count() == once.read("quarantine").count()


def test_each_hour_of_arrival_is_written_once_when_complete(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "raw_landing")
    parsed = L.parse_objects(raw).groupBy(F.date_trunc("hour", F.col("landed_ts")).alias("h"))
    want = {tuple(r) for r in parsed.agg(F.count("*"), F.count_if(F.col("state") == "valid"), F.count_if(F.col("state") != "valid")).collect()}
    run = lambda: monitors.start_arrival_counts(read_feed(spark, scratch + "/feed"), scratch + "/out", scratch + "/ck").awaitTermination()
    written = []

    def arrive():
        run()  # a new query each time: the stream restarts from its checkpoint
        rows = [tuple(r) for r in monitors.read_arrival_counts(spark, scratch + "/out").collect()]
        assert len(rows) == len(set(rows)) and set(rows) <= want and set(written) <= set(rows)
        written[:] = rows

    write_feed(raw, scratch + "/feed", 3, arrive)
    assert 0 < len(written) < len(want)
    monitors.close_feed(spark, scratch + "/feed")
    arrive()
    assert set(written) == want


def test_current_weather_stays_one_row_per_city(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "raw_landing")
    best = {}
    for o in TR.normalize(raw, extra=("dt", "landed_ts")).where("city_id IS NOT NULL AND dt IS NOT NULL AND temperature_c IS NOT NULL").collect():
        rank = (-o["dt"], o["landed_ts"], o["object_key"])
        if o["city_id"] not in best or rank < best[o["city_id"]][0]:
            best[o["city_id"]] = (rank, tuple(o[c] for c in monitors.CURRENT_COLUMNS))
    out, parts = scratch + "/out", []
    run = lambda: monitors.start_current_weather(read_feed(spark, scratch + "/feed"), out, scratch + "/ck").awaitTermination()

    def arrive():
        run()
        parts.append(spark.read.option("recursiveFileLookup", True).parquet(out).count())

    write_feed(raw, scratch + "/feed", 5, arrive)
    assert {tuple(r) for r in monitors.read_current_weather(spark, out).collect()} == {row for _, row in best.values()}
    assert max(parts) <= 2 * len(best)
    # A repeated micro-batch finds the copy before it and writes the same table again.
    monitors.merge_current_weather(spark.read.parquet(scratch + "/feed").where(F.col("landed_ts") > raw.agg(F.max("landed_ts")).first()[0]), 5, out)
    assert monitors.read_current_weather(spark, out).count() == len(best)


def test_restart_mid_stream_equals_uninterrupted(spark, scratch):
    root = data_dir("sf0.001")
    raw = read_table(spark, root, "raw_landing")
    stored = Star.stored(spark, root)

    whole = Warehouse(spark, scratch + "/whole").seed(stored)
    write_feed(raw, scratch + "/feed-whole", 4)
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed-whole"), whole, scratch + "/ck-whole")

    median = sorted(r["landed_ts"] for r in raw.select("landed_ts").collect())[raw.count() // 2]
    early, late = raw.where(F.col("landed_ts") < median), raw.where(F.col("landed_ts") >= median)
    parts = Warehouse(spark, scratch + "/parts").seed(stored)
    write_feed(early, scratch + "/feed", 2)
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), parts, scratch + "/ck")
    # A micro-batch that stopped after quarantine, staging and two dimensions...
    incremental.load_micro_batch(parts, late, steps=3)
    # ...is followed by the resumed stream, which loads the same files again.
    write_feed(late, scratch + "/feed", 2)
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), parts, scratch + "/ck")
    a = sorted(tuple(r) for r in resolved_facts(whole.star()).collect())
    b = sorted(tuple(r) for r in resolved_facts(parts.star()).collect())
    assert a == b
    for table in ("dim_location", "ingest_metadata", "dim_date", "dim_time", "dim_weather_condition", "fact_weather"):
        ids = [r["id"] for r in parts.read(table).collect()]
        assert len(ids) == len(set(ids)), table


def test_slices_of_a_table_in_order_of_time_are_dealt_out_evenly(spark, scratch):
    rows = spark.range(0, 8000, 1, 8).selectExpr("CAST(id AS STRING) AS object_key", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS landed_ts", "'{}' AS body")
    write_feed(rows, scratch + "/feed", 4)
    files = spark.read.parquet(scratch + "/feed").groupBy("_metadata.file_name").count().collect()
    assert len(files) == 4 * spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in files) < 2 * 8000 / len(files)


def test_a_stopped_micro_batch_is_replayed_without_staging_twice(spark, scratch):
    root = data_dir("sf0.001")
    write_feed(read_table(spark, root, "raw_landing"), scratch + "/feed", 1)
    once, stopped = (Warehouse(spark, f"{scratch}/{name}").seed(Star.stored(spark, root)) for name in ("once", "stopped"))
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), once, scratch + "/ck-once")
    incremental.run_until_stopped(spark, read_feed(spark, scratch + "/feed"), stopped, scratch + "/ck", steps=3)
    assert stopped.read("fact_weather").count() < once.read("fact_weather").count()
    incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), stopped, scratch + "/ck")
    assert stopped.counts() == once.counts()
