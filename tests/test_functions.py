import datetime

from pyspark.sql import functions as F

from obsmart.functions import clock, hashing
from obsmart.plans import star as S


def test_local_date_time_and_calendar_parts(spark):
    cases = [
        (1767221400, 3600, "2025-12-31", "23:50:00", "3", 4),
        (1767222000, 3600, "2026-01-01", "00:00:00", "4", 1),
        (1767225600, -18000, "2025-12-31", "19:00:00", "3", 4),
        (1767221730, 19800, "2026-01-01", "04:25:30", "4", 1),
        (1767524400, 3600, "2026-01-04", "12:00:00", "7", 1),
        (1767567600, 3600, "2026-01-05", "00:00:00", "1", 1),
        (1709163000, 3600, "2024-02-29", "00:30:00", "4", 1),
        (1774994400, 7200, "2026-04-01", "00:00:00", "3", 2),
        (1774751400, 0, "2026-03-29", "02:30:00", "7", 1),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        df = spark.createDataFrame([(c[0], c[1]) for c in cases], "dt bigint, tz bigint")
        x = clock.local_seconds(F.col("dt"), F.col("tz"))
        out = S.with_date_parts(df.select("dt", clock.date_of_seconds(x).alias("date"), clock.time_of_seconds(x).alias("time")))
        got = {r["dt"]: (str(r["date"]), r["time"], r["day_of_week"], r["quarter"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for dt, _, d, t, dow, q in cases:
        assert got[dt] == (d, t, dow, q)


def test_null_offset_gives_null(spark):
    df = spark.createDataFrame([(1767221400, None)], "dt bigint, tz bigint")
    x = clock.local_seconds(F.col("dt"), F.col("tz"))
    row = df.select(clock.date_of_seconds(x).alias("d"), clock.time_of_seconds(x).alias("t")).first()
    assert row["d"] is None and row["t"] is None


def test_fetch_id_vectors_in_any_zone(spark):
    cases = [
        (datetime.datetime(2026, 1, 1, 12, 0, 5, 123456), "93ad27b7"),
        (datetime.datetime(2026, 1, 1, 12, 0, 5, 120000), "5714b69c"),
        (datetime.datetime(2026, 1, 1, 12, 0, 5), "d85ac78d"),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "Europe/Warsaw", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(101, ts) for ts, _ in cases], "city_id int, ts timestamp_ntz")
        got = [r[0] for r in df.select(hashing.fetch_id(F.col("city_id"), F.col("ts"))).collect()]
        assert got == [h for _, h in cases]
    spark.conf.set("spark.sql.session.timeZone", old)


def test_epoch_round_trip_inside_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        df = spark.createDataFrame([(1774751400,), (2200000000,)], "s bigint")
        out = df.select("s", clock.timestamp_of_seconds(F.col("s")).alias("ts"))
        out = out.select("s", "ts", clock.epoch_seconds(F.col("ts")).alias("back"), clock.hour_label(F.col("ts")).alias("h"))
        rows = {r["s"]: r for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[1774751400]["ts"] == datetime.datetime(2026, 3, 29, 2, 30)
    assert rows[1774751400]["h"] == "2026/03/29/02"
    assert rows[2200000000]["ts"] == datetime.datetime(2039, 9, 18, 23, 6, 40)
    assert all(r["back"] == r["s"] for r in rows.values())
