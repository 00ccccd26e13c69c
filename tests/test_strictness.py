"""What counts as one JSON object, and what becomes of unusual bodies. All bodies are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from obsmart.functions import jsonvalues as J
from obsmart.plans import extract
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import Warehouse
from obsmart.config import read_table
from obsmart.sources import landing as L
from obsmart.streaming import incremental
from obsmart.streaming.feed import read_feed, write_feed
from tests.conftest import data_dir


@pytest.mark.parametrize(
    ("body", "state"),
    [
        ('{"a": 1}', "valid"),
        (' \n{"a": [1, 2]}\t', "valid"),
        ('{"a": 1}{"b": 2}', "malformed"),
        ('{"a": 1} rest }', "malformed"),
        ('{"a": 1}, {"b": 2}', "malformed"),
        ('{"a": 1},"end"', "malformed"),
        ('{"a": 1},"end"] x', "malformed"),
        ('{"a": 1}} x}', "malformed"),
        ('{"a": 1, "a": {"b": 2, "b": 3}}', "valid"),
        ("[1]", "malformed"),
        ('{"a": NaN}', "malformed"),
        (" ", "empty"),
        (None, "empty"),
    ],
)
def test_a_body_is_exactly_one_object(spark, body, state):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(J.body_state(F.col("body"), J.parse(F.col("body")))).first()[0] == state


def test_every_reject_is_listed(spark):
    landed = spark.range(50).select(
        F.format_string("raw/2025/10/06/07/%08d.json", "id").alias("object_key"), F.lit("{").alias("body"), F.lit(None).cast("timestamp_ntz").alias("landed_ts")
    )
    assert spark.read.parquet(L.log_rejects(L.rejected_objects(landed))).count() == 50


def test_indented_bodies_stay_one_record(spark, scratch):
    body = json.dumps({"metadata": {"fetch_id": "ab", "fetched_ts": 5}, "data": {"id": 7}}, indent=2)
    env = spark.createDataFrame([(body, "2025/10/06/07")], "envelope string, request_hour string")
    extract.land_envelopes(env, scratch + "/raw")
    rows = extract.read_landed(spark, scratch + "/raw").collect()
    assert [(r.fetch_id, r.city_id) for r in rows] == [("ab", 7)]


def test_weather_fields_keep_their_types(spark):
    body = json.dumps({"metadata": {}, "data": {"weather": [{"id": "800", "main": 5, "description": "clear"}, {"id": 3}]}})
    landed = spark.createDataFrame([("raw/2025/10/06/07/x.json", body)], "object_key string, body string")
    found = TR.flatten_envelopes(landed).select("data_weather").first()[0]
    assert [tuple(w) for w in found] == [(None, None, "clear"), (3, None, None)]


def test_two_streams_stage_all_their_rows(spark, scratch):
    root = data_dir("sf0.001")
    raw = read_table(spark, root, "raw_landing")
    wh = Warehouse(spark, scratch + "/wh").seed(Star.stored(spark, root))
    before = wh.counts()["staging_weather"]
    staged = []
    for name in ("a", "b"):
        write_feed(raw, f"{scratch}/{name}", 1)
        incremental.run_until_caught_up(spark, read_feed(spark, f"{scratch}/{name}"), wh, f"{scratch}/{name}-checkpoint")
        staged.append(wh.counts()["staging_weather"])
    assert staged[1] - staged[0] == staged[0] - before > 0


def test_empty_landing_table_streams_nothing(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "raw_landing").limit(0)
    wh = Warehouse(spark, scratch + "/wh").seed(Star.stored(spark, data_dir("sf0.001")))
    before = wh.counts()
    write_feed(raw, scratch + "/feed", 2, lambda: incremental.run_until_caught_up(spark, read_feed(spark, scratch + "/feed"), wh, scratch + "/ck"))
    assert wh.counts() == before


@pytest.mark.parametrize(
    ("body", "usable"),
    [
        ('{"id": 1}', True), (' {"id": NaN}\n', True), ("{}", True), ('{"id": 1, "id": 2}', True), ('{"a": {"b": [1, "x"]}, "c": "}"}', True),
        ('{"id": 1} {"id": 2}', False), ('{"id": 1}}', False), ('{"id": 1} x}', False), ('{"id": 1}, {"id": 2}', False), ("[{}]", False), ('{"id": 1', False),
        ("", False), (None, False), ("<html>{}</html>", False),
    ],
)
def test_only_one_object_is_wrapped(spark, body, usable):
    assert spark.createDataFrame([(body,)], "body string").select(extract.body_is_object(F.col("body"))).first()[0] is usable


def test_times_without_a_date_reject_a_row_but_stop_nothing(spark):
    times = [1_760_000_000, 1_760_000_000_000, 1_760_000_000_000_000_000, 2**63 - 1, -(2**63), 253_402_300_799]
    bodies = [json.dumps({"metadata": {"fetched_ts": t}, "data": {"id": k, "dt": t, "timezone": 3600}}) for k, t in enumerate(times)]
    landed = spark.createDataFrame([(f"raw/2025/10/06/07/{k}.json", b) for k, b in enumerate(bodies)], "object_key string, body string")
    got = {r.city_id: (str(r.date), r.time) for r in TR.normalize(landed).select("city_id", "date", "time").collect()}
    assert got == {0: ("2025-10-09", "09:53:20"), **{k: ("None", None) for k in range(1, 6)}}
