"""The archive of landed objects and the list of their fields. All objects are made up for the tests."""

import datetime
import json
from collections import Counter

from obsmart import jobs
from obsmart.config import read_table
from obsmart.plans import archive
from tests.conftest import data_dir

DDL = "object_key string, landed_ts timestamp_ntz, body string"


def _rows(df):
    return Counter(map(tuple, df.select("object_key", "landed_ts", "body").collect()))


def test_each_run_adds_exactly_the_new_objects(spark, scratch):
    noon = datetime.datetime(2025, 10, 6, 12, 0, 0, 123456)
    key = "raw/2025/10/0{}/07/{}.json"
    first = [(key.format(d, k), noon, body) for d in (6, 7) for k, body in enumerate(["", " a\r\n\\u00e9 ", "{}", None, "{}"])]
    first += [first[2], first[2], ("no folder", noon, "x"), (None, None, None)]
    later = [first[2], (first[2][0], noon, "changed"), (first[2][0], noon + datetime.timedelta(microseconds=1), "{}"), (key.format(6, "late"), noon, "{}")]
    root = scratch + "/archive"
    assert archive.archive_new_objects(spark.createDataFrame(first, DDL), root) == len(first)
    assert archive.archive_new_objects(spark.createDataFrame(first, DDL), root) == 0
    assert archive.archive_new_objects(spark.createDataFrame(first + later, DDL), root) == len(later)
    assert archive.archive_new_objects(spark.createDataFrame(later, DDL), root) == 0
    held = archive.read_archive(spark, root)
    assert _rows(held) == Counter(first + later)
    assert {r.archive_day for r in held.collect()} == {"2025/10/06", "2025/10/07", None}


def test_archive_holds_the_whole_landing_zone_in_few_files(spark):
    root = data_dir("sf0.001")
    held = jobs.archive_landing_zone(spark, root)
    assert _rows(held) == _rows(read_table(spark, root, "raw_landing"))
    assert len(held.inputFiles()) < held.count() / 4


def _paths(value, path=None):
    """Path and type of everything inside a value."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    inside = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for name, v in inside:
        below = path + "[]" if name is None else name if path is None else f"{path}.{name}"
        yield below, kinds.get(type(v), "number")
        yield from _paths(v, below)
