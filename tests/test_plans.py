"""Plan checks: no Python evaluation and no single-task stage in the read-only jobs."""

import re

import pytest

from obsmart import jobs
from obsmart.config import read_table
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from tests.conftest import data_dir

READ_ONLY_JOBS = [
    "observations_by_city_time", "daily_city_weather", "daily_precipitation", "condition_frequency",
    "rolling_24h_temperature", "hourly_temperature_profile", "warmest_cities_per_day",
    "approx_temperature_percentiles", "observation_coverage", "check_unique", "check_foreign_keys",
    "warehouse_integrity_audit", "orphan_metadata_rows", "normalize_observations", "reject_report",
    "flatten_nested", "primary_condition", "local_date_time", "precipitation_defaults", "dedup_observations",
    "transform_backfill", "response_status_filter", "fetch_id", "ingest_envelope", "failed_fetch_report",
    "request_urls", "split_city_list", "geocode_cities", "geocode_failures", "dim_location",
    "dim_weather_condition", "ingest_metadata", "dim_date", "dim_time", "dim_insert_if_absent", "fact_weather",
    "fact_incremental", "validate_batch", "check_not_null", "hourly_file_inventory", "late_arrivals",
    "stale_observations", "repeat_observation_rate", "cross_hour_repeats", "condition_wording_drift",
    "city_name_drift", "fetch_id_collisions", "dst_collapsed_observations", "approx_distinct_cities_per_hour",
    "check_types",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_stays_in_the_jvm_and_parallel(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)
    # One task may only merge per-task partial results of a global aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1]
            assert "Aggregate(keys=[]" in parent, (name, parent)


def plan_of(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_files_are_normalized_by_code_small_enough_to_be_compiled(spark, capsys):
    # The Java runtime only interprets methods of more than 8000 bytes.
    plan = plan_of(TR.normalize(read_table(spark, data_dir("sf0.01"), "raw_landing")), capsys, "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) <= 8000


def test_hours_are_validated_in_one_pass(spark, capsys):
    assert plan_of(jobs.validate_batch(spark, data_dir("sf0.01")), capsys).count("FileScan") == 1


def test_stale_cities_parse_files_once(spark, capsys):
    assert "FileScan" not in plan_of(jobs.stale_cities(spark, data_dir("sf0.01")), capsys)


def test_neighbours_never_stand_in_rows_of_pairs(spark, capsys):
    assert "Inner" not in plan_of(jobs.neighbour_temperature_check(spark, data_dir("sf0.01")), capsys)


def test_rows_of_known_keys_are_dropped_before_first_rows_are_sought(spark, capsys):
    staged = spark.createDataFrame([("01:00:00", "b"), ("02:00:00", "d"), ("02:00:00", "c"), (None, "e"), ("03:00:00", "f")], "time string, fetch_id string")
    stored = spark.createDataFrame([("01:00:00",), ("01:00:00",), (None,)], "time string")
    added = S.dimension_additions(staged, stored, "time", ["fetch_id"])
    assert sorted((r.time, r.fetch_id) for r in added.collect()) == [("02:00:00", "c"), ("03:00:00", "f")]
    plan = plan_of(added, capsys)
    # The plan lists the last step first.
    assert plan.index("Window") < plan.index("LeftAnti")
