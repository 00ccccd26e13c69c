"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<table>.parquet`` in that folder:
the landing zone ``raw_landing``, the call logs ``fetch_log`` and
``geocode_log``, the settings ``fetch_settings`` and the stored warehouse
``wh_location``, ``wh_ingest``, ``wh_fact``, ``wh_condition``, ``wh_date`` and
``wh_time``. Jobs that write tables do so below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import new_work_dir, read_table, table_path
from obsmart.functions import clock
from obsmart.functions import jsonvalues as J
from obsmart.functions import text as TX
from obsmart.operators.dedup import keep_first
from obsmart.operators.quality import null_counts
from obsmart.plans import archive, audit, city_extract, corrections, extract, forecast, geocode, history, inventory, neighbours, reports, revisions, series, tracing
from obsmart.plans import monitoring as M
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import (
    Warehouse,
    append_staging,
    catch_up,
    hour_violations,
    load_batch,
    load_steps,
    number_additions,
    resolved_facts,
)
from obsmart.schemas import REQUIRED_COLUMNS, WAREHOUSE_DDL
from obsmart.sources import jdbc
from obsmart.sources import landing as L
from obsmart.streaming import incremental, monitors
from obsmart.streaming.feed import read_feed, write_feed


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return L.read_landing(spark, table_path(root, "raw_landing"))


# Reports over the stored star schema.


def observations_by_city_time(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts joined back to all five dimensions."""
    return reports.observations(Star.stored(spark, root))


def daily_city_weather(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_city_weather(Star.stored(spark, root))


def daily_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_precipitation(Star.stored(spark, root))


def hourly_precipitation_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days with far more rain or snow than the city's week before."""
    return reports.precipitation_anomalies(Star.stored(spark, root))


def condition_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_frequency(Star.stored(spark, root))


def rolling_24h_temperature(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_24h_temperature(Star.stored(spark, root))


def hourly_temperature_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_temperature_profile(Star.stored(spark, root))


def warmest_cities_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.warmest_cities_per_day(Star.stored(spark, root))


def approx_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_temperature_percentiles(Star.stored(spark, root))


def observation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.observation_coverage(Star.stored(spark, root))


def hourly_city_series(spark: SparkSession, root: str) -> DataFrame:
    """Weather of every city at every whole hour of its history, interpolated where it is missing."""
    return series.hourly_city_series(Star.stored(spark, root))


def next_day_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures forecast a day ahead for the last five dates, beside repeating the day before."""
    return forecast.next_day_temperature(Star.stored(spark, root))


# Checks of the stored warehouse.


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return audit.check_unique(Star.stored(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.check_foreign_keys(Star.stored(spark, root))


def warehouse_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.warehouse_integrity_audit(Star.stored(spark, root))


def orphan_metadata_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_metadata_rows(Star.stored(spark, root))


# Parsing and normalizing the landing zone.


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    return TR.normalize(_landing(spark, root))


def tolerant_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid files with a few typed fields; skipped files are logged."""

    raw = _landing(spark, root)
    L.log_rejects(L.rejected_objects(raw))
    doc = F.col("doc")
    return L.valid_objects(raw).select(
        "object_key",
        J.as_string(J.node(doc, "$.metadata.fetch_id")).alias("fetch_id"),
        J.as_integer(J.node(doc, "$.data.id")).alias("city_id"),
        J.as_integer(J.node(doc, "$.data.dt"), "bigint").alias("dt"),
    )


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    return L.rejected_objects(_landing(spark, root))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    return TR.flatten_envelopes(_landing(spark, root))


def primary_condition(spark: SparkSession, root: str) -> DataFrame:
    return TR.valid_fields(_landing(spark, root)).select("object_key", *TR.primary_condition_columns())


def local_date_time(spark: SparkSession, root: str) -> DataFrame:
    return TR.valid_fields(_landing(spark, root)).select("object_key", *TR.local_date_time_columns())


def precipitation_defaults(spark: SparkSession, root: str) -> DataFrame:
    return TR.valid_fields(_landing(spark, root)).select("object_key", *TR.precipitation_columns())


def dedup_observations(spark: SparkSession, root: str) -> DataFrame:
    return TR.dedup_observations(_landing(spark, root))


def transform_backfill(spark: SparkSession, root: str) -> DataFrame:
    return TR.transform_backfill(_landing(spark, root))


def archive_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Pack the landed objects into few files per UTC day and read the archive back."""
    path = new_work_dir(spark, "archive")
    archive.archive_new_objects(read_table(spark, root, "raw_landing"), path)
    return archive.read_archive(spark, path)


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field the landed files have held, with its JSON types and since when."""
    return inventory.field_inventory(_landing(spark, root))


# Extraction from the recorded API calls.


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def response_status_filter(spark: SparkSession, root: str) -> DataFrame:
    return extract.response_status(_calls(spark, root))


def fetch_id(spark: SparkSession, root: str, length: int = 8) -> DataFrame:
    return extract.with_fetch_ids(extract.usable_responses(_calls(spark, root)), length).select(
        "request_id", "city_id", "fetch_id"
    )


def ingest_envelope(spark: SparkSession, root: str) -> DataFrame:
    return extract.envelopes(_calls(spark, root)).select("request_id", "envelope")


def failed_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    return extract.failed_fetch_report(_calls(spark, root))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    return extract.request_urls(_calls(spark, root))


def extract_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land every usable response as an envelope under its UTC hour folder.

    Failed calls are written to a table and land nothing; the others land
    regardless. Returns the landed envelopes.
    """
    calls = _calls(spark, root)
    env = extract.envelopes(calls).checkpoint()
    extract.land_envelopes(env, new_work_dir(spark, "raw") + "/raw")
    failures = new_work_dir(spark, "failed-calls")
    extract.failed_fetch_report(calls).write.parquet(failures)
    logging.getLogger(__name__).warning("failed calls are listed in %s", failures)
    return env.select(
        "request_id",
        extract.raw_object_key(F.col("request_hour"), F.col("fetch_id")).alias("object_key"),
        "fetch_id",
        "source",
        "status_code",
        "fetched_ts",
        "request_hour",
        "city_id",
        "data",
    )


def raw_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land the envelopes as JSON Lines by hour folder, then read every record back."""
    raw_root = new_work_dir(spark, "raw") + "/raw"
    extract.land_envelopes(extract.envelopes(_calls(spark, root)), raw_root)
    return extract.read_landed(spark, raw_root)


def extract_configured_cities(spark: SparkSession, root: str) -> DataFrame:
    """Locate every configured city, land its weather once, and tell what became of each.

    The recorded call log answers here; with ``transport.ask_weather`` in its place the
    same extract asks the live service.
    """
    located = geocode.geocode_cities(read_table(spark, root, "fetch_settings"), read_table(spark, root, "geocode_log"))
    return city_extract.extract_cities(located, city_extract.recorded_answers(_calls(spark, root)), new_work_dir(spark, "raw") + "/raw")


def retry_failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """What up to three retries brought for every failed weather call; recovered answers are landed."""
    return city_extract.retried_calls(_calls(spark, root), new_work_dir(spark, "raw") + "/raw")


def split_city_list(spark: SparkSession, root: str) -> DataFrame:
    return geocode.split_city_list(read_table(spark, root, "fetch_settings"))


def geocode_cities(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_cities(read_table(spark, root, "fetch_settings"), read_table(spark, root, "geocode_log"))


def geocode_failures(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_failures(read_table(spark, root, "fetch_settings"), read_table(spark, root, "geocode_log"))


# Building the star schema from the landing zone.


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return TR.transform_backfill(_landing(spark, root))


def _clean_staged(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_rows(_staged(spark, root))


def latest_hour(landing: DataFrame) -> str | None:
    """The most recent hour label of the landing zone: the hour an hourly run processes."""
    return landing.select(F.max(L.key_hour(F.col("object_key")))).first()[0]


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Stored locations, plus each new city id with the values of its first clean row."""
    stored = Star.stored(spark, root).location
    adds = S.dimension_additions(_clean_staged(spark, root), stored, "location", S.staged_order())
    cols = ["city_id", "city_name", "lat", "lon"]
    return stored.select(*cols).unionByName(adds.select(*cols))


def dim_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    stored = Star.stored(spark, root).condition
    adds = S.dimension_additions(_clean_staged(spark, root), stored, "condition", S.staged_order())
    cols = ["condition_id", "main", "description"]
    return stored.select(*cols).unionByName(adds.select(*cols))


def ingest_metadata(spark: SparkSession, root: str) -> DataFrame:
    stored = Star.stored(spark, root).metadata
    order = S.staged_order(["request_hour", "fetch_ts"])
    adds = S.dimension_additions(_clean_staged(spark, root), stored, "metadata", order)
    cols = ["fetch_id", "fetch_ts", "source"]
    return stored.select(*cols).unionByName(adds.select(*cols))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return S.date_rows(_clean_staged(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return S.time_rows(_clean_staged(spark, root))


def _stored_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    star = Star.stored(spark, root)
    return {
        "date": star.date,
        "time": star.time,
        "condition": star.condition,
        "metadata": star.metadata,
        "location": star.location,
    }


def dim_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of clean staged rows that each stored dimension lacks."""
    return S.insert_list(_clean_staged(spark, root), _stored_dimensions(spark, root), S.staged_order())


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the new dimension rows: above the stored maximum, dense, by natural key."""
    staged = _clean_staged(spark, root).checkpoint()
    stored = _stored_dimensions(spark, root)
    # One row for each dimension.
    tops = reduce(DataFrame.unionByName, [rows.select(F.lit(dim).alias("dim"), "id") for dim, rows in stored.items()])
    bases = {r["dim"]: r["top"] for r in tops.groupBy("dim").agg(F.max("id").alias("top")).collect()}
    additions = {dim: S.dimension_additions(staged, stored[dim], dim, S.staged_order()) for dim in S.DIMENSION_COLUMNS}
    numbered = number_additions(additions, {dim: bases.get(dim) or 0 for dim in additions})
    parts = [rows.select(F.lit(dim).alias("dimension"), S.natural_key_text(dim).alias("natural_key"), "id") for dim, rows in numbered.items()]
    return reduce(DataFrame.unionByName, parts)


def fact_weather(spark: SparkSession, root: str) -> DataFrame:
    """Facts of a fresh build: the first clean staged row of every (city_id, date, time)."""
    return S.resolved_fact_rows(S.first_facts(_clean_staged(spark, root), S.staged_order()))


def fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Facts of a fresh build whose (city_id, date, time) the stored facts lack."""
    stored = resolved_facts(Star.stored(spark, root)).select("city_id", "date", "time")
    return fact_weather(spark, root).join(stored, ["city_id", "date", "time"], "left_anti")


def staging_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every processed hour, then the latest hour again, to an empty staging table."""
    raw = _landing(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "staging")).create()
    append_staging(wh, TR.transform_backfill(raw).checkpoint())
    hour = latest_hour(raw)
    if hour is not None:
        batch = TR.transform_batch(raw, hour)
        # Columns in another order are matched by name.
        append_staging(wh, batch.select(*reversed(batch.columns)).checkpoint())
    return wh.read("staging_weather").drop("id")


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write all processed hours, rewrite the latest hour, read everything back."""
    raw = _landing(spark, root)
    out = new_work_dir(spark, "processed")
    TR.write_processed(TR.transform_backfill(raw), out)
    hour = latest_hour(raw)
    if hour is not None:
        TR.write_processed(TR.transform_batch(raw, hour), out)
    return TR.read_processed(spark, out)


def transform_batch(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Processed observations of one hour (default: the latest), written as that hour's Parquet."""
    raw = _landing(spark, root)
    hour = hour or latest_hour(raw)
    if hour is None:
        return TR.project_processed(TR.normalize(raw.limit(0)))
    L.log_rejects(L.rejected_objects(L.scan_hour(raw, hour)))
    batch = TR.transform_batch(raw, hour).checkpoint()
    TR.write_processed(batch, new_work_dir(spark, "processed"))
    return batch


def hour_partition_scan(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Every object of one hour (default: the latest), bodies included."""
    raw = _landing(spark, root)
    hour = hour or latest_hour(raw)
    return L.scan_hour(raw, hour or "").select("object_key", "request_hour", "body")


def project_rename(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Normalized observations of one hour (default: the latest) in the fixed processed layout."""
    raw = _landing(spark, root)
    hour = hour or latest_hour(raw)
    return TR.project_processed(TR.normalize(L.scan_hour(raw, hour or "")))


def validate_batch(spark: SparkSession, root: str) -> DataFrame:
    return hour_violations(_staged(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and required column: processed rows missing a value."""

    counts = null_counts(_staged(spark, root), REQUIRED_COLUMNS, ["request_hour"])
    return counts.where(F.col("missing_rows") > 0)


# Loading the stored warehouse.


def _seeded(spark: SparkSession, root: str, label: str):

    return Warehouse(spark, new_work_dir(spark, label)).seed(Star.stored(spark, root))


def load_star(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Load one hour (default: the latest) from its processed files into a copy of the stored warehouse; all facts after."""
    raw = _landing(spark, root)
    wh = _seeded(spark, root, "load")
    hour = hour or latest_hour(raw)
    if hour is not None:
        processed = new_work_dir(spark, "processed")
        TR.write_processed(TR.transform_batch(raw, hour), processed)
        load_batch(wh, TR.read_processed(spark, processed))
    return resolved_facts(wh.star())


def replay_idempotent(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Row counts of every table after loading one hour once and after loading it again."""
    raw = _landing(spark, root)
    wh = _seeded(spark, root, "replay")
    hour = hour or latest_hour(raw)
    counts = []
    for _ in range(2):
        if hour is not None:
            load_batch(wh, TR.transform_batch(raw, hour))
        counts.append(wh.counts())
    rows = [(t, counts[0][t], counts[1][t]) for t in counts[0]]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint")


def load_crash_recovery(spark: SparkSession, root: str, hour: str | None = None, steps_done: int = 3) -> DataFrame:
    """Stop a load after staging and ``steps_done`` dimension writes, then replay it whole."""
    raw = _landing(spark, root)
    wh = _seeded(spark, root, "crash")
    hour = hour or latest_hour(raw)
    if hour is not None:
        batch = TR.transform_batch(raw, hour).checkpoint()
        for _, step in load_steps(wh, batch, S.staged_order(columns=batch.columns))[: 1 + steps_done]:
            step()
        load_batch(wh, batch)
    return resolved_facts(wh.star())


def hourly_weather_etl(spark: SparkSession, root: str) -> DataFrame:
    """Every landed hour loaded in order into the stored warehouse, a rejected hour loading nothing."""
    staged = _staged(spark, root).checkpoint()
    TR.write_processed(staged, new_work_dir(spark, "processed"))
    wh = _seeded(spark, root, "etl")
    # The checkpointed rows (one file per task) feed the load; re-reading the
    # hour folders would list every hour's files once per load step.
    catch_up(wh, staged, materialize=False)
    return resolved_facts(wh.star())


def load_processed_hours(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Load stored processed hours, or a single one, without looking at the raw files again."""
    area = new_work_dir(spark, "processed")
    TR.write_processed(_staged(spark, root), area)
    wh = _seeded(spark, root, "processed-load")
    rows = TR.read_processed(spark, area)
    # The many files of the hours are read once; the load goes on from the checkpoint.
    catch_up(wh, (rows if hour is None else rows.where(F.col("request_hour") == hour)).checkpoint(), materialize=False)
    return resolved_facts(wh.star())


def load_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """What every hour's load added to staging, to each dimension and to the facts."""
    raw = _landing(spark, root)
    wh = _seeded(spark, root, "audited")
    hours = raw.select(L.key_hour(F.col("object_key")).alias("request_hour")).where("request_hour IS NOT NULL").distinct()
    catch_up(wh, TR.transform_backfill(raw).checkpoint(), materialize=False, audited_hours=hours)
    return wh.read("load_audit").drop("load_id")


def load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Like the hourly load, but only violating rows are set aside, in a quarantine table."""
    wh = _seeded(spark, root, "quarantine")
    catch_up(wh, _staged(spark, root).checkpoint(), per_row=True)
    return resolved_facts(wh.star())


def trace_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed file when all hours were loaded with a quarantine."""
    return tracing.load_and_trace(_seeded(spark, root, "traced"), _landing(spark, root))


def correct_stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts with later readings of their observations in place of outdated ones."""
    return corrections.corrected_facts(_seeded(spark, root, "corrected"), _landing(spark, root), new_work_dir(spark, "corrected-facts"))


def raw_to_star_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The whole star schema rebuilt from the landing zone alone, hour by hour in effect."""
    wh = Warehouse(spark, new_work_dir(spark, "snapshot")).create()
    catch_up(wh, _staged(spark, root).checkpoint())
    return resolved_facts(wh.star())


# Monitoring the landing zone.


def hourly_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return M.hourly_file_inventory(_landing(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return M.late_arrivals(_landing(spark, root))


def stale_observations(spark: SparkSession, root: str) -> DataFrame:
    return M.stale_observations(_landing(spark, root))


def repeat_observation_rate(spark: SparkSession, root: str) -> DataFrame:
    return M.repeat_observation_rate(_landing(spark, root))


def revised_observations(spark: SparkSession, root: str) -> DataFrame:
    """Measures whose value changed between fetches of one observation."""
    return revisions.revised_observations(_landing(spark, root))


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name and position a city has had, with the time each was valid."""
    return history.location_history(_landing(spark, root))


def neighbour_temperature_check(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures by hour beside the median of the cities within 100 km."""
    return neighbours.neighbour_temperatures(_landing(spark, root))


def cross_hour_repeats(spark: SparkSession, root: str) -> DataFrame:
    return M.cross_hour_repeats(_staged(spark, root))


def stale_cities(spark: SparkSession, root: str) -> DataFrame:
    return M.stale_cities(_landing(spark, root))


def condition_wording_drift(spark: SparkSession, root: str) -> DataFrame:
    return M.condition_wording_drift(_landing(spark, root), Star.stored(spark, root).condition)


def city_name_drift(spark: SparkSession, root: str) -> DataFrame:
    return M.city_name_drift(_landing(spark, root), Star.stored(spark, root).location)


def fetch_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return M.fetch_id_collisions(_landing(spark, root))


def dst_collapsed_observations(spark: SparkSession, root: str) -> DataFrame:
    return M.dst_collapsed_observations(_landing(spark, root))


def approx_distinct_cities_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_cities_per_hour(_landing(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return M.check_types(_landing(spark, root))


# Streaming.


def _load_as_stream(landing: DataFrame, feed_dir: str, wh, checkpoint: str, slices: int = 4) -> None:
    """Let the landing table arrive slice by slice, each loaded before the next one lands."""
    spark = landing.sparkSession
    write_feed(landing, feed_dir, slices, lambda: incremental.run_until_caught_up(spark, read_feed(spark, feed_dir), wh, checkpoint))


def _run_stream_load(spark: SparkSession, root: str, label: str):
    wh = _seeded(spark, root, label)
    _load_as_stream(_landing(spark, root), new_work_dir(spark, "feed"), wh, new_work_dir(spark, "stream-checkpoint"))
    return wh


def _monitor(spark: SparkSession, root: str, start, out: str) -> None:
    """Run a monitor over the landing table as it arrives slice by slice, restarted for each slice and the end."""
    feed_dir, checkpoint = new_work_dir(spark, "feed"), new_work_dir(spark, "monitor-checkpoint")
    run = lambda: start(read_feed(spark, feed_dir), out, checkpoint).awaitTermination()
    write_feed(_landing(spark, root), feed_dir, 4, run)
    monitors.close_feed(spark, feed_dir)
    run()


def stream_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing zone, in arrival order, into a copy of the stored warehouse."""
    return resolved_facts(_run_stream_load(spark, root, "stream").star())


def stream_restart_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Stop the streaming load halfway, with the next micro-batch half written, then resume it."""
    raw = _landing(spark, root)
    wh = _seeded(spark, root, "restart")
    checkpoint = new_work_dir(spark, "stream-checkpoint")
    feed_dir = new_work_dir(spark, "feed")
    landed = F.coalesce(clock.epoch_seconds(F.col("landed_ts")).cast("double"), F.lit(0.0))
    half = raw.select(landed.alias("t")).approxQuantile("t", [0.5], 0.001)
    early, late = (raw.where(landed < half[0]), raw.where(landed >= half[0])) if half else (raw, raw)
    _load_as_stream(early, feed_dir, wh, checkpoint, 2)
    stopped = []

    def resume() -> None:
        if not stopped:
            # The next micro-batch fails after staging and two dimensions...
            incremental.run_until_stopped(spark, read_feed(spark, feed_dir), wh, checkpoint, steps=3)
            stopped.append(True)
        # ...and is replayed when the stream resumes.
        incremental.run_until_caught_up(spark, read_feed(spark, feed_dir), wh, checkpoint)

    write_feed(late, feed_dir, 2, resume)
    return resolved_facts(wh.star())


def stream_late_data(spark: SparkSession, root: str, max_age_seconds: int = 86400) -> DataFrame:
    """Facts the streaming load added whose observation was over a day older than its fetch."""
    wh = _run_stream_load(spark, root, "late")
    age = F.col("fetch_ts") - F.col("dt")
    late = wh.read("fact_times").where(age > max_age_seconds).select("id", F.floor(age / 3600).cast("bigint").alias("lag_hours")).distinct()
    star = wh.star()
    facts = resolved_facts(replace(star, fact=star.fact.join(late, "id")), ("lag_hours",))
    return facts.select("city_id", "date", "time", "fetch_id", "lag_hours")


def stream_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per hour of arrival, valid and rejected; the stream writes each hour once, when it is complete."""
    out = new_work_dir(spark, "arrivals")
    _monitor(spark, root, monitors.start_arrival_counts, out)
    return monitors.read_arrival_counts(spark, out)


def stream_current_weather(spark: SparkSession, root: str) -> DataFrame:
    """The current observation per city, merged into a keyed table by the stream."""
    out = new_work_dir(spark, "current")
    _monitor(spark, root, monitors.start_current_weather, out)
    return monitors.read_current_weather(spark, out)


# Relational round trip and live fetching.


def jdbc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored locations to a relational table in batches and read them back.

    Uses an in-memory database embedded in the Spark JVM; point ``url`` of
    :mod:`obsmart.sources.jdbc` at a real database in production.
    """


    url = jdbc.embedded_derby_url(f"wh{uuid.uuid4().hex[:8]}")
    rows = Star.stored(spark, root).location.select("id", "city_id", "city_name", "lat", "lon")
    jdbc.write_table(rows, url, "dim_location", driver=jdbc.EMBEDDED_DERBY_DRIVER)
    back = jdbc.read_table(
        spark, url, "dim_location", driver=jdbc.EMBEDDED_DERBY_DRIVER,
        custom_schema="id BIGINT, city_id INT, city_name STRING, lat DOUBLE, lon DOUBLE",
        column="id",
    )
    return back.checkpoint()


def fetch_observations(spark: SparkSession, root: str) -> DataFrame:
    """One weather response per located city, answered from the recorded call log.

    Without network access the latest recorded call of each located city
    stands in for the live call (a join); live fetching goes through
    :func:`obsmart.sources.transport.fetch_observations` with
    :class:`obsmart.sources.transport.HttpTransport`.
    """


    located = geocode.geocode_cities(read_table(spark, root, "fetch_settings"), read_table(spark, root, "geocode_log"))
    calls = extract.distinct_calls(_calls(spark, root))
    latest = keep_first(calls, ["city", "country_code"], [F.col("request_ts").desc(), F.col("request_id").desc()])
    answers = located.where(F.col("found")).join(
        latest.select("city", "country_code", "request_ts", "status_code", "error", "body"), ["city", "country_code"]
    )
    return answers.select(
        "city", "country_code", "lat", "lon", TX.weather_url(F.col("lat"), F.col("lon")).alias("url"),
        "request_ts", "status_code", "error", "body",
    )


def extract_transform_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole hourly flow from the call log: land envelopes, read the landed files, transform, load.

    Usable responses become JSON files under hour folders; those files are
    read back as landing objects, normalized and deduplicated per hour, and
    loaded hour by hour in effect into the stored warehouse. Returns all facts.
    """
    raw_root = new_work_dir(spark, "raw") + "/raw"
    extract.land_envelopes(extract.envelopes(_calls(spark, root)), raw_root)
    landing = L.spread(extract.landed_objects(spark, raw_root))
    staged = TR.transform_backfill(landing).checkpoint()
    TR.write_processed(staged, new_work_dir(spark, "processed"))
    wh = _seeded(spark, root, "flow")
    catch_up(wh, staged, materialize=False)
    return resolved_facts(wh.star())


def star_schema_init(spark: SparkSession, root: str) -> DataFrame:
    """Create every warehouse table that does not exist yet, around the stored tables.

    Run twice on the same folder, the second run creates nothing. Returns each
    table with its row count and column layout.
    """
    wh = _seeded(spark, root, "init").create().create()
    rows = [(t, wh.read(t).count(), WAREHOUSE_DDL[t]) for t in WAREHOUSE_DDL]
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns string")
