"""Stored facts brought up to date with later readings of the same observation."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.functions import clock
from obsmart.operators.dedup import keep_first
from obsmart.operators.keys import max_id
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.star_model import Star
from obsmart.plans.warehouse import Warehouse, dimension_additions, number_additions, resolved_facts
from obsmart.schemas import DIMENSIONS, FACT_MEASURES, OBSERVATION_KEY, PROCESSED_NAMES

REFERENCES = ("condition", "metadata")


def latest_readings(landing: DataFrame) -> DataFrame:
    """The last fetched loadable reading of every (city_id, date, time); ties go to the smaller fetch id, then object key."""
    rest = [n for n in PROCESSED_NAMES if n not in ("fetch_ts", "fetch_id")]
    return keep_first(S.clean_rows(TR.normalize(landing)), OBSERVATION_KEY, [F.col("fetch_ts").desc(), *S.ordered(["fetch_id", "object_key", *rest])])


def outdated_facts(star: Star, readings: DataFrame) -> DataFrame:
    """``readings`` that were fetched after the fact of their observation and differ from it, with that fact's id (``fact``)."""
    known = resolved_facts(star, ("id", "metadata_id")).withColumnsRenamed({"id": "fact", "fetch_id": "old_fetch_id", "condition_id": "old_condition_id"})
    fetched = star.metadata.select(F.col("id").alias("metadata_id"), clock.epoch_seconds(F.col("fetch_ts")).alias("old_fetch_ts"))
    # clouds_percent has one name in readings and facts.
    known = known.withColumnsRenamed({new: f"old_{new}" for _, new in FACT_MEASURES}).join(fetched, "metadata_id")
    value = lambda name, source: F.coalesce(name, F.lit(0.0)) if source in ("rain_1h", "snow_1h") else F.col(name)
    differs = [~value(source, source).eqNullSafe(value(f"old_{name}", source)) for source, name in FACT_MEASURES]
    differs.append(~F.col("condition_id").eqNullSafe(F.col("old_condition_id")))
    later = readings.join(known, OBSERVATION_KEY).where((F.col("fetch_ts") > F.col("old_fetch_ts")) & reduce(or_, differs))
    return later.select("fact", *readings.columns)


def correct_facts(wh: Warehouse, landing: DataFrame, path: str) -> DataFrame:
    """Write the facts of ``wh``, with later readings in place of outdated ones, as a new table at ``path``.

    Returns the table's rows with ``corrected``, which tells the facts that changed. Every
    fact keeps its id, and none is added or removed. The metadata and conditions that
    corrected facts refer to are added to ``wh`` first, so a run that stops in between
    leaves the old facts valid and can be repeated.
    """
    star = wh.star()
    rows = outdated_facts(star, latest_readings(landing)).checkpoint()
    order = S.staged_order(["request_hour", "fetch_id"], rows.columns)
    additions = {d: dimension_additions(wh, rows, d, order) for d in REFERENCES}
    for dimension, added in number_additions(additions, {d: max_id(wh.read(DIMENSIONS[d][0])) for d in REFERENCES}).items():
        wh.append(DIMENSIONS[dimension][0], added)

    star = wh.star()
    new = rows.select(F.col("fact").alias("id"), "fetch_id", "condition_id", *[F.col(source).alias(f"new_{name}") for source, name in FACT_MEASURES])
    for dimension in REFERENCES:
        _, key, reference = DIMENSIONS[dimension]
        ids = star.table(DIMENSIONS[dimension][0]).groupBy(key).agg(F.min("id").alias(f"new_{reference}"))
        new = new.join(ids, key)
    changed = ["metadata_id", "weather_condition_id", *[name for _, name in FACT_MEASURES]]
    found = F.col("new_metadata_id").isNotNull()
    facts = star.fact.join(new, "id", "left").select(
        *[F.when(found, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in changed else c for c in star.fact.columns], found.alias("corrected")
    )
    facts.repartitionByRange("date_id", "id").write.partitionBy("date_id").parquet(path)
    return wh.spark.read.schema(facts.schema).parquet(path)


def corrected_facts(wh: Warehouse, landing: DataFrame, path: str) -> DataFrame:
    """The facts written by :func:`correct_facts` with their natural keys."""
    written = correct_facts(wh, landing, path)
    return resolved_facts(replace(wh.star(), fact=written), ("corrected",))
