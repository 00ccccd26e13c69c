"""Observations whose measured values changed between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.plans import transform as TR
from obsmart.schemas import FACT_MEASURES


def revised_observations(landing: DataFrame) -> DataFrame:
    """Every measure of a (city_id, dt) that was read with more than one value.

    ``first_value`` and ``last_value`` come from the earliest and the latest fetch that
    reported the measure, the smaller value if one second holds several.
    """
    names = [name for name, _ in FACT_MEASURES]
    readings = TR.normalize(landing, extra=("dt",)).where("city_id IS NOT NULL AND fetch_ts IS NOT NULL AND dt IS NOT NULL")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
    values = readings.select("city_id", "dt", "fetch_ts", each).where("m.value IS NOT NULL")
    # Copies and unchanged repeats are merged before the shuffle.
    spans = values.groupBy("city_id", "dt", "m.measure", "m.value").agg(F.min("fetch_ts").alias("first"), F.max("fetch_ts").alias("last"))
    found = spans.groupBy("city_id", "dt", "measure").agg(
        F.count("*").alias("distinct_values"),
        F.min(F.struct("first", "value")).alias("first"),
        F.min(F.struct((-F.col("last")).alias("age"), F.col("value"))).alias("last"),
    )
    changed = found.where("distinct_values > 1")
    return changed.select("city_id", "dt", "measure", "distinct_values", F.col("first.value").alias("first_value"), F.col("last.value").alias("last_value"))
