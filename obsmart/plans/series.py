"""Even hourly series of each city's weather from its irregular stored observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions import clock
from obsmart.operators.nearest import with_nearest
from obsmart.plans.reports import observations
from obsmart.plans.star_model import Star

MEASURES = ("temperature_celsius", "pressure_hpa", "humidity_percent")
HOUR = 3600


def timed_observations(star: Star) -> DataFrame:
    """Stored observations with ``instant``, the seconds of their local wall clock."""
    return observations(star).withColumn("instant", clock.local_instant_seconds(F.col("date"), F.col("time")))


def hourly_city_series(star: Star) -> DataFrame:
    """Temperature, pressure and humidity of every city at every whole local hour of its history.

    Hours without an observation get the values on the straight line between the
    observations around them; ``gap_seconds`` tells how far apart those are.
    """
    known = timed_observations(star).select("city_id", "instant", *[F.col(m).cast("double").alias(m) for m in MEASURES])
    spans = known.groupBy("city_id").agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
    start, end = F.ceil(F.col("first") / HOUR), F.floor(F.col("last") / HOUR)
    hours = spans.where(start <= end).select("city_id", F.explode(F.sequence(start * HOUR, end * HOUR, F.lit(HOUR).cast("bigint"))).alias("instant"))
    found = with_nearest(hours, known, "city_id", "instant", MEASURES)

    exact = F.col("before.at") == F.col("instant")
    gap = F.when(exact, F.lit(0)).otherwise(F.col("after.at") - F.col("before.at"))

    def value(name: str) -> Column:
        a, b = F.col(f"before.{name}"), F.col(f"after.{name}")
        between = a + (b - a) * (F.col("instant") - F.col("before.at")) / gap
        # Rounding must not carry a value past its neighbours.
        return F.when(exact, a).otherwise(F.greatest(F.least(a, b), F.least(F.greatest(a, b), between))).alias(name)

    hour = clock.timestamp_of_seconds(F.col("instant")).alias("local_hour")
    return found.select("city_id", hour, *[value(m) for m in MEASURES], gap.cast("bigint").alias("gap_seconds"))
