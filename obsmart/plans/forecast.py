"""Forecast each city's temperature a day ahead from its stored observations.

A linear model joins what was known 24 hours before: the newest temperature of that
time, and the means of the week before for the city, for the city at that hour, and for
all cities at that hour. Spark adds up the products that its least-squares fit needs; only
these few sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.operators.nearest import with_nearest
from obsmart.plans.series import timed_observations
from obsmart.plans.star_model import Star

DAY = 86400
HELD_OUT_DAYS = 5
FEATURES = ("newest", "city_hour", "city", "hour")


def _recent_mean(days: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean temperature of the dates two to eight days before each date: all of it is over 24 hours old."""
    daily = days.groupBy(*keys, "day").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-8, -2)
    return daily.select(*keys, "day", (F.sum("total").over(before) / F.sum("rows").over(before)).alias(name))


def with_features(facts: DataFrame) -> DataFrame:
    """``facts`` (city_id, instant, temperature) with the features of a forecast for each.

    ``newest`` is the temperature of the city's newest fact at least 24 hours older, NULL without one.
    """
    asked = facts.withColumn("target", F.col("instant")).withColumn("instant", F.col("instant") - DAY)
    found = with_nearest(asked, facts, "city_id", "instant", ["temperature_celsius"])
    found = found.select(*facts.drop("instant").columns, F.col("target").alias("instant"), F.col("before.temperature_celsius").alias("newest"))
    found = found.withColumn("day", F.floor(F.col("instant") / DAY)).withColumn("of_day", F.floor(F.pmod("instant", F.lit(DAY)) / 3600))
    days = found.groupBy("city_id", "of_day", "day").agg(F.sum("temperature_celsius").alias("total"), F.count("*").alias("rows"))
    for keys, name in ((["city_id", "of_day"], "city_hour"), (["city_id"], "city"), (["of_day"], "hour")):
        found = found.join(_recent_mean(days, keys, name), [*keys, "day"], "left")
    return found


def _inputs() -> list[Column]:
    """The model's inputs; what a city lacks is taken from the next best feature."""
    best = F.coalesce(*FEATURES)
    return [F.when(best.isNotNull(), F.lit(1.0)), *[F.coalesce(name, best) for name in FEATURES]]


def fit(rows: DataFrame) -> list[float]:
    """Least-squares weights of the inputs; without rows the best known feature is repeated."""
    x = _inputs()
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.agg(*[F.sum(x[i] * x[j]) for i, j in pairs], *[F.sum(a * F.col("temperature_celsius")) for a in x]).first()
    if sums[0] is None:
        return [0.0, 1.0, *[0.0] * (len(x) - 2)]
    products = np.zeros((len(x), len(x)))
    for (i, j), s in zip(pairs, sums, strict=False):
        products[i, j] = products[j, i] = s
    # The pseudo-inverse also serves features that never differ.
    return (np.linalg.pinv(products, rcond=1e-12) @ np.array(sums[len(pairs) :], float)).tolist()


def next_day_temperature(star: Star) -> DataFrame:
    """Forecasts for the last five dates, beside simply repeating the newest temperature of 24 hours before.

    The model learns from the dates before these, less the last one, so that nothing it uses
    is less than 24 hours older than a forecast. Where nothing at all was known before, the
    forecast is the mean of what was learnt from.
    """
    facts = timed_observations(star).select("city_id", "date", "time", "instant", "temperature_celsius").checkpoint()
    newest = facts.agg(F.max(F.unix_date("date"))).first()[0]
    if newest is None:
        newest = 0
    first = newest - HELD_OUT_DAYS + 1
    rows = with_features(facts).checkpoint()
    learnt = rows.where(F.unix_date("date") < first - 1)
    weights = fit(learnt)
    usual = learnt.agg(F.avg("temperature_celsius")).first()[0] or 0.0
    predicted = sum((w * x for w, x in zip(weights[1:], _inputs()[1:], strict=True)), weights[0] * _inputs()[0])
    return rows.where(F.unix_date("date") >= first).select(
        "city_id", "date", "time", "temperature_celsius", F.col("newest").alias("baseline_celsius"), F.coalesce(predicted, F.lit(usual)).alias("predicted_celsius")
    )
