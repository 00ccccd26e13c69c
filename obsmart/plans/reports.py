"""Analytics over the stored star schema.

Every report starts from the facts joined back to their dimensions. Small
dimensions whose size is bounded by their domain (seconds of a day, calendar
days) are broadcast; for the others Spark chooses the join by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.functions import clock
from obsmart.plans.star_model import Star


def observations(star: Star) -> DataFrame:
    """Facts with their natural keys and dimension attributes.

    Inner joins: a fact whose reference matches no dimension row is left out.
    """
    f = star.fact.alias("f")
    loc = star.location.select(F.col("id").alias("location_id"), "city_id", "city_name")
    meta = star.metadata.select(F.col("id").alias("metadata_id"), "fetch_id", "fetch_ts")
    # Bounded by the number of calendar days and of seconds in a day.
    dates = F.broadcast(star.date.select(F.col("id").alias("date_id"), "date", "day_of_week"))
    times = F.broadcast(star.time.select(F.col("id").alias("time_id"), "time"))
    conds = star.condition.select(F.col("id").alias("weather_condition_id"), "condition_id", "main", "description")
    joined = (
        f.join(dates, "date_id")
        .join(times, "time_id")
        .join(conds, "weather_condition_id")
        .join(loc, "location_id")
        .join(meta, "metadata_id")
    )
    return joined.select(
        "city_id",
        "city_name",
        "date",
        "time",
        "day_of_week",
        "condition_id",
        "main",
        "description",
        "fetch_id",
        "fetch_ts",
        "temperature_celsius",
        "pressure_hpa",
        "humidity_percent",
        "wind_speed_mps",
        "rain_volume_last_1h",
        "snow_volume_last_1h",
    )


def daily_city_weather(star: Star) -> DataFrame:
    """Per city and local date: observations, temperature range and mean, humidity, wind."""
    obs = observations(star)
    return obs.groupBy("city_id", "date").agg(
        F.min("city_name").alias("city_name"),
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature_celsius").alias("min_temp"),
        F.max("temperature_celsius").alias("max_temp"),
        F.avg("temperature_celsius").alias("avg_temp"),
        F.avg("humidity_percent").cast("double").alias("avg_humidity"),
        F.max("wind_speed_mps").alias("max_wind"),
    ).select("city_id", "city_name", "date", "observations", "min_temp", "max_temp", "avg_temp", "avg_humidity", "max_wind")


def daily_precipitation(star: Star) -> DataFrame:
    """Per city and local date: rain and snow totals and wet observations."""
    obs = observations(star)
    rain = F.coalesce(F.col("rain_volume_last_1h"), F.lit(0.0))
    snow = F.coalesce(F.col("snow_volume_last_1h"), F.lit(0.0))
    return obs.groupBy("city_id", "date").agg(
        F.sum(rain).alias("rain_mm"),
        F.sum(snow).alias("snow_mm"),
        F.count_if((rain > 0) | (snow > 0)).alias("wet_observations"),
    )


def precipitation_anomalies(star: Star, factor: float = 2.0) -> DataFrame:
    """Per city and local date: rain and snow against the city's mean over the seven dates before.

    Only dates with observations count towards the mean. A day is unusual if its
    rain or snow exceeds ``factor`` times that mean by more than a thousandth of a
    millimetre; without earlier days nothing is unusual.
    """

    def total(volume: str) -> Column:
        return F.sum(F.coalesce(F.nanvl(volume, F.lit(0.0)), F.lit(0.0)))

    days = observations(star).groupBy("city_id", "date").agg(
        total("rain_volume_last_1h").alias("rain_mm"), total("snow_volume_last_1h").alias("snow_mm")
    )
    # A city has at most one row per calendar day here.
    before = Window.partitionBy("city_id").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    compared = days.select(
        "*",
        F.count(F.lit(1)).over(before).cast("int").alias("baseline_days"),
        F.avg("rain_mm").over(before).alias("rain_mean_7d"),
        F.avg("snow_mm").over(before).alias("snow_mean_7d"),
    )
    wet = (F.col("rain_mm") - factor * F.col("rain_mean_7d") > 0.001) | (F.col("snow_mm") - factor * F.col("snow_mean_7d") > 0.001)
    return compared.withColumn("unusual", F.coalesce(wet, F.lit(False)))


def condition_frequency(star: Star) -> DataFrame:
    """Per city and primary condition: observations and their share of the city's."""
    obs = observations(star)
    counts = obs.groupBy("city_id", "condition_id").agg(
        F.min("main").alias("main"), F.min("description").alias("description"), F.count(F.lit(1)).alias("observations")
    )
    per_city = Window.partitionBy("city_id")
    return counts.withColumn("share", F.col("observations") / F.sum("observations").over(per_city))


def rolling_24h_temperature(star: Star) -> DataFrame:
    """Per fact: the city's mean temperature over the 24 local hours up to it.

    The window (t - 24h, t] never spans more than two local days, so every row
    is copied into its own day and the next, and the range window runs per
    (city, day). Partitions stay bounded even when one city holds most rows.
    """
    obs = observations(star).select("city_id", "date", "time", "temperature_celsius")
    t = clock.local_instant_seconds(F.col("date"), F.col("time"))
    day = F.unix_date(F.col("date"))
    copies = obs.withColumn("_t", t).withColumn("_bucket", F.explode(F.array(day, day + 1)))
    w = Window.partitionBy("city_id", "_bucket").orderBy("_t").rangeBetween(-86399, 0)
    windowed = copies.select(
        "city_id",
        "date",
        "time",
        "temperature_celsius",
        "_bucket",
        F.avg("temperature_celsius").over(w).alias("avg_temp_24h"),
        F.count(F.lit(1)).over(w).alias("window_rows"),
    )
    return windowed.where(F.col("_bucket") == F.unix_date(F.col("date"))).drop("_bucket")


def hourly_temperature_profile(star: Star) -> DataFrame:
    """Per city and local hour of day: observations and mean temperature."""
    obs = observations(star)
    return obs.groupBy("city_id", clock.time_part(F.col("time"), "hour").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temperature_celsius").alias("avg_temp")
    )


def warmest_cities_per_day(star: Star, top: int = 3) -> DataFrame:
    """Per local date, the ``top`` cities by highest temperature (ties: smaller city_id)."""
    daily = daily_city_weather(star)
    w = Window.partitionBy("date").orderBy(F.col("max_temp").desc(), F.col("city_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("date", F.col("rank").cast("int"), "city_id", "city_name", "max_temp")


def approx_temperature_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per city: exact count and approximate 10th, 50th and 90th temperature percentiles.

    ``percentile_approx`` merges fixed-size sketches map-side, so a city with a
    large share of the rows costs no more than any other.
    """
    obs = observations(star)
    q = F.percentile_approx("temperature_celsius", [0.1, 0.5, 0.9], accuracy)
    agg = obs.groupBy("city_id").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
    return agg.select("city_id", "observations", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def observation_coverage(star: Star) -> DataFrame:
    """Per city and local date: facts, distinct local hours covered and hours missing."""
    obs = observations(star)
    hours = F.count_distinct(clock.time_part(F.col("time"), "hour")).cast("int")
    agg = obs.groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("observations"), hours.alias("hours_covered"))
    return agg.withColumn("missing_hours", (F.lit(24) - F.col("hours_covered")).cast("int"))
