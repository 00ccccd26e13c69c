"""Temperatures compared with those of the cities around, hour by hour."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.plans import transform as TR

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 100.0
POSITION = ("lat", "lon")
#: Distances computed at once, whatever the number of cities around.
MOST_DISTANCES = 1 << 22


def with_cubes(positions: DataFrame, within_km: float) -> DataFrame:
    """``positions`` with the cube ``x``, ``y``, ``z`` that each lies in.

    Space is cut into cubes with edges of ``within_km``. A straight line is never longer
    than the way along the surface, so near positions lie in the same or in touching
    cubes, also at the poles and across the date line.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    # Edges are a little longer, so that rounding moves no position too far.
    cube = [F.floor(axis * (EARTH_RADIUS_KM / (within_km * 1.000001))).alias(name) for axis, name in zip(axes, "xyz", strict=True)]
    return positions.select("*", *cube)


def in_touching_cubes(positions: DataFrame) -> DataFrame:
    """Each row once for its own cube and once for every cube that touches it."""
    for name in "xyz":
        positions = positions.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    return positions


def hourly_readings(landing: DataFrame) -> DataFrame:
    """The last reading of every city in every hour: city_id, utc_hour, temperature_c, lat, lon."""
    needed = " AND ".join(f"{name} IS NOT NULL" for name in ("city_id", "lat", "lon", "temperature_c", "fetch_ts", "dt"))
    hour = F.try_subtract(F.col("dt"), F.pmod(F.col("dt"), F.lit(3600)))
    # The complement of a number sorts the other way round and cannot overflow.
    last = F.min(F.struct(F.bitwise_not("dt"), F.bitwise_not("fetch_ts"), "temperature_c", "lat", "lon")).alias("last")
    readings = TR.normalize(landing, extra=("dt",)).where(needed).withColumn("utc_hour", hour).where("utc_hour IS NOT NULL")
    return readings.groupBy("city_id", "utc_hour").agg(last).select("city_id", "utc_hour", "last.temperature_c", "last.lat", "last.lon")


def _medians(readings: pa.Table, within_km: float) -> pa.Table:
    """The cities of one cube (``own``) beside the median of all given cities near them in the same hour."""
    hour, temperature, lat, lon, own = (readings[name].to_numpy() for name in ("utc_hour", "temperature_c", *POSITION, "own"))
    order = np.lexsort((temperature, hour))
    hour, temperature, lat, lon, own = hour[order], temperature[order], np.radians(lat[order]), np.radians(lon[order]), own[order]
    axes = (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
    # The straight line between two places ``within_km`` apart, on a sphere of radius 1.
    longest = 2 * np.sin(min(within_km / (2 * EARTH_RADIUS_KM), np.pi / 2))
    count, median = np.zeros(len(hour), np.int64), np.zeros(len(hour))
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(hour)) + 1, [len(hour)]])
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        cities = first + np.flatnonzero(own[first:last])
        step = max(1, MOST_DISTANCES // int(last - first))
        for start in range(0, len(cities), step):
            part = cities[start : start + step]
            near = sum((axis[part, None] - axis[first:last]) ** 2 for axis in axes) <= longest**2
            near[np.arange(len(part)), part - first] = False
            # Columns are in order of temperature, so the median is where half of the near ones are counted.
            upto = near.cumsum(axis=1, dtype=np.int32)
            count[part] = upto[:, -1]
            median[part] = temperature[first + (upto >= (upto[:, -1:] + 1) // 2).argmax(axis=1)]
    kept = readings.select(["city_id", "utc_hour", "temperature_c"]).take(pa.array(order[own]))
    alone, difference = count[own] == 0, (temperature - median)[own]
    found = [pa.array(count[own]), pa.array(median[own], mask=alone), pa.array(difference, mask=alone)]
    return pa.table([*kept.columns, *found], names=[*kept.column_names, "neighbours", "neighbour_median", "difference"])


def neighbour_temperatures(landing: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """Every city's temperature in an hour beside the median of the cities within ``within_km``.

    The median of an even number of temperatures is the lower of the middle two. A city
    without neighbours in an hour has a NULL median and difference. Readings are sent to
    the cubes around them, and pairs of cities exist only there, never as rows.
    """
    readings = with_cubes(hourly_readings(landing), within_km).checkpoint()
    cubes = readings.select(*"xyz").distinct()
    sent = in_touching_cubes(readings.withColumn("home", F.struct(*"xyz"))).join(cubes, list("xyz"), "left_semi")
    sent = sent.withColumn("own", F.col("home") == F.struct(*"xyz")).drop("home")
    schema = "city_id int, utc_hour bigint, temperature_c double, neighbours bigint, neighbour_median double, difference double"
    # A day at a time: few enough rows for one task, and few groups.
    day = F.floor(F.col("utc_hour") / 86400).alias("day")
    return sent.groupBy(day, *"xyz").applyInArrow(lambda group: _medians(group, within_km), schema)
