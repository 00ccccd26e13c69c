"""Every name and position a city has had, with the time each was valid."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from obsmart.operators.nearest import with_nearest
from obsmart.plans import transform as TR
from obsmart.schemas import MAX_TEXT_LENGTH

PLACE = ("city_name", "lat", "lon")


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Texts in Unicode form NFC, so that one name has one spelling."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def location_history(landing: DataFrame) -> DataFrame:
    """One row per version of a city: a longest run of readings, by fetch time, with equal name and position.

    Of several readings in one second the least name, latitude and longitude counts.
    ``valid_to`` is NULL for the version that still holds. Readings without a fetch time,
    name or position, or with a name too long to store, are left out.
    """
    usable = F.length("city_name") <= MAX_TEXT_LENGTH
    for name in ("city_id", "fetch_ts", "lat", "lon"):
        usable = usable & F.col(name).isNotNull()
    readings = TR.normalize(landing).where(usable).select("city_id", "fetch_ts", *PLACE).distinct()
    readings = readings.withColumn("city_name", F.trim(composed("city_name")))
    known = readings.groupBy("city_id", "fetch_ts").agg(F.min(F.struct(*PLACE)).alias("place")).select("city_id", F.col("fetch_ts").alias("at"), "place.*")

    # The reading before each one is the nearest at or before the second before it.
    earlier = with_nearest(known.withColumn("at", F.col("at") - 1), known, "city_id", "at", PLACE)
    place = F.struct(*PLACE)
    changes = earlier.where(F.col("before").isNull() | (place != F.struct(*[f"before.{n}" for n in PLACE])))
    versions = Window.partitionBy("city_id").orderBy("valid_from")
    return changes.select("city_id", *PLACE, (F.col("at") + 1).alias("valid_from")).select(
        "city_id", F.row_number().over(versions).alias("version"), *PLACE, "valid_from", F.lead("valid_from").over(versions).alias("valid_to")
    )
