"""City lists and geocoding: which configured cities can be located, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.functions import jsonvalues as J
from obsmart.functions import text
from obsmart.operators.dedup import keep_first


def split_city_list(settings: DataFrame) -> DataFrame:
    """One row per item of each setting's comma-separated list, exactly as typed."""
    return settings.select(
        "setting_id",
        F.posexplode(text.city_items(F.col("cities"))).alias("_pos", "city"),
        text.country_or_default(F.col("country_code")).alias("country_code"),
    ).select("setting_id", (F.col("_pos") + 1).cast("int").alias("position"), "city", "country_code")


def configured_cities(settings: DataFrame) -> DataFrame:
    """Distinct (city, country_code) pairs named by any setting, empty names aside."""
    return split_city_list(settings).where(F.col("city") != "").select("city", "country_code").distinct()


def _located(calls: DataFrame) -> DataFrame:
    """Per (city, country_code): the latest successful geocoder call and its first candidate."""
    ok = calls.where(F.col("status_code") == 200)
    latest = keep_first(ok, ["city", "country_code"], [F.col("request_ts").desc(), F.col("call_id").desc()])
    doc = J.parse(F.col("body"))
    first = J.node(doc, "$[0]")
    return latest.select(
        "city",
        "country_code",
        F.col("call_id").alias("_call_id"),
        J.as_double(J.node(doc, "$[0].lat")).alias("_lat"),
        J.as_double(J.node(doc, "$[0].lon")).alias("_lon"),
        (J.is_array(doc) & first.isNotNull()).alias("_found"),
    )


def geocode_cities(settings: DataFrame, calls: DataFrame) -> DataFrame:
    """Each configured city with the coordinates of its latest successful answer."""
    cities = configured_cities(settings)
    located = _located(calls)
    joined = cities.join(located, ["city", "country_code"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "city",
        "country_code",
        F.when(found, F.col("_call_id")).alias("call_id"),
        F.when(found, F.col("_lat")).alias("lat"),
        F.when(found, F.col("_lon")).alias("lon"),
        found.alias("found"),
    )


def geocode_failures(settings: DataFrame, calls: DataFrame) -> DataFrame:
    """Configured cities that could not be located, with the reason and attempts."""
    cities = geocode_cities(settings, calls).where(~F.col("found")).select("city", "country_code")
    attempts = calls.groupBy("city", "country_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status_code") == 200).alias("_successes")
    )
    joined = cities.join(attempts, ["city", "country_code"], "left")
    n = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    reason = (
        F.when(n == 0, F.lit("no_call"))
        .when(F.col("_successes") == 0, F.lit("no_success"))
        .otherwise(F.lit("empty_answer"))
    )
    return joined.select("city", "country_code", reason.alias("reason"), n.alias("attempts"))
