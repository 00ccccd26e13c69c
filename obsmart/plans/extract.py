"""From recorded weather API calls to raw envelopes in the landing zone.

A call log row holds the request (run time, request time, city, coordinates)
and its outcome (status, transport error, body). Usable responses are wrapped
in a lineage envelope and landed as JSON Lines under UTC hour folders; failed
calls are reported, never dropped silently, and never stop the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions import clock, hashing
from obsmart.functions import jsonvalues as J
from obsmart.functions import text
from obsmart.schemas import SOURCE_NAME

_LENIENT = {"allowSingleQuotes": "false"}


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per request_id: rows logged twice are identical copies."""
    return calls.dropDuplicates(["request_id"])


def outcome(error: Column, status: Column) -> Column:
    """'transport_error', 'http_error' or 'ok' for a recorded call."""
    return (
        F.when(error.isNotNull() | status.isNull(), F.lit("transport_error"))
        .when(status >= 400, F.lit("http_error"))
        .otherwise(F.lit("ok"))
    )


def response_status(calls: DataFrame) -> DataFrame:
    """request_id, outcome, status_code, error of every distinct call."""
    return distinct_calls(calls).select(
        "request_id", outcome(F.col("error"), F.col("status_code")).alias("outcome"), "status_code", "error"
    )


def body_is_object(body: Column) -> Column:
    """True when the body is one JSON object; bare NaN is accepted as a number."""
    stripped = F.btrim(body, F.lit(" \t\n\r"))
    # With anything else around the object, the hash after it is not the second of two elements.
    pair = F.from_json(J.followed_by_hash(body), "array<string>", _LENIENT)
    alone = (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == J.body_hash(body))
    return F.coalesce(alone & stripped.startswith("{") & stripped.endswith("}"), F.lit(False))


def body_city_id(body: Column) -> Column:
    """Top-level ``id`` of a response as a 32-bit integer, NULL when absent or not whole."""
    strict = J.parse(body)
    lenient = F.from_json(body, "struct<id: decimal(38,6)>", _LENIENT).getField("id")
    fallback = F.when((lenient == F.floor(lenient)), lenient).cast("bigint")
    fallback = F.when((fallback >= -2147483648) & (fallback <= 2147483647), fallback.cast("int"))
    return F.when(strict.isNotNull(), J.as_integer(J.node(strict, "$.id"))).otherwise(fallback)


def usable_responses(calls: DataFrame) -> DataFrame:
    """Distinct calls that succeeded and returned a JSON object."""
    ok = outcome(F.col("error"), F.col("status_code")) == "ok"
    return distinct_calls(calls).where(ok & body_is_object(F.col("body")))


def with_fetch_ids(responses: DataFrame, length: int = 8) -> DataFrame:
    """Adds city_id and fetch_id (truncated SHA-1 of city id and request time)."""
    with_city = responses.withColumn("city_id", body_city_id(F.col("body")))
    return with_city.withColumn("fetch_id", hashing.fetch_id(F.col("city_id"), F.col("request_ts"), length))


def metadata_struct() -> Column:
    return F.struct(
        F.col("fetch_id"),
        F.lit(SOURCE_NAME).alias("source"),
        F.col("status_code"),
        clock.epoch_seconds(F.col("request_ts")).alias("fetched_ts"),
        clock.hour_label(F.col("run_ts")).alias("request_hour"),
    )


def envelopes(calls: DataFrame, length: int = 8) -> DataFrame:
    """Usable responses wrapped as ``{"metadata": {...}, "data": <body>}``.

    The body text is embedded as received, so every field survives unchanged.
    """
    ided = with_fetch_ids(usable_responses(calls), length)
    meta = ided.withColumn("metadata", metadata_struct())
    return meta.select(
        "request_id",
        F.col("metadata.fetch_id").alias("fetch_id"),
        F.col("metadata.source").alias("source"),
        "status_code",
        F.col("metadata.fetched_ts").alias("fetched_ts"),
        F.col("metadata.request_hour").alias("request_hour"),
        "city_id",
        F.col("body").alias("data"),
        F.concat(
            F.lit('{"metadata": '), F.to_json(F.col("metadata")), F.lit(', "data": '), F.btrim(F.col("body"), F.lit(" \t\n\r")), F.lit("}")
        ).alias("envelope"),
    )


def raw_object_key(request_hour: Column, fetch_id: Column) -> Column:
    return F.concat(F.lit("raw/"), request_hour, F.lit("/"), fetch_id, F.lit(".json"))


def failed_calls(calls: DataFrame) -> DataFrame:
    """Distinct calls whose outcome is not 'ok'."""
    return distinct_calls(calls).where(outcome(F.col("error"), F.col("status_code")) != "ok")


def failed_fetch_report(calls: DataFrame) -> DataFrame:
    """Failed calls per city, country, status and error, with first and last time."""
    return failed_calls(calls).groupBy("city", "country_code", "status_code", "error").agg(
        F.count(F.lit(1)).alias("calls"), F.min("request_ts").alias("first_ts"), F.max("request_ts").alias("last_ts")
    )


def request_urls(calls: DataFrame) -> DataFrame:
    """Weather and geocoder URLs of every distinct call, without any API key."""
    return distinct_calls(calls).select(
        "request_id",
        text.weather_url(F.col("lat"), F.col("lon")).alias("weather_url"),
        text.geocode_url(F.col("city"), F.col("country_code")).alias("geocode_url"),
    )


def _hour_parts(label: Column) -> list[Column]:
    return [
        F.substring(label, 1, 4).alias("year"),
        F.substring(label, 6, 2).alias("month"),
        F.substring(label, 9, 2).alias("day"),
        F.substring(label, 12, 2).alias("hour"),
    ]


def land_envelopes(env: DataFrame, raw_root: str) -> None:
    """Append envelopes as JSON Lines under ``year=/month=/day=/hour=`` folders.

    Line breaks in a valid body only stand between tokens, so a space can replace them.
    """
    rows = env.select(F.translate("envelope", "\r\n", "  ").alias("value"), *_hour_parts(F.col("request_hour")))
    rows.write.mode("append").partitionBy("year", "month", "day", "hour").text(raw_root)


def read_landed(spark, raw_root: str) -> DataFrame:
    """Envelopes read back from the hour folders: one row per JSON record."""
    lines = spark.read.option("basePath", raw_root).schema(
        "value string, year string, month string, day string, hour string"
    ).text(raw_root)
    parsed = F.from_json(
        F.col("value"),
        "struct<metadata: struct<fetch_id: string, fetched_ts: bigint>, data: string>",
        _LENIENT,
    )
    doc = lines.select(F.concat_ws("/", "year", "month", "day", "hour").alias("request_hour"), parsed.alias("e"))
    return doc.select(
        "request_hour",
        F.col("e.metadata.fetch_id").alias("fetch_id"),
        F.col("e.metadata.fetched_ts").alias("fetched_ts"),
        body_city_id(F.col("e.data")).alias("city_id"),
        F.col("e.data").alias("data"),
    )


def landed_objects(spark, raw_root: str) -> DataFrame:
    """Landed JSON Lines as landing objects: object_key, landed_ts, body.

    The key is rebuilt as ``raw/<hour>/<fetch_id>.json`` from the hour folder
    and the envelope's fetch id; the landing time is the file's modification
    time (whole seconds, UTC wall clock).
    """
    lines = spark.read.option("basePath", raw_root).schema(
        "value string, year string, month string, day string, hour string"
    ).text(raw_root)
    hour = F.concat_ws("/", "year", "month", "day", "hour")
    fetch = F.get_json_object(F.col("value"), "$.metadata.fetch_id")
    landed = clock.timestamp_of_seconds(F.unix_seconds(F.col("_metadata.file_modification_time")))
    return lines.select(raw_object_key(hour, fetch).alias("object_key"), landed.alias("landed_ts"), F.col("value").alias("body"))
