"""The whole extract from configured city names to landed answers, with an outcome for every city."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.operators.dedup import keep_first
from obsmart.plans import extract

#: Given places (lat, lon), returns at most one call for each, in the layout of the call log.
AskWeather = Callable[[DataFrame], DataFrame]
MOST_RETRIES = 3


def recorded_answers(calls: DataFrame) -> AskWeather:
    """Answers from a call log: the latest call with exactly the coordinates of a place."""
    latest = keep_first(extract.distinct_calls(calls), ["lat", "lon"], [F.col("request_ts").desc(), F.col("request_id").desc()])
    return lambda places: latest.join(places, ["lat", "lon"], "left_semi")


def extract_cities(located: DataFrame, ask: AskWeather, raw_root: str) -> DataFrame:
    """Ask for the weather of every located city and land each usable answer once below ``raw_root``.

    ``located`` holds city, country_code, lat, lon and found. Cities at one place share an
    answer. ``outcome`` is 'not_located', 'no_answer', 'failed' or 'landed'; a city that
    fails never stops the others.
    """
    located = located.checkpoint()
    places = located.where("found AND lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon").distinct()
    # Stored at once: live answers must not be asked for again.
    answers = ask(places).checkpoint()
    envelopes = extract.envelopes(answers).checkpoint()
    extract.land_envelopes(envelopes, raw_root)
    key = extract.raw_object_key(F.col("request_hour"), F.col("fetch_id")).alias("object_key")
    landed = envelopes.select("request_id", key, "fetch_id", "city_id")
    told = answers.select("request_id", "lat", "lon", "status_code", "error").join(landed, "request_id", "left")
    outcome = (
        F.when(~F.col("found"), "not_located").when(F.col("request_id").isNull(), "no_answer").when(F.col("object_key").isNull(), "failed").otherwise("landed")
    )
    return located.join(told, ["lat", "lon"], "left").select(
        "city", "country_code", outcome.alias("outcome"), "status_code", "error", "object_key", "fetch_id", "city_id"
    )


def retried_calls(calls: DataFrame, raw_root: str, most: int = MOST_RETRIES) -> DataFrame:
    """What asking again brought for every call that failed; each recovered answer lands once below ``raw_root``.

    The next calls for the same coordinates are the retries, taken in order of time until
    one succeeds.
    """
    calls = extract.distinct_calls(calls).checkpoint()
    envelopes = extract.envelopes(calls).checkpoint()
    key = extract.raw_object_key(F.col("request_hour"), F.col("fetch_id")).alias("object_key")
    good = envelopes.select(F.col("request_id").alias("answer_id"), key, "fetch_id")
    tried = calls.join(good.select(F.col("answer_id").alias("request_id"), F.lit(True).alias("good")), "request_id", "left")
    order = Window.partitionBy("lat", "lon").orderBy("request_ts", "request_id")
    following = F.array_compact(F.array(*[F.lead(F.struct("request_id", F.coalesce("good", F.lit(False)).alias("good")), k).over(order) for k in range(1, most + 1)]))
    failed = tried.select("request_id", "city", "good", following.alias("next")).where("good IS NULL")
    successes = F.transform("next", lambda call: call["good"])
    at = F.array_position(successes, F.lit(True)).cast("int")
    failed = failed.select(
        "request_id", "city", F.when(at > 0, at).otherwise(F.size("next")).alias("attempts"), F.when(at > 0, F.get("next", at - 1)["request_id"]).alias("answer_id")
    )
    recovered = envelopes.join(failed.select(F.col("answer_id").alias("request_id")), "request_id", "left_semi")
    extract.land_envelopes(recovered, raw_root)
    outcome = F.when(F.col("answer_id").isNull(), "lost").otherwise("recovered").alias("outcome")
    return failed.join(good, "answer_id", "left").select("request_id", "city", "attempts", outcome, "answer_id", "object_key", "fetch_id")
