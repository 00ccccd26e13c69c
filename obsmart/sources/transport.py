"""Calling the geocoder and the weather API from executors, one request per city.

The HTTP exchange is a small per-row helper behind ``mapInPandas``: Spark
partitions the locations, and the number of partitions bounds how many calls
run at once. The transport is a picklable callable so tests and replays can
stand in for the network; the API key is added only at call time and never
stored in a column.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsmart.functions import text

#: Seconds to wait before each retry: five minutes, then longer, at most half an hour.
RETRY_WAITS = (300, 900, 1800)

Transport = Callable[[str], tuple[int | None, str | None, str | None]]


class HttpTransport:
    """GET with a timeout; returns (status, body, error). Retries are up to the caller."""

    def __init__(self, api_key: str, timeout: float = 30.0):
        self.api_key = api_key
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(f"{url}&appid={self.api_key}", timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:  # timeouts and connection failures are outcomes, not crashes
            return None, None, type(e).__name__


def _call(asked: DataFrame, transport: Transport, concurrency: int) -> DataFrame:
    """Call the ``url`` of each row; the outcome takes its place.

    The responses are checkpointed right away, so that later actions and task
    retries of downstream stages do not call the API again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outcomes = []
            for url in batch["url"]:
                ts = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                status, body, error = transport(url)
                outcomes.append((ts, status, error, body))
            found = pd.DataFrame(outcomes, columns=["request_ts", "status_code", "error", "body"], index=batch.index)
            yield batch.drop(columns="url").join(found.astype({"status_code": "Int32"}))

    outcome = StructType.fromDDL("request_ts TIMESTAMP_NTZ, status_code INT, error STRING, body STRING")
    schema = StructType(asked.drop("url").schema.fields + outcome.fields)
    return asked.repartition(concurrency).mapInPandas(run, schema).checkpoint()


def fetch_coordinates(cities: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One geocoder call per row of ``cities`` (city, country_code), in the layout of the recorded call log."""
    url = text.geocode_url(F.col("city"), F.col("country_code"))
    return _call(cities.select(F.monotonically_increasing_id().alias("call_id"), "city", "country_code", url.alias("url")), transport, concurrency)


def fetch_observations(locations: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One weather call per located city: request time, status, transport error and body."""
    url = text.weather_url(F.col("lat"), F.col("lon"))
    return _call(locations.where(F.col("found")).select("city", "country_code", "lat", "lon", url.alias("url")), transport, concurrency)


def passing_fault() -> Column:
    """Whether an outcome may be better next time: no answer, too many requests, or a fault of the server."""
    status = F.col("status_code")
    return status.isNull() | (status == 429) | (status >= 500)


def ask_weather(
    places: DataFrame, transport: Transport, concurrency: int = 8, waits: Sequence[float] = RETRY_WAITS, sleep: Callable[[float], None] = time.sleep
) -> DataFrame:
    """One weather call per place (lat, lon), in the layout of the recorded call log.

    Calls that met a passing fault are repeated together after each of ``waits``, so no
    task holds its cores while it waits. The last outcome of every place is returned.
    """
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    asked = places.select(F.monotonically_increasing_id().alias("request_id"), "lat", "lon", text.weather_url(F.col("lat"), F.col("lon")).alias("url")).checkpoint()
    outcomes = _call(asked, transport, concurrency)
    for wait in waits:
        failed = outcomes.where(passing_fault())
        if failed.isEmpty():
            break
        sleep(wait)
        again = _call(asked.join(failed, "request_id", "left_semi"), transport, concurrency)
        outcomes = outcomes.where(~passing_fault()).unionByName(again).checkpoint()
    return outcomes.withColumn("run_ts", F.lit(started).cast("timestamp_ntz"))
