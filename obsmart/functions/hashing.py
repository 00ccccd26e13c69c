"""Fetch identifiers: a truncated SHA-1 over the city id and the request time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_time_text(ts: Column) -> Column:
    """Request time as 'YYYY-MM-DD HH:MM:SS.ffffff+00:00', without '.ffffff' when it is zero.

    Built from the string form of the TIMESTAMP_NTZ, which involves no time
    zone; that form drops trailing zeros of the fraction, so they are restored.
    """
    s = ts.cast("string")
    frac = F.substring(s, 21, 6)
    return F.concat(
        F.substring(s, 1, 19),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), F.rpad(frac, 6, "0"))),
        F.lit("+00:00"),
    )


def fetch_id(city_id: Column, request_ts: Column, length: int = 8) -> Column:
    """First ``length`` hex digits of SHA-1 over the city id text and the request time.

    A missing city id is hashed as the text 'None'. Eight digits collide at
    even odds after about 77,000 fetches; pass a larger length at scale.
    """
    id_text = F.coalesce(city_id.cast("string"), F.lit("None"))
    digest = F.sha1(F.encode(F.concat(id_text, request_time_text(request_ts)), "UTF-8"))
    return F.substring(digest, 1, length)
