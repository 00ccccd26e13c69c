"""Date and time arithmetic that never depends on the session time zone.

Timestamps are TIMESTAMP_NTZ values holding UTC wall clock. Conversions go
through calendar fields and integer seconds, because formatting or diffing a
TIMESTAMP_NTZ can still consult the session zone inside a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
#: First and last second of the years 1 to 9999; other times have no date.
CALENDAR = (-62135596800, 253402300799)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def local_seconds(dt: Column, offset: Column) -> Column:
    """Seconds after 1970-01-01 00:00:00 on the local wall clock; NULL outside the years 1 to 9999."""
    return _in_calendar(F.try_add(dt.cast("bigint"), offset.cast("bigint")))


def _in_calendar(x: Column) -> Column:
    return F.when(x.between(*CALENDAR), x)


def date_of_seconds(x: Column) -> Column:
    """Calendar date of a count of wall-clock seconds since 1970-01-01."""
    return F.date_from_unix_date(F.floor(x / SECONDS_PER_DAY).cast("int"))


def time_of_seconds(x: Column) -> Column:
    """'HH:mm:ss' of a count of wall-clock seconds since 1970-01-01 (NULL-safe)."""
    s = F.pmod(x, F.lit(SECONDS_PER_DAY))
    return F.concat(_two(F.floor(s / 3600)), F.lit(":"), _two(F.floor(F.pmod(s, 3600) / 60)), F.lit(":"), _two(F.pmod(s, 60)))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a UTC wall-clock TIMESTAMP_NTZ (floored)."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def timestamp_of_seconds(x: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of whole epoch seconds."""
    x = _in_calendar(x)
    d = date_of_seconds(x)
    return F.to_timestamp_ntz(F.concat(d.cast("string"), F.lit(" "), time_of_seconds(x)), F.lit("yyyy-MM-dd HH:mm:ss"))


def hour_label(ts: Column) -> Column:
    """'yyyy/MM/dd/HH' of a TIMESTAMP_NTZ, read from its wall-clock fields."""
    s = ts.cast("string")
    return F.concat_ws("/", F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2), F.substring(s, 12, 2))


def hour_label_start(label: Column) -> Column:
    """Start of an hour label 'yyyy/MM/dd/HH' as a TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(label, F.lit("yyyy/MM/dd/HH"))


def iso_weekday_text(d: Column) -> Column:
    """ISO weekday as text: '1' for Monday to '7' for Sunday."""
    return (F.weekday(d) + 1).cast("string")


def time_part(t: Column, part: str) -> Column:
    """Hour, minute or second of an 'HH:mm:ss' text."""
    pos = {"hour": 1, "minute": 4, "second": 7}[part]
    return F.substring(t, pos, 2).cast("int")


def local_instant_seconds(d: Column, t: Column) -> Column:
    """Wall-clock seconds since 1970-01-01 of a local date and 'HH:mm:ss' time."""
    return (
        F.unix_date(d).cast("bigint") * SECONDS_PER_DAY
        + time_part(t, "hour") * 3600
        + time_part(t, "minute") * 60
        + time_part(t, "second")
    )
