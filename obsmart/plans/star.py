"""Star-schema rows derived from staged observations.

"Staged" rows are processed observations that passed validation. Dimensions
hold observed values only and keep the first values seen for a natural key;
a fact is the first observation of a (city_id, date, time). "First" is given
as a list of column names, compared ascending with NULLs last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions import clock
from obsmart.functions.values import is_clean
from obsmart.operators.dedup import keep_first
from obsmart.operators.keys import new_keys
from obsmart.schemas import FACT_MEASURES, OBSERVATION_KEY, PROCESSED_NAMES, RESOLVED_FACT_COLUMNS

# Dimension -> (natural key, columns of the dimension table besides its id).
DIMENSION_COLUMNS: dict[str, tuple[str, list[str]]] = {
    "date": ("date", ["date", "day_of_week", "day", "month", "quarter", "year"]),
    "time": ("time", ["time", "hour", "minute", "second"]),
    "condition": ("condition_id", ["condition_id", "main", "description"]),
    "metadata": ("fetch_id", ["fetch_id", "fetch_ts", "source"]),
    "location": ("city_id", ["city_id", "city_name", "lat", "lon"]),
}

# Staged column -> dimension column, where the names differ.
_DIMENSION_NAMES = {"main_weather": "main", "weather_description": "description"}


def clean_rows(staged: DataFrame) -> DataFrame:
    """Rows that may be loaded: nothing required missing or NaN, no text over 255."""
    return staged.where(is_clean())


def staged_order(lead: list[str] | None = None, columns: list[str] | None = None) -> list[str]:
    """A total order: ``lead`` (default hour, then fetch id), then the rest of the row."""
    lead = list(lead or ["request_hour", "fetch_id"])
    rest = [n for n in ["fetch_id", "fetch_ts", *OBSERVATION_KEY, *PROCESSED_NAMES] if n not in lead]
    out = []
    for n in lead + rest:
        if n not in out and (columns is None or n in columns):
            out.append(n)
    return out


def ordered(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def with_date_parts(d: DataFrame) -> DataFrame:
    """Adds the calendar parts of ``date``: ISO weekday as text, day, month, quarter, year."""
    c = F.col("date")
    return d.withColumns(
        {
            "day_of_week": clock.iso_weekday_text(c),
            "day": F.dayofmonth(c),
            "month": F.month(c),
            "quarter": F.quarter(c),
            "year": F.year(c),
        }
    )


def with_time_parts(t: DataFrame) -> DataFrame:
    """Adds hour, minute and second of the 'HH:mm:ss' ``time``."""
    c = F.col("time")
    return t.withColumns({p: clock.time_part(c, p) for p in ("hour", "minute", "second")})


def date_rows(staged: DataFrame) -> DataFrame:
    """Distinct observed local dates with their calendar parts."""
    d = staged.select("date").where(F.col("date").isNotNull()).distinct()
    return with_date_parts(d)


def time_rows(staged: DataFrame) -> DataFrame:
    """Distinct observed local times of day with hour, minute and second."""
    t = staged.select("time").where(F.col("time").isNotNull()).distinct()
    return with_time_parts(t)


def dimension_candidates(staged: DataFrame, dimension: str) -> DataFrame:
    """Staged rows under the dimension's column names (ordering columns kept)."""
    out = staged
    for src, dst in _DIMENSION_NAMES.items():
        if dimension == "condition" and src in out.columns:
            out = out.withColumnRenamed(src, dst)
    if dimension == "metadata":
        # Timestamps order like the epoch seconds they come from.
        out = out.withColumn("fetch_ts", clock.timestamp_of_seconds(F.col("fetch_ts")))
    if dimension == "date":
        out = with_date_parts(out)
    if dimension == "time":
        out = with_time_parts(out)
    return out


def dimension_additions(staged: DataFrame, stored: DataFrame, dimension: str, order: list[str]) -> DataFrame:
    """Rows ``dimension`` gains from ``staged``: first values of every natural key it lacks.

    All staged columns are kept next to the dimension columns, so callers can
    order new ids by first occurrence.
    """
    key, _ = DIMENSION_COLUMNS[dimension]
    cands = dimension_candidates(staged, dimension)
    names = [_DIMENSION_NAMES.get(n, n) if dimension == "condition" else n for n in order]
    # Stored dates and times are bounded by calendar days and seconds of a day.
    return new_keys(cands, stored, key, ordered([n for n in names if n in cands.columns]), few_stored=dimension in ("date", "time"))


def first_facts(staged: DataFrame, order: list[str]) -> DataFrame:
    """The first staged row of every (city_id, date, time)."""
    return keep_first(staged, OBSERVATION_KEY, ordered(order))


def resolved_fact_rows(rows: DataFrame) -> DataFrame:
    """Staged rows shown as facts with natural keys and warehouse measure names."""
    measures = [F.col(src).alias(dst) for src, dst in FACT_MEASURES]
    out = rows.select(*OBSERVATION_KEY, "fetch_id", "condition_id", *measures)
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in RESOLVED_FACT_COLUMNS])


def natural_key_text(dimension: str) -> Column:
    key = DIMENSION_COLUMNS[dimension][0]
    if dimension == "date":
        return F.col(key).cast("string")
    return F.col(key).cast("string")


def insert_list(staged: DataFrame, stored: dict[str, DataFrame], order: list[str]) -> DataFrame:
    """(dimension, natural_key, key) of every natural key the staged rows would add."""
    parts = []
    for dim in DIMENSION_COLUMNS:
        adds = dimension_additions(staged, stored[dim], dim, order)
        parts.append(adds.select(F.lit(dim).alias("dimension"), natural_key_text(dim).alias("natural_key")))
    return reduce(DataFrame.unionByName, parts)
